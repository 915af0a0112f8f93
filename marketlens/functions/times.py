"""Timestamp parsing, bucketing and formatting in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_POST_TIME_PATTERN = (
    r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"[0-3][0-9] (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] "
    r"[+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800) (?!0000)[0-9]{4}\z"
)


def parse_post_time(text: Column) -> Column:
    """Parse a timestamp like "Mon May 01 13:45:10 -0400 2017", returning null for anything else.

    Spark cannot parse weekday names, so the regex validates the weekday and the parser skips it.
    """
    after_weekday = F.substring(text, 5, 26)
    instant = F.try_to_timestamp(after_weekday, F.lit("MMM dd HH:mm:ss xx yyyy"))
    return F.when(text.rlike(_POST_TIME_PATTERN), instant)


def utc_timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / DAY).cast("int"))


def time_bucket(instant: Column | str, seconds: int = HOUR) -> Column:
    """Floor a timestamp to the start of its fixed-width bucket (one hour by default)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / seconds) * seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def format_utc(instant: Column | str) -> Column:
    """Format a timestamp in UTC, e.g. "2017-05-01 17:45:10"."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch).cast("string")


def format_post_time(instant: Column | str) -> Column:
    """Format a timestamp for search indexes, e.g. "2017-05-01T17:45:10.000+0000"."""
    millis = F.lpad(F.pmod(F.unix_millis(instant), F.lit(1000)).cast("string"), 3, "0")
    return F.concat(
        F.translate(format_utc(instant), " ", "T"), F.lit("."), millis, F.lit("+0000")
    )
