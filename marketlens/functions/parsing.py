"""Strict parsers for provider strings. Invalid values become null instead of failing the job."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.text import upper_case

# Well within the exact integer range of a double, and far above any real volume.
VOLUME_LIMIT = 1e15

# Spark's casts also accept "NaN", "1d", hexadecimal and partial dates, so validate with regexes.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_DATE_PATTERN = r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *+\z"
_YEAR_PATTERN = r"\A *+[0-9]{4} *+\z"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def is_finite(number: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null."""
    return F.abs(number) < math.inf


def parse_symbol(text: Column) -> Column:
    """Trim and uppercase a ticker, returning null if it is blank."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", upper_case(trimmed))


def parse_day(text: Column) -> Column:
    """Parse a valid ISO date such as 2017-05-01."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_year(text: Column) -> Column:
    """Parse a four-digit year."""
    return _cast_if_matches(text, _YEAR_PATTERN, "int")


def parse_amount(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, fraction and exponent."""
    number = text.try_cast("double")
    return F.when(is_finite(number) & text.rlike(_DECIMAL_PATTERN), number)


def parse_price(text: Column) -> Column:
    """Parse a finite, positive decimal number."""
    number = text.try_cast("double")
    return F.when(
        (number > 0) & (number < math.inf) & text.rlike(_DECIMAL_PATTERN), number
    )


def parse_volume(text: Column) -> Column:
    """Parse a share count, truncating any fraction. Values outside [0, VOLUME_LIMIT) are null."""
    number = text.try_cast("double")
    in_range = (number >= 0) & (number < VOLUME_LIMIT)
    return F.when(in_range & text.rlike(_DECIMAL_PATTERN), number.try_cast("bigint"))
