"""Selecting and de-duplicating archived posts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.times import time_bucket, utc_day, utc_timestamp_literal
from marketlens.operators.lists import listed
from marketlens.operators.scans import with_pushdown_barrier


class TimeRange(NamedTuple):
    """From `start` up to, but not including, `end`. Times without a zone are in UTC."""

    start: datetime
    end: datetime


# The ten days that reports cover unless they are given others.
REPORT_DAYS = TimeRange(datetime(2017, 5, 1), datetime(2017, 5, 11))


def filter_by_watchlist(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The entries filed under a tag of the watchlist, spelt exactly so."""
    return listed(posts, "cashtag", watchlist)


def filter_by_time_range(posts: DataFrame, span: TimeRange) -> DataFrame:
    """The entries created in a time range, with the start of their hour as `timeslice`.

    The test on `post_day` lets an archive that is laid out by day skip the other days' files.
    """
    start = utc_timestamp_literal(span.start)
    end = utc_timestamp_literal(span.end)
    created = F.col("created_at")
    on_those_days = posts.filter(
        F.col("post_day").between(utc_day(start), utc_day(end))
    )
    timed = with_pushdown_barrier(on_those_days, "created_at")
    in_range = timed.filter((created >= start) & (created < end))
    return in_range.withColumn("timeslice", time_bucket(created))


def posts_in_range(
    posts: DataFrame, watchlist: DataFrame, span: TimeRange = REPORT_DAYS
) -> DataFrame:
    """The entries that reports are made from: watched tags, within a time range."""
    return filter_by_time_range(filter_by_watchlist(posts, watchlist), span)


def latest_entries(
    posts: DataFrame, per: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """The `columns` of the last stored entry of each group, and the group's `n_entries`.

    As an aggregate, this collapses the copies of a post before they are shuffled.
    """
    entries = posts.groupBy(*per).agg(
        F.count("*").alias("n_entries"),
        F.max_by(F.struct(*columns), "entry_id").alias("entry"),
    )
    return entries.select(*per, "n_entries", "entry.*")


def distinct_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """One row for each post, under however many tags and however often it was stored."""
    return latest_entries(posts, ["post_id"], columns).drop("n_entries")


def compact(posts: DataFrame) -> DataFrame:
    """One entry for each post and cashtag, without those that were stored again."""
    key = ["post_id", "cashtag"]
    content = [
        *("created_at", "post_day", "author", "title", "retweet_count", "sentiment"),
        *("latitude", "longitude", "hashtags"),
    ]
    kept = latest_entries(posts, key, ["entry_id", *content])
    return kept.select(*key, "entry_id", "n_entries", *content)
