"""Hourly sentiment and word-cloud reports built from archived posts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.times import format_utc
from marketlens.operators.post_activity import hourly_sentiment_counts
from marketlens.operators.posts import REPORT_DAYS, TimeRange, posts_in_range
from marketlens.operators.words import word_clouds
from marketlens.session import run_concurrently, materialize
from marketlens.sources.folders import Folder
from marketlens.sources.sinks import (
    repartition_for_write,
    require_new_paths,
    write_delimited_text,
)
from marketlens.sources.stages import resume_stage, rows_fingerprint

_WORD_SCHEMA = (
    "sentiment string, word string, n_uses bigint, word_rank int, weight double"
)


def store_hourly_report(
    posts: DataFrame, watchlist: DataFrame, path: str, span: TimeRange = REPORT_DAYS
) -> DataFrame:
    """Write a "sentiment,count,hour" text file per watchlist cashtag and return the counts.

    Labels are written verbatim, except that line breaks are replaced with "?".
    """
    require_new_paths(posts.sparkSession, path)
    counts = materialize(
        hourly_sentiment_counts(posts_in_range(posts, watchlist, span))
    )
    label = F.translate("sentiment", "\r\n", "??")
    fields = [label, F.col("sentiment_count"), format_utc("timeslice")]
    write_delimited_text(
        counts, fields, path, one_per="cashtag", order=["timeslice", "sentiment"]
    )
    return counts


def read_hourly_report(spark: SparkSession, path: str) -> DataFrame:
    """Read an hourly report. Lines are split from the right because labels are unquoted."""
    pattern = r"(?s)(.*),(\d+),([^,]+)"
    label, count, hour = (
        F.regexp_extract("value", pattern, group) for group in (1, 2, 3)
    )
    schema = "value string, cashtag string"
    has_files = bool(Folder(spark, path).sizes())
    lines = (
        spark.read.schema(schema).text(path)
        if has_files
        else spark.createDataFrame([], schema)
    )
    return lines.select(
        "cashtag",
        F.nullif(label, F.lit("null")).alias("sentiment"),
        count.cast("bigint").alias("sentiment_count"),
        F.concat(hour, F.lit("Z")).cast("timestamp").alias("timeslice"),
    )


def store_word_report(
    posts: DataFrame,
    watchlist: DataFrame,
    stop_words: DataFrame,
    path: str,
    span: TimeRange = REPORT_DAYS,
) -> DataFrame:
    """Write the watchlist's word-cloud table, partitioned by cashtag, and return it."""
    require_new_paths(posts.sparkSession, path)
    clouds = materialize(
        word_clouds(posts_in_range(posts, watchlist, span), stop_words)
    )
    repartitioned = repartition_for_write(clouds, "cashtag", ["sentiment", "word_rank"])
    repartitioned.write.partitionBy("cashtag").parquet(path)
    return clouds


def read_word_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a word-cloud report."""
    return spark.read.schema(f"{_WORD_SCHEMA}, cashtag string").parquet(path)


def run_post_reports(
    posts: DataFrame,
    watchlist: DataFrame,
    stop_words: DataFrame,
    output: str,
    span: TimeRange,
    edition: str,
) -> DataFrame:
    """Write `hourly_report` and `word_report`, and return a summary by cashtag and sentiment.

    `edition` is any version string that changes when the posts change. Completed reports with the
    same version and settings are reused, so an interrupted run can safely be restarted.
    """
    spark = posts.sparkSession
    fingerprint = (
        f"{edition}, {span}, lists {rows_fingerprint(watchlist.union(stop_words))}"
    )
    write_hourly = partial(store_hourly_report, posts, watchlist, span=span)
    write_words = partial(store_word_report, posts, watchlist, stop_words, span=span)
    hourly_path, words_path = run_concurrently(
        spark,
        lambda: resume_stage(
            spark, f"{output}/hourly_report", write_hourly, fingerprint
        ),
        lambda: resume_stage(spark, f"{output}/word_report", write_words, fingerprint),
    )
    return _summarize_reports(
        read_hourly_report(spark, hourly_path), read_word_report(spark, words_path)
    )


def _summarize_reports(hourly_report: DataFrame, word_report: DataFrame) -> DataFrame:
    group_keys = ["cashtag", "sentiment"]
    peak_sort_key = F.struct(-F.col("sentiment_count"), "timeslice")
    hourly_summary = hourly_report.groupBy(*group_keys).agg(
        F.sum("sentiment_count").alias("n_posts"),
        F.count("*").alias("n_hours"),
        F.min_by("timeslice", peak_sort_key).alias("peak_hour"),
    )
    word_summary = word_report.groupBy(*group_keys).agg(
        F.count("*").alias("n_cloud_words"),
        F.min_by("word", "word_rank").alias("top_word"),
    )
    return hourly_summary.join(word_summary, group_keys, "left").fillna(
        {"n_cloud_words": 0}
    )
