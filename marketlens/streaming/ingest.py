"""Streaming jobs that archive and preview `labelled_mentions` and publish live posts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.operators.deliveries import (
    RECORD_KEYS,
    flatten_deliveries,
    filter_watched_deliveries,
)
from marketlens.sources.stored_table import AppendOnlyTable, Change
from marketlens.streaming.running import RunningJob, start_foreach_batch, start

ARCHIVE_SCHEMA = """
    delivery_id bigint, cashtag string, post_id bigint, author string, created_at timestamp,
    post_day date, latitude double, longitude double, post_text string, retweet_count bigint,
    sentiment string, hashtags array<string>"""


def archive_posts(posts: DataFrame, output: str, live: bool = False) -> RunningJob:
    """Append posts to `archive`, partitioned by day.

    Spark's file sink logs each batch's files, so writes are exactly-once across restarts.
    Rebalancing writes one file per batch for low-volume days and splits skewed days across tasks.
    """
    archive_df = posts.select(StructType.fromDDL(ARCHIVE_SCHEMA).names).hint(
        "rebalance", "post_day"
    )
    writer = archive_df.writeStream.format("parquet").partitionBy("post_day")
    query = start(writer.option("path", f"{output}/archive"), output, live)
    return RunningJob(query, lambda: read_ingested(posts.sparkSession, output))


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Read the posts written so far by `archive_posts`."""
    schema = StructType.fromDDL(ARCHIVE_SCHEMA)
    return spark.read.schema(schema).parquet(f"{output}/archive").select(schema.names)


def publish_posts(
    deliveries: DataFrame,
    watchlist: DataFrame,
    lexicon: DataFrame,
    output: str,
    sink_format: str = "json",
    location: str | None = None,
    options: Mapping[str, str] | None = None,
    live: bool = False,
) -> RunningJob:
    """Append one flattened record per delivery matching the watchlist to any Spark sink.

    `output` holds the checkpoint, and also the records unless `location` is set. Spark's file
    sinks are exactly-once; other sinks provide their own delivery guarantees.
    """
    record_columns = [F.col(column).alias(key) for key, column in RECORD_KEYS.items()]
    records = flatten_deliveries(
        filter_watched_deliveries(deliveries, watchlist), lexicon
    ).select(record_columns)
    sink_options = {
        "path": location or f"{output}/records",
        "ignoreNullFields": "false",
    }
    sink_options.update(options or {})

    def read_records() -> DataFrame:
        reader = records.sparkSession.read.format(sink_format).options(**sink_options)
        return reader.schema(records.schema).load().withColumnsRenamed(RECORD_KEYS)

    writer = records.writeStream.format(sink_format).options(**sink_options)
    return RunningJob(start(writer, output, live), read_records)


def preview_posts(
    posts: DataFrame, output: str, n_rows: int = 10, live: bool = False
) -> RunningJob:
    """Print each batch's first `n_rows` posts by arrival time and append them to `shown`."""
    schema = f"batch_id bigint, {ARCHIVE_SCHEMA}"
    preview_table = AppendOnlyTable(posts.sparkSession, f"{output}/shown", schema)

    def preview_batch(change_id: Change, batch_df: DataFrame) -> None:
        earliest_df = batch_df.orderBy("received_at", "delivery_id", "cashtag").limit(
            n_rows
        )
        preview_df = earliest_df.withColumn("batch_id", F.lit(change_id.number))
        display_df = preview_df.select(
            "batch_id", "cashtag", "created_at", "sentiment", "post_text"
        )
        display_df.show(n_rows, truncate=60)
        preview_table.append(change_id, preview_df)

    return RunningJob(
        start_foreach_batch(posts, preview_batch, output, live), preview_table.read
    )
