"""Streaming post aggregations: hourly sentiment, negative sentiment alerts and sessionization.

The input is a stream of `labelled_mentions`. Posts are aggregated by event time (their creation
time), however late they arrive. The two jobs that count distinct posts keep post ids in Spark's
state store for deduplication. Tables are partitioned by day, so a micro-batch reads and rewrites
only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.indicators import cumulative_window
from marketlens.functions.mood import NEGATIVE, has_sentiment_label, polarity_counts
from marketlens.functions.times import HOUR, MINUTE, seconds_between, time_bucket
from marketlens.operators.scans import with_pushdown_barrier
from marketlens.sources.stored_table import BY_UTC_DAY, Change, PartitionedTable
from marketlens.streaming.running import RunningJob, start_foreach_batch

_HOURLY_SCHEMA = (
    "cashtag string, sentiment string, timeslice timestamp, sentiment_count bigint"
)
_SPAN_SCHEMA = "cashtag string, span_start timestamp, n_posts bigint, n_negative bigint"
_ALERT_SCHEMA = """
    cashtag string, span_start timestamp, span_end timestamp, n_posts bigint, n_negative bigint,
    negative_share double"""
_SESSION_SCHEMA = """
    cashtag string, first_at timestamp, last_at timestamp, n_deliveries bigint, n_positive bigint,
    n_negative bigint"""


def _filter_timestamped(posts: DataFrame) -> DataFrame:
    projected = posts.select("cashtag", "post_id", "created_at", "sentiment")
    return with_pushdown_barrier(projected, "created_at").filter(
        F.col("created_at").isNotNull()
    )


def _add_seconds(timestamp_col: str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp_col) + seconds * 1_000_000)


def _deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate on `cashtag`, `post_id`, `timeslice` and `sentiment`, keeping the first arrival.

    Streaming `dropDuplicates` shuffles every row, so a heavily redelivered post would skew the
    task that owns its key. To limit this, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    hourly = (
        _filter_timestamped(posts)
        .withColumn("timeslice", time_bucket("created_at"))
        .drop("created_at")
    )
    return hourly.mapInArrow(deduplicate_batches, hourly.schema).dropDuplicates()


def keep_hourly_sentiment(
    posts: DataFrame, output: str, live: bool = False
) -> RunningJob:
    """Maintain the `counts` table: distinct post counts per cashtag, sentiment and hour."""
    group_keys = ["timeslice", "cashtag", "sentiment"]
    partition_spec = {"timeslice": BY_UTC_DAY}
    table = PartitionedTable(
        posts.sparkSession, f"{output}/counts", _HOURLY_SCHEMA, partition_spec
    )

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*group_keys).agg(
            F.sum("sentiment_count").alias("sentiment_count")
        )

    def write_batch(change_id: Change, new_posts: DataFrame) -> None:
        table.fold(
            change_id,
            sum_counts(new_posts.withColumn("sentiment_count", F.lit(1))),
            sum_counts,
        )

    return RunningJob(
        start_foreach_batch(_deduplicate_posts(posts), write_batch, output, live),
        table.read,
    )


def keep_negative_alerts(
    posts: DataFrame,
    output: str,
    span_hours: int = 6,
    min_posts: int = 3,
    live: bool = False,
) -> RunningJob:
    """Maintain the `alerts` table: spans in which most of a cashtag's posts are negative.

    Spans are sliding windows that start every hour, and the `spans` table holds the counts for all
    of them. An alert is retracted if later posts remove its negative majority. State is stored per
    post occurrence, so its size does not depend on the span length.
    """
    spark = posts.sparkSession
    partition_spec = {"span_start": BY_UTC_DAY}
    spans = PartitionedTable(spark, f"{output}/spans", _SPAN_SCHEMA, partition_spec)
    alerts = PartitionedTable(spark, f"{output}/alerts", _ALERT_SCHEMA, partition_spec)
    is_alert = (F.col("n_posts") >= min_posts) & (
        2 * F.col("n_negative") > F.col("n_posts")
    )
    alert_columns = {
        "span_end": _add_seconds("span_start", span_hours * HOUR),
        "negative_share": F.col("n_negative") / F.col("n_posts"),
    }

    def sum_counts(counts: DataFrame) -> DataFrame:
        sums = [F.sum(column).alias(column) for column in ("n_posts", "n_negative")]
        return counts.groupBy("cashtag", "span_start").agg(*sums)

    def write_batch(change_id: Change, increments: DataFrame) -> None:
        spans.fold(change_id, sum_counts(increments), sum_counts)
        partitions = spans.parts_like(increments)
        alerts.replace(
            change_id,
            partitions,
            spans.read(partitions).filter(is_alert).withColumns(alert_columns),
        )

    query = start_foreach_batch(
        _span_increments(posts, span_hours), write_batch, output, live
    )
    return RunningJob(query, alerts.read)


def _span_increments(posts: DataFrame, span_hours: int) -> DataFrame:
    """Return a row for each span in which a post increments the total or negative count.

    A post may be redelivered with a different timestamp or label but must count only once per span.
    Each occurrence is tagged with its batch timestamp to distinguish new ones from earlier ones.
    """
    occurrence = F.struct(
        F.unix_seconds("timeslice").alias("hour"),
        has_sentiment_label(NEGATIVE).alias("is_negative"),
        F.current_timestamp().alias("seen_at"),
    )
    by_post = (
        _deduplicate_posts(posts)
        .withColumn("sighting", occurrence)
        .groupBy("cashtag", "post_id")
    )
    aggregated = by_post.agg(F.collect_list("sighting").alias("sightings"))
    histories = aggregated.withColumn("now", F.current_timestamp())

    def get_span_starts(occurrences: Column) -> Column:
        def get_starts_for_hour(hour: Column) -> Column:
            return F.sequence(hour - (span_hours - 1) * HOUR, hour, F.lit(HOUR))

        return F.flatten(F.transform(occurrences["hour"], get_starts_for_hour))

    def get_new_span_starts(occurrences: Column) -> Column:
        previous = F.filter(occurrences, lambda x: x["seen_at"] != F.col("now"))
        return F.array_except(get_span_starts(occurrences), get_span_starts(previous))

    increments = histories.select(
        "cashtag",
        get_new_span_starts(F.col("sightings")).alias("as_post"),
        get_new_span_starts(F.filter("sightings", lambda x: x["is_negative"])).alias(
            "as_negative"
        ),
    ).withColumn("start", F.explode(F.array_union("as_post", "as_negative")))
    return increments.select(
        "cashtag",
        F.timestamp_seconds("start").alias("span_start"),
        F.array_contains("as_post", F.col("start")).cast("long").alias("n_posts"),
        F.array_contains("as_negative", F.col("start"))
        .cast("long")
        .alias("n_negative"),
    )


def keep_tag_sessions(
    posts: DataFrame, output: str, gap_seconds: int = 30 * MINUTE, live: bool = False
) -> RunningJob:
    """Maintain the `sessions` table: each cashtag's posts, sessionized by inactivity gap.

    Posts in the same `gap_seconds` time bucket always share a session, so each batch is first
    pre-aggregated to one partial session per cashtag and bucket. Merge cost then scales with the
    time range rather than the post count, even for hot keys. Sessions are partitioned by end date,
    so days that end more than one gap before the batch's earliest post are not read.
    """
    partition_spec = {"last_at": BY_UTC_DAY}
    table = PartitionedTable(
        posts.sparkSession, f"{output}/sessions", _SESSION_SCHEMA, partition_spec
    )

    def write_batch(change_id: Change, batch: DataFrame) -> None:
        bucket = time_bucket("created_at", gap_seconds).alias("slot")
        partial_sessions = batch.groupBy("cashtag", bucket).agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            F.count("*").alias("n_deliveries"),
            *polarity_counts(),
        )
        lookback_times = batch.select(
            _add_seconds("created_at", -gap_seconds).alias("last_at")
        )
        partitions = table.parts_like(lookback_times, onward=True)
        combined = table.read(partitions).unionByName(partial_sessions.drop("slot"))
        table.replace(change_id, partitions, _merge_sessions(combined, gap_seconds))

    return RunningJob(
        start_foreach_batch(_filter_timestamped(posts), write_batch, output, live),
        table.read,
    )


def _merge_sessions(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each cashtag's partial sessions that overlap or are at most `gap_seconds` apart."""
    window = Window.partitionBy("cashtag").orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "after_silence", seconds_between(previous_end, "first_at") > gap_seconds
        )
        .withColumn(
            "session_no", F.count_if("after_silence").over(cumulative_window(window))
        )
        .groupBy("cashtag", "session_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *[
                F.sum(column).alias(column)
                for column in ("n_deliveries", "n_positive", "n_negative")
            ],
        )
    )
