"""Streaming jobs that maintain tables with one row per post from a stream of raw deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.stored_table import (
    AppendOnlyTable,
    Change,
    PartitionedTable,
    by_hash,
    default_bucket_count,
)
from marketlens.streaming.running import RunningJob, start_foreach_batch

_NEW_POST_SCHEMA = """
    post_id bigint, delivery_id bigint, received_at timestamp, post_text string,
    retweet_count bigint"""
_POST_STATE_SCHEMA = """
    post_id bigint, delivery_id bigint, received_at timestamp, first_received_at timestamp,
    n_deliveries bigint, author string, post_text string, retweet_count bigint"""


def _arrival_sort_key(*payload_cols: str) -> Column:
    return F.struct("received_at", "delivery_id", *payload_cols)


def pass_on_new_posts(
    deliveries: DataFrame, archive: DataFrame, output: str, live: bool = False
) -> RunningJob:
    """Append the first delivery of each post that is not in the archive to `new_posts`.

    The feed must be in arrival order. The `seen` table, range-partitioned by post id, is seeded
    once from the archive and updated by each batch. Duplicates are therefore detected however late
    they arrive, and a batch reads only the partitions that cover its ids.
    """
    spark = deliveries.sparkSession
    archived_ids = archive.select("post_id")
    table = AppendOnlyTable(spark, f"{output}/new_posts", _NEW_POST_SCHEMA)
    seen = PartitionedTable(
        spark, f"{output}/seen", "post_id bigint", _by_id_range(archived_ids)
    )
    seen.replace(Change("archive"), (), archived_ids.distinct())

    def write_batch(change_id: Change, batch: DataFrame) -> None:
        earliest = F.min(_arrival_sort_key("post_text", "retweet_count"))
        first_deliveries = (
            batch.groupBy("post_id")
            .agg(earliest.alias("first"))
            .select("post_id", "first.*")
        )
        partitions = seen.parts_like(batch)
        table.append(
            change_id,
            first_deliveries.join(seen.read(partitions), "post_id", "left_anti"),
        )
        seen.replace(
            change_id,
            partitions,
            seen.read(partitions).union(batch.select("post_id")).distinct(),
        )

    query = start_foreach_batch(
        deliveries.select(table.columns), write_batch, output, live
    )
    return RunningJob(query, table.read)


def _by_id_range(ids: DataFrame) -> dict[str, str]:
    """Build a range partition spec from the known ids. Ids far outside their range wrap around."""
    n_ranges = default_bucket_count(ids.sparkSession)
    min_id, max_id = ids.agg(F.min("post_id"), F.max("post_id")).first()
    width = (max_id - min_id) // n_ranges + 1 if min_id is not None else 1
    return {"post_id": f"pmod({{}} div {width}, {4 * n_ranges})"}


def upsert_post_states(
    deliveries: DataFrame, output: str, live: bool = False, id_range: int | None = None
) -> RunningJob:
    """Upsert each post's latest delivery, delivery count and first arrival time into `posts`.

    The default hash partitioning works for any ids, but most batches touch every bucket. If ids
    increase over time, set `id_range` to the partition width so that a batch rewrites only the
    latest few partitions.
    """
    spark = deliveries.sparkSession
    partition_spec = {"post_id": f"{{}} div {id_range}" if id_range else by_hash(spark)}
    table = PartitionedTable(
        spark, f"{output}/posts", _POST_STATE_SCHEMA, partition_spec
    )
    states = deliveries.withColumns(
        {
            "author": F.col("author.screen_name"),
            "first_received_at": F.col("received_at"),
            "n_deliveries": F.lit(1),
        }
    )

    def write_batch(change_id: Change, batch: DataFrame) -> None:
        table.fold(change_id, batch, _latest_states)

    return RunningJob(
        start_foreach_batch(states.select(table.columns), write_batch, output, live),
        table.read,
    )


def _latest_states(states: DataFrame) -> DataFrame:
    posts = states.groupBy("post_id").agg(
        F.max(_arrival_sort_key("author", "post_text", "retweet_count")).alias(
            "latest"
        ),
        F.min("first_received_at").alias("first_received_at"),
        F.sum("n_deliveries").alias("n_deliveries"),
    )
    return posts.select("post_id", "latest.*", "first_received_at", "n_deliveries")
