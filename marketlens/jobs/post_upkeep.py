"""Post archive maintenance: compaction, backfills from dumps and search index export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.deliveries import index_records
from marketlens.operators.posts import compact, distinct_posts
from marketlens.session import materialize
from marketlens.sources.post_archive import ENTRY_SCHEMA
from marketlens.sources.post_dumps import DELETE, MALFORMED, POST, parse_dump_lines
from marketlens.sources.sinks import require_new_paths, write_parquet
from marketlens.sources.stages import finished_output_path, write_stage
from marketlens.sources.stored_table import (
    AppendOnlyTable,
    Change,
    PartitionedTable,
    by_hash,
)
from marketlens.sources.tables import SCHEMAS

_COMPACT_SCHEMA = f"{ENTRY_SCHEMA}, n_entries bigint"
_POST_SCHEMA = """
    post_id bigint, outcome string, created_at timestamp, author string, post_text string,
    retweet_count bigint"""
_POST_FIELDS = ("created_at", "author", "post_text", "retweet_count")


def write_compacted_archive(posts: DataFrame, path: str) -> DataFrame:
    """Write a new, deduplicated version of the archive organized by day, and read it back."""
    spark = posts.sparkSession
    compacted = compact(posts)
    write_stage(
        spark,
        path,
        lambda version_path: write_parquet(compacted, version_path, by="post_day"),
    )
    return read_compacted_archive(spark, path).select(compacted.columns)


def read_compacted_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest complete archive version, even while a newer one is being written."""
    return spark.read.schema(_COMPACT_SCHEMA).parquet(finished_output_path(spark, path))


def export_index_records(
    deliveries: DataFrame, lexicon: DataFrame, path: str
) -> DataFrame:
    """Write one search index record per delivery as JSON Lines and return the records."""
    require_new_paths(deliveries.sparkSession, path)
    records = index_records(deliveries, lexicon)
    records.select("record").write.text(path)
    return records


def _parse_and_split_malformed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse dump lines in a single pass, returning all parsed rows and the raw malformed lines."""
    is_malformed = F.col("kind") == MALFORMED
    malformed_payload = F.when(is_malformed, F.col("payload"))
    parsed = materialize(
        parse_dump_lines(lines).withColumn("payload", malformed_payload)
    )
    return parsed.drop("payload"), parsed.filter(is_malformed).select(
        "line_id", "payload"
    )


def validate_dump_lines(lines: DataFrame, output: str) -> DataFrame:
    """Parse dump lines and quarantine malformed ones under `output/malformed`."""
    parsed, malformed = _parse_and_split_malformed(lines)
    malformed.write.parquet(f"{output}/malformed")
    return parsed


class PostTable:
    """Post tables: `posts`, with one row per post, and `malformed` for quarantined dump lines.

    `outcome` records the last backfill action on a post: "kept", "inserted" or "updated".
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        partition_spec = {"post_id": by_hash(spark)}
        self.posts = PartitionedTable(
            spark, f"{base_dir}/posts", _POST_SCHEMA, partition_spec
        )
        self.malformed = AppendOnlyTable(
            spark, f"{base_dir}/malformed", SCHEMAS["post_dumps"]
        )

    def start_from(self, archive: DataFrame) -> None:
        """Seed the table with each post's latest archive entry, unless it is already seeded."""
        posts = distinct_posts(
            archive.withColumnRenamed("title", "post_text"), *_POST_FIELDS
        )
        self.posts.replace(
            Change("archive"), (), posts.withColumn("outcome", F.lit("kept"))
        )

    def backfill(self, change_id: Change, lines: DataFrame) -> None:
        """Merge a dump: insert new posts, update retweet counts if higher, and apply deletes."""
        if self.posts.has(change_id):
            return
        parsed, malformed = _parse_and_split_malformed(lines)
        self.malformed.append(change_id, malformed)
        kind = F.col("kind")
        most_retweeted = F.max_by(
            F.struct(*_POST_FIELDS), F.struct("retweet_count", "line_id")
        )
        updates = (
            parsed.filter(kind.isin(POST, DELETE))
            .groupBy("post_id")
            .agg(
                F.bool_or(kind == DELETE).alias("deleted"), most_retweeted.alias("new")
            )
        )
        self.posts.merge(change_id, updates, ["post_id"], _merge_post_updates)


def _merge_post_updates(stored: DataFrame, news: DataFrame) -> DataFrame:
    is_new = F.col("outcome").isNull()
    max_retweets = F.greatest("retweet_count", "new.retweet_count")
    is_updated = ~max_retweets.eqNullSafe(F.col("retweet_count"))
    outcome = (
        F.when(is_new, "inserted")
        .when(is_updated, "updated")
        .otherwise(F.col("outcome"))
    )
    merged_fields = {
        field: F.when(is_new, F.col(f"new.{field}")).otherwise(F.col(field))
        for field in _POST_FIELDS
    }
    upserts = stored.join(news.filter(~F.col("deleted")), "post_id", "right")
    return upserts.withColumns(
        merged_fields | {"retweet_count": max_retweets, "outcome": outcome}
    )
