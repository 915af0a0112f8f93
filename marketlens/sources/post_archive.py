"""Reader for the post archive, which holds one entry per post and cashtag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.times import parse_post_time, utc_day
from marketlens.sources.tables import SCHEMAS, MissingColumnsError

ENTRY_SCHEMA = """
    entry_id bigint, post_id bigint, cashtag string, created_at timestamp, author string,
    title string, retweet_count bigint, sentiment string, latitude double, longitude double,
    hashtags array<string>, post_day date"""
OPTIONAL_COLUMNS = ("latitude", "longitude", "hashtags", "post_day")

# The first lines almost always contain every key, so validation rarely needs a full scan.
_SAMPLE_LINES = 1000


def read_post_archive(
    spark: SparkSession, path: str, source_format: str = "parquet", **options: str
) -> DataFrame:
    """Read typed entries from any Spark source, including ingestion and compaction output.

    No entries are dropped: unparseable timestamps become null. A missing required column raises
    `MissingColumnsError`, since it would otherwise be mistaken for dirty data.
    """
    schema = StructType.fromDDL(ENTRY_SCHEMA)
    required_columns = set(schema.names) - set(OPTIONAL_COLUMNS)
    reader = spark.read.format(source_format).options(**options)
    if source_format == "json":
        entries = reader.schema(SCHEMAS["post_archive"]).load(path)
        missing_columns = _find_missing_keys(spark, path, required_columns)
    else:
        entries = to_archive_entries(reader.load(path))
        missing_columns = required_columns - set(entries.columns)
    if missing_columns:
        raise MissingColumnsError(path, missing_columns)
    return with_post_times(entries).to(schema)


def to_archive_entries(ingested: DataFrame) -> DataFrame:
    """Rename ingested post columns to the names that reports, compaction and studies expect.

    Entries from the same delivery share an `entry_id`, which is unique only within a cashtag.
    """
    return ingested.withColumnsRenamed(
        {"delivery_id": "entry_id", "post_text": "title"}
    )


def with_post_times(entries: DataFrame) -> DataFrame:
    """Parse `created_at` as a timestamp and derive its UTC `post_day`, unless already typed."""
    dtypes = dict(entries.dtypes)
    if dtypes["created_at"] == "string":
        entries = entries.withColumn("created_at", parse_post_time(F.col("created_at")))
    if dtypes.get("post_day") != "date":
        entries = entries.withColumn("post_day", utc_day("created_at"))
    return entries


def _find_missing_keys(spark: SparkSession, path: str, keys: set[str]) -> set[str]:
    """Return the subset of `keys` absent from every JSON record at `path`."""
    lines = spark.read.text(path)
    for lines_to_scan in (lines.limit(_SAMPLE_LINES), lines):
        json_keys = lines_to_scan.select(
            F.explode(F.json_object_keys("value")).alias("key")
        )
        matched_rows = json_keys.filter(F.col("key").isin(*keys)).distinct().collect()
        keys = keys - {row.key for row in matched_rows}
        if not keys:
            break
    return keys
