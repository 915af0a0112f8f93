"""Read and parse raw JSON lines from the post feed: posts, delete notices and unusable lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.times import parse_post_time
from marketlens.operators.skew import with_running_totals
from marketlens.sources.text_files import read_lines

POST = "post"
DELETE = "delete"
OTHER = "other"
BLANK = "blank"
MALFORMED = "malformed"

# Accepted JSON value types (by Spark type name) for each column type. `from_json` would coerce
# numbers to strings, so lines are parsed as variants, which preserve each value's type.
_JSON_TYPES = {
    "string": r"\ASTRING",
    "bigint": r"\ABIGINT",
    "double": r"\A(BIGINT|DECIMAL|DOUBLE)",
}


def _extract_json_field(variant: Column, path: str, target_type: str) -> Column:
    json_type = F.schema_of_variant(F.try_variant_get(variant, path, "variant"))
    return F.when(
        json_type.rlike(_JSON_TYPES[target_type]),
        F.try_variant_get(variant, path, target_type),
    )


def _with_json_object(lines: DataFrame) -> DataFrame:
    """Add an `object` column, which is null unless `payload` is exactly one JSON object.

    Spark's parser ignores content after the first value. To detect it, the payload is wrapped in
    an array with its own hash as a sentinel second element, which trailing content would displace.
    """
    payload = F.col("payload")
    sentinel = F.xxhash64("payload")
    wrapped_json = F.concat(
        F.lit("["), payload, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    parsed = lines.withColumn("sealed", F.try_parse_json(wrapped_json))
    is_single_object = payload.rlike(r"\A\s*+\{") & (
        F.try_variant_get("sealed", "$[1]", "bigint") == sentinel
    )
    first_item = F.try_variant_get("sealed", "$[0]", "variant")
    return parsed.withColumn("object", F.when(is_single_object, first_item))


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Classify (`line_id`, `payload`) rows by `kind` and extract the post fields.

    Missing or mistyped fields become null without affecting others. `payload` is passed through.
    """
    record = F.col("object")
    lines_with_ids = _with_json_object(lines).withColumns(
        {
            "deleted_id": _extract_json_field(record, "$.delete.id", "bigint"),
            "id": _extract_json_field(record, "$.id", "bigint"),
        }
    )
    kind = (
        F.when(F.col("payload").rlike(r"\A[ \t\r\n]*+\z"), BLANK)
        .when(record.isNull(), MALFORMED)
        .when(F.col("deleted_id").isNotNull(), DELETE)
        .when(F.col("id").isNotNull(), POST)
        .otherwise(OTHER)
    )
    is_post = F.col("kind") == POST
    post = F.when(is_post, record)
    tags = F.try_variant_get(post, "$.entities.hashtags", "array<variant>")
    hashtags = F.array_compact(
        F.transform(tags, lambda tag: _extract_json_field(tag, "$.text", "string"))
    )
    return lines_with_ids.withColumn("kind", kind).select(
        "line_id",
        "kind",
        F.coalesce("deleted_id", "id").alias("post_id"),
        parse_post_time(F.try_variant_get(post, "$.created_at", "string")).alias(
            "created_at"
        ),
        _extract_json_field(post, "$.text", "string").alias("post_text"),
        _extract_json_field(post, "$.retweet_count", "bigint").alias("retweet_count"),
        _extract_json_field(post, "$.user.screen_name", "string").alias("author"),
        _extract_json_field(post, "$.geo.latitude", "double").alias("latitude"),
        _extract_json_field(post, "$.geo.longitude", "double").alias("longitude"),
        F.when(is_post, F.coalesce(hashtags, F.array())).alias("hashtags"),
        "payload",
    )


def read_dump_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of JSON Lines files, numbering lines from 1 by file name and position."""
    lines = with_running_totals(
        read_lines(spark, folder).drop("header"), [], ["file_name", "line_no"]
    )
    return lines.select(
        (F.col("before") + 1).alias("line_id"), F.col("line").alias("payload")
    )
