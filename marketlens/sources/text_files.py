"""Read text files as numbered lines, from a directory or from a table with one row per file.

Both readers return `file_name`, `line_no` (1-based), `line` and `header` (the file's first line).
LF and CRLF line endings are supported, and a leading byte-order mark is stripped.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import materialize
from marketlens.sources.folders import Folder


def split_into_lines(files: DataFrame) -> DataFrame:
    """Explode a table of `file_name` and `file_text` into one row per line."""
    text = F.regexp_replace("file_text", r"\A\x{FEFF}", "")
    split_df = files.select("file_name", F.split(text, r"\r?\n").alias("lines"))
    lines = split_df.withColumn("header", F.get("lines", 0)).select(
        "file_name", "header", F.posexplode("lines").alias("position", "line")
    )
    return lines.select(
        "file_name", (F.col("position") + 1).alias("line_no"), "line", "header"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List every `file_name` in a directory, including empty files that Spark's readers skip."""
    file_names = pa.array(list(Folder(spark, folder).sizes()), pa.string())
    return spark.createDataFrame(pa.table({"file_name": file_names}))


def read_lines(
    spark: SparkSession, folder: str, file_filter: Column | None = None
) -> DataFrame:
    """Read numbered lines from the files in `folder` whose `file_name` matches `file_filter`.

    Large files are read in blocks by multiple tasks. Each task numbers its own lines, and the
    cumulative line counts give each block's offset, so no task has to hold an entire file.
    """
    # Spark encodes the name as a URL path, where "+" is literal, so escape it before decoding.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    raw_df = spark.read.text(folder, lineSep="\n").select(
        "_metadata.file_path",
        file_name.alias("file_name"),
        "_metadata.file_block_start",
        "value",
    )
    lines = materialize(
        raw_df.filter(F.lit(True) if file_filter is None else file_filter)
        .withColumn("line", F.regexp_replace("value", r"\r\z", ""))
        .withColumn("position", F.monotonically_increasing_id())
        .drop("value")
    )
    block_key = ["file_path", "file_block_start"]
    block_stats = lines.groupBy(*block_key).agg(
        F.count("*").alias("n_lines"),
        F.max("position").alias("last_position"),
        F.min_by("line", "position").alias("first_line"),
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    block_offsets = block_stats.select(
        *block_key,
        (F.sum("n_lines").over(file_window) - F.col("last_position")).alias("shift"),
        F.first("first_line").over(file_window).alias("header"),
    )
    line_no = (F.col("position") + F.col("shift")).cast("int").alias("line_no")
    return lines.join(block_offsets, block_key).select(
        "file_name", line_no, "line", "header"
    )
