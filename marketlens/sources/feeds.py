"""File-based streaming sources. Streaming jobs also accept any source with the same schema."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.folders import Folder

# A backlog is processed in micro-batches of about this size, each checkpointed separately.
MAX_BATCH_BYTES = 64 * 1024**3

# With the default `maxFileAge`, Spark silently skips files moved in a week after being written.
MAX_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream existing and new files from a directory. `path` may also be a single file."""
    parent, _, name = path.rstrip("/").rpartition("/")
    if Folder(spark, parent or ".").is_file(name):
        # The file source accepts only directories and globs, so convert the file path to a glob.
        path = re.sub(r"(.)\Z", r"[\1]", path)
    reader = spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge=MAX_FILE_AGE
    )
    return reader.load(path, file_format, schema)
