"""Replay a recorded feed through a streaming job in arrival order."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import n_cores
from marketlens.sources.feeds import MAX_FILE_AGE
from marketlens.sources.folders import Folder
from marketlens.sources.stages import resume_stage
from marketlens.streaming.running import RunningJob

# About 64 GB per batch at the default split size of 128 MB.
SPLITS_PER_BATCH = 512


def replay_in_order(
    df: DataFrame,
    arrival_cols: Sequence[str],
    staging_dir: str,
    start_job: Callable[[DataFrame], RunningJob],
    min_batches: int = 2,
) -> DataFrame:
    """Replay `df` through a job in batches ordered by `arrival_cols` and return the job's result.

    The input is range-partitioned into batches and staged once under `staging_dir`. The batches are
    moved into a file stream source one at a time, and `start_job` resumes the job from its
    checkpoint after each. Ordering therefore does not depend on file system metadata, and an
    interrupted replay is safe to rerun.
    """
    spark = df.sparkSession
    n_splits = df.rdd.getNumPartitions()
    n_batches = max(min_batches, math.ceil(n_splits / SPLITS_PER_BATCH))
    files_per_batch = max(
        min(n_cores(spark), SPLITS_PER_BATCH), math.ceil(n_splits / n_batches)
    )

    def stage_batches(path: str) -> None:
        # Break ties by source partition id so that large groups of equal keys can be split.
        with_origin = df.withColumn("origin", F.spark_partition_id())
        ordered = with_origin.repartitionByRange(
            n_batches * files_per_batch, *arrival_cols, "origin"
        )
        slice_id = F.format_string(
            "%06d", F.floor(F.spark_partition_id() / files_per_batch)
        )
        sliced = ordered.drop("origin").withColumn("slice", slice_id)
        sliced.write.partitionBy("slice").parquet(f"{path}/waiting")

    staging = Folder(
        spark,
        resume_stage(spark, staging_dir, stage_batches, inputs=", ".join(arrival_cols)),
    )
    reader = spark.readStream.schema(df.schema).option("maxFileAge", MAX_FILE_AGE)
    stream = reader.parquet(f"{staging.path}/handed-*")
    pending_slices = staging.sizes("waiting")
    if len(staging.sizes()) > 1 or not pending_slices:
        result = start_job(stream).finish()
    for name in pending_slices:
        staging.rename(f"waiting/{name}", name.replace("slice=", "handed-"))
        result = start_job(stream).finish()
    return result
