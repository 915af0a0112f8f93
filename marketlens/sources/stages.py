"""Atomically committed stage outputs, so that interrupted runs can resume.

Each attempt writes to a new `attempt-N` directory and commits by adding a marker file. Incomplete
attempts are never read or deleted. No directory rename is needed, so this is safe on object stores.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.folders import Folder

FINISHED_MARKER = "_FINISHED"


def _attempts(stage: Folder) -> list[str]:
    return [name for name in stage.sizes() if re.fullmatch(r"attempt-\d{6}", name)]


def _last_finished_attempt(stage: Folder) -> str | None:
    newest_first = reversed(_attempts(stage))
    return next(
        (name for name in newest_first if stage.exists(f"{name}/{FINISHED_MARKER}")),
        None,
    )


def finished_output_path(spark: SparkSession, path: str) -> str:
    """Return the path of a stage's latest committed output."""
    stage = Folder(spark, path)
    attempt = _last_finished_attempt(stage)
    if attempt is None:
        raise FileNotFoundError(f"{path} has no finished output")
    return f"{stage.path}/{attempt}"


def write_stage(
    spark: SparkSession, path: str, write_fn: Callable[[str], object], inputs: str = ""
) -> str:
    """Call `write_fn` on a new attempt directory, commit the attempt and return its path."""
    stage = Folder(spark, path)
    last_attempt_no = max(
        (int(name.removeprefix("attempt-")) for name in _attempts(stage)), default=0
    )
    attempt = f"attempt-{last_attempt_no + 1:06d}"
    write_fn(f"{stage.path}/{attempt}")
    stage.publish_text(f"{attempt}/{FINISHED_MARKER}", inputs)
    return f"{stage.path}/{attempt}"


def resume_stage(
    spark: SparkSession, path: str, write_fn: Callable[[str], object], inputs: str
) -> str:
    """Like `write_stage`, but reuse the latest committed output if `inputs` is unchanged.

    `inputs` is a fingerprint: any string that changes when the stage's input data changes.
    """
    stage = Folder(spark, path)
    attempt = _last_finished_attempt(stage)
    if (
        attempt is not None
        and stage.read_text(f"{attempt}/{FINISHED_MARKER}") == inputs
    ):
        return f"{stage.path}/{attempt}"
    return write_stage(spark, path, write_fn, inputs)


def rows_fingerprint(df: DataFrame) -> str:
    """Return a fingerprint of a DataFrame's contents that is independent of row order."""
    digest = F.sum(F.xxhash64(*df.columns).cast("decimal(38, 0)"))
    return "{}/{}".format(*df.agg(F.count("*"), digest).first())


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint the files under `path` by path, size and modification time. Reads no data."""
    files = spark.read.format("binaryFile").load(path)
    return rows_fingerprint(files.select("path", "length", "modificationTime"))
