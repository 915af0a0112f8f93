"""Parallelise expensive per-row work, such as parsing and tokenising, and avoid recomputing it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import n_cores


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on `columns` so later filters and joins do not recompute them.

    When pushing a filter down, Spark inlines a column's expression at every reference, even though
    a filter on parsed text cannot skip files. A filter cannot be pushed below the `explode` that
    produces its column, so the columns pass through a single-element array. The data is unchanged.
    """
    exploded = df.withColumn("computed", F.explode(F.array(F.struct(*columns))))
    unpacked = {name: F.col("computed")[name] for name in columns}
    return exploded.withColumns(unpacked).drop("computed")


def rebalance_scan(scan: DataFrame) -> DataFrame:
    """Repartition a file scan evenly if its input splits would leave most cores idle."""
    n_tasks = n_cores(scan.sparkSession)
    return (
        scan.repartition(n_tasks) if 2 * scan.rdd.getNumPartitions() < n_tasks else scan
    )
