"""As-of join for point-in-time lookups by key and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_daily_facts(
    df: DataFrame, key: Column, known_from: Column, fact: Column
) -> DataFrame:
    """Build the right side of `as_of_join`, keeping the maximum `fact` struct per key and day.

    Structs are compared field by field, so field order determines precedence.
    """
    by_day = df.groupBy(key.alias("key"), known_from.alias("day"))
    return by_day.agg(F.max(fact).alias("fact"))


def as_of_join(
    df: DataFrame, facts: DataFrame, key_col: str, day_col: str
) -> DataFrame:
    """Add `known`, the maximum fact on or before a row's day, and `upcoming`, the first after it.

    Rows and facts are unioned into one sorted timeline per key to avoid pairwise comparisons.
    Pre-aggregate `df` to a few rows per key and day, so the number of days bounds each window
    partition. Spark prunes either output column if it is unused.
    """
    left_rows = df.select(key_col, day_col, F.struct("*")).toDF("key", "day", "row")
    timeline = left_rows.unionByName(facts, allowMissingColumns=True)
    window_spec = "PARTITION BY key ORDER BY day, fact IS NULL"
    with_facts = timeline.selectExpr(
        "row",
        f"max(fact) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS known",
        f"lead(fact) IGNORE NULLS OVER ({window_spec}) AS upcoming",
    )
    return with_facts.filter(F.col("row").isNotNull()).select(
        "row.*", "known", "upcoming"
    )
