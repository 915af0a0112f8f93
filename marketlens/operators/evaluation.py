"""Exact evaluation metrics for scores and classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.skew import with_running_totals


def area_under_roc(
    df: DataFrame, score_col: str, is_positive: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `auc`, the probability that a positive row outscores a negative one (ties count 0.5).

    Avoids pairwise comparisons and binning. Each distinct score needs only the number of negative
    rows with a lower score, which is a running total.
    """
    score_counts = (
        df.filter(F.col(score_col).isNotNull())
        .groupBy(*group_cols, score_col)
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )
    concordant_pairs = F.col("positives") * (F.col("before") + F.col("negatives") / 2)
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        with_running_totals(score_counts, group_cols, [score_col], weight="negatives")
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.try_divide(F.sum(concordant_pairs), n_pairs).alias("auc"),
        )
    )


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error (RMSE)."""
    return F.sqrt(F.avg(error * error))
