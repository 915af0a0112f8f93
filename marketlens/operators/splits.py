"""Detect and adjust for stock splits, which change traded prices but not the value of holdings.

The provider's adjusted close accounts for splits, so they appear in its ratio to the raw close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.indicators import (
    symbol_window,
    lead_bars,
    lag_bars,
    cumulative_window,
)
from marketlens.operators.bars import BAR_KEY


def _adjustment_factor() -> Column:
    return F.col("adj_close") / F.col("close_price")


def find_splits(bars: DataFrame, min_ratio: float = 1.2) -> DataFrame:
    """Return the first bar after each split, with new shares per old share as `split_ratio`.

    Dividends also change the adjustment factor, but by less than `min_ratio`. A reverse split has a
    ratio below 1. To avoid false positives from a single bad close or adjusted close, the traded
    price must move by roughly the ratio and the factor must be stable before and after. Bars
    without an adjusted close are skipped.
    """

    def is_near_one(value: Column) -> Column:
        return F.coalesce(value.between(1 / min_ratio, min_ratio), F.lit(True))

    ratio = F.col("split_ratio")
    candidates = bars.filter(F.col("adj_close").isNotNull()).select(
        *BAR_KEY,
        lag_bars("close_price").alias("prev_close"),
        "close_price",
        F.try_divide(_adjustment_factor(), lag_bars(_adjustment_factor())).alias(
            "split_ratio"
        ),
    )
    is_isolated = is_near_one(lag_bars(ratio)) & is_near_one(lead_bars(ratio))
    matches_price = is_near_one(ratio * F.col("close_price") / F.col("prev_close"))
    flagged = candidates.withColumn(
        "is_split", ~is_near_one(ratio) & is_isolated & matches_price
    )
    return flagged.filter("is_split").drop("is_split")


def adjust_bars(bars: DataFrame) -> DataFrame:
    """Rescale all prices and the volume to match the adjusted close.

    Missing adjustment factors are forward-filled, falling back to the symbol's first known factor.
    """
    full_frame = symbol_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_factor = F.coalesce(
        F.last(_adjustment_factor(), ignorenulls=True).over(
            cumulative_window(symbol_window())
        ),
        F.first(_adjustment_factor(), ignorenulls=True).over(full_frame),
        F.lit(1.0),
    )
    factor = F.col("factor")
    adjusted_cols = {
        **{
            name: F.col(name) * factor
            for name in ("open_price", "high_price", "low_price")
        },
        "close_price": F.coalesce("adj_close", F.col("close_price") * factor),
        "volume": F.rint(F.try_divide("volume", factor)).try_cast("bigint"),
    }
    return (
        bars.withColumn("factor", filled_factor)
        .withColumns(adjusted_cols)
        .drop("factor")
    )
