"""Wilder's recursively smoothed relative strength index."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import indicators
from marketlens.operators.bars import BAR_KEY


def smoothed_rsi(bars: DataFrame, period: int = indicators.RSI_PERIOD) -> DataFrame:
    """Compute average gain, average loss and RSI for bars with at least `period` price changes.

    The averages are seeded with simple means, then exponentially smoothed with alpha = 1/period.
    Window functions cannot reference their own previous output, so smoothing runs in pandas over
    sorted partitions. It holds one Arrow batch at a time and carries one row of state to the next.
    """
    change, bar_no = F.col("change"), F.col("bar_no")
    gain, loss = indicators.split_up_down(F.abs(change), change)
    gain_sum, loss_sum = indicators.rolling_up_down_sums(F.abs(change), change, period)
    seeded = (
        bars.withColumns(
            {"bar_no": indicators.bar_index(), "change": indicators.price_change()}
        )
        .withColumns(
            {
                "avg_gain": F.when(bar_no == period, gain_sum / period).otherwise(gain),
                "avg_loss": F.when(bar_no == period, loss_sum / period).otherwise(loss),
            }
        )
        .where(bar_no >= period)
        .select(*BAR_KEY, "avg_gain", "avg_loss")
    )

    def smooth_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        avg_cols = ["avg_gain", "avg_loss"]
        prev_row = None
        for batch in batches:
            pdf = pd.concat([prev_row, batch], ignore_index=True)
            by_symbol = pdf.groupby("symbol", sort=False)[avg_cols]
            pdf[avg_cols] = (
                by_symbol.ewm(alpha=1 / period, adjust=False).mean().droplevel("symbol")
            )
            prev_row = pdf.tail(1)
            yield pdf.tail(len(batch))

    sorted_bars = seeded.repartition("symbol").sortWithinPartitions(*BAR_KEY)
    rsi = 100 * F.try_divide("avg_gain", F.col("avg_gain") + F.col("avg_loss"))
    return sorted_bars.mapInPandas(smooth_batches, seeded.schema).withColumn("rsi", rsi)
