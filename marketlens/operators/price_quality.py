"""Data quality checks to run on prices before relying on their indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.indicators import global_date_window, lag_bars
from marketlens.functions.statistics import sum_where, has_multiple_values
from marketlens.functions.times import utc_day
from marketlens.operators.bars import (
    BAR_KEY,
    BAR_VALUES,
    is_valid_price_row,
    settle_bars,
    typed_price_columns,
)


def audit_price_rows(price_rows: DataFrame) -> DataFrame:
    """Count invalid, duplicate, conflicting, incomplete and late rows per symbol in one pass.

    Rejected rows are grouped under a null `trade_date` so they share the same aggregation.
    """
    day = F.col("trade_date")
    close = F.col("close_price")
    n_rows = F.col("n_rows")
    typed_rows = price_rows.withColumns(typed_price_columns())
    daily_bars = settle_bars(
        typed_rows.withColumn("trade_date", F.when(is_valid_price_row(), day)),
        F.count("*").alias("n_rows"),
        has_multiple_values(close).alias("conflict"),
        F.min("fetched_at").alias("first_fetched_at"),
    )

    def count_bars_where(condition: Column) -> Column:
        return F.count_if(day.isNotNull() & condition)

    out_of_range = (close > F.col("high_price")) | (close < F.col("low_price"))
    return daily_bars.groupBy("symbol").agg(
        F.sum(n_rows).alias("n_rows"),
        sum_where(n_rows, day.isNull()).alias("n_rejected"),
        sum_where(n_rows - 1, day.isNotNull()).alias("n_superseded"),
        F.count(day).alias("n_bars"),
        count_bars_where(F.col("conflict")).alias("n_conflict_days"),
        count_bars_where(F.exists(F.array(*BAR_VALUES), F.isnull)).alias(
            "n_incomplete"
        ),
        count_bars_where(out_of_range).alias("n_inconsistent"),
        count_bars_where(utc_day("first_fetched_at") > day).alias("n_late"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )


def missing_trading_days(bars: DataFrame) -> DataFrame:
    """Find gaps in each symbol's series. A trading day is a date on which any symbol traded."""
    bar_keys = bars.select(*BAR_KEY)
    calendar_window = global_date_window()
    calendar = (
        bar_keys.select("trade_date")
        .distinct()
        .withColumns(
            {
                "day_no": F.row_number().over(calendar_window).cast("bigint"),
                "day_before": F.lag("trade_date").over(calendar_window),
                "day_after": F.lead("trade_date").over(calendar_window),
            }
        )
    )
    # Safe to broadcast: the calendar has one row per date regardless of the number of symbols.
    gaps = bar_keys.join(F.broadcast(calendar), "trade_date").select(
        "symbol",
        lag_bars("day_after").alias("gap_start"),
        F.col("day_before").alias("gap_end"),
        (F.col("day_no") - lag_bars("day_no") - 1).alias("n_missing"),
    )
    return gaps.filter(F.col("n_missing") > 0)


def reconcile(
    row_bars: DataFrame, file_bars: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return mismatches between two sources, within each symbol's date range in `file_bars`."""

    def select_prefixed(bars: DataFrame, prefix: str) -> DataFrame:
        selected = bars.select(*BAR_KEY, "close_price", "volume")
        return selected.toDF(*BAR_KEY, f"{prefix}_close", f"{prefix}_volume")

    joined = select_prefixed(row_bars, "row").join(
        select_prefixed(file_bars, "file"), list(BAR_KEY), "full"
    )
    day = F.col("trade_date")
    row_close = F.col("row_close")
    file_close = F.col("file_close")
    file_day = F.when(file_close.isNotNull(), day)
    by_symbol = Window.partitionBy("symbol")
    in_file_range = day.between(
        F.min(file_day).over(by_symbol), F.max(file_day).over(by_symbol)
    )
    finding = (
        F.when(file_close.isNull(), "only_rows")
        .when(row_close.isNull(), "only_files")
        .when(F.abs(row_close - file_close) > tolerance, "close_differs")
        .when(F.col("row_volume") != F.col("file_volume"), "volume_differs")
    )
    return (
        joined.withColumn("finding", F.when(in_file_range, finding))
        .filter(F.col("finding").isNotNull())
        .select(
            *BAR_KEY, "finding", "row_close", "file_close", "row_volume", "file_volume"
        )
    )
