"""Build one bar per symbol and day from raw price rows, and aggregate bars over longer periods."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import indicators
from marketlens.functions.parsing import (
    parse_day,
    parse_price,
    parse_symbol,
    parse_volume,
)
from marketlens.operators.scans import with_pushdown_barrier

BAR_KEY = ("symbol", "trade_date")
PRICES = ("open_price", "high_price", "low_price", "close_price", "adj_close")
BAR_VALUES = (*PRICES, "volume")
BAR_SCHEMA = """
    symbol string, trade_date date, open_price double, high_price double, low_price double,
    close_price double, adj_close double, volume bigint, fetched_at timestamp"""

# No indicator can be computed from a row missing any of these columns.
REQUIRED_COLUMNS = ("symbol", "trade_date", "close_price")

_PARSERS = {
    "symbol": parse_symbol,
    "trade_date": parse_day,
    **dict.fromkeys(PRICES, parse_price),
    "volume": parse_volume,
}

# Prefer the latest download. Value columns break ties, so the result is independent of row order.
_PRECEDENCE = (
    "fetched_at",
    "close_price",
    "open_price",
    "high_price",
    "low_price",
    "adj_close",
    "volume",
)


class PriceLoadResult(NamedTuple):
    """Validation result for any price source: the deduplicated bars and the rejected rows."""

    bars: DataFrame
    rejected: DataFrame


def typed_price_columns(columns: Iterable[str] = _PARSERS) -> dict[str, Column]:
    """Map each raw string column to the expression that parses it into its target type."""
    return {column: _PARSERS[column](F.col(column)) for column in columns}


def is_valid_price_row() -> Column:
    """Check that all required columns of a parsed row are non-null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS))


def accepted_rows(price_rows: DataFrame) -> DataFrame:
    """Parse raw price rows and keep the valid ones, without deduplicating."""
    parsed = price_rows.withColumns(typed_price_columns())
    return with_pushdown_barrier(parsed, *REQUIRED_COLUMNS).filter(is_valid_price_row())


def rejected_rows(price_rows: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values and a rejection `reason`."""
    parsed = typed_price_columns(REQUIRED_COLUMNS)
    errors = [
        F.when(parsed[column].isNull(), f"unusable {column}")
        for column in REQUIRED_COLUMNS
    ]
    return price_rows.withColumn("reason", F.concat_ws(", ", *errors)).filter(
        F.col("reason") != ""
    )


def settle_bars(rows: DataFrame, *also: Column) -> DataFrame:
    """Deduplicate to the latest whole row per symbol and day, adding the aggregates in `also`.

    Uses an aggregate rather than a ranking window, so duplicates are combined before the shuffle
    and the output can be deduplicated again together with newer rows.
    """
    deduped = rows.groupBy(*BAR_KEY).agg(
        F.max(F.struct(*_PRECEDENCE)).alias("bar"), *also
    )
    value_cols = [f"bar.{column}" for column in (*BAR_VALUES, "fetched_at")]
    return deduped.select(*BAR_KEY, *value_cols, *deduped.columns[len(BAR_KEY) + 1 :])


def build_price_bars(price_rows: DataFrame) -> DataFrame:
    """Parse, validate and deduplicate raw price rows into daily bars."""
    return settle_bars(accepted_rows(price_rows))


def validate_price_rows(price_rows: DataFrame) -> PriceLoadResult:
    """Split raw price rows into deduplicated bars and rejected rows."""
    return PriceLoadResult(build_price_bars(price_rows), rejected_rows(price_rows))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute each bar's `daily_return`, dropping rows where it is null."""
    returns = bars.select(*BAR_KEY, indicators.daily_return().alias("daily_return"))
    return returns.filter(F.col("daily_return").isNotNull())


def cap_history(bars: DataFrame, warm_up: int = 10, length: int = 400) -> DataFrame:
    """Keep `length` bars per symbol after the warm-up; `n_cut` counts the later bars dropped."""
    end = warm_up + length
    n_bars = F.count("*").over(Window.partitionBy("symbol"))
    indexed = bars.withColumns(
        {"bar_no": indicators.bar_index(), "n_cut": F.greatest(n_bars - end, F.lit(0))}
    )
    return indexed.filter(F.col("bar_no").between(warm_up, end - 1))


def monthly_signed_volume(bars: DataFrame) -> DataFrame:
    """Aggregate up, down and net signed volume by symbol and month."""
    volume = F.coalesce("volume", F.lit(0))
    change = F.col("change")
    up_volume, down_volume = indicators.split_up_down(volume, change)
    return (
        bars.withColumn("change", indicators.price_change())
        .filter(change.isNotNull())
        .groupBy("symbol", F.trunc("trade_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_bars"),
            F.sum(up_volume).alias("up_volume"),
            F.sum(down_volume).alias("down_volume"),
            F.sum(indicators.signed_volume(volume, change)).alias("signed_volume"),
        )
    )


def resample(
    bars: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Resample daily bars to one bar per symbol and calendar period.

    Repartitioning by symbol first shuffles each bar once instead of once per period type.
    """

    def date_if_not_null(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.col("trade_date"))

    period_starts = [
        F.struct(
            F.lit(period).alias("period"),
            F.trunc("trade_date", period).alias("period_start"),
        )
        for period in periods
    ]
    return (
        bars.repartition("symbol")
        .select("*", F.inline(F.array(*period_starts)))
        .groupBy("symbol", "period", "period_start")
        .agg(
            F.count("*").alias("n_bars"),
            F.min_by("open_price", date_if_not_null("open_price")).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "trade_date").alias("close_price"),
            F.max_by("adj_close", date_if_not_null("adj_close")).alias("adj_close"),
            F.sum("volume").alias("volume"),
        )
    )
