"""Queries that load, validate and transform price data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.times import utc_timestamp_literal
from marketlens.jobs.price_updates import PriceStore
from marketlens.jobs.prices import validate_price_files, write_bars
from marketlens.operators import bars, price_quality, splits
from marketlens.plans import inputs
from marketlens.session import scratch_folder
from marketlens.sources.provider_files import latest_price_lines, parse_price_lines
from marketlens.sources.stored_table import Change
from marketlens.sources.tables import read_table

# The `fetched_at` boundaries between consecutive incremental price loads.
LOAD_CUT_OFFS = (datetime(2017, 3, 1), datetime(2017, 4, 1), datetime(2017, 5, 1))


def _split_into_loads(
    price_rows: DataFrame, *cut_offs: datetime
) -> list[tuple[Change, DataFrame]]:
    """Split price rows by `fetched_at` into (change ID, rows) loads, oldest first."""
    loads, remaining = [], price_rows
    for cut_off in cut_offs:
        is_before_cut_off = F.col("fetched_at") < utc_timestamp_literal(cut_off)
        loads.append(
            (Change(f"until {cut_off:%Y-%m-%d}"), remaining.filter(is_before_cut_off))
        )
        remaining = remaining.filter(~is_before_cut_off)
    return [*loads, (Change(f"from {cut_offs[-1]:%Y-%m-%d}"), remaining)]


def load_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw price rows and write one bar per symbol and day, quarantining invalid rows."""
    prices = bars.validate_price_rows(inputs.price_rows(spark, data_dir))
    return write_bars(prices, scratch_folder(spark, "bars"))


def read_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each provider price file using its own header, quarantining invalid lines."""
    lines = inputs.provider_lines(spark, data_dir)
    return validate_price_files(lines, scratch_folder(spark, "price-files"))


def cap_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each series to 400 bars after a 10-bar warm-up and report the number dropped."""
    capped = bars.cap_history(inputs.bars(spark, data_dir))
    return capped.select(*bars.BAR_KEY, "bar_no", "close_price", "volume", "n_cut")


def monthly_signed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signed volume (net buying pressure) per symbol and month."""
    return bars.monthly_signed_volume(inputs.bars(spark, data_dir))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return bars.resample(inputs.bars(spark, data_dir))


def upsert_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert price rows into a stored bar table, one incremental load at a time."""
    store = PriceStore(spark, scratch_folder(spark, "price-store"))
    for change_id, price_rows in _split_into_loads(
        read_table(spark, data_dir, "price_rows"), *LOAD_CUT_OFFS
    ):
        store.merge_load(change_id, price_rows)
    return store.bars.read()


def refresh_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the signal table as of the last cut-off, apply newer rows and return the changes."""
    store = PriceStore(spark, scratch_folder(spark, "price-store"))
    initial_load, incremental_load = _split_into_loads(
        read_table(spark, data_dir, "price_rows"), LOAD_CUT_OFFS[-1]
    )
    store.refresh_index(*initial_load)
    return store.refresh_index(*incremental_load)


def price_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate, conflicting, incomplete and late price rows per symbol."""
    return price_quality.audit_price_rows(inputs.price_rows(spark, data_dir))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series, which extend the time span of row-based indicator windows."""
    return price_quality.missing_trading_days(inputs.bars(spark, data_dir))


def share_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a jump in a symbol's unadjusted price is due to a stock split."""
    return splits.find_splits(inputs.bars(spark, data_dir))


def reconcile_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when the two providers disagree or one is missing data."""
    secondary_prices = latest_price_lines(
        parse_price_lines(inputs.provider_lines(spark, data_dir))
    )
    return price_quality.reconcile(inputs.bars(spark, data_dir), secondary_prices)
