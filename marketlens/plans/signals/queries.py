"""Queries for technical indicators, trading signals, backtests and market-wide statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.prices import write_price_index
from marketlens.operators import (
    backtests,
    correlations,
    market,
    signals,
    smoothing,
    splits,
)
from marketlens.operators.bars import validate_price_rows
from marketlens.plans import inputs
from marketlens.session import scratch_folder
from marketlens.sources.tables import read_table


def indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all five indicators per symbol and day."""
    return signals.with_indicators(inputs.bars(spark, data_dir)).select(
        *signals.PANEL_COLUMNS
    )


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five indicator votes, the buy/hold/sell signal and its same-day score as CSV."""
    prices = validate_price_rows(inputs.price_rows(spark, data_dir))
    return write_price_index(prices, scratch_folder(spark, "price-index"))


def next_bar_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the signal table, scored against the next bar's move to avoid look-ahead bias."""
    return signals.price_index(inputs.bars(spark, data_dir), horizon=1)


def adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the signal table from adjusted prices so splits are not treated as price drops."""
    return signals.price_index(splits.adjust_bars(inputs.bars(spark, data_dir)))


def rsi_on_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine-period RSI from gains and losses, along with its vote."""
    return signals.rsi_on_changes(inputs.bars(spark, data_dir))


def smoothed_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI smoothed over each symbol's full history."""
    return smoothing.smoothed_rsi(inputs.bars(spark, data_dir))


def signal_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute same-day and next-day signal hit rates per symbol."""
    return backtests.hit_rates(inputs.signals(spark, data_dir))


def indicator_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's market-wide AUC for predicting a next-bar price increase."""
    return backtests.indicator_auc(inputs.signals(spark, data_dir))


def signal_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-bar hit rates over a grid of vote thresholds."""
    return backtests.sweep_thresholds(inputs.signals(spark, data_dir))


def signal_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate trades that enter on a buy signal and exit on the next sell signal."""
    return backtests.simulate_trades(inputs.signals(spark, data_dir))


def signal_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily equity curve of holding prior-day buys with an all-symbol benchmark."""
    return backtests.backtest_portfolio(inputs.signals(spark, data_dir))


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's current signal, signal duration and price staleness."""
    return market.latest_signals(inputs.signals(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancer, decliner and signal counts, and the advance-decline line."""
    return market.breadth(inputs.signals(spark, data_dir))


def momentum_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten and bottom ten symbols by 10-bar momentum."""
    return market.momentum_leaders(inputs.signals(spark, data_dir))


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles per indicator and year to guide threshold selection."""
    return market.indicator_quantiles(indicator_panel(spark, data_dir))


def yearly_return_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth, volatility, maximum drawdown and beta per symbol and year."""
    return market.yearly_return_risk(inputs.returns(spark, data_dir))


def watchlist_return_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each watchlist symbol's top five peers by return correlation."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return correlations.find_return_peers(inputs.returns(spark, data_dir), watchlist)


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated symbol pairs per year using locality-sensitive hashing."""
    return correlations.find_correlated_pairs(inputs.returns(spark, data_dir))
