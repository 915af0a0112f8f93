"""Market-wide views: latest signals, breadth, momentum leaders and yearly risk."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.indicators import (
    global_date_window,
    lag_bars,
    cumulative_window,
)
from marketlens.functions.statistics import has_multiple_values
from marketlens.operators.backtests import signal_counts
from marketlens.operators.skew import top_per_group
from marketlens.session import materialize

TRADING_DAYS_PER_YEAR = 252


def latest_signals(signals: DataFrame) -> DataFrame:
    """Return each symbol's latest signal, its duration in bars and its staleness in days.

    Staleness is measured against the latest trade date across all symbols.
    """
    trade_date = F.col("trade_date")
    change_date = F.when(
        ~F.col("signal").eqNullSafe(F.col("previous_signal")), trade_date
    )
    signal_struct = F.struct("trade_date", "close_price", "votes", "signal")
    latest = materialize(
        signals.withColumn("previous_signal", lag_bars("signal"))
        .groupBy("symbol")
        .agg(
            F.max_by(signal_struct, trade_date).alias("last"),
            (F.max("bar_no") - F.max_by("bar_no", change_date) + 1).alias(
                "n_bars_standing"
            ),
            F.max(change_date).alias("since_date"),
            F.max_by("previous_signal", change_date).alias("previous_signal"),
        )
    )
    latest_market_date = latest.select(F.max("last.trade_date")).scalar()
    return latest.select(
        "symbol",
        "last.*",
        F.col("n_bars_standing").cast("bigint"),
        "since_date",
        "previous_signal",
        F.datediff(latest_market_date, "last.trade_date").alias("days_stale"),
    )


def breadth(signals: DataFrame) -> DataFrame:
    """Compute daily advancer, decliner and signal counts, and the advance-decline line."""
    change = F.col("change")
    daily_stats = signals.groupBy("trade_date").agg(
        F.count("*").alias("n_symbols"),
        F.count_if(change > 0).alias("n_up"),
        F.count_if(change < 0).alias("n_down"),
        F.count_if(change == 0).alias("n_flat"),
        *signal_counts(),
        F.avg("rsi").alias("mean_rsi"),
    )
    advance_decline = F.sum(F.col("n_up") - F.col("n_down")).over(
        cumulative_window(global_date_window())
    )
    return daily_stats.withColumn("advance_decline", advance_decline)


def momentum_leaders(signals: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top and bottom `k` symbols by growth over ten bars."""
    candidates = signals.select(
        "trade_date",
        "symbol",
        "signal",
        (F.col("close_price") / F.col("lagged_close")).alias("growth"),
        F.explode(F.lit(["leader", "laggard"])).alias("side"),
    )
    sort_key = F.when(F.col("side") == "leader", -F.col("growth")).otherwise(
        F.col("growth")
    )
    ranked = top_per_group(
        candidates, ["trade_date", "side"], [sort_key, "symbol"], k, "place"
    )
    return ranked.select("trade_date", "side", "place", "symbol", "growth", "signal")


def yearly_return_risk(returns: DataFrame) -> DataFrame:
    """Compute growth, volatility, maximum drawdown and beta per symbol and year from daily returns.

    Drawdown is reported as `worst_peak_share`, the lowest ratio of value to its running peak.
    """
    stock_return = F.col("daily_return")
    market_return = F.col("market_return")
    # Safe to broadcast: one row per date, regardless of the number of symbols.
    market_by_date = F.broadcast(
        returns.groupBy("trade_date").agg(F.avg(stock_return).alias("market_return"))
    )
    year_to_date = cumulative_window(
        Window.partitionBy("symbol", "trade_year").orderBy("trade_date")
    )
    equity_curves = (
        returns.join(market_by_date, "trade_date")
        .withColumn("trade_year", F.year("trade_date"))
        .withColumn("value", F.product(1 + stock_return).over(year_to_date))
        .withColumn("peak", F.greatest(F.max("value").over(year_to_date), F.lit(1.0)))
    )
    beta = F.try_divide(
        F.covar_pop(stock_return, market_return), F.var_pop(market_return)
    )
    return equity_curves.groupBy("symbol", "trade_year").agg(
        F.count("*").alias("n_returns"),
        F.max_by("value", "trade_date").alias("growth"),
        (F.stddev_samp(stock_return) * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
            "volatility"
        ),
        F.min(F.col("value") / F.col("peak")).alias("worst_peak_share"),
        F.when(has_multiple_values(market_return), beta).alias("beta"),
    )


def indicator_quantiles(
    panel: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate market-wide percentiles per indicator and year using mergeable sketches.

    Each estimate is an observed value with a relative rank error of at most `rank_error`.
    """
    indicators = ["rsi", "k", "momentum", "obv_change"]
    columns = [F.col(name).cast("double") for name in indicators]
    values = panel.select(F.year("trade_date").alias("trade_year"), *columns).unpivot(
        "trade_year", indicators, "indicator", "value"
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        values.filter(F.col("value").isNotNull())
        .groupBy("trade_year", "indicator")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx(
                "value", probabilities, math.ceil(1 / rank_error)
            ).alias("estimate"),
        )
        .withColumn("pct", F.lit(list(percentiles)))
    )
    exploded = quantiles.select(
        "trade_year", "indicator", "n_values", F.inline(F.arrays_zip("pct", "estimate"))
    )
    return exploded.select("trade_year", "indicator", "pct", "n_values", "estimate")
