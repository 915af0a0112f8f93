"""Signal backtests: hit rates, ROC AUC, and trade and portfolio simulation.

All backtests take the output of `signals.with_signals`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, fields
from itertools import product, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.indicators import (
    global_date_window,
    lead_bars,
    lag_bars,
    daily_return,
    cumulative_window,
)
from marketlens.functions.statistics import sum_where
from marketlens.functions.votes import (
    BUY,
    HOLD,
    SELL,
    SignalThresholds,
    consensus_signal,
    threshold_vote,
)
from marketlens.operators.evaluation import area_under_roc
from marketlens.operators.signals import with_next_label

THRESHOLD_GRID = tuple(
    starmap(SignalThresholds, product((40, 50, 60), (20, 50, 80), (3, 4), (1, 2)))
)


def signal_counts() -> list[Column]:
    """Return the `n_buy` and `n_sell` aggregate expressions."""
    signal = F.col("signal")
    return [
        F.count_if(signal == BUY).alias("n_buy"),
        F.count_if(signal == SELL).alias("n_sell"),
    ]


def hit_rates(signals: DataFrame) -> DataFrame:
    """Compute per-symbol hit rates against the same bar's move (horizon 0) and the next (1)."""
    outcomes = signals.withColumn("next_label", lead_bars("label")).select(
        "symbol",
        "signal",
        F.posexplode(F.array("label", "next_label")).alias("horizon", "outcome"),
    )
    agreement = F.col("signal") * F.col("outcome")
    return (
        outcomes.filter(F.col("outcome").isNotNull())
        .groupBy("symbol", "horizon")
        .agg(
            F.count("*").alias("n_rows"),
            *signal_counts(),
            F.count_if(agreement > 0).alias("n_correct"),
            F.count_if(agreement < 0).alias("n_wrong"),
        )
        .withColumn(
            "hit_rate", F.try_divide("n_correct", F.col("n_correct") + F.col("n_wrong"))
        )
    )


def indicator_auc(signals: DataFrame) -> DataFrame:
    """Compute each indicator's market-wide ROC AUC for predicting a next-bar rise.

    Fractional scores are quantized to steps of 1e-8 so floating-point noise does not break ties.
    """
    scores = {
        "rsi": F.rint(F.col("rsi") * 1e8),
        "k": F.rint(F.col("k") * 1e8),
        "obv_change": F.col("obv_change"),
        "momentum": F.rint(F.col("momentum") / F.col("lagged_close") * 1e8),
        "votes": F.col("votes"),
    }
    daily_scores = with_next_label(signals).select(
        (F.col("next_label") > 0).alias("rose"),
        *[score.cast("double").alias(name) for name, score in scores.items()],
    )
    unpivoted = daily_scores.unpivot("rose", list(scores), "indicator", "score")
    metrics = area_under_roc(unpivoted, "score", F.col("rose"), ["indicator"])
    indicator_names = signals.sparkSession.tvf.explode(F.lit(list(scores))).toDF(
        "indicator"
    )
    return indicator_names.join(metrics, "indicator", "left").select(
        "indicator",
        F.coalesce("n_positive", F.lit(0)).alias("n_rise"),
        F.coalesce("n_negative", F.lit(0)).alias("n_fall"),
        "auc",
    )


def sweep_thresholds(
    signals: DataFrame, grid: Sequence[SignalThresholds] = THRESHOLD_GRID
) -> DataFrame:
    """Compute the market-wide next-bar hit rate for each threshold configuration in `grid`.

    Rows are pre-aggregated by the highest thresholds their indicators pass. Only those few groups
    are expanded across the grid, so a finer grid adds little cost.
    """

    def max_passed_threshold(indicator: str, levels: set[int]) -> Column:
        passed = [
            F.when(threshold_vote(F.col(indicator), level) == 1, level)
            for level in levels
        ]
        return F.array_max(F.array(*passed)).alias(f"{indicator}_passed")

    group_counts = (
        with_next_label(signals)
        .groupBy(
            (F.col("obv_vote") + F.col("momentum_vote") + F.col("ma_vote")).alias(
                "fixed_votes"
            ),
            max_passed_threshold("rsi", {config.rsi_above for config in grid}),
            max_passed_threshold("k", {config.k_above for config in grid}),
            "next_label",
        )
        .count()
    )
    # A zero-count row keeps every configuration in the result when the input is empty.
    placeholder_row = signals.sparkSession.range(1).select(F.lit(0).alias("count"))
    threshold_cols = [field.name for field in fields(SignalThresholds)]
    configs = F.expr(f"array({', '.join(str(astuple(config)) for config in grid)})")
    expanded = group_counts.unionByName(
        placeholder_row, allowMissingColumns=True
    ).select("*", F.inline(configs).alias(*threshold_cols))
    n_votes = F.col("fixed_votes") + sum(
        F.when(F.col(f"{name}_passed") >= F.col(f"{name}_above"), 1).otherwise(0)
        for name in ("rsi", "k")
    )
    signal = consensus_signal(n_votes, F.col("buy_above"), F.col("sell_below"))
    n_days = F.col("count")
    return (
        expanded.groupBy(*threshold_cols)
        .agg(
            sum_where(n_days, signal == BUY).alias("n_buy"),
            sum_where(n_days, signal == SELL).alias("n_sell"),
            sum_where(n_days, signal == F.col("next_label")).alias("n_correct"),
        )
        .withColumn(
            "hit_rate", F.try_divide("n_correct", F.col("n_buy") + F.col("n_sell"))
        )
    )


def simulate_trades(signals: DataFrame) -> DataFrame:
    """Simulate entering on a buy signal and exiting on the next sell, without transaction costs.

    After dropping holds and consecutive duplicate signals, buys and sells alternate, so each buy's
    exit is the next row.
    """
    signal, bar_no = F.col("signal"), F.col("bar_no")
    signal_changes = (
        signals.withColumn(
            "last_bar_no", F.max(bar_no).over(Window.partitionBy("symbol"))
        )
        .filter(signal != HOLD)
        .withColumn("repeats", signal.eqNullSafe(lag_bars(signal)))
        .filter(~F.col("repeats"))
    )
    exit_bar_no = F.coalesce(lead_bars(bar_no), "last_bar_no")
    legs = signal_changes.select(
        "symbol",
        "signal",
        F.col("trade_date").alias("entry_date"),
        lead_bars("trade_date").alias("exit_date"),
        F.col("adj_close").alias("entry_price"),
        lead_bars("adj_close").alias("exit_price"),
        (lead_bars("adj_close") / F.col("adj_close")).alias("growth"),
        (exit_bar_no - bar_no).cast("bigint").alias("n_bars_held"),
    )
    return legs.filter(signal == BUY).drop("signal")


def backtest_portfolio(signals: DataFrame) -> DataFrame:
    """Backtest a daily equal-weight portfolio of prior-bar buys against the equal-weight market."""
    symbol_return = F.col("daily_return")
    position_return = F.when(F.col("was_buy"), symbol_return)
    daily_growth = (
        signals.withColumns(
            {"daily_return": daily_return(), "was_buy": lag_bars("signal") == BUY}
        )
        .filter(symbol_return.isNotNull())
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("n_symbols"),
            F.count(position_return).alias("n_held"),
            (1 + F.coalesce(F.avg(position_return), F.lit(0.0))).alias("day_growth"),
            (1 + F.avg(symbol_return)).alias("market_growth"),
        )
    )
    running_window = cumulative_window(global_date_window())
    equity_curve = daily_growth.withColumns(
        {
            "equity": F.product("day_growth").over(running_window),
            "market_equity": F.product("market_growth").over(running_window),
        }
    )
    peak = F.greatest(F.max("equity").over(running_window), F.lit(1.0))
    return equity_curve.withColumn("peak_share", F.col("equity") / peak).drop(
        "market_growth"
    )
