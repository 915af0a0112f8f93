"""Compute indicators, votes and signals for every bar of every symbol.

All windows share the same partitioning and ordering, so processing the whole market takes one
shuffle, one sort and no joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import indicators, votes
from marketlens.functions.votes import SignalThresholds
from marketlens.operators.bars import BAR_KEY

# Leading bars used only as input to look-back indicators. Running totals start after them.
WARM_UP_BARS = 10

PANEL_COLUMNS = (
    *BAR_KEY,
    *("close_price", "prev_close", "lagged_close", "momentum", "ma", "ma_slope"),
    *("lowest_low", "highest_high", "k", "obv_change", "obv", "rsi"),
)
VOTE_COLUMNS = ("obv_vote", "momentum_vote", "rsi_vote", "stochastic_vote", "ma_vote")
ANCHOR_COLUMNS = ("trade_date", "resume_from", "bar_no", "obv")
INDEX_SCHEMA = """
    symbol string, trade_date date, obv bigint, obv_vote int, close_price double,
    lagged_close double, momentum_vote int, rsi_vote int, stochastic_vote int, ma_vote int,
    votes int, signal int, label int, spike int, correct int, error int"""
INDEX_COLUMNS = tuple(field.split()[0] for field in INDEX_SCHEMA.split(","))


def with_indicators(bars: DataFrame) -> DataFrame:
    """Add `bar_no`, `change` and all indicators, returning rows from each symbol's twelfth bar on.

    Lags, the high-low range and the moving average include the warm-up bars. On-balance volume and
    RSI start after warm-up, and their first bar is dropped because it has no prior value to compare
    with. RSI is computed on price levels here; see `rsi_on_changes` for the conventional version.
    """
    bar_no = F.col("bar_no")
    close = F.col("close_price")
    change = F.col("change")
    with_lookbacks = bars.withColumns(
        {
            "bar_no": indicators.bar_index(),
            "prev_close": indicators.lag_bars(close),
            "change": indicators.price_change(),
            "lagged_close": indicators.lag_bars(close, indicators.MOMENTUM_PERIOD),
            "momentum": indicators.momentum(),
            "ma": indicators.moving_average(),
            "ma_slope": indicators.ma_slope(),
            "lowest_low": indicators.lowest_low(),
            "highest_high": indicators.highest_high(),
        }
    )
    after_warm_up = with_lookbacks.filter(bar_no >= WARM_UP_BARS)
    return after_warm_up.withColumns(
        {
            "k": indicators.stochastic_k(
                close, F.col("lowest_low"), F.col("highest_high")
            ),
            "obv_change": indicators.signed_volume(F.col("volume"), change),
            "obv": indicators.on_balance_volume(F.col("volume"), change),
            "rsi": indicators.relative_strength(
                *indicators.rolling_up_down_sums(close, change)
            ),
        }
    ).filter(bar_no > WARM_UP_BARS)


def with_signals(
    bars: DataFrame, thresholds: SignalThresholds = SignalThresholds()
) -> DataFrame:
    """Apply `with_indicators`, then add the five votes, their sum, `signal` and same-day `label`."""
    with_votes = with_indicators(bars).withColumns(
        {
            "obv_vote": votes.rising_vote(F.col("obv_change")),
            "momentum_vote": votes.rising_vote(F.col("momentum")),
            "rsi_vote": votes.threshold_vote(F.col("rsi"), thresholds.rsi_above),
            "stochastic_vote": votes.threshold_vote(F.col("k"), thresholds.k_above),
            "ma_vote": votes.rising_vote(F.col("ma_slope")),
            "label": votes.direction_label(F.col("change")),
        }
    )
    n_votes = sum(map(F.col, VOTE_COLUMNS))
    signal = votes.consensus_signal(
        F.col("votes"), thresholds.buy_above, thresholds.sell_below
    )
    return with_votes.withColumn("votes", n_votes).withColumn("signal", signal)


def resume_signals(bars: DataFrame, anchors: DataFrame) -> DataFrame:
    """Compute `with_signals` incrementally for the bars after each symbol's anchor.

    An anchor holds the `symbol` and `ANCHOR_COLUMNS` of an earlier, still valid result row. Only
    bars from its `resume_from` date onwards are read: they fill the look-back windows, and the
    anchor seeds the running totals. An anchor with null fields fully recomputes the symbol.
    """
    day, anchor = F.col("trade_date"), F.col("anchor")
    is_full_refresh = anchor["trade_date"].isNull()
    anchor_structs = anchors.select("symbol", F.struct(*ANCHOR_COLUMNS).alias("anchor"))
    input_bars = bars.join(anchor_structs, "symbol").filter(
        is_full_refresh | (day >= anchor["resume_from"])
    )
    resume_from = F.min(day).over(
        indicators.rolling_window(WARM_UP_BARS + indicators.RSI_PERIOD)
    )

    def rebase_total(column: str) -> Column:
        anchor_offset = F.when(
            day == anchor["trade_date"], anchor[column] - F.col(column)
        )
        offset = F.max(anchor_offset).over(
            indicators.cumulative_window(indicators.symbol_window())
        )
        return F.col(column) + F.coalesce(offset, F.lit(0))

    return (
        with_signals(input_bars.withColumn("resume_from", resume_from))
        .withColumns({"bar_no": rebase_total("bar_no"), "obv": rebase_total("obv")})
        .filter(is_full_refresh | (day > anchor["trade_date"]))
        .drop("anchor")
    )


def with_next_label(signals: DataFrame) -> DataFrame:
    """Add the next bar's label as the forecast target `next_label`, dropping rows without one."""
    labelled = signals.withColumn("next_label", indicators.lead_bars("label"))
    return labelled.filter(F.col("next_label").isNotNull())


def price_index(
    bars: DataFrame, thresholds: SignalThresholds = SignalThresholds(), horizon: int = 0
) -> DataFrame:
    """Build the table of votes and signals, scored against the price move `horizon` bars later.

    At horizon 0 the scored move leaks into the votes, so a buy signal is never wrong. Only a
    horizon of 1 or more measures forecast accuracy; rows without that future bar are dropped.
    """
    signals = with_signals(bars, thresholds)
    if horizon:
        signals = signals.withColumn("label", indicators.lead_bars("label", horizon))
        signals = signals.filter(F.col("label").isNotNull())
    scores = votes.score_signal(F.col("signal"), F.col("label"))
    return signals.withColumns(scores).select(*INDEX_COLUMNS)


def rsi_on_changes(
    bars: DataFrame,
    period: int = indicators.RSI_PERIOD,
    thresholds: SignalThresholds = SignalThresholds(),
) -> DataFrame:
    """Compute RSI and its vote from the gains and losses over the last `period` bars."""
    change = F.col("change")
    gain_sum, loss_sum = indicators.rolling_up_down_sums(F.abs(change), change, period)
    sums = (
        bars.withColumns(
            {"bar_no": indicators.bar_index(), "change": indicators.price_change()}
        )
        .withColumns({"gain_sum": gain_sum, "loss_sum": loss_sum})
        .filter(F.col("bar_no") >= period)
    )
    rsi = indicators.relative_strength(F.col("gain_sum"), F.col("loss_sum"))
    vote = votes.threshold_vote(rsi, thresholds.rsi_above)
    return sums.select(
        *BAR_KEY, "gain_sum", "loss_sum", rsi.alias("rsi"), vote.alias("rsi_vote")
    )
