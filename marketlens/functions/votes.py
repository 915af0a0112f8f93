"""Indicator votes, consensus buy/hold/sell signals and signal scoring."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BUY, HOLD, SELL = 1, 0, -1

# Tolerance so that floating-point error cannot trigger a vote for a value at the threshold.
THRESHOLD_MARGIN = 1e-9


@dataclass(frozen=True)
class SignalThresholds:
    """Bullish thresholds for RSI and %K, and vote-count thresholds for buy and sell signals."""

    rsi_above: int = 50
    k_above: int = 80
    buy_above: int = 4
    sell_below: int = 2


def to_binary_flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def rising_vote(change: Column) -> Column:
    """Return 1 (bullish) if a volume, momentum or moving average indicator rose, else 0."""
    return to_binary_flag(change > 0)


def threshold_vote(percentage: Column, threshold: Column | float) -> Column:
    """Return 1 (bullish) if an RSI or %K value exceeds `threshold`, else 0."""
    return to_binary_flag(percentage > threshold + THRESHOLD_MARGIN)


def consensus_signal(
    votes: Column, buy_above: Column | int, sell_below: Column | int
) -> Column:
    """Map the bullish vote count to BUY above `buy_above`, SELL below `sell_below`, else HOLD."""
    return F.when(votes > buy_above, BUY).when(votes < sell_below, SELL).otherwise(HOLD)


def direction_label(change: Column) -> Column:
    """Return 1 for an up day, -1 for a down or flat day, and null if the change is null."""
    return F.when(change > 0, 1).when(change <= 0, -1)


def score_signal(signal: Column, label: Column) -> dict[str, Column]:
    """Score a signal against its direction label.

    `spike` is 1 for a correct signal and -1 for an incorrect one. `correct` and `error` hold its
    positive and negative parts.
    """
    score = signal * label
    return {
        "spike": score,
        "correct": to_binary_flag(score > 0),
        "error": -to_binary_flag(score < 0),
    }
