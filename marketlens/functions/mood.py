"""Sentiment labels and count aggregations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"
POLAR_LABELS = (POSITIVE, NEGATIVE)
LABELS = (POSITIVE, NEGATIVE, NEUTRAL)


def score_to_label(score: Column) -> Column:
    """Map a summed word score to a sentiment label."""
    return F.when(score > 0, POSITIVE).when(score < 0, NEGATIVE).otherwise(NEUTRAL)


def has_sentiment_label(*labels: str) -> Column:
    """Check whether `sentiment` exactly matches one of `labels`, without normalization."""
    return F.col("sentiment").isin(*labels)


def sentiment_sign() -> Column:
    """Return 1 for positive sentiment, -1 for negative and 0 otherwise."""
    return (
        F.when(has_sentiment_label(POSITIVE), 1)
        .when(has_sentiment_label(NEGATIVE), -1)
        .otherwise(0)
    )


def polarity_counts() -> list[Column]:
    """Return the `n_positive` and `n_negative` aggregate expressions."""
    return [
        F.count_if(has_sentiment_label(label)).alias(f"n_{label}")
        for label in POLAR_LABELS
    ]


def net_sentiment() -> Column:
    """Return the positive share minus the negative share (-1 to 1) from aggregated post counts."""
    return (F.col("n_positive") - F.col("n_negative")) / F.col("n_posts")
