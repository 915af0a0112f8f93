"""Queries that analyse relationships between prices, filings and posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import mood_studies, screen_studies
from marketlens.plans.inputs import (
    bars,
    ratios_with_duplicates,
    moods,
    posts,
    ratios,
    signals,
)


def screened_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each buy and sell signal to the company's point-in-time screen result."""
    filings = ratios_with_duplicates(spark, data_dir)
    return screen_studies.screened_signals(signals(spark, data_dir), filings)


def screen_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 60-bar forward returns after filing, grouped by screen result."""
    return screen_studies.forward_returns(
        ratios_with_duplicates(spark, data_dir), bars(spark, data_dir)
    )


def signal_sentiment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether signals perform better when daily sentiment and the screen result agree."""
    return screen_studies.signal_outcomes(
        bars(spark, data_dir),
        ratios_with_duplicates(spark, data_dir),
        moods(spark, data_dir),
    )


def filing_sentiment_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in a company's post volume and sentiment in the week after a filing."""
    return screen_studies.filing_sentiment_shift(
        ratios(spark, data_dir), moods(spark, data_dir)
    )


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-lag correlations between post sentiment and each symbol's returns."""
    return mood_studies.mood_return_correlation(
        bars(spark, data_dir), moods(spark, data_dir)
    )


def sentiment_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether daily sentiment predicts the next return, controlling for same-day return."""
    return mood_studies.fit_mood_return_model(
        bars(spark, data_dir), moods(spark, data_dir)
    )


def sentiment_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abnormal returns around days with strongly positive or negative sentiment."""
    return mood_studies.event_study(bars(spark, data_dir), moods(spark, data_dir))


def posts_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each archive entry to its day's close and the subsequent price change."""
    return mood_studies.posts_with_prices(posts(spark, data_dir), bars(spark, data_dir))


def author_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each author's bullish and bearish posts against the next price move."""
    return mood_studies.author_track_record(
        posts(spark, data_dir), bars(spark, data_dir)
    )
