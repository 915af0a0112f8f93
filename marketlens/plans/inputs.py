"""Typed input DataFrames shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.models.price_models import assemble_features, training_table
from marketlens.operators import filings
from marketlens.operators.bars import daily_returns, build_price_bars
from marketlens.operators.post_activity import daily_sentiment
from marketlens.operators.scans import rebalance_scan
from marketlens.operators.signals import with_signals
from marketlens.sources.post_archive import read_post_archive
from marketlens.sources.tables import read_table, table_path
from marketlens.sources.text_files import split_into_lines
from marketlens.sources.word_lists import decode_stop_words


def price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw price rows."""
    return rebalance_scan(read_table(spark, data_dir, "price_rows"))


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated price bars, one per symbol and day."""
    return build_price_bars(price_rows(spark, data_dir))


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns for all symbols."""
    return daily_returns(bars(spark, data_dir))


def signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price bars with indicator, vote and signal columns."""
    return with_signals(bars(spark, data_dir))


def price_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labels and features for the price models."""
    return assemble_features(training_table(bars(spark, data_dir)))


def provider_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the secondary provider's files as numbered lines."""
    return rebalance_scan(split_into_lines(read_table(spark, data_dir, "csv_files")))


def ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated filings with their financial ratios and screen result."""
    return filings.financial_ratios(read_table(spark, data_dir, "filings"))


def ratios_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `ratios` without deduplication, for queries unaffected by duplicate filings."""
    return filings.compute_filing_ratios(read_table(spark, data_dir, "filings"))


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the post archive entries with parsed timestamps."""
    return read_post_archive(spark, table_path(data_dir, "post_archive"))


def post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `posts` rebalanced for queries dominated by text processing."""
    return rebalance_scan(posts(spark, data_dir))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded post feed as a batch DataFrame."""
    return rebalance_scan(read_table(spark, data_dir, "post_stream"))


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines captured from the post feed."""
    return rebalance_scan(read_table(spark, data_dir, "post_dumps"))


def moods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by cashtag and day."""
    return daily_sentiment(posts(spark, data_dir))


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct stop words."""
    return decode_stop_words(read_table(spark, data_dir, "stop_words"))
