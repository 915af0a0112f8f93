"""Price jobs that build bars, the signal table, the training table, models and predictions.

Each job writes to its own output directory and fails if its results already exist there.
With `per_symbol`, CSV output has one directory per symbol, holding one file with no symbol column.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.votes import SignalThresholds
from marketlens.models import price_models
from marketlens.models.factors import DIVERGED
from marketlens.models.least_squares import GradientDescentConfig
from marketlens.operators.bars import BAR_KEY, PriceLoadResult, validate_price_rows
from marketlens.operators.scans import rebalance_scan
from marketlens.operators.signals import price_index
from marketlens.session import run_concurrently, materialize
from marketlens.sources.provider_files import (
    OK,
    validate_price_lines,
    is_price_file,
    parse_price_lines,
)
from marketlens.sources.sinks import (
    read_csv,
    require_new_paths,
    quarantine_bad_rows,
    write_csv,
    write_parquet,
)
from marketlens.sources.tables import SCHEMAS, read_parquet
from marketlens.sources.text_files import read_lines


def load_prices(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> PriceLoadResult:
    """Load and validate raw prices from a Parquet table or a directory of CSVs with headers."""
    if file_format == "parquet":
        return validate_price_rows(
            rebalance_scan(read_parquet(spark, path, SCHEMAS["price_rows"]))
        )
    if file_format == "csv":
        return validate_price_lines(
            parse_price_lines(read_lines(spark, path, is_price_file()))
        )
    raise ValueError(f"Prices come as parquet or csv, not {file_format!r}")


def validate_price_files(lines: DataFrame, output: str) -> DataFrame:
    """Parse price lines into typed rows, and write malformed or unusable ones to `rejected`."""
    parsed = quarantine_bad_rows(
        parse_price_lines(lines), F.col("status") != OK, f"{output}/rejected"
    )
    return parsed.drop("bad_line")


def _write_with_rejects(
    prices: PriceLoadResult,
    output: str,
    table_name: str,
    write: Callable[[str], DataFrame],
) -> DataFrame:
    """Write a table and its rejects. A second scan is cheaper than caching every parsed line."""
    spark = prices.bars.sparkSession
    path = f"{output}/{table_name}"
    rejects_path = f"{output}/rejected"
    require_new_paths(spark, path, rejects_path)
    written, _ = run_concurrently(
        spark, lambda: write(path), lambda: prices.rejected.write.parquet(rejects_path)
    )
    return written


def write_bars(prices: PriceLoadResult, output: str) -> DataFrame:
    """Write the typed `bars` table and the `rejected` rows; return the stored bars."""
    return _write_with_rejects(
        prices, output, "bars", partial(write_parquet, prices.bars)
    )


def write_price_index(
    prices: PriceLoadResult,
    output: str,
    thresholds: SignalThresholds = SignalThresholds(),
    per_symbol: bool = False,
) -> DataFrame:
    """Write `price_index` as headerless CSV and the `rejected` rows; return the stored table."""

    def write_index(path: str) -> DataFrame:
        return write_csv(
            price_index(prices.bars, thresholds), path, BAR_KEY, per_symbol
        )

    return _write_with_rejects(prices, output, "price_index", write_index)


def store_training_table(
    bars: DataFrame, path: str, per_symbol: bool = False
) -> DataFrame:
    """Write the training table as headerless CSV; return the stored table."""
    return write_csv(price_models.training_table(bars), path, BAR_KEY, per_symbol)


def read_training_examples(spark: SparkSession, training_path: str) -> DataFrame:
    """Read the training files, resolving columns by position, and assemble their features."""
    training = read_csv(spark, training_path, price_models.TRAINING_SCHEMA)
    return price_models.assemble_features(training)


def train_models(
    spark: SparkSession, training_path: str, models_path: str
) -> DataFrame:
    """Fit and save one model per symbol in the training files; return the reloaded models."""
    models = price_models.fit_symbol_models(
        read_training_examples(spark, training_path)
    )
    price_models.save_models(models, models_path)
    return price_models.load_models(spark, models_path)


def store_predictions(
    spark: SparkSession,
    training_path: str,
    models_path: str,
    path: str,
    per_symbol: bool = False,
) -> DataFrame:
    """Score training files with saved models, write headerless CSV and return the stored table."""
    examples = read_training_examples(spark, training_path)
    models = price_models.load_models(spark, models_path)
    predictions = price_models.predict_closes(examples, models)
    return write_csv(predictions, path, BAR_KEY if per_symbol else (), per_symbol)


def train_gradient_descent_models(
    examples: DataFrame,
    models_path: str,
    config: GradientDescentConfig = GradientDescentConfig(),
) -> DataFrame:
    """Fit by gradient descent and save the models that did not diverge; report on all symbols."""
    fits = materialize(price_models.fit_symbol_models_by_descent(examples, config))
    price_models.save_models(fits.filter(F.col("status") != DIVERGED), models_path)
    return fits.drop("intercept")


def train_pooled_model(examples: DataFrame, model_path: str) -> DataFrame:
    """Fit and save one model across all symbols; evaluate the reloaded model per symbol."""
    examples = materialize(examples)
    price_models.save_models(price_models.fit_pooled_model(examples), model_path)
    model = price_models.load_models(examples.sparkSession, model_path)
    return price_models.evaluate_pooled_model(examples, model)


def score_saved_models(
    examples: DataFrame, saved_models: DataFrame, output: str
) -> DataFrame:
    """Write invalid models and their rejection reason to `unusable_models`; score with the rest."""
    validated = saved_models.withColumn("fault", price_models.model_rejection_reason())
    validated.filter(F.col("fault").isNotNull()).write.parquet(
        f"{output}/unusable_models"
    )
    return price_models.score_with_saved_models(examples, saved_models)
