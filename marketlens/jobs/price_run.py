"""Restartable pipeline from raw prices to signals, models and predictions."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs import prices
from marketlens.models.price_models import TRAINING_SCHEMA, load_models
from marketlens.operators.backtests import signal_counts
from marketlens.operators.bars import BAR_KEY, BAR_SCHEMA
from marketlens.operators.signals import INDEX_SCHEMA, price_index
from marketlens.session import run_concurrently
from marketlens.sources.sinks import read_csv, write_csv
from marketlens.sources.stages import files_fingerprint, resume_stage

PREDICTION_SCHEMA = "symbol string, trade_date date, label double, prediction double"


def run_price_prediction(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: str = "parquet",
    per_symbol: bool = False,
) -> DataFrame:
    """Write bars, signals, training table, models and predictions; return a per-symbol summary.

    Each stage reads the persisted output of its upstream stages. On restart, stages that completed
    with the same inputs are skipped and the rest are recomputed, so the pipeline is also safe to
    rerun after the source files have changed.
    """

    def run_stage(name: str, fingerprint: str, write: Callable[[str], object]) -> str:
        return resume_stage(spark, f"{output}/{name}", write, fingerprint)

    prices_path = run_stage(
        "prices",
        f"{files_fingerprint(spark, source)} as {file_format}",
        lambda path: prices.write_bars(
            prices.load_prices(spark, source, file_format), path
        ),
    )
    bars = spark.read.schema(BAR_SCHEMA).parquet(f"{prices_path}/bars")
    input_fingerprint = f"{prices_path} with {per_symbol=}"

    def run_signal_stage() -> str:
        index = price_index(bars)
        return run_stage(
            "price_index",
            input_fingerprint,
            lambda path: write_csv(index, path, BAR_KEY, per_symbol),
        )

    def run_model_stages() -> tuple[str, str, str]:
        write_training = partial(
            prices.store_training_table, bars, per_symbol=per_symbol
        )
        training_path = run_stage("training_table", input_fingerprint, write_training)
        models_path = run_stage(
            "models", training_path, partial(prices.train_models, spark, training_path)
        )
        predict = partial(
            prices.store_predictions,
            spark,
            training_path,
            models_path,
            per_symbol=per_symbol,
        )
        return (
            training_path,
            models_path,
            run_stage("predictions", models_path, predict),
        )

    index_path, (training_path, models_path, predictions_path) = run_concurrently(
        spark, run_signal_stage, run_model_stages
    )
    return _summarize_by_symbol(
        bars,
        read_csv(spark, index_path, INDEX_SCHEMA),
        read_csv(spark, training_path, TRAINING_SCHEMA),
        load_models(spark, models_path),
        read_csv(spark, predictions_path, PREDICTION_SCHEMA),
    )


def _summarize_by_symbol(
    bars: DataFrame,
    index: DataFrame,
    training: DataFrame,
    models: DataFrame,
    predictions: DataFrame,
) -> DataFrame:
    summary = bars.groupBy("symbol").agg(F.count("*").alias("n_bars"))
    for stage_stats in (
        index.groupBy("symbol").agg(
            F.count("*").alias("n_index_rows"), *signal_counts()
        ),
        training.groupBy("symbol").agg(F.count("*").alias("n_training_rows")),
        predictions.groupBy("symbol").agg(F.count("*").alias("n_predictions")),
        models.select("symbol", F.lit(True).alias("has_model")),
    ):
        summary = summary.join(stage_stats, "symbol", "left")
    return summary.fillna(0).fillna(False)
