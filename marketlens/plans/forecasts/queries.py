"""Training and scoring queries for price models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs import prices as price_jobs
from marketlens.jobs.price_run import run_price_prediction
from marketlens.jobs.training import train_logistic_model
from marketlens.models import price_models
from marketlens.models.classifiers import build_direction_examples
from marketlens.plans import inputs
from marketlens.session import scratch_folder
from marketlens.sources.tables import read_table, table_path


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table of prices and indicators as CSV."""
    path = scratch_folder(spark, "training-table")
    return price_jobs.store_training_table(inputs.bars(spark, data_dir), path)


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and eleven scaled features for each complete training row."""
    return inputs.price_examples(spark, data_dir)


def train_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each symbol's least-squares model from stored training files."""
    output_dir = scratch_folder(spark, "price-models")
    price_jobs.store_training_table(
        inputs.bars(spark, data_dir), f"{output_dir}/training_table"
    )
    return price_jobs.train_models(
        spark, f"{output_dir}/training_table", f"{output_dir}/models"
    )


def predict_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write actual and predicted closes as CSV, using each symbol's saved and reloaded model."""
    output_dir = scratch_folder(spark, "predictions")
    training_path = f"{output_dir}/training_table"
    models_path = f"{output_dir}/models"
    price_jobs.store_training_table(inputs.bars(spark, data_dir), training_path)
    price_jobs.train_models(spark, training_path, models_path)
    return price_jobs.store_predictions(
        spark, training_path, models_path, f"{output_dir}/predictions"
    )


def price_prediction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the price prediction pipeline and return each stage's output counts per symbol."""
    source_path = table_path(data_dir, "price_rows")
    return run_price_prediction(spark, source_path, scratch_folder(spark, "price-run"))


def train_models_by_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each symbol's model by gradient descent and report which converge or diverge."""
    examples = inputs.price_examples(spark, data_dir)
    return price_jobs.train_gradient_descent_models(
        examples, scratch_folder(spark, "descent-models")
    )


def pooled_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single model on all symbols and evaluate it per symbol."""
    examples = inputs.price_examples(spark, data_dir)
    return price_jobs.train_pooled_model(
        examples, scratch_folder(spark, "pooled-model")
    )


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each example with the saved model that was current as of its trade date."""
    return price_jobs.score_saved_models(
        inputs.price_examples(spark, data_dir),
        read_table(spark, data_dir, "saved_models"),
        scratch_folder(spark, "saved-model-scores"),
    )


def walk_forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quarterly walk-forward errors of next-close forecasts with a no-change baseline."""
    training_data = price_models.training_table(inputs.bars(spark, data_dir))
    return price_models.walk_forward_forecast(training_data)


def direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a next-bar rise from 2017 onwards, training on earlier years."""
    examples = build_direction_examples(inputs.signals(spark, data_dir))
    predictions = train_logistic_model(
        examples, scratch_folder(spark, "direction-model")
    )
    return predictions.withColumnsRenamed({"label": "rose", "chance": "p_rise"})
