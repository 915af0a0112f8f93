"""Linear regression models that predict a symbol's close from its prices and indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.indicators import lead_bars
from marketlens.functions.parsing import is_finite
from marketlens.functions.statistics import dot_product
from marketlens.functions.times import utc_day
from marketlens.models import least_squares
from marketlens.models.least_squares import GradientDescentConfig
from marketlens.operators.as_of import as_of_join, build_daily_facts
from marketlens.operators.bars import BAR_KEY
from marketlens.operators.evaluation import root_mean_square
from marketlens.operators.signals import with_indicators

# Zero-based index of each symbol's first bar in the training table.
FIRST_TRAINING_BAR = 17

TRAINING_SCHEMA = """
    symbol string, trade_date date, adj_close double, close_price double, open_price double,
    prev_close double, lagged_close double, lowest_low double, highest_high double, ma double,
    volume bigint, obv bigint, rsi double, k double"""
TRAINING_COLUMNS = tuple(field.split()[0] for field in TRAINING_SCHEMA.split(","))

# Features in model order, with the divisors that scale them to a similar magnitude.
FEATURE_DIVISORS = {
    "adj_close": 10,
    "open_price": 10,
    "prev_close": 10,
    "lagged_close": 10,
    "lowest_low": 10,
    "highest_high": 10,
    "ma": 10,
    "volume": 1_000_000,
    "obv": 10_000_000,
    "rsi": 10,
    "k": 10,
}
N_FEATURES = len(FEATURE_DIVISORS)


def training_table(bars: DataFrame) -> DataFrame:
    """Return prices and indicators from each symbol's 18th bar onward, keeping rows with nulls."""
    after_warm_up = with_indicators(bars).filter(F.col("bar_no") >= FIRST_TRAINING_BAR)
    return after_warm_up.select(*TRAINING_COLUMNS)


def assemble_features(training: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop rows with nulls and build the `label` (close price) and scaled `features` columns."""
    features = F.array(
        *[F.col(name) / divisor for name, divisor in FEATURE_DIVISORS.items()]
    )
    return training.dropna().select(
        *BAR_KEY,
        F.col("close_price").alias("label"),
        features.alias("features"),
        *extra_cols,
    )


def _prediction(model_col: str) -> Column:
    return F.col(f"{model_col}.intercept") + dot_product(
        f"{model_col}.weights", "features", N_FEATURES
    )


def fit_symbol_models(examples: DataFrame) -> DataFrame:
    """Fit an exact least-squares model for each symbol."""
    fitted = least_squares.fit_groups(examples, "symbol", N_FEATURES)
    return fitted.select(
        "symbol", "n_examples", "weights", F.lit(0.0).alias("intercept"), "rmse"
    )


def fit_symbol_models_by_descent(
    examples: DataFrame, config: GradientDescentConfig = GradientDescentConfig()
) -> DataFrame:
    """Fit per-symbol models by gradient descent. The default step is too large for high prices."""
    fitted = least_squares.fit_groups_by_descent(examples, "symbol", N_FEATURES, config)
    return fitted.withColumn("intercept", F.lit(0.0))


def fit_pooled_model(examples: DataFrame) -> DataFrame:
    """Fit one least-squares model across all symbols and return it as a single-row DataFrame."""
    return least_squares.fit_pooled(examples, N_FEATURES).withColumn(
        "intercept", F.lit(0.0)
    )


def save_models(models: DataFrame, path: str) -> None:
    """Write models to Parquet, failing if the path already exists."""
    models.write.parquet(path, mode="errorifexists")


def load_models(spark: SparkSession, path: str, *symbols: str) -> DataFrame:
    """Load saved models, optionally filtered to the given symbols."""
    models = spark.read.parquet(path)
    return models.filter(F.col("symbol").isin(*symbols)) if symbols else models


def predict_closes(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Return each example's `label` and the `prediction` from its symbol's model.

    The features include the same day's adjusted close, so this measures fit and is not a forecast.
    """
    joined = examples.join(models.alias("model"), "symbol")
    return joined.select(*BAR_KEY, "label", _prediction("model").alias("prediction"))


def evaluate_pooled_model(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Compute per-symbol fit metrics for the pooled model."""
    model_subquery = model.select(F.struct("weights", "intercept")).scalar()
    return (
        examples.withColumn("model", model_subquery)
        .withColumn("prediction", _prediction("model"))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_examples"),
            F.avg("label").alias("mean_label"),
            F.avg("prediction").alias("mean_prediction"),
            root_mean_square(F.col("prediction") - F.col("label")).alias("rmse"),
        )
    )


def walk_forward_forecast(
    training: DataFrame, penalty: float = 1e-4, min_train: int = 100
) -> DataFrame:
    """Compute the walk-forward error of next-close forecasts for each symbol and quarter.

    Each example is assigned to the quarter of its target bar, so no data from a quarter leaks into
    that quarter's model. `naive_rmse` is the error of a no-change baseline.
    """
    with_targets = training.withColumns(
        {
            "next_close": lead_bars("close_price"),
            "quarter_start": F.trunc(lead_bars("trade_date"), "quarter"),
        }
    )
    examples = assemble_features(with_targets, "next_close", "quarter_start").select(
        "symbol",
        "quarter_start",
        "features",
        F.col("next_close").alias("label"),
        F.col("label").alias("baseline"),
    )
    return least_squares.evaluate_walk_forward(
        examples, "symbol", "quarter_start", N_FEATURES, penalty, min_train
    )


def model_rejection_reason() -> Column:
    """Return the reason an external model fails validation, or null if it is valid."""

    def is_valid_number(value: Column) -> Column:
        return value.isNotNull() & is_finite(value)

    return (
        F.when(
            ~F.array_size("weights").eqNullSafe(N_FEATURES), f"not {N_FEATURES} weights"
        )
        .when(~F.forall("weights", is_valid_number), "a weight is not a finite number")
        .when(
            ~is_valid_number(F.col("intercept")), "the intercept is not a finite number"
        )
    )


def score_with_saved_models(examples: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Score each example with the latest valid model saved before its trade date."""
    models = build_daily_facts(
        saved_models.filter(model_rejection_reason().isNull()),
        key=F.col("symbol"),
        known_from=F.date_add(utc_day("saved_at"), 1),
        fact=F.struct("saved_at", "model_id", "weights", "intercept"),
    )
    return as_of_join(examples, models, *BAR_KEY).select(
        *BAR_KEY, "known.model_id", "label", _prediction("known").alias("prediction")
    )
