"""Logistic regression models for next-day price direction and next-year financial distress.

Examples have `features`, a binary `label` and a `held_out` flag. The train/test split is always
chronological, so a model is only evaluated on data that is later than all of its training data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.indicators import lead_bars
from marketlens.functions.ratios import (
    COVERAGE_RATIOS,
    DISTRESSED,
    COVERAGE_THRESHOLD,
    HEALTHY,
    DEBT_TO_EQUITY_THRESHOLD,
    RATIOS,
)
from marketlens.functions.statistics import clip, dot_product
from marketlens.functions.votes import to_binary_flag
from marketlens.operators.bars import BAR_KEY
from marketlens.operators.evaluation import area_under_roc
from marketlens.operators.filings import COMPANY_YEAR, value_at_year_offset
from marketlens.operators.signals import with_next_label


def _feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the `features` array, imputing nulls with 0, the neutral value of every feature."""
    imputed = [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    return F.array(*imputed).alias("features")


def build_direction_examples(
    signals: DataFrame, holdout_from: date = date(2017, 1, 1)
) -> DataFrame:
    """Build an example for each bar that has a next bar, labelled by whether the next close rose.

    Features are scale-invariant indicators. Returns are scaled by their typical magnitude and
    clipped, so a stock split or bad tick cannot dominate the fit.
    """
    close = F.col("close_price")
    features = [
        *map(F.col, ("obv_vote", "momentum_vote", "rsi_vote", "stochastic_vote")),
        clip(F.col("rsi") / 50 - 1, -1, 1),
        clip(F.col("k") / 50 - 1, -1, 1),
        clip((close / F.col("prev_close") - 1) / 0.025, -2, 2),
        clip((close / F.col("lagged_close") - 1) / 0.075, -2, 2),
    ]
    labelled = with_next_label(signals.withColumn("next_date", lead_bars("trade_date")))
    return labelled.select(
        *BAR_KEY,
        _feature_vector(features),
        to_binary_flag(F.col("next_label") > 0).alias("label"),
        (F.col("next_date") >= holdout_from).alias("held_out"),
    )


def build_distress_examples(
    current_filings: DataFrame, holdout_from: int = 2015
) -> DataFrame:
    """Build financial ratio features per company-year, labelled by distress in the next year.

    Company-years without a screening result for the next year are dropped.
    """
    features = [
        to_binary_flag(F.col("screen") == DISTRESSED),
        to_binary_flag(F.col("screen") == HEALTHY),
        to_binary_flag(F.col("last_screen") == DISTRESSED),
        to_binary_flag(F.col("debt_ratio") >= DEBT_TO_EQUITY_THRESHOLD),
        to_binary_flag(F.col("debt_ratio") < 0),
        *[to_binary_flag(F.col(name) < COVERAGE_THRESHOLD) for name in COVERAGE_RATIOS],
        *[clip(F.asinh(name), -3, 3) for name in RATIOS],
    ]
    adjacent_screens = {
        "last_screen": value_at_year_offset("screen", -1),
        "next_screen": value_at_year_offset("screen", 1),
    }
    return (
        current_filings.withColumns(adjacent_screens)
        .filter(F.col("next_screen").isNotNull())
        .select(
            *COMPANY_YEAR,
            _feature_vector(features),
            to_binary_flag(F.col("next_screen") == DISTRESSED).alias("label"),
            (F.col("fiscal_year") >= holdout_from).alias("held_out"),
        )
    )


def fit_logistic(
    examples: DataFrame, penalty: float = 0.01
) -> LogisticRegressionModel | None:
    """Fit a logistic regression on the training split, or return None if that split is empty."""
    training = examples.filter(~F.col("held_out"))
    if training.isEmpty():
        return None
    estimator = LogisticRegression(regParam=penalty, tol=1e-4, family="binomial")
    return estimator.fit(
        training.select("label", array_to_vector("features").alias("features"))
    )


def score_holdout(
    examples: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Score the holdout set with the probability of label 1 (`chance`) and a `predicted` label.

    If `model` is None, every probability is 0.5.
    """
    holdout = examples.filter(F.col("held_out"))
    if model is None:
        scored = holdout.withColumn("chance", F.lit(0.5))
    else:
        with_weights = holdout.withColumn(
            "weights", F.lit(model.coefficients.toArray().tolist())
        )
        log_odds = model.intercept + dot_product(
            "features", "weights", model.numFeatures
        )
        scored = with_weights.withColumn("chance", 1 / (1 + F.exp(-log_odds)))
    passthrough_cols = examples.drop("features", "held_out").columns
    return scored.select(
        *passthrough_cols,
        "chance",
        to_binary_flag(F.col("chance") > 0.5).alias("predicted"),
    )


def holdout_metrics(scored: DataFrame) -> DataFrame:
    """Return a single row with the class counts, ROC AUC and accuracy."""
    accuracy = scored.select(
        F.avg(to_binary_flag(F.col("predicted") == F.col("label")))
    ).scalar()
    return area_under_roc(scored, "chance", F.col("label") == 1).withColumn(
        "accuracy", accuracy
    )
