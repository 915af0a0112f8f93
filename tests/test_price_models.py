"""Test the price regression models against NumPy reference implementations."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from marketlens.jobs import prices as price_jobs
from marketlens.models import least_squares, price_models
from marketlens.models.least_squares import GradientDescentConfig
from marketlens.operators.bars import build_price_bars
from marketlens.operators.mood_studies import fit_mood_return_model
from marketlens.session import materialize
from tests.comparing import assert_same_rows, records, to_sorted_rows
from tests.samples import day, make_price_row, make_price_series, random_walk, table


def make_noisy_price_series(symbol, closes, seed):
    rng = np.random.default_rng(seed)
    noise_scales = {
        "adj_close": -0.01,
        "open_price": 0.01,
        "high_price": 0.02,
        "low_price": -0.02,
    }

    def jitter_prices(close):
        return {
            name: str(close * (1 + scale * rng.random()))
            for name, scale in noise_scales.items()
        }

    return [
        make_price_row(symbol, n, close, **jitter_prices(close))
        for n, close in enumerate(closes)
    ]


@pytest.fixture(scope="module")
def bars(spark):
    """Return bars for low-priced, high-priced, collinear, constant and very short price series."""
    price_rows = [
        *make_noisy_price_series(
            "CHEAP", [close / 10 for close in random_walk(400, 1)], 1
        ),
        *make_noisy_price_series(
            "DEAR", [close * 20 for close in random_walk(250, 2)], 2
        ),
        *make_price_series("COLLINEAR", random_walk(60, 3)),
        *make_price_series("FLAT", [7] * 40),
        *make_noisy_price_series("SHORT", random_walk(20, 4), 4),
    ]
    price_rows[200]["volume"] = None
    return materialize(build_price_bars(table(spark, "price_rows", price_rows)))


@pytest.fixture
def examples(bars, set_conf):
    """Return training examples, using small Arrow batches to force per-symbol factor merges."""
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    return price_models.assemble_features(price_models.training_table(bars))


def build_feature_matrices(examples):
    """Return the dates, feature matrix and labels for each symbol."""
    rows_by_symbol = defaultdict(list)
    for symbol, *values in to_sorted_rows(
        examples, "symbol", "trade_date", "features", "label"
    ):
        rows_by_symbol[symbol].append(values)
    return {
        symbol: [*map(np.array, zip(*rows))] for symbol, rows in rows_by_symbol.items()
    }


def rms(errors):
    return float(np.sqrt(np.mean(errors**2)))


def test_saved_model_predictions_match_numpy_least_squares(
    spark, bars, examples, output
):
    training_path = f"{output}/training"
    models_path = f"{output}/models"
    training_df = price_jobs.store_training_table(bars, training_path)
    models_df = price_jobs.train_models(spark, training_path, models_path)
    models_by_symbol = {row["symbol"]: row for row in records(models_df)}
    predictions_df = price_jobs.store_predictions(
        spark, training_path, models_path, f"{output}/predictions"
    )

    assert to_sorted_rows(training_df) == to_sorted_rows(
        price_models.training_table(bars)
    )
    expected = []
    for symbol, (dates, x, y) in build_feature_matrices(examples).items():
        y_pred = x @ np.linalg.lstsq(x, y)[0]
        expected += [(symbol, *row) for row in zip(dates, y.tolist(), y_pred.tolist())]
        model = models_by_symbol[symbol]
        assert (model["n_examples"], model["intercept"]) == (len(y), 0)
        assert model["rmse"] == pytest.approx(rms(y_pred - y), abs=1e-8)
        assert x @ model["weights"] == pytest.approx(y_pred)
    assert_same_rows(predictions_df, expected, tolerance=1e-7)
    assert records(price_models.load_models(spark, models_path, "DEAR")) == [
        models_by_symbol["DEAR"]
    ]


def test_pooled_model_matches_least_squares_on_all_examples(examples, output):
    matrices_by_symbol = build_feature_matrices(examples)
    _, all_x, all_y = map(np.concatenate, zip(*matrices_by_symbol.values()))
    weights = np.linalg.lstsq(all_x, all_y)[0]
    expected = [
        (
            symbol,
            len(y),
            float(y.mean()),
            float((x @ weights).mean()),
            rms(x @ weights - y),
        )
        for symbol, (_, x, y) in matrices_by_symbol.items()
    ]
    assert_same_rows(
        price_jobs.train_pooled_model(examples, output), expected, tolerance=1e-7
    )


def _descend(x, y):
    weights, iteration = np.zeros(x.shape[1]), 0
    while True:
        iteration += 1
        step = 0.01 / np.sqrt(iteration) * x.T @ (x @ weights - y) / len(y)
        weights -= step
        if np.linalg.norm(weights) > 1e6:
            return "diverged", iteration, None
        if iteration > 1 and np.linalg.norm(step) < 0.001 * max(
            1, np.linalg.norm(weights)
        ):
            return "converged", iteration, weights.tolist()


def test_gradient_descent_matches_reference_and_saves_converged_models(
    spark, examples, output
):
    expected = [
        (symbol, len(y), *_descend(x, y))
        for symbol, (_, x, y) in build_feature_matrices(examples).items()
    ]
    assert {row[2] for row in expected} == {"converged", "diverged"}
    assert_same_rows(
        price_jobs.train_gradient_descent_models(examples, output),
        expected,
        tolerance=1e-7,
    )
    saved_symbols = to_sorted_rows(price_models.load_models(spark, output), "symbol")
    assert saved_symbols == [row[:1] for row in expected if row[2] == "converged"]


def test_three_gradient_descent_steps_match_hand_computed_weights(spark):
    rows = [("a", [1, 0], 2), ("a", [0, 1], 3), ("a", [1, 1], 5), ("a", [2, 1], 7)]
    examples_df = table(spark, "key string, features array<double>, label double", rows)
    actual_df = least_squares.fit_groups_by_descent(
        examples_df, "key", 2, GradientDescentConfig(max_iterations=3)
    )
    assert_same_rows(actual_df, [("a", 4, "limit", 3, [0.1181335278, 0.0845299024])])


def test_walk_forward_forecast_trains_only_on_prior_quarters(bars, examples):
    series = to_sorted_rows(bars, "symbol", "trade_date", "close_price")
    next_bars = {
        bar[:2]: next_bar[1:]
        for bar, next_bar in zip(series, series[1:])
        if bar[0] == next_bar[0]
    }
    expected = []
    for symbol, (dates, x, closes) in build_feature_matrices(examples).items():
        next_dates, y = map(
            np.array, zip(*[next_bars[symbol, trade_date] for trade_date in dates[:-1]])
        )
        x, closes = x[:-1], closes[:-1]
        quarters = np.array(
            [date(d.year, d.month - (d.month - 1) % 3, 1) for d in next_dates]
        )
        for quarter in set(quarters):
            is_train = quarters < quarter
            is_test = quarters == quarter
            if is_train.sum() >= 100:
                ridge_matrix = x[is_train].T @ x[
                    is_train
                ] + 1e-4 * is_train.sum() * np.eye(11)
                forecast = x[is_test] @ np.linalg.solve(
                    ridge_matrix, x[is_train].T @ y[is_train]
                )
                errors = rms(forecast - y[is_test]), rms(closes[is_test] - y[is_test])
                expected.append(
                    (symbol, quarter, int(is_train.sum()), int(is_test.sum()), *errors)
                )
    assert len(expected) == 4
    actual_df = price_models.walk_forward_forecast(price_models.training_table(bars))
    assert_same_rows(actual_df, expected, tolerance=1e-6)


def test_sentiment_return_model_matches_ordinary_least_squares(spark):
    closes = np.array(random_walk(40, 5))
    net_sentiment = np.random.default_rng(6).uniform(-1, 1, 40)
    scores_by_tag = {
        "$A": net_sentiment,
        "$STEADY": [0.1] * 40,
        "$QUIET": net_sentiment[:15],
    }
    price_rows = [
        row
        for tag in scores_by_tag
        for row in make_price_series(tag[1:], closes.tolist())
    ]
    sentiment_rows = [
        (tag, day(n), score)
        for tag, scores in scores_by_tag.items()
        for n, score in enumerate(scores)
    ]

    actual_df = fit_mood_return_model(
        build_price_bars(table(spark, "price_rows", price_rows)),
        table(spark, "cashtag string, post_day date, net double", sentiment_rows),
    )

    returns = closes[1:] / closes[:-1] - 1
    x = np.column_stack([np.ones(38), net_sentiment[1:-1], returns[:-1]])
    y = returns[1:]
    weights = np.linalg.lstsq(x, y)[0]
    r_squared = float(1 - np.mean((x @ weights - y) ** 2) / y.var())
    assert_same_rows(
        actual_df,
        [("A", 38, *weights.tolist(), r_squared), ("STEADY", 38, *[None] * 4)],
    )
