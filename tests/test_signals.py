"""Test bars, indicators and signals against hand-computed values and Python reference code."""

import random
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.functions.votes import SignalThresholds
from marketlens.models.price_models import training_table
from marketlens.operators import signals
from marketlens.operators.bars import cap_history, validate_price_rows, build_price_bars
from marketlens.operators.smoothing import smoothed_rsi
from marketlens.operators.splits import adjust_bars, find_splits
from tests.comparing import assert_same_rows, records, to_sorted_rows
from tests.samples import (
    CLOSES,
    day,
    make_price_row,
    make_price_series,
    random_walk,
    table,
)

# Bar 12 crosses 100, bar 13 is flat, and bar 17 has zero momentum. Columns: bar number, lowest
# low, highest high, moving average, on-balance volume, RSI, %K, votes, signal and label.
WORKED_EXAMPLE_SIGNALS = [
    (11, 94, 100, 96.9, 2300, None, 83.3333, "11011", 0, 1),
    (12, 95, 102, 97.3, 3600, None, 85.7143, "11011", 0, 1),
    (13, 96, 102, 97.8, 2200, 74.6867, 83.3333, "01111", 0, -1),
    (14, 97, 102, 98.0, 700, 59.7194, 60.0, "01101", 0, -1),
    (15, 93, 102, 97.7, -900, 50.2530, 11.1111, "00100", -1, -1),
    (16, 92, 102, 97.4, -2600, 43.4402, 10.0, "00000", -1, -1),
    (17, 92, 102, 97.4, -800, 50.3201, 30.0, "10100", 0, 1),
    (18, 92, 105, 98.2, 1100, 56.1582, 92.3077, "11111", 1, 1),
    (19, 92, 105, 98.7, -900, 44.8819, 76.9231, "01001", 0, -1),
]


def create_bars_df(spark, price_rows):
    return build_price_bars(table(spark, "price_rows", price_rows))


def test_signals_match_worked_example(spark):
    actual_df = signals.with_signals(
        create_bars_df(spark, make_price_series("A", CLOSES))
    ).orderBy("trade_date")
    for row, expected in zip(records(actual_df), WORKED_EXAMPLE_SIGNALS, strict=True):
        values = [
            row[name] for name in "bar_no lowest_low highest_high ma obv rsi k".split()
        ]
        votes = "".join(str(row[name]) for name in signals.VOTE_COLUMNS)
        assert (*values, votes, row["signal"], row["label"]) == pytest.approx(
            expected, abs=1e-4
        )


def test_flat_series_signals_sell_and_short_series_returns_no_rows(spark):
    constant_fields = {"high_price": "50", "low_price": "50", "volume": "100"}
    flat_rows = [make_price_row("F", n, 50, **constant_fields) for n in range(12)]
    bars_df = create_bars_df(spark, flat_rows + make_price_series("SHORT", CLOSES[:11]))
    assert to_sorted_rows(signals.with_indicators(bars_df), "symbol", "rsi", "k") == [
        ("F", 0, None)
    ]
    scores = to_sorted_rows(
        signals.price_index(bars_df), "obv", "votes", "signal", "correct", "error"
    )
    assert scores == [(-200, 0, -1, 1, 0)]


def test_signals_respect_custom_thresholds(spark):
    thresholds = SignalThresholds(buy_above=3, sell_below=1)
    index_df = signals.price_index(
        create_bars_df(spark, make_price_series("A", CLOSES)), thresholds
    )
    actual = [signal for _, signal in to_sorted_rows(index_df, "trade_date", "signal")]
    assert actual == [1, 1, 1, 0, 0, -1, 0, 1, 0]


def test_truncated_history_index_is_prefix_of_full_index(spark):
    bars_df = create_bars_df(spark, make_price_series("A", random_walk(450, seed=1)))
    truncated_df = create_bars_df(
        spark, make_price_series("A", random_walk(410, seed=1))
    )
    full_index, truncated_index = (
        to_sorted_rows(signals.price_index(df)) for df in (bars_df, truncated_df)
    )
    assert len(full_index) == 439
    assert truncated_index == full_index[:399]
    assert training_table(truncated_df).count() == 393
    assert to_sorted_rows(cap_history(bars_df), "bar_no", "n_cut") == [
        (n, 40) for n in range(10, 410)
    ]


def test_stock_split_is_detected_and_adjusted_signals_are_unchanged(spark):
    unsplit_rows = make_price_series("A", CLOSES)
    split_rows = [dict(row) for row in unsplit_rows]
    for row in split_rows[:14]:
        for price_col in ("open_price", "high_price", "low_price", "close_price"):
            row[price_col] = str(2 * int(row[price_col]))
        row["volume"] = str(int(row["volume"]) // 2)
    split_rows[0]["adj_close"] = split_rows[12]["adj_close"] = split_rows[16][
        "adj_close"
    ] = None

    bars_df = create_bars_df(spark, split_rows)

    assert to_sorted_rows(find_splits(bars_df)) == [("A", day(14), 202, 100, 2)]
    expected_df = signals.price_index(create_bars_df(spark, unsplit_rows))
    assert_same_rows(signals.price_index(adjust_bars(bars_df)), expected_df)


def test_deduplication_keeps_latest_valid_row_and_rejected_rows_keep_raw_values(spark):
    later_fetch_time = datetime(2016, 6, 1)
    price_rows = [
        make_price_row("a", 0, 30),
        make_price_row(" A ", 0, 9, fetched_at=later_fetch_time, open_price="N/A"),
        make_price_row("A", 1, 9),
        make_price_row("A", 1, 10),
        make_price_row("A", 1, 99, fetched_at=later_fetch_time, close_price="1,099"),
        make_price_row("", 2, 5, trade_date="01/03/2016"),
    ]
    bars_df, rejected_df = validate_price_rows(table(spark, "price_rows", price_rows))
    valid_rows = to_sorted_rows(
        bars_df, "symbol", "trade_date", "open_price", "close_price"
    )
    assert valid_rows == [("A", day(0), None, 9), ("A", day(1), 10, 10)]
    assert to_sorted_rows(rejected_df, "close_price", "reason") == [
        ("1,099", "unusable close_price"),
        ("5", "unusable symbol, unusable trade_date"),
    ]


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.integers(2, 9), min_size=14, max_size=40), min_size=3, max_size=8
    )
)
def test_signals_depend_only_on_same_symbol_history(spark, close_series):
    price_rows = [
        row
        for n, closes in enumerate(close_series)
        for row in make_price_series(f"S{n}", closes)
    ]
    shuffled_rows = random.Random(0).sample(price_rows * 2, 2 * len(price_rows))
    full_index = records(signals.price_index(create_bars_df(spark, shuffled_rows)))
    symbol_index = records(
        signals.price_index(
            create_bars_df(spark, make_price_series("S0", close_series[0][:-2]))
        )
    )

    assert len(full_index) == sum(len(closes) - 11 for closes in close_series)
    assert symbol_index and all(row in full_index for row in symbol_index)
    assert all(row["ma_vote"] == row["momentum_vote"] for row in full_index)
    assert all(row["correct"] for row in full_index if row["signal"] == 1)


@pytest.mark.parametrize("batch_size", [7, 10_000])
def test_smoothed_rsi_matches_wilder_smoothing(spark, set_conf, batch_size):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
    closes_by_symbol = {
        "A": random_walk(90, 1),
        "B": random_walk(10, 2),
        "FLAT": [5] * 12,
        "SHORT": [5] * 9,
    }
    expected = []
    for symbol, closes in closes_by_symbol.items():
        gains_losses = np.maximum(np.outer(np.diff(closes), [1, -1]), 0)
        averages = gains_losses[:9].mean(axis=0)
        for bar_no in range(9, len(closes)):
            averages = (
                averages
                if bar_no == 9
                else (8 * averages + gains_losses[bar_no - 1]) / 9
            )
            gain, loss = averages.tolist()
            rsi = 100 * gain / (gain + loss) if gain + loss else None
            expected.append((symbol, day(bar_no), gain, loss, rsi))
    price_rows = [
        row
        for symbol, closes in closes_by_symbol.items()
        for row in make_price_series(symbol, closes)
    ]
    assert_same_rows(smoothed_rsi(create_bars_df(spark, price_rows)), expected)
