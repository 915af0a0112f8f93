"""Test price and signal queries on small datasets against hand-computed values."""

import math
from datetime import date, datetime

import pytest

from marketlens.jobs.prices import score_saved_models
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import CLOSES, day, make_price_row, make_price_series, table

# Bars 11 to 19 have 4, 4, 4, 3, 1, 0, 2, 5 and 2 votes: sells on 15 and 16, and a buy on 18.
# The close rises after bars 11, 16 and 17.
WORKED_EXAMPLE_PRICES = make_price_series("A", CLOSES)
TRUNCATED_PRICES = make_price_series("C", CLOSES[:17])
LATER_TIMESTAMP = datetime(2017, 4, 2)


def test_signed_volume_compares_across_months_and_counts_flat_as_down(run_query):
    rows = [make_price_row("A", 29 + n, close) for n, close in enumerate([5, 6, 6, 7])]
    rows.append(make_price_row("A", 33, 8, volume=None))
    assert to_sorted_rows(run_query("monthly_signed_volume", price_rows=rows)) == [
        ("A", date(2016, 1, 1), 1, 3100, 0, 3100),
        ("A", date(2016, 2, 1), 3, 3300, 3200, 100),
    ]


def test_resampling_starts_weeks_on_monday_and_ignores_nulls(run_query):
    sunday = make_price_row("A", 2, 10, open_price=None)
    monday = make_price_row("A", 3, 20)
    rows = [sunday, monday, make_price_row("A", 4, 15, adj_close=None)]
    assert to_sorted_rows(run_query("resample_bars", price_rows=rows)) == [
        ("A", "month", day(0), 3, 20, 21, 9, 15, 20, 1200),
        ("A", "week", day(-4), 1, None, 11, 9, 10, 10, 300),
        ("A", "week", day(3), 2, 20, 21, 14, 15, 20, 900),
    ]


def test_upsert_keeps_latest_bar_and_counts_distinct_loads(run_query):
    original_row = make_price_row("A", 0, 10)
    rows = [
        original_row,
        original_row,
        make_price_row("A", 0, 5, fetched_at=LATER_TIMESTAMP),
    ]
    bars_df = run_query("upsert_price_bars", price_rows=rows)
    actual = to_sorted_rows(
        bars_df, "close_price", "fetched_at", "first_fetched_at", "n_loads"
    )
    assert actual == [(5, LATER_TIMESTAMP, original_row["fetched_at"], 2)]


def test_quality_audit_counts_each_issue_type(run_query):
    rows = [
        make_price_row("A", 0, 10),
        make_price_row("A", 0, 11, fetched_at=LATER_TIMESTAMP),
        make_price_row("A", 1, 10, high_price="9", fetched_at=LATER_TIMESTAMP),
        make_price_row("A", 2, 10, low_price=None),
        make_price_row("A", 3, 10, close_price="N/A"),
        make_price_row(" ", 0, 10),
    ]
    assert to_sorted_rows(run_query("price_quality_audit", price_rows=rows)) == [
        (None, 1, 1, 0, 0, 0, 0, 0, 0, None, None),
        ("A", 5, 1, 1, 3, 1, 1, 1, 1, day(0), day(2)),
    ]


def test_gaps_count_only_trading_days(run_query):
    trading_days = {"A": (1, 5), "B": (0, 1, 2, 4)}
    rows = [
        make_price_row(symbol, n, 10)
        for symbol in trading_days
        for n in trading_days[symbol]
    ]
    gaps_df = run_query("missing_trading_days", price_rows=rows)
    assert to_sorted_rows(gaps_df) == [("A", day(2), day(4), 2)]


def test_reconciliation_uses_last_csv_row_per_date(run_query):
    csv_lines = ["02,99,200", "02,10.004,200", "03,11,300", "04,10,7", "06,10,600"]
    csv_text = "\n".join(
        ["Date,Close,Volume", *(f"2016-01-{line}" for line in csv_lines)]
    )
    tables = {
        "price_rows": make_price_series("A", [10] * 5),
        "csv_files": [("A.csv", csv_text)],
    }
    assert to_sorted_rows(run_query("reconcile_price_sources", **tables)) == [
        ("A", day(2), "close_differs", 10, 11, 300, 300),
        ("A", day(3), "volume_differs", 10, 10, 400, 7),
        ("A", day(4), "only_rows", 10, None, 500, None),
        ("A", day(5), "only_files", None, 10, None, 600),
    ]


def test_scoring_uses_latest_valid_model_saved_before_trade_date(spark, output):
    schema = "symbol string, trade_date date, label double, features array<double>"
    examples_df = table(
        spark, schema, [("A", day(n), 5, [1.0] * 11) for n in (0, 1, 5)]
    )
    models = [
        (1, "A", datetime(2016, 1, 1), [1.0] * 11, 0.0),
        (2, "A", datetime(2016, 1, 1), [2.0] * 11, 0.5),
        (3, "A", datetime(2016, 1, 3), [3.0] * 10, 0.0),
        (4, "A", datetime(2016, 1, 3), [math.nan] * 11, 0.0),
        (5, "A", datetime(2016, 1, 3), [3.0] * 11, None),
    ]
    scored_df = score_saved_models(
        examples_df, table(spark, "saved_models", models), output
    )
    actual = to_sorted_rows(scored_df, "trade_date", "model_id", "prediction")
    assert actual == [(day(0), None, None), (day(1), 2, 22.5), (day(5), 2, 22.5)]
    invalid_models_df = spark.read.parquet(f"{output}/unusable_models").dropna(
        subset="fault"
    )
    assert to_sorted_rows(invalid_models_df, "model_id") == [(3,), (4,), (5,)]


def test_rsi_on_changes_votes_only_above_50(run_query):
    balanced = make_price_series("E", [10, 12] + [10] * 8)
    rising = make_price_series("R", range(10, 20))
    assert_same_rows(
        run_query(
            "rsi_on_changes", price_rows=WORKED_EXAMPLE_PRICES[:10] + balanced + rising
        ),
        [("A", day(9), 6.0, 4.0, 60.0, 1), ("E", day(9), 2.0, 2.0, 50.0, 0)]
        + [("R", day(9), 9.0, 0.0, None, 0)],
    )


def test_signals_are_scored_on_the_next_bar(run_query):
    index_df = run_query("next_bar_price_index", price_rows=WORKED_EXAMPLE_PRICES)
    actual = to_sorted_rows(
        index_df, "trade_date", "signal", "label", "spike", "correct", "error"
    )
    assert len(actual) == 8
    assert [row[1:] for row in actual if row[1]] == [
        (-1, -1, 1, 1, 0),
        (-1, 1, -1, 0, -1),
        (1, -1, -1, 0, -1),
    ]
    expected = [("A", 0, 9, 1, 2, 3, 0, 1.0), ("A", 1, 8, 1, 2, 1, 2, 1 / 3)]
    assert_same_rows(run_query("signal_hit_rates"), expected)


def test_indicator_auc_gives_ties_half_weight(run_query):
    expected = [
        ("k", 3, 5, 3.5 / 15),
        ("momentum", 3, 5, 3 / 15),
        ("obv_change", 3, 5, 7 / 15),
    ]
    expected += [("rsi", 2, 4, 1 / 8), ("votes", 3, 5, 4 / 15)]
    assert_same_rows(
        run_query("indicator_auc", price_rows=WORKED_EXAMPLE_PRICES), expected
    )


def test_looser_thresholds_produce_more_buy_signals(run_query):
    rows = to_sorted_rows(
        run_query("signal_threshold_sweep", price_rows=WORKED_EXAMPLE_PRICES)
    )
    metrics_by_thresholds = {row[:4]: row[4:] for row in rows}
    assert len(metrics_by_thresholds) == 36
    assert metrics_by_thresholds[50, 80, 4, 2] == pytest.approx((1, 2, 1, 1 / 3))
    assert metrics_by_thresholds[40, 20, 3, 1] == pytest.approx((5, 0, 1, 1 / 5))


def test_trade_closes_on_next_sell_signal_or_stays_open(run_query):
    trades_df = run_query(
        "signal_trades",
        price_rows=WORKED_EXAMPLE_PRICES + make_price_series("B", [*CLOSES, 80]),
    )
    assert to_sorted_rows(trades_df) == [
        ("A", day(18), None, 104, None, None, 1),
        ("B", day(18), day(20), 104, 80, 80 / 104, 2),
    ]


def test_buy_signal_earns_only_next_day_return(run_query):
    no_position_rows = [
        (day(n), 1, 0, 1.0, 1.0, CLOSES[n] / 99, 1.0) for n in range(12, 19)
    ]
    position_row = (day(19), 1, 1, 102 / 104, 102 / 104, 102 / 99, 102 / 104)
    assert_same_rows(
        run_query("signal_portfolio_backtest", price_rows=WORKED_EXAMPLE_PRICES),
        [*no_position_rows, position_row],
    )


def test_latest_signals_include_streak_length_and_staleness(run_query):
    assert to_sorted_rows(
        run_query("latest_signals", price_rows=WORKED_EXAMPLE_PRICES + TRUNCATED_PRICES)
    ) == [
        ("A", day(19), 102, 2, 0, 1, day(19), 1, 0),
        ("C", day(16), 93, 0, -1, 2, day(15), 0, 3),
    ]


def test_market_breadth_counts_unchanged_closes_separately(run_query):
    actual = to_sorted_rows(
        run_query("market_breadth", price_rows=WORKED_EXAMPLE_PRICES + TRUNCATED_PRICES)
    )
    assert [row[-1] for row in actual] == [2, 4, 4, 2, 0, -2, -1, 0, -1]
    assert actual[0] == (day(11), 2, 2, 0, 0, 0, 0, None, 2)
    assert actual[2][1:] == pytest.approx((2, 0, 0, 2, 0, 0, 100 * 298 / 399, 4))


def test_leaders_and_laggards_break_ties_by_symbol(run_query):
    rows = (
        WORKED_EXAMPLE_PRICES[:12]
        + TRUNCATED_PRICES[:12]
        + make_price_series("B", range(9, 21))
    )
    actual = to_sorted_rows(run_query("momentum_leaders", price_rows=rows))
    assert [row[1:5] for row in actual] == [
        ("laggard", 1, "A", 99 / 96),
        ("laggard", 2, "C", 99 / 96),
        ("laggard", 3, "B", 2),
        ("leader", 1, "B", 2),
        ("leader", 2, "A", 99 / 96),
        ("leader", 3, "C", 99 / 96),
    ]


def test_yearly_return_and_risk_for_two_symbol_market(run_query):
    rows = make_price_series("X", [100, 110, 88]) + make_price_series(
        "Y", [100, 150, 120]
    )
    volatility_scale = math.sqrt(252 / 2)
    expected = [
        ("X", 2016, 2, 0.88, 0.3 * volatility_scale, 0.8, 0.6),
        ("Y", 2016, 2, 1.2, 0.7 * volatility_scale, 0.8, 1.4),
    ]
    assert_same_rows(run_query("yearly_return_risk", price_rows=rows), expected)


def test_single_price_outlier_is_not_detected_as_split(run_query):
    outliers = {"ADJ": (2, {"adj_close": "10"}), "CLOSE": (2, {"close_price": "10"})}
    outliers["LAST"] = (4, {"adj_close": "10"})
    rows = [
        make_price_row(symbol, n, 100, **(overrides if n == outlier_day else {}))
        for symbol, (outlier_day, overrides) in outliers.items()
        for n in range(5)
    ]
    assert to_sorted_rows(run_query("share_splits", price_rows=rows)) == []
