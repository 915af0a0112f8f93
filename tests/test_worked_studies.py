"""Test filing queries and studies against hand-computed values. All posts are synthetic."""

from datetime import datetime, time
from itertools import accumulate

import pytest

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import (
    CLOSES,
    day,
    entry,
    filing,
    format_post_time,
    make_price_row,
    make_price_series,
)

HEALTHY = (2, 2, 1, 1, 1, 2)
DISTRESSED = (1, 1, 2, 4, 1, 1)

# Sell signals on days 15 and 16 and a buy on day 18. The next close confirms only the first.
WORKED_EXAMPLE_PRICES = make_price_series("A", CLOSES)


def make_archive_entries(*day_labels, **overrides):
    """Build a "$A" archive entry at noon for each (day offset, sentiment label) pair."""
    timestamps = [
        format_post_time(datetime.combine(day(offset), time(12)))
        for offset, _ in day_labels
    ]
    return [
        entry(n, cashtag="$A", created_at=timestamp, sentiment=label, **overrides)
        for n, (timestamp, (_, label)) in enumerate(zip(timestamps, day_labels))
    ]


def returns_to_prices(returns):
    return list(
        accumulate(returns, lambda price, ret: price * (1 + ret), initial=1000.0)
    )


def test_screen_transitions_use_latest_filing_per_year(run_query):
    filings = [
        filing(1, "A", DISTRESSED),
        filing(2, "A", HEALTHY),
        filing(3, "B", HEALTHY),
    ]
    filings += [filing(4, "A", DISTRESSED, fiscal_year=2016)]
    assert to_sorted_rows(run_query("screen_transitions", filings=filings)) == [
        (2015, "healthy", "absent", 1, 0.5),
        (2015, "healthy", "distressed", 1, 0.5),
        (2016, "distressed", "absent", 1, 1),
    ]


def test_equal_ratios_share_a_percentile(run_query):
    cash = {"A": "-0", "B": 0, "C": 2, "D": 6}
    filings = [
        filing(n, symbol, (cash[symbol], "", 1)) for n, symbol in enumerate(cash)
    ]
    assert to_sorted_rows(run_query("ratio_percentile_ranks", filings=filings)) == [
        (symbol, 2015, "cash_ratio", value, 4, n_below / 3, 1)
        for symbol, value, n_below in zip("ABCD", (0, 0, 2, 6), (0, 0, 2, 3))
    ]


def test_signals_join_point_in_time_filings_and_sentiment(run_query):
    amendment = filing(2, "A", DISTRESSED, fiscal_year=2014, filed_on=day(17))
    tables = {
        "price_rows": WORKED_EXAMPLE_PRICES,
        "filings": [filing(1, "A", HEALTHY, filed_on=day(15)), amendment],
        "post_archive": make_archive_entries(
            (15, "negative"), (16, "negative"), (16, "positive")
        ),
    }
    assert to_sorted_rows(run_query("screened_signals", **tables)) == [
        ("A", day(15), -1, None, None, None, None),
        ("A", day(16), -1, 1, 2015, "healthy", 1),
        ("A", day(18), 1, 1, 2015, "healthy", 3),
    ]
    assert to_sorted_rows(run_query("signal_sentiment_outcomes")) == [
        (-1, "healthy", "even", 1, 1, 0, 0),
        (-1, "unfiled", "negative", 1, 1, 1, 1),
        (1, "healthy", "silent", 1, 1, 0, 0),
    ]


def test_forward_returns_require_bar_within_one_week_of_filing(run_query):
    filing_days = {"A": -7, "B": 0, "LONG_AGO": -8, "TOO_LATE": 1}
    tables = {
        "price_rows": [
            row
            for symbol in filing_days
            for row in make_price_series(symbol, range(10, 72))
        ],
        "filings": [
            filing(n, symbol, HEALTHY, filed_on=day(n))
            for symbol, n in filing_days.items()
        ],
    }
    mean = (70 / 10 + 71 / 11) / 2
    result_df = run_query("screen_forward_returns", **tables)
    assert_same_rows(result_df, [(2015, "healthy", 4, 2, 2, mean, mean)])


def test_week_after_filing_starts_on_filing_date(run_query):
    posts = make_archive_entries(
        (-8, "positive"), (-7, "negative"), (0, "positive"), (6, None), (7, "negative")
    )
    filings = [filing(1, "A", HEALTHY)]
    result_df = run_query("filing_sentiment_shift", filings=filings, post_archive=posts)
    assert to_sorted_rows(result_df) == [(1, "A", day(0), "healthy", 1, 2, -1, 0.5)]


def test_predictive_sentiment_correlates_with_next_return(run_query):
    rows = make_price_series("A", [10, 20] * 6)
    posts = make_archive_entries(
        *enumerate(["positive", "negative"] * 6), (0, "positive"), author="Ann"
    )
    result_df = run_query(
        "sentiment_return_correlation", price_rows=rows, post_archive=posts
    )
    assert_same_rows(
        result_df, [("A", -1, 10, 1.0), ("A", 0, 11, -1.0), ("A", 1, 11, 1.0)]
    )
    assert to_sorted_rows(run_query("author_track_record")) == [("ann", 11, 11, 1, 1)]


def test_posts_are_enriched_with_latest_close_and_next_return(run_query):
    rows = [make_price_row("A", 1, 10), make_price_row("A", 5, 15)]
    posts = make_archive_entries((0, None), (1, None), (4, None), (9, None))
    actual = to_sorted_rows(
        run_query("posts_with_prices", price_rows=rows, post_archive=posts)
    )
    between_bars = (day(1), 10, day(5), 1.5)
    expected = [
        (None, None, day(1), None),
        between_bars,
        between_bars,
        (day(5), 15, None, None),
    ]
    assert [row[3:] for row in actual] == expected


def test_event_study_isolates_abnormal_return(run_query):
    # A has a market beta of 2 and B of 0. On day 70, A has a +5% abnormal return and B has -5%.
    returns_a = [0.02, -0.02] * 36
    returns_b = [0.0] * 72
    returns_a[69], returns_b[69] = returns_a[69] + 0.05, -0.05
    rows = make_price_series("A", returns_to_prices(returns_a)) + make_price_series(
        "B", returns_to_prices(returns_b)
    )
    too_early = [(65, "negative")] * 3
    too_few = [(71, "negative")] * 2
    posts = make_archive_entries(
        *[(70, "positive"), (70, None)] * 2, *too_early, *too_few
    )
    actual = to_sorted_rows(
        run_query("sentiment_event_study", price_rows=rows, post_archive=posts)
    )
    assert actual == [
        pytest.approx(
            ("positive", offset, 1, 0.05 * (offset == 0), None, 0.05 * (offset >= 0))
        )
        for offset in range(-5, 3)
    ]
