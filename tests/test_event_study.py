"""Check that the event study reads every required bar and shuffles no others. All data is synthetic."""

from datetime import datetime, time

import pytest

from marketlens.operators.mood_studies import event_study
from marketlens.plans.catalog import equivalent_sql
from tests.comparing import assert_same_table, run_sql
from tests.samples import (
    day,
    entry,
    format_post_time,
    make_price_row,
    make_price_series,
    random_walk,
    table,
)
from tests.stages import stages_run

BARS_SCHEMA = "symbol string, trade_date date, adj_close double"
SENTIMENT_SCHEMA = "cashtag string, post_day date, n_posts bigint, net double"


@pytest.mark.parametrize(("reach", "fit_bars"), [(5, 120), (0, 60), (9, 200)])
def test_shuffles_only_bars_in_estimation_and_event_windows(spark, reach, fit_bars):
    closes = {"A": random_walk(1_000, 1), "B": random_walk(1_000, 2)}
    bars = [
        (symbol, day(n), close)
        for symbol in closes
        for n, close in enumerate(closes[symbol])
    ]
    daily_sentiment = table(spark, SENTIMENT_SCHEMA, [("$A", day(500), 3, 1.0)])
    study = event_study(
        table(spark, BARS_SCHEMA, bars),
        daily_sentiment,
        reach=reach,
        fit_bars=fit_bars,
        min_returns=fit_bars,
    )
    with stages_run(spark) as stages:
        assert len(study.collect()) == 2 * reach + 1
    shuffle_record_counts = [stage.shuffleWriteRecords() for stage in stages]
    assert fit_bars + 2 * reach + 1 in shuffle_record_counts and sum(
        shuffle_record_counts
    ) < len(bars)


def test_boundary_events_and_edge_case_rows_match_sql(run_query, tmp_path):
    price_rows = [
        row
        for n in range(3)
        for row in make_price_series("ABC"[n], random_walk(700, n))
    ]
    price_rows[300]["adj_close"] = price_rows[310]["trade_date"] = None
    price_rows += [*price_rows[::7], make_price_row(None, 400, 10)]
    event_days = {
        "$A": [0, 66, 197, 329, 333, 699],
        "$B": [130, 262, 696, 800],
        None: [400],
        "$": [400],
    }
    events = [
        (cashtag, datetime.combine(day(n), time(12)))
        for cashtag in event_days
        for n in event_days[cashtag]
    ]
    posts = [
        entry(
            3 * n + copy_index,
            cashtag=cashtag,
            created_at=format_post_time(event_time),
            sentiment=label,
        )
        for n, ((cashtag, event_time), label) in enumerate(
            zip(events, ["positive", "negative"] * 6)
        )
        for copy_index in range(3)
    ]
    actual = run_query(
        "sentiment_event_study",
        price_rows=price_rows,
        post_archive=posts,
        post_stream=[],
    )
    expected = run_sql(equivalent_sql()["sentiment_event_study"], str(tmp_path))
    assert len(expected) == 22
    assert_same_table(actual, expected)

    assert run_query("sentiment_event_study", post_archive=[]).collect() == []
    assert (
        run_query("sentiment_event_study", price_rows=[], post_archive=posts).collect()
        == []
    )
