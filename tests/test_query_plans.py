"""Test physical plans for shuffle counts, predicate pushdown, and column and partition pruning."""

import re

import pytest

from marketlens.jobs.post_upkeep import write_compacted_archive
from marketlens.operators import scans
from marketlens.operators.posts import REPORT_DAYS, filter_by_time_range
from marketlens.plans import inputs
from marketlens.plans.catalog import named_queries
from marketlens.sources.post_archive import read_post_archive
from marketlens.sources.stages import finished_output_path

# Maximum shuffles per query. Deduplicating bars takes one, and windowing each series takes another.
EXPECTED_SHUFFLE_COUNTS = {
    "load_post_archive": 0,
    "posts_in_range": 0,
    "financial_ratios": 1,
    "daily_sentiment": 1,
    "indicator_panel": 2,
    "next_bar_price_index": 2,
    "model_features": 2,
    "monthly_signed_volume": 2,
    "price_quality_audit": 2,
    "resample_bars": 2,
    "signal_hit_rates": 2,
    "signal_trades": 2,
    "smoothed_rsi": 2,
    "top_retweeted_posts": 2,
    "momentum_leaders": 3,
    "sentiment_return_correlation": 4,
    "sentiment_return_model": 4,
}


@pytest.fixture
def explained(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(spark, tiny_data, explained, monkeypatch):
    """Return a function that explains a query as if its input had enough splits for every core."""
    monkeypatch.setattr(scans, "n_cores", lambda spark: 1)
    return lambda name: explained(named_queries()[name](spark, tiny_data))


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_queries_do_not_exceed_expected_shuffle_count(plan_of, name):
    plan = plan_of(name)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= EXPECTED_SHUFFLE_COUNTS[name]
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "name", ["momentum_leaders", "top_hashtags", "top_retweeted_posts"]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_watchlist_filter_is_pushed_down_to_scan(plan_of):
    assert "PushedFilters: [In(cashtag" in plan_of("posts_in_range")


def test_post_price_join_prunes_text_column_and_parses_dates_once(plan_of):
    plan = plan_of("sentiment_return_correlation")
    assert "title" not in plan
    assert plan.count("MMM dd HH:mm:ss") == 1
    assert len(re.findall(r"try_cast\(trade_date", plan)) == 1


def test_time_range_filter_prunes_date_partitions(spark, tiny_data, output, explained):
    write_compacted_archive(inputs.posts(spark, tiny_data).limit(5), output)
    archive_df = read_post_archive(spark, finished_output_path(spark, output))
    plan = explained(filter_by_time_range(archive_df, REPORT_DAYS))
    assert re.search(r"PartitionFilters: .*post_day#\d+ >= 2017-05-01", plan)
