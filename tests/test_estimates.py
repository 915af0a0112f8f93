"""Check that sketch- and hash-based approximations stay within their stated error bounds."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from marketlens.operators import correlations
from marketlens.operators.post_activity import estimate_distinct_authors
from marketlens.plans import inputs
from marketlens.plans.posts.queries import approx_frequent_words, word_frequencies
from marketlens.plans.signals.queries import approx_indicator_quantiles, indicator_panel
from marketlens.sources.post_archive import with_post_times
from marketlens.sources.word_lists import build_watchlist
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import day, entry, table

RETURNS_SCHEMA = "symbol string, trade_date date, daily_return double"


def test_distinct_author_estimates_are_within_three_percent(spark, odd_data):
    extra_entries = [entry(-n, author=f"Name{n % 20_000}") for n in range(30_000)] + [
        entry(0, author="")
    ]
    extra_posts = with_post_times(table(spark, "post_archive", extra_entries))
    posts = inputs.posts(spark, odd_data).union(extra_posts)
    authors_by_group = defaultdict(list)
    for cashtag, post_day, author in to_sorted_rows(
        posts, "cashtag", "post_day", "author"
    ):
        if cashtag is not None and post_day is not None:
            for period in [
                ("day", post_day),
                ("month", post_day.replace(day=1)),
                ("all", None),
            ]:
                authors_by_group[cashtag, *period].append(author and author.lower())

    actual = to_sorted_rows(estimate_distinct_authors(posts))

    assert len(actual) == len(authors_by_group)
    for *key, n_entries, n_authors in actual:
        authors = authors_by_group[tuple(key)]
        assert n_entries == len(authors)
        assert n_authors == pytest.approx(len(set(authors) - {None}), rel=0.03)


def test_distinct_author_estimates_ignore_order_and_duplicates(spark):
    entries = [entry(n, author=f"name{n}") for n in range(9000)]
    unique_posts = with_post_times(table(spark, "post_archive", entries)).coalesce(1)
    reversed_duplicates = with_post_times(
        table(spark, "post_archive", entries[::-1] * 2)
    )
    estimates = (
        to_sorted_rows(estimate_distinct_authors(posts), "n_authors")
        for posts in (unique_posts, reversed_duplicates)
    )
    assert next(estimates) == next(estimates)


def test_frequent_words_have_full_recall_and_bounded_count_error(spark, large_data):
    word_counts, totals = Counter(), Counter()
    exact_counts = (
        word_frequencies(spark, large_data).groupBy("sentiment", "word").sum("n_uses")
    )
    for sentiment, word, n_uses in to_sorted_rows(exact_counts):
        word_counts[sentiment, word] = n_uses
        totals[sentiment] += n_uses

    actual = to_sorted_rows(approx_frequent_words(spark, large_data))

    frequent_keys = {
        key for key, n_uses in word_counts.items() if n_uses >= 0.002 * totals[key[0]]
    }
    assert frequent_keys and frequent_keys <= {row[:2] for row in actual}
    for sentiment, word, n_estimate, n_total in actual:
        assert n_total == totals[sentiment]
        assert word_counts[sentiment, word] >= 0.001 * n_total
        assert abs(n_estimate - word_counts[sentiment, word]) <= 0.001 * n_total


def test_quantiles_are_observed_values_with_bounded_rank_error(spark, small_data):
    panel = indicator_panel(spark, small_data).toArrow().to_pandas(date_as_object=False)
    actual = to_sorted_rows(approx_indicator_quantiles(spark, small_data))
    assert len(actual) == panel.trade_date.dt.year.nunique() * 4 * 7
    for year, indicator, pct, n_values, estimate in actual:
        values = panel[panel.trade_date.dt.year == year][indicator].dropna()
        assert len(values) == n_values and (values == estimate).any()
        assert 100 * (values < estimate).mean() <= pct + 0.5
        assert 100 * (values <= estimate).mean() >= pct - 0.5


@pytest.fixture(scope="module")
def market():
    """Generate returns for 300 symbols in 15 sectors, with within-sector correlations around 0.8."""
    rng = np.random.default_rng(3)
    sector_returns = rng.normal(size=(15, 100))
    return {
        f"S{n:03}": sector_returns[n % 15] + rng.normal(0, 0.5, 100) for n in range(300)
    }


def create_returns_df(spark, returns_by_symbol):
    rows = [
        (symbol, day(n), x)
        for symbol in returns_by_symbol
        for n, x in enumerate(returns_by_symbol[symbol])
    ]
    return table(spark, RETURNS_SCHEMA, rows)


def test_hashing_finds_correlated_pairs_with_high_recall_and_no_false_positives(
    spark, market
):
    excluded_series = {
        "CONSTANT": [0.01] * 100,
        "CONSTANT2": [0.01] * 100,
        "THIN": market["S000"][:79],
    }
    partial_series = market["S000"][:80]
    actual = correlations.find_correlated_pairs(
        create_returns_df(spark, market | excluded_series | {"T": partial_series})
    )

    series = market | {"T": np.pad(partial_series, (0, 20))}
    corr_matrix = np.corrcoef(list(series.values()))
    exact_correlations = {
        (a, b): corr_matrix[i, j]
        for (i, a), (j, b) in combinations(enumerate(series), 2)
    }
    expected_pairs = {
        pair: corr for pair, corr in exact_correlations.items() if corr >= 0.8
    }
    actual_pairs = to_sorted_rows(actual, "symbol_a", "symbol_b", "correlation")
    assert len(expected_pairs) >= len(actual_pairs) >= 0.97 * len(expected_pairs) > 500
    assert all(
        corr == pytest.approx(expected_pairs[a, b]) for a, b, corr in actual_pairs
    )


def test_large_group_of_identical_series_yields_each_pair_once(spark, market):
    identical_series = {f"COPY{n:03}": np.sin(np.arange(100)) for n in range(300)}
    actual = correlations.find_correlated_pairs(
        create_returns_df(spark, market | identical_series)
    )
    pairs = to_sorted_rows(
        actual.where("symbol_a LIKE 'COPY%'"), "symbol_a", "symbol_b"
    )
    assert pairs == list(combinations(identical_series, 2))


def test_peers_are_correct_when_watchlist_exceeds_broadcast_threshold(
    spark, market, monkeypatch
):
    monkeypatch.setattr(correlations, "MAX_BROADCAST_SYMBOLS", 0)
    actual = correlations.find_return_peers(
        create_returns_df(spark, market), build_watchlist(spark, ["$S000"])
    )
    ranked_peers = sorted(
        zip(np.corrcoef(list(market.values()))[0].tolist(), market), reverse=True
    )
    expected = [
        ("S000", rank, peer, 100, corr)
        for rank, (corr, peer) in enumerate(ranked_peers)
    ]
    assert_same_rows(actual, expected[1:6])
