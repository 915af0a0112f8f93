"""Test post queries against hand-computed values. All posts are synthetic."""

from datetime import timedelta

from marketlens.jobs.training import train_lexicon
from marketlens.sources.post_archive import with_post_times
from marketlens.sources.tables import table_path
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import NOON, entry, format_post_time, table


def test_daily_sentiment_is_weighted_by_retweets(run_query):
    samples = [("positive", 4), ("negative", None), ("Positive", -3), (None, 0)]
    posts = [
        entry(n, sentiment=label, retweet_count=k)
        for n, (label, k) in enumerate(samples)
    ]
    result_df = run_query(
        "daily_sentiment", post_archive=[*posts, entry(9, created_at="soon")]
    )
    assert to_sorted_rows(result_df) == [("$AAA", NOON.date(), 4, 1, 1, 0, 0.5)]


def test_volume_spike_exceeds_four_times_trailing_24h_mean(run_query):
    hours = [NOON + timedelta(hours=n) for n in [0] * 18 + [24] * 3 + [25] * 3]
    posts = [
        entry(n, created_at=format_post_time(hour)) for n, hour in enumerate(hours)
    ]
    result_df = run_query("post_volume_spikes", post_archive=posts)
    assert to_sorted_rows(result_df) == [
        ("$AAA", NOON, 18, 0, 0, None),
        ("$AAA", hours[-1], 3, 3, 0, 24),
    ]


def test_top_hashtags_ignores_case_and_counts_distinct_posts(run_query):
    posts = [
        entry(1, hashtags=["Z", "z", "", None], sentiment="positive"),
        entry(2, hashtags=["z"], sentiment="negative", post_id=1),
        entry(3, hashtags=list("zabcdefghij")),
    ]
    expected = [("$AAA", rank, tag, 1, 0, 0) for rank, tag in enumerate("abcdefghi", 2)]
    result_df = run_query("top_hashtags", post_archive=posts)
    assert to_sorted_rows(result_df) == [("$AAA", 1, "z", 2, 1, 1), *expected]


def test_top_retweeted_posts_are_ranked_by_latest_entry(run_query):
    posts = [
        entry(n, retweet_count=retweets) for n, retweets in enumerate([99, 5, 7, 5, 5])
    ]
    result_df = run_query(
        "top_retweeted_posts", post_archive=[*posts, entry(9, post_id=0)]
    )
    assert to_sorted_rows(result_df, "place", "post_id") == [(1, 2), (2, 1), (3, 3)]


def test_geo_grid_floors_coordinates_and_drops_invalid_ones(run_query):
    coords = [
        (-0.5, 0),
        (-1, 0.9),
        (90, -180),
        (0, 0),
        (91, 5),
        (float("nan"), 5),
        (5, None),
    ]
    posts = [
        entry(n, latitude=lat, longitude=lon) for n, (lat, lon) in enumerate(coords)
    ]
    posts[0]["sentiment"] = "negative"
    result_df = run_query("geo_sentiment_grid", post_archive=posts)
    assert to_sorted_rows(result_df) == [(-1, 0, 2, 0, 1, -0.5), (90, -180, 1, 0, 0, 0)]


def test_label_agreement_is_normalized_per_language_and_stored_label(run_query):
    samples = [("the gain", "positive"), ("the rest", "positive"), ("gain", "POSITIVE")]
    result_df = run_query(
        "sentiment_label_agreement",
        post_archive=[
            entry(n, title, sentiment=label) for n, (title, label) in enumerate(samples)
        ],
        lexicon=[("gain", 1)],
        language_profiles=[("en", ["the"])],
    )
    assert to_sorted_rows(result_df) == [
        ("en", "positive", "neutral", 1, 0.5),
        ("en", "positive", "positive", 1, 0.5),
        ("unknown", "other", "positive", 1, 1),
    ]


def test_trained_lexicon_can_replace_input_lexicon(spark, run_query, tmp_path):
    samples = [("Zoom zoom stock", "positive")] * 10 + [
        ("slump stock", "negative")
    ] * 10
    samples += [("rare zoom", "negative")] * 2 + [("rare", "positive")] * 2
    posts = [
        entry(n, title, sentiment=label) for n, (title, label) in enumerate(samples)
    ]
    archive_df = with_post_times(table(spark, "post_archive", posts))
    trained_lexicon = train_lexicon(archive_df, table_path(str(tmp_path), "lexicon"))
    expected = [
        ("slump", 0, 10, 1 / 11, -3),
        ("stock", 10, 10, 1.0, 0),
        ("zoom", 10, 2, 11 / 3, 2),
    ]
    assert_same_rows(trained_lexicon, expected)
    labelled_df = run_query(
        "classify_sentiment", post_archive=[entry(1, "zoom, slump, stock")]
    )
    assert to_sorted_rows(labelled_df, "n_matches", "score", "sentiment") == [
        (3, -1, "negative")
    ]


def test_cashtag_links_require_two_shared_posts_and_4_percent_jaccard(run_query):
    tag_to_ids = {
        "$A": range(50),
        "$B": (0, 1),
        "$C": (2, 3, 99),
        "$D": (48, 49),
        "$E": (99,),
    }
    mentions = [(post_id, tag) for tag in tag_to_ids for post_id in tag_to_ids[tag]] + [
        (0, "$B")
    ]
    posts = [
        entry(n, post_id=post_id, cashtag=tag)
        for n, (post_id, tag) in enumerate(mentions)
    ]
    assert to_sorted_rows(run_query("cashtag_co_mentions", post_archive=posts)) == [
        ("$A", "$B", 2, 50, 2, 2 / 50),
        ("$A", "$C", 2, 50, 3, 2 / 51),
        ("$A", "$D", 2, 50, 2, 2 / 50),
        ("$C", "$E", 1, 3, 1, 1 / 3),
    ]
    expected = [
        ("$A", "$A", 3),
        ("$B", "$A", 3),
        ("$C", "$C", 1),
        ("$D", "$A", 3),
        ("$E", "$E", 1),
    ]
    assert to_sorted_rows(run_query("cashtag_groups")) == expected
