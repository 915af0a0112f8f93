"""Tests for sentiment and language labelling and flattened index records. The posts are synthetic."""

import json
import math

import pytest

from marketlens.functions.text import letter_tokens
from marketlens.jobs.post_upkeep import export_index_records
from marketlens.operators import labelling
from marketlens.operators.deliveries import labelled_mentions
from marketlens.sources import word_lists
from tests.comparing import read_part_file_lines, to_sorted_rows
from tests.samples import make_delivery, table

LEXICON = [("gain", 2), ("loss", -1), ("hold", 0), ("it's", 3)]


@pytest.fixture(params=["inlined", "joined"])
def either_way(request, monkeypatch):
    """Run a test with both word list lookup strategies: inlined (short lists) and joined (long lists)."""
    if request.param == "joined":
        monkeypatch.setattr(labelling, "MAX_INLINE_WORDS", 1)


def label(spark, label_fn, word_list, texts, *columns):
    input_df = table(spark, "id int, text string", enumerate(texts))
    labelled_df = label_fn(input_df, letter_tokens("text"), word_list, ["id"])
    return [row[1:] for row in to_sorted_rows(labelled_df, "id", *columns)]


def test_sentiment_sums_every_matching_token(spark, either_way):
    cases = {
        "#GAIN!! loss": (2, 1, "positive"),
        "loss gain loss hold": (4, 0, "neutral"),
        "gains, it's " * 5000 + "loss": (1, -1, "negative"),
        None: (0, 0, "neutral"),
    }
    lexicon = table(spark, "lexicon", LEXICON)
    columns = ("n_matches", "score", "sentiment")
    assert label(spark, labelling.with_sentiment, lexicon, cases, *columns) == list(
        cases.values()
    )


def test_language_counts_distinct_words_and_breaks_ties_by_code(spark, either_way):
    profiles = [("xx", ["la", "le", "le", None]), ("en", ["the", "la"]), ("zz", [])]
    cases = {
        "the THE the la le": ("en", 2),
        "le le": ("xx", 1),
        "nothing": ("unknown", 0),
        None: ("unknown", 0),
    }
    profiles = table(spark, "language_profiles", profiles)
    actual = label(spark, labelling.with_language, profiles, cases, "lang", "n_hits")
    assert actual == list(cases.values())


def test_post_is_labelled_once_per_watchlist_cashtag(spark, either_way):
    deliveries = table(
        spark, "post_stream", [make_delivery(1, "$aa $BB $AA gain, not $CCX")]
    )
    watchlist = word_lists.build_watchlist(spark, ["$AA", "$AA", "$bb", "$CC"])
    posts = labelled_mentions(deliveries, watchlist, table(spark, "lexicon", LEXICON))
    assert to_sorted_rows(posts, "cashtag", "score") == [("$AA", 2), ("$BB", 2)]


def test_default_word_lists_label_simple_cases(spark):
    texts = [
        "the shares have soared and they are strong",
        "das ist ein Crash und nicht mehr",
    ]
    lexicon = word_lists.default_lexicon(spark)
    profiles = word_lists.default_language_profiles(spark)
    sentiments = label(spark, labelling.with_sentiment, lexicon, texts, "sentiment")
    assert sentiments == [("positive",), ("negative",)]
    assert label(spark, labelling.with_language, profiles, texts, "lang") == [
        ("en",),
        ("de",),
    ]


def test_index_records_preserve_all_keys_and_full_text(spark, output):
    text = 'gain\n"quoted" \\ \x00 📈'
    complete_delivery = make_delivery(
        1,
        text,
        author={"screen_name": "someone"},
        geo={"latitude": 1.5, "longitude": -2.0},
        entities={
            "hashtags": [{"tag_text": "b"}, None, {"tag_text": None}, {"tag_text": "a"}]
        },
    )
    sparse_delivery = make_delivery(
        2, None, created_at="junk", retweet_count=None, geo={"latitude": math.nan}
    )
    deliveries = table(spark, "post_stream", [complete_delivery, sparse_delivery])

    exported = export_index_records(
        deliveries, table(spark, "lexicon", LEXICON), output
    )

    json_lines = [
        record for _, record in to_sorted_rows(exported, "delivery_id", "record")
    ]
    assert sorted(read_part_file_lines(output)) == sorted(json_lines)
    complete_record, sparse_record = map(json.loads, json_lines)
    assert complete_record == {
        "user": "someone",
        "createdAt": "2017-05-02T12:00:00.000+0000",
        "latitude": 1.5,
        "longitude": -2.0,
        "text": text,
        "retweet": 0,
        "sentiment": "positive",
        "hashtags": ["b", "a"],
    }
    assert sparse_record == dict.fromkeys(complete_record) | {
        "sentiment": "neutral",
        "hashtags": [],
    }
