"""Topic modelling for posts, fitted per language so that topics do not just separate languages.

Posts are too short to mix topics, so the model is a mixture of unigrams with one topic per post.
Feature hashing bounds the model size without pruning the vocabulary. Expectation-maximisation (EM)
runs over all posts until the likelihood converges. In each iteration, every task accumulates one
count matrix, and only those partial aggregates are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.mood import POLAR_LABELS, net_sentiment, polarity_counts
from marketlens.functions.text import letter_tokens
from marketlens.models import mixtures
from marketlens.operators.labelling import with_language
from marketlens.operators.lists import unlisted
from marketlens.operators.posts import latest_entries
from marketlens.operators.skew import top_per_group
from marketlens.operators.words import MIN_WORD_LENGTH
from marketlens.session import cached, materialize

# Pickle `mixtures` by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(mixtures)

_URL_CASHTAG_MENTION_PATTERN = r"https?://\S+|[$@]\w+"
_POST_KEY = ["post_id", "cashtag"]


def post_topics(
    posts: DataFrame,
    stop_words: DataFrame,
    profiles: DataFrame,
    n_topics: int = 6,
    n_buckets: int = 1 << 20,
    tolerance: float = 1e-3,
    n_top_words: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Fit `n_topics` topics per language in `profiles` and aggregate each cashtag's posts by topic.

    Posts with only stop words and short words get a null topic. `positive_share` and
    `negative_share` are the topic's fractions of the cashtag's positive and negative posts, so the
    topics that drive sentiment are those where the two differ.
    """
    tokenized = materialize(_extract_content_words(posts, stop_words, profiles))
    languages = sorted(
        row.lang for row in tokenized.select("lang").distinct().collect()
    )
    buckets_per_lang = max(n_buckets // max(len(languages), 1), 1)
    language_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )

    def hash_to_bucket(word: Column) -> Column:
        return F.col("language") * buckets_per_lang + F.pmod(
            F.xxhash64(word), F.lit(buckets_per_lang)
        )

    hashed = tokenized.withColumn("language", language_index)
    hashed = hashed.withColumn("buckets", F.transform("words", hash_to_bucket))
    used_buckets = np.sort(
        hashed.select(F.explode("buckets")).distinct().toArrow()[0].to_numpy()
    )
    indexed = hashed.withColumn("numbers", _bucket_indices(used_buckets, "buckets"))
    with cached(indexed):
        training = indexed.select("language", F.col("numbers").alias("words"))
        shape = (n_topics, len(used_buckets) + len(languages))
        initial_counts = np.random.default_rng(seed).gamma(4, size=shape)
        log_probs = _fit_em(
            training, initial_counts, used_buckets // buckets_per_lang, tolerance
        )
        topic = F.when(
            F.size("words") > 0, _most_likely_topic(log_probs, len(used_buckets))
        )
        assignments = materialize(
            indexed.select(*tokenized.columns, topic.alias("topic"))
        )

    by_topic = assignments.groupBy("cashtag", "lang", "topic")
    counts = by_topic.agg(F.count("*").alias("n_posts"), *polarity_counts())
    tag_window = Window.partitionBy("cashtag")
    return counts.join(
        _top_topic_words(assignments, n_top_words), ["lang", "topic"], "left"
    ).select(
        *(
            "cashtag",
            "lang",
            "topic",
            "top_words",
            "n_posts",
            "n_positive",
            "n_negative",
        ),
        net_sentiment().alias("net"),
        *[
            F.try_divide(f"n_{label}", F.sum(f"n_{label}").over(tag_window)).alias(
                f"{label}_share"
            )
            for label in POLAR_LABELS
        ],
    )


def _extract_content_words(
    posts: DataFrame, stop_words: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return `sentiment`, `lang` and `words` per post and cashtag, without stop or short words."""
    entries = latest_entries(
        posts.dropna(subset="cashtag"), _POST_KEY, ["title", "sentiment"]
    )
    tokens = letter_tokens(F.regexp_replace("title", _URL_CASHTAG_MENTION_PATTERN, " "))
    tokenized = entries.select(*_POST_KEY, "sentiment", tokens.alias("words"))
    posts_with_lang = with_language(tokenized, F.col("words"), profiles, _POST_KEY)
    long_words = F.filter("words", lambda word: F.length(word) >= MIN_WORD_LENGTH)
    # Append a null, which matches no stop word, to keep posts whose words are all filtered out.
    exploded = posts_with_lang.withColumn(
        "word", F.explode(F.array_append(long_words, None))
    )
    by_post = unlisted(exploded, "word", stop_words).groupBy(
        *_POST_KEY, "sentiment", "lang"
    )
    return by_post.agg(F.collect_list("word").alias("words")).drop("post_id")


def _bucket_indices(used_buckets: np.ndarray, buckets_col: str) -> Column:
    @F.arrow_udf("array<int>")
    def look_up_indices(post_buckets: pa.Array) -> pa.Array:
        indices = np.searchsorted(used_buckets, post_buckets.values).astype(np.int32)
        return pa.ListArray.from_arrays(post_buckets.offsets, indices)

    return look_up_indices(buckets_col)


def _fit_em(
    posts: DataFrame, counts: np.ndarray, word_languages: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run EM until the log-likelihood gain stops growing and is within the relative `tolerance`."""
    prev_log_likelihood, prev_gain = -np.inf, np.inf
    while True:
        log_probs = mixtures.estimate(counts, word_languages)
        counts, log_likelihood = _expected_counts(posts, log_probs, len(word_languages))
        gain = log_likelihood - prev_log_likelihood
        if gain <= 0 or gain <= min(prev_gain, -tolerance * log_likelihood):
            return mixtures.estimate(counts, word_languages)
        prev_log_likelihood = log_likelihood
        prev_gain = gain


def _expected_counts(
    posts: DataFrame, log_probs: np.ndarray, n_words: int
) -> tuple[np.ndarray, float]:
    n_topics, n_columns = log_probs.shape
    sum_cols = [*(f"topic_{index}" for index in range(n_topics)), "log_likelihood"]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_topics + 1, n_columns))
        for batch in batches:
            counts[-1, 0] += mixtures.accumulate_expected_counts(
                counts, batch, log_probs, n_words
            )
        nonzero_cols = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [nonzero_cols, *counts[:, nonzero_cols]], names=["column", *sum_cols]
        )

    schema = ", ".join(["column bigint", *(f"{name} double" for name in sum_cols)])
    totals = (
        posts.mapInArrow(aggregate_partition, schema)
        .groupBy("column")
        .sum(*sum_cols)
        .toArrow()
    )
    counts = np.zeros((n_topics + 1, n_columns))
    counts[:, totals["column"].to_numpy()] = [
        values.to_numpy() for values in totals.columns[1:]
    ]
    return counts[:-1], counts[-1].sum()


def _most_likely_topic(log_probs: np.ndarray, n_words: int) -> Column:
    @F.arrow_udf("int")
    def predict_topic(language: pa.Array, words: pa.Array) -> pa.Array:
        posts = pa.record_batch({"language": language, "words": words})
        return pa.array(
            mixtures.compute_responsibilities(posts, log_probs, n_words)[0].argmax(
                axis=0
            ),
            pa.int32(),
        )

    return predict_topic("language", "numbers")


def _top_topic_words(assignments: DataFrame, n: int) -> DataFrame:
    """Return each topic's `n` `top_words`, ranked by frequency and exclusivity to the topic."""
    topic_key = ["lang", "topic"]
    word_counts = (
        assignments.select(*topic_key, F.explode("words").alias("word"))
        .groupBy(*topic_key, "word")
        .count()
    )
    word_total = F.sum("count").over(Window.partitionBy("lang", "word"))
    weighted = word_counts.withColumn("weight", F.col("count") ** 2 / word_total)
    top_words = top_per_group(
        weighted, topic_key, [F.desc("weight"), "word"], n, "place"
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy(*topic_key).agg(
        F.array_join(sorted_words, " ").alias("top_words")
    )
