"""Word counts, word clouds and a sentiment lexicon learned from labelled posts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.mood import (
    LABELS,
    POLAR_LABELS,
    has_sentiment_label,
    polarity_counts,
)
from marketlens.functions.statistics import clip
from marketlens.functions.text import (
    letter_tokens,
    lower_case,
    mask_control_chars,
    spaced_words,
)
from marketlens.operators.lists import unlisted
from marketlens.operators.skew import top_per_group

# Minimum word length, maximum words per cloud, and the cloud's font size range.
MIN_WORD_LENGTH = 4
CLOUD_WORDS = 600
SMALLEST_FONT, LARGEST_FONT = 30, 80

_CLOUD_KEY = ("cashtag", "sentiment")


def filter_by_sentiment(posts: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Return entries with a non-null cashtag whose sentiment exactly matches one of `labels`."""
    return posts.filter(F.col("cashtag").isNotNull() & has_sentiment_label(*labels))


def explode_words(
    posts: DataFrame,
    keep_cols: Sequence[str],
    stop_words: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
) -> DataFrame:
    """Tokenise each title into one row per `word`, retaining `keep_cols`.

    Tokens are space-separated and lowercased, with control characters masked and surrounding
    punctuation trimmed. Stop words and tokens shorter than `min_length` are removed.
    """
    words = F.explode(spaced_words(lower_case(mask_control_chars("title")), min_length))
    return unlisted(posts.select(*keep_cols, words.alias("word")), "word", stop_words)


def word_frequencies(
    posts: DataFrame, stop_words: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Count word occurrences per cashtag and sentiment."""
    words = explode_words(filter_by_sentiment(posts, labels), _CLOUD_KEY, stop_words)
    return words.groupBy(*_CLOUD_KEY, "word").agg(F.count("*").alias("n_uses"))


def top_words(frequencies: DataFrame, k: int = CLOUD_WORDS) -> DataFrame:
    """Return the `k` most frequent words per cashtag and sentiment, with their `word_rank`."""
    return top_per_group(
        frequencies, _CLOUD_KEY, [F.desc("n_uses"), "word"], k, "word_rank"
    )


def with_font_sizes(
    frequencies: DataFrame,
    min_size: float = SMALLEST_FONT,
    max_size: float = LARGEST_FONT,
) -> DataFrame:
    """Min-max scale each cloud's counts to a font size `weight`, or `max_size` if all are equal."""
    cloud_window = Window.partitionBy(*_CLOUD_KEY)
    min_uses = F.min("n_uses").over(cloud_window)
    max_uses = F.max("n_uses").over(cloud_window)
    offset = F.try_divide(
        (max_size - min_size) * (F.col("n_uses") - min_uses), max_uses - min_uses
    )
    return frequencies.withColumn(
        "weight", F.coalesce(min_size + offset, F.lit(max_size))
    )


def word_clouds(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Build the positive and negative word cloud data for each cashtag."""
    return with_font_sizes(top_words(word_frequencies(posts, stop_words, POLAR_LABELS)))


def frequent_words(
    posts: DataFrame,
    stop_words: DataFrame,
    support: float = 0.002,
    error: float = 0.001,
) -> DataFrame:
    """Find words with a relative frequency of at least `support` per sentiment, across cashtags.

    Each task keeps a fixed-size frequent-items sketch, so the vocabulary is never shuffled. The
    error of an m-item sketch is at most 3.5/m of the total, regardless of row order. Capping it at
    `error / 2` ensures no frequent word is missed and none below `support - error` is returned.
    """
    max_items_tracked = math.ceil(3.5 / (error / 2))
    top_k = math.ceil(1 / (support - error))
    sketches = (
        explode_words(filter_by_sentiment(posts), ["sentiment"], stop_words)
        .groupBy("sentiment")
        .agg(
            F.expr(f"approx_top_k(word, {top_k}, {max_items_tracked})").alias("top"),
            F.count("*").alias("n_total"),
        )
    )
    estimates = sketches.select(
        "sentiment", F.inline("top").alias("word", "n_estimate"), "n_total"
    )
    return estimates.filter(
        F.col("n_estimate") >= (support - error / 2) * F.col("n_total")
    )


def learn_lexicon(
    posts: DataFrame, min_posts: int = 10, max_score: int = 3
) -> DataFrame:
    """Score words by their log-likelihood ratio between positive and negative posts.

    `posts` must have one row per post. Both document frequencies use Laplace (add-one) smoothing.
    Their ratio is the `lift`, and the score is its base-2 logarithm, rounded and clipped.
    """
    polar_posts = posts.filter(has_sentiment_label(*POLAR_LABELS))
    totals = polar_posts.agg(F.struct(*polarity_counts())).scalar()
    word_counts = (
        polar_posts.select(
            "sentiment",
            F.explode(F.array_distinct(letter_tokens("title"))).alias("word"),
        )
        .groupBy("word")
        .agg(*polarity_counts())
        .filter(F.col("n_positive") + F.col("n_negative") >= min_posts)
    )

    def smooth_frequency(count_col: str) -> Column:
        return (F.col(count_col) + 1) / (F.col("totals")[count_col] + 2)

    return (
        word_counts.withColumn("totals", totals)
        .withColumn(
            "lift", smooth_frequency("n_positive") / smooth_frequency("n_negative")
        )
        .withColumn(
            "score", clip(F.round(F.log2("lift")), -max_score, max_score).cast("int")
        )
        .drop("totals")
    )
