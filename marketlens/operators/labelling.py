"""Sentiment and language labels from word lists.

Small lists are inlined as hash-set lookups in a single expression, which needs no join, shuffle or
state. Larger lists are joined to the exploded tokens. Sentiment supports streaming in both cases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.mood import score_to_label
from marketlens.operators.lists import with_match_scores

MAX_INLINE_WORDS = 50_000
UNKNOWN_LANGUAGE = "unknown"


def with_sentiment(
    rows: DataFrame, tokens: Column, lexicon: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Score a text's `letter_tokens` and add `n_matches`, `score` and the `sentiment` label.

    The lexicon has one `score` per `word`, and `key` uniquely identifies a row. Negation is ignored.
    """
    words_by_score = _collect_words_if_small(lexicon.select("score", "word"))
    if words_by_score is not None:
        scored = _score_inline(rows, tokens, words_by_score)
    elif rows.isStreaming:
        scored = with_match_scores(rows, tokens, lexicon)
    else:
        matches = _explode_tokens(rows, key, tokens).join(lexicon, "word")
        match_totals = matches.groupBy(*key).agg(
            F.count("*").alias("n_matches"), F.sum("score").alias("score")
        )
        scored = rows.join(match_totals, list(key), "left").fillna(
            0, ["n_matches", "score"]
        )
    return scored.withColumn("sentiment", score_to_label(F.col("score")))


def with_language(
    rows: DataFrame, tokens: Column, profiles: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add `lang`, the profile matching the most distinct tokens, and its match count `n_hits`.

    Ties go to the language code that sorts first. Texts with no matches are labelled "unknown".
    """
    vocabulary = profiles.select(
        "lang", F.explode(F.array_distinct("words")).alias("word")
    )
    words_by_lang = _collect_words_if_small(vocabulary)
    if words_by_lang is not None:
        candidates = [
            _language_sort_key(F.size(_filter_tokens(words)), F.lit(lang))
            for lang, words in words_by_lang.items()
        ]
        fallback = _language_sort_key(F.lit(0), F.lit(UNKNOWN_LANGUAGE))
        best_match = F.array_min(F.array(fallback, *candidates))
        known_tokens = F.array_distinct(_filter_tokens(chain(*words_by_lang.values())))
        ranked = (
            rows.withColumn("tokens", tokens)
            .withColumn("tokens", known_tokens)
            .withColumn("best", best_match)
            .drop("tokens")
        )
    else:
        matches = _explode_tokens(rows, key, F.array_distinct(tokens)).join(
            vocabulary, "word"
        )
        counts = matches.groupBy(*key, "lang").count()
        best_match = F.min(
            _language_sort_key(F.col("count").cast("int"), F.col("lang"))
        )
        ranked = rows.join(
            counts.groupBy(*key).agg(best_match.alias("best")), list(key), "left"
        )
    n_hits = F.coalesce(-F.col("best.minus_hits"), F.lit(0))
    lang = F.when(n_hits > 0, F.col("best.lang")).otherwise(UNKNOWN_LANGUAGE)
    return ranked.withColumns({"lang": lang, "n_hits": n_hits}).drop("best")


def _language_sort_key(n_hits: Column, lang: Column) -> Column:
    """Build a struct that sorts by match count descending, then by language code."""
    return F.struct((-n_hits).alias("minus_hits"), lang.alias("lang"))


def _explode_tokens(rows: DataFrame, key: Sequence[str], tokens: Column) -> DataFrame:
    return rows.select(*key, F.explode(tokens).alias("word"))


def _collect_words_if_small(word_table: DataFrame) -> dict | None:
    """Collect a two-column table's `word`s by its first column, or return None if too large.

    Only words that can match a token are kept, which also makes them safe to quote in SQL.
    """
    matchable = word_table.filter(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"))
    collected = matchable.limit(MAX_INLINE_WORDS + 1).collect()
    if len(collected) > MAX_INLINE_WORDS:
        return None
    words_by_group = defaultdict(list)
    for group, word in sorted(collected):
        words_by_group[group].append(word)
    return words_by_group


def _token_in_sql(words: Iterable[str]) -> str:
    """Build a SQL IN predicate. `Column.isin` would make several JVM calls per word."""
    return "token IN ('" + "', '".join(words) + "')"


def _filter_tokens(words: Iterable[str]) -> Column:
    return F.expr(f"filter(tokens, token -> {_token_in_sql(words)})")


def _score_inline(
    rows: DataFrame, tokens: Column, words_by_score: dict[int, list[str]]
) -> DataFrame:
    terms = [
        f"IF({_token_in_sql(words)}, {score}, 0)"
        for score, words in words_by_score.items()
    ]
    total_score = F.expr(
        f"aggregate(tokens, 0L, (total, token) -> {' + '.join(['total', *terms])})"
    )
    return (
        rows.withColumn("tokens", tokens)
        .withColumn("tokens", _filter_tokens(chain(*words_by_score.values())))
        .withColumns(
            {"n_matches": F.size("tokens").cast("bigint"), "score": total_score}
        )
        .drop("tokens")
    )
