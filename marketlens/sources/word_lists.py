"""Curated reference data: stop words, sentiment lexicon, watchlist and language profiles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import lower_case
from marketlens.sources.tables import SCHEMAS

# Languages with built-in Spark stop word lists, keyed by ISO code.
_SPARK_LANGUAGES = {
    "da": "danish",
    "de": "german",
    "en": "english",
    "es": "spanish",
    "fi": "finnish",
    "fr": "french",
    "hu": "hungarian",
    "it": "italian",
    "nl": "dutch",
    "no": "norwegian",
    "pt": "portuguese",
    "ru": "russian",
    "sv": "swedish",
    "tr": "turkish",
}

# English market sentiment words by score, used until a lexicon has been learned from posts.
_OPINION_WORDS = {
    3: "bullish excellent outstanding skyrocket soar soared soaring soars",
    2: """beat beats boom breakout gain gained gains great love outperform profit profitable rally
        strong surge surged surges undervalued upgrade upgraded win winner""",
    1: "buy good grow growth improve improved optimistic rebound recover rise rises rising solid",
    -1: "bad concern decline dip drop drops fall falling falls risky sell slow worried worry",
    -2: """downgrade downgraded dump hate lawsuit loser loss losses miss missed misses overvalued
        plunge plunged selloff slump underperform weak""",
    -3: "awful bankrupt bankruptcy bearish collapse crash crashed disaster fraud terrible",
}


def decode_stop_words(lines: DataFrame) -> DataFrame:
    """Decode `line_bytes` into distinct lowercase words, skipping invalid UTF-8 bytes."""
    text = F.make_valid_utf8(F.col("line_bytes").cast("string"))
    cleaned_text = F.replace(text, F.lit("\N{REPLACEMENT CHARACTER}"))
    word = lower_case(F.btrim(cleaned_text, F.lit(" \t\r")))
    return lines.select(word.alias("word")).filter(F.col("word") != "").distinct()


def read_stop_word_file(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct stop words from a text file with one word per line."""
    lines = spark.read.text(path, lineSep="\n")
    return decode_stop_words(
        lines.select(F.col("value").cast("binary").alias("line_bytes"))
    )


def default_stop_words(spark: SparkSession, language: str = "english") -> DataFrame:
    """Return Spark's built-in stop words, for use when no file is provided."""
    words = set(StopWordsRemover.loadDefaultStopWords(language))
    return spark.createDataFrame([(word,) for word in words], "word string")


def default_lexicon(spark: SparkSession) -> DataFrame:
    """Return a small English fallback lexicon with `word` and `score` columns."""
    word_scores = [
        (word, score)
        for score, words in _OPINION_WORDS.items()
        for word in words.split()
    ]
    return spark.createDataFrame(word_scores, SCHEMAS["lexicon"])


def default_language_profiles(spark: SparkSession) -> DataFrame:
    """Build language profiles from Spark's built-in stop words."""
    profiles = [
        (code, StopWordsRemover.loadDefaultStopWords(language))
        for code, language in _SPARK_LANGUAGES.items()
    ]
    return spark.createDataFrame(profiles, SCHEMAS["language_profiles"])


def build_watchlist(spark: SparkSession, cashtags: Iterable[str]) -> DataFrame:
    """Build a watchlist DataFrame from a small collection of cashtags."""
    cashtag_array = F.array(*map(F.lit, cashtags)).cast("array<string>")
    return spark.tvf.explode(cashtag_array).toDF("cashtag")
