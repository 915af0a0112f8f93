"""Filters based on manually maintained lists, such as a cashtag watchlist or stop words.

Listed values tend to be hot keys, so shuffling by them causes skew. Small lists are therefore
inlined as filters, which can also be pushed down to the scan. Larger lists are joined, leaving
Spark to broadcast them or split the skewed partitions.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import n_cores

MAX_FILTER_VALUES = 2_000

# Salts per word and Arrow groups per core used by `with_match_scores`.
WORD_SALTS = 16
GROUPS_PER_CORE = 32


def listed(df: DataFrame, column: str, lookup: DataFrame) -> DataFrame:
    """Return the rows whose `column` value appears in the same column of `lookup`."""
    is_listed = _build_isin_filter(lookup, column)
    if is_listed is None:
        return df.join(lookup.hint("rebalance"), column, "left_semi")
    return df.filter(is_listed)


def unlisted(df: DataFrame, column: str, lookup: DataFrame) -> DataFrame:
    """Return the rows whose `column` value is null or has no match in `lookup`."""
    is_listed = _build_isin_filter(lookup, column)
    if is_listed is None:
        return df.join(lookup.hint("rebalance"), column, "left_anti")
    return df.filter(~is_listed.eqNullSafe(True))


def filter_by_word_list(df: DataFrame, words: Column, lookup: DataFrame) -> DataFrame:
    """Return the rows whose `words` array contains any `word` in `lookup`. Supports streaming."""
    collected = lookup.limit(MAX_FILTER_VALUES + 1).collect()
    if len(collected) <= MAX_FILTER_VALUES:
        return df.filter(
            F.exists(words, lambda word: word.isin([row.word for row in collected]))
        )
    scored = with_match_scores(df, words, lookup.withColumn("score", F.lit(0)))
    return scored.filter(F.col("n_matches") > 0).select(df.columns)


def with_match_scores(df: DataFrame, words: Column, lexicon: DataFrame) -> DataFrame:
    """Match each row's `words` against a lexicon of any size, adding `n_matches` and total `score`.

    A native Spark aggregation would be stateful on a stream. Instead, each row is regrouped with
    its matches in a grouped Arrow function, which is stateless and runs per micro-batch.
    """
    keyed = df.select(
        F.struct("*").alias("row"), F.expr("uuid()").alias("id"), words.alias("w")
    )
    # Prepend a null placeholder word to carry the original row through the join.
    exploded = keyed.select("row", "id", F.posexplode(F.array_prepend("w", None)))
    token_rows = exploded.select(
        "id",
        F.when(F.col("pos") == 0, F.array("row")).alias("row"),
        F.col("col").alias("word"),
        F.xxhash64("id").alias("hash"),
    )
    salt = F.when(F.isnull("word"), F.col("hash")).otherwise(
        F.pmod("hash", F.lit(WORD_SALTS))
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(WORD_SALTS - 1))).alias("salt")
    salted_lexicon = lexicon.select("word", F.col("score").cast("long"), all_salts)
    joined = token_rows.withColumn("salt", salt).join(
        salted_lexicon, ["word", "salt"], "left"
    )

    def aggregate_scores(table: pa.Table) -> pa.Table:
        source_rows = table.filter(table["row"].is_valid())
        stats = table.group_by("id").aggregate([("score", "count"), ("score", "sum")])
        stats = stats.take(pc.index_in(source_rows["id"], stats["id"]))
        totals = {
            "n_matches": stats["score_count"],
            "score": stats["score_sum"].fill_null(0),
        }
        return pa.table({"row": source_rows["row"], **totals})

    bucket = F.pmod("hash", F.lit(GROUPS_PER_CORE * n_cores(df.sparkSession))).alias(
        "group"
    )
    filtered = joined.dropna(how="all", subset=["row", "score"]).select(
        bucket, "id", "row", "score"
    )
    schema = filtered.select("row", F.col("score").alias("n_matches"), "score").schema
    aggregated = filtered.groupBy("group").applyInArrow(aggregate_scores, schema)
    return aggregated.select(F.inline("row"), "n_matches", "score")


def _build_isin_filter(lookup: DataFrame, column: str) -> Column | None:
    collected = lookup.select(column).limit(MAX_FILTER_VALUES + 1).collect()
    if len(collected) > MAX_FILTER_VALUES:
        return None
    return F.col(column).isin([value for (value,) in collected])
