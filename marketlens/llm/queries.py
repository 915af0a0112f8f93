"""Named queries that run the corpus operators on a data directory with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.decontamination import with_benchmark_overlap
from marketlens.llm.jaccard import SimilarityConfig, near_duplicate_groups
from marketlens.llm.line_quality import fit_line_model, with_line_quality
from marketlens.llm.pieces import read_model, with_round_trip
from marketlens.llm.pseudo_likelihood import fit_masked_model, with_pseudo_likelihood
from marketlens.llm.rule_ensemble import fit_quality_rules, with_quality_score
from marketlens.llm.sharding import shard_by_bytes
from marketlens.llm.tables import in_fold, read_corpus_table, read_documents
from marketlens.llm.toxicity import fit_toxicity_model, with_toxicity_score

TOKENIZER_FILE = "piece_bpe_32k.model"
N_SHARDS = 40

# Document columns excluded from the query results.
PAYLOAD_COLUMNS = ("text", "lang", "source", "n_chars")


def read_tokenizer(tokenizer_dir: str | None = None) -> bytes:
    """Read the corpus's SentencePiece model from `tokenizer_dir`, by default `$TOKENIZER_DIR`."""
    return read_model(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _array_digest(column: str) -> Column:
    return F.sha2(F.concat_ws(",", F.col(column).cast("array<string>")), 256)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it has enough content lines to be kept."""
    docs = read_documents(spark, data_dir)
    return with_line_quality(docs, fit_line_model(docs)).drop(
        *PAYLOAD_COLUMNS, "boilerplate_lines"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return with_benchmark_overlap(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _array_digest("item_ids").alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read_documents(spark, data_dir)
    return with_pseudo_likelihood(docs, fit_masked_model(docs)).drop(*PAYLOAD_COLUMNS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 25% of the labels."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(2, 4)
    rules = fit_quality_rules(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = with_quality_score(docs, rules)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 20% of the labels."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = with_toxicity_score(docs, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, digests of its ids and decoded text, and bytes spanned."""
    decoded_df = with_round_trip(read_documents(spark, data_dir), read_tokenizer())
    spanned_bytes = F.element_at("offsets", -1) - F.element_at("offsets", 1)
    return decoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _array_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        spanned_bytes.cast("long").alias("n_spanned_bytes"),
    )


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of equal byte size, and checksum each text after sharding."""
    sharded_df = shard_by_bytes(
        read_corpus_table(spark, data_dir, "documents"), N_SHARDS
    )
    return sharded_df.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with at least 90% Jaccard similarity on three-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(width=3, percent=90)
    )
