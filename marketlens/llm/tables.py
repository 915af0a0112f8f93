"""Corpus table schemas and readers, and sampling of labelled training data for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.batches import sample_by_hash, text_or_empty
from marketlens.operators.scans import rebalance_scan
from marketlens.session import broadcast_if_small
from marketlens.sources.tables import read_parquet, table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from `data_dir`."""
    return read_parquet(spark, table_path(data_dir, name), CORPUS_SCHEMAS[name])


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return rebalance_scan(read_corpus_table(spark, data_dir, "documents"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, mod `n_folds`, is `fold`. False if null."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return assigned_fold.eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, limit: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `limit` documents, sampled by id hash.

    Null ids and labels are dropped. Duplicate ids are resolved by taking the mean label and the
    lexicographically smallest text.
    """
    valid_labels = labels.dropna(subset=["doc_id", label])
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg(label).alias("label"))
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = broadcast_if_small(
        sample_by_hash(matched_labels, limit, "doc_id"), limit
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
