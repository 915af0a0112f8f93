"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Every stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the input table directory. Both classifiers are trained on the labelled documents in `sf_dir`,
so their training data is independent of upstream filtering.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.decontamination import drop_contaminated
from marketlens.llm.jaccard import SimilarityConfig, drop_near_duplicates
from marketlens.llm.pieces import with_pieces
from marketlens.llm.queries import read_tokenizer
from marketlens.llm.rule_ensemble import drop_low_quality, fit_quality_rules
from marketlens.llm.tables import read_corpus_table, read_documents
from marketlens.llm.toxicity import drop_toxic, fit_toxicity_model
from marketlens.session import build_session, scratch_folder


def _read_training_tables(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return [read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rule ensemble classifies as low quality."""
    return drop_low_quality(
        docs, fit_quality_rules(*_read_training_tables(spark, sf_dir))
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model."""
    return drop_toxic(docs, fit_toxicity_model(*_read_training_tables(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity over five-word shingles."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark text."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding token `ids`, their byte `offsets` and `n_tokens`."""
    encoded = with_pieces(docs, read_tokenizer())
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_quotes),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`.

    Each stage is checkpointed as Parquet under `output` (by default a new shared scratch directory)
    and read back, so losing an executor only reruns tasks from the current stage.
    """
    output_dir = output or scratch_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder, which gets the result of every stage"
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output)
