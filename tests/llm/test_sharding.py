"""Test histogram sort sharding: balance, contiguous slots, skewed keys and a single shuffle."""

import re
import zlib
from collections import Counter
from random import Random

import pytest

from marketlens.llm import queries
from marketlens.llm.sharding import shard_by_bytes, write_shards
from marketlens.llm.tables import read_corpus_table
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def generate_variable_length_texts(n_texts):
    rng = Random(0)
    return [generate_text(rng, rng.randint(1, 60)) for _ in range(n_texts)]


def assert_balanced(sharded_df, n_shards):
    rows = to_sorted_rows(sharded_df, "shard", "slot", "size")
    counts = Counter(shard for shard, _, _ in rows)
    assert [row[:2] for row in rows] == [
        (s, n) for s in range(n_shards) for n in range(counts[s])
    ]
    sizes = [size for _, _, size in rows]
    tolerance = max(0.001 * sum(sizes) / n_shards, max(sizes) / 2)
    for boundary in range(n_shards):
        cumulative_bytes = sum(size for shard, _, size in rows if shard < boundary)
        assert abs(cumulative_bytes - boundary * sum(sizes) / n_shards) <= tolerance


@pytest.mark.parametrize(
    "rows",
    [
        generate_variable_length_texts(2_000)
        + ["one hot text " * 9] * 1_000
        + EDGE_CASE_TEXTS,
        generate_variable_length_texts(500)
        + [(7, "one repeated row " * 9)] * 400
        + [(None, None)] * 900,
        ["x" * 3_000_000, "few", "rows"],
    ],
    ids=["hot group", "repeated rows", "one huge row"],
)
def test_shards_are_balanced_and_slots_are_contiguous(spark, rows):
    docs = documents(spark, rows)
    sharded_df = shard_by_bytes(docs, 7, range_bytes=20_000)
    assert_balanced(sharded_df, 7)
    assert to_sorted_rows(sharded_df, "doc_id", "text") == to_sorted_rows(docs)


def test_small_groups_stay_in_one_shard_regardless_of_partitioning(spark):
    docs = documents(spark, [f"text {i % 100}" for i in range(300)] + ["long " * 40])
    assignments = to_sorted_rows(
        shard_by_bytes(docs, 9), "text", "shard", "doc_id", "slot"
    )
    assert len({row[:2] for row in assignments}) == 101
    resharded_df = shard_by_bytes(docs.repartition(5), 9)
    assert (
        to_sorted_rows(resharded_df, "text", "shard", "doc_id", "slot") == assignments
    )


def test_rows_are_shuffled_once_and_written_by_shard(spark, output, capsys):
    sharded_df = shard_by_bytes(
        with_conflicting_columns(
            documents(spark, generate_variable_length_texts(50)), "size", "key", "slot"
        ),
        3,
    )
    sharded_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)
    write_shards(sharded_df, output)
    written_df = spark.read.parquet(output)
    assert_balanced(written_df, 3)
    assert set(to_sorted_rows(written_df, "key", "my.notes")) == {("mine", "mine")}


def test_handles_empty_table_and_single_shard(spark):
    assert shard_by_bytes(documents(spark, []), 4).collect() == []
    assert_balanced(shard_by_bytes(documents(spark, EDGE_CASE_TEXTS), 1), 1)


def test_query_assigns_every_document_to_a_shard(spark, small_data):
    sharded_df = queries.byte_shards(spark, small_data)
    assert_balanced(sharded_df, 40)
    rows = to_sorted_rows(
        read_corpus_table(spark, small_data, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in rows
    ]
    assert to_sorted_rows(sharded_df, "doc_id", "size", "text_crc32") == expected
