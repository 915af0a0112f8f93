"""Test suffix arrays and benchmark overlap against brute-force implementations."""

import hashlib
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketlens.llm import queries
from marketlens.llm.decontamination import (
    drop_contaminated,
    find_longest_matches,
    with_benchmark_overlap,
)
from marketlens.llm.suffix_array import build_suffix_array
from marketlens.llm.tables import read_corpus_table
from tests.comparing import records, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xFF]+", (text or "").encode().lower())


def build_ngram_index(items, ngram_size):
    ngram_index = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - ngram_size, 0) + bool(words)):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    return ngram_index


def compute_ngram_overlap(text, ngram_index):
    words = words_of(text)
    matched_positions = set()
    item_ids = set()
    for ngram_size in set(map(len, ngram_index)):
        for start in range(len(words) - ngram_size + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + ngram_size])):
                matched_positions.update(range(start, start + ngram_size))
                item_ids |= matched_ids
    return len(words), len(matched_positions), sorted(map(str, item_ids - {None}))


def common_prefix_length(left, right):
    pairs = list(zip(left, right))
    return next((i for i, (a, b) in enumerate(pairs) if a != b), len(pairs))


def generate_random_text(rng, max_words):
    return " ".join(
        rng.choices(["a", "B,", "é", "É", "b"], k=rng.randint(1, max_words))
    )


@given(st.lists(st.sampled_from([0, 1, 1 << 29]), max_size=60))
def test_suffixes_are_sorted(tokens):
    tokens = [*tokens, 2]
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert build_suffix_array(np.array(tokens, np.int32)).tolist() == expected


@pytest.mark.parametrize("part_bytes", [1 << 20, 200])
def test_overlap_matches_brute_force_regardless_of_benchmark_partitioning(
    spark, part_bytes
):
    rng = Random(0)
    items = [(item_id, generate_random_text(rng, 9)) for item_id in range(5, 15)]
    items += [(1, None), (2, "..."), (None, "one"), (9, "same line"), items[0]]
    texts = [*EDGE_CASE_TEXTS, *(generate_random_text(rng, 40) for _ in range(150))]
    overlap_df = with_benchmark_overlap(
        documents(spark, texts), documents(spark, items, "item_id"), 4, part_bytes
    )
    expected = [
        (doc_id, *compute_ngram_overlap(text, build_ngram_index(items, 4)))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        to_sorted_rows(overlap_df, "doc_id", "n_words", "n_hit", "item_ids") == expected
    )


def test_locates_quote_at_end_of_long_text(spark):
    quote = "Würde, one two; three four five six seven eight NINE ten"
    text = f"{generate_text(Random(0), 800_000)} {'echo ' * 50_000}({quote})"
    benchmark = documents(spark, [f"Not this: {quote.lower()} nor this"], "item_id")
    (record,) = records(
        with_benchmark_overlap(documents(spark, [text]), benchmark).drop("text")
    )
    (span,) = record["spans"]
    assert text.encode()[span["first_byte"] : span["end_byte"]].decode() == quote
    assert (record["longest_match"], span["first_word"]) == (11, 850_000)


def test_longest_match_per_item_matches_brute_force(spark):
    rng = Random(1)
    texts = [generate_random_text(rng, 30) for _ in range(40)]
    items = [generate_random_text(rng, 12) for _ in range(15)]
    expected = []
    for item_id, item in enumerate(map(words_of, items)):
        neg_length, *location = min(
            (
                -common_prefix_length(item[item_start:], words[doc_start:]),
                item_start,
                doc_id,
                doc_start,
            )
            for doc_id, words in enumerate(map(words_of, texts))
            for item_start in range(len(item))
            for doc_start in range(len(words))
        )
        expected.append((str(item_id), -neg_length, *location))
    benchmark = documents(spark, [*items, "unheard of", None], "item_id")
    docs = documents(spark, [*texts, None]).repartition(3)
    assert to_sorted_rows(find_longest_matches(docs, benchmark)) == sorted(expected)


def test_drop_contaminated_preserves_columns_and_handles_empty_tables(spark):
    docs = documents(spark, ["a secret answer", "fine", (1, "fine"), (None, None)])
    docs = with_conflicting_columns(docs, "contaminated", "spans")
    benchmark = documents(spark, ["Secret answer?"], "item_id")
    assert to_sorted_rows(drop_contaminated(docs, benchmark)) == [
        r for r in to_sorted_rows(docs) if r[0] != 0
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0
    assert find_longest_matches(docs, benchmark.limit(0)).count() == 0


def test_query_matches_brute_force(spark, small_data):
    ngram_index = build_ngram_index(
        to_sorted_rows(read_corpus_table(spark, small_data, "benchmark")), 10
    )
    docs = read_corpus_table(spark, small_data, "documents")
    expected = []
    for doc_id, text in to_sorted_rows(docs, "doc_id", "text"):
        n_words, n_hit, item_ids = compute_ngram_overlap(text, ngram_index)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    assert any(row[-1] for row in expected)
    assert (
        to_sorted_rows(
            queries.benchmark_overlap(spark, small_data).drop("longest_match")
        )
        == expected
    )
