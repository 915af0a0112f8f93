"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from marketlens.llm import incidence, jaccard, queries, unique_shingles
from marketlens.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from marketlens.llm.tables import read_corpus_table
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    documents,
    generate_text,
    with_conflicting_columns,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width, 0) + bool(words))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard(rows, similarity):
    shingle_sets = [shingles(text, similarity.width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    n_links = Counter()
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(a & b)
        if n_shared and 100 * n_shared >= similarity.percent * (
            len(a) + len(b) - n_shared
        ):
            n_links.update([i, j])
            if i not in groups[j]:
                groups[i] |= groups[j]
                for member in groups[j]:
                    groups[member] = groups[i]
    group_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return Counter(
        (row[0], len(shingle_sets[i]), group_ids[i], n_links[i])
        for i, row in enumerate(rows)
    )


def edited(rng, text):
    words = text.split()
    start = rng.randrange(len(words))
    words[start : start + rng.randrange(3)] = rng.choices(
        VOCABULARY, k=rng.randint(1, 2)
    )
    return " ".join(words)


def corpus():
    rng = Random(0)
    shared_prefix = generate_text(rng, 40)
    base_text = generate_text(rng, 120)
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(60)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 12))}" for _ in range(60)
    ]
    texts += [edited(rng, base_text) for _ in range(120)] + [
        base_text,
        base_text.upper(),
        f" {base_text}\n",
    ] * 10
    for _ in range(150):
        texts.append(edited(rng, rng.choice([texts[-1], rng.choice(texts)])))
    rng.shuffle(texts)
    rows = list(enumerate([*EDGE_CASE_TEXTS, "ONE", "one  two", *texts]))
    return rows + [
        rows[0],
        rows[20],
        (30, "same id, other text"),
        (None, base_text),
        (None, "no id"),
    ]


def test_shared_shingle_counts_combine_sparse_and_dense_columns(monkeypatch):
    monkeypatch.setattr(incidence, "DENSE_PANEL_COLUMNS", 16)
    texts = [text or "" for _, text in corpus()[:150]]
    shingle_sets = [shingles(text, 2) for text in texts]
    matrix = incidence.build_shingle_matrix(pa.array(texts), 2)
    actual = incidence.count_shared_shingles(matrix, range(90), range(70, 150))
    assert actual.tolist() == [
        [len(a & b) for b in shingle_sets[70:]] for a in shingle_sets[:90]
    ]


def test_unique_shingle_counts_are_exact_across_sparse_blocks(
    spark, monkeypatch, set_conf
):
    monkeypatch.setattr(unique_shingles, "COLUMN_BLOCK_BYTES", 10_000)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    texts = (
        [text or "" for _, text in corpus()]
        + ["a b c d", "a b c d", "b c d e"] * 2
        + ["a b c"]
    )
    shingle_sets = [shingles(text, 3) for text in texts]
    doc_freq = Counter(
        shingle for shingle_set in shingle_sets for shingle in shingle_set
    )
    expected = [
        (i, len(shingle_set), sum(doc_freq[x] == 1 for x in shingle_set))
        for i, shingle_set in enumerate(shingle_sets)
    ]
    counts_df = unique_shingles.count_unique_shingles(
        documents(spark, texts, "owner"), 3
    )
    assert to_sorted_rows(counts_df) == expected


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 90), SimilarityConfig(5, 80), SimilarityConfig(1, 50)],
)
def test_groups_and_link_counts_are_exact_across_blocks(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard, "ROW_BLOCK_BYTES", 40_000)
    groups_df = near_duplicate_groups(documents(spark, corpus()), similarity)
    assert Counter(to_sorted_rows(groups_df)) == brute_force_jaccard(
        corpus(), similarity
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [" ".join(VOCABULARY[:n_words]) for n_words in (100, 90, 80)]
    groups_df = near_duplicate_groups(documents(spark, texts), SimilarityConfig(1, 90))
    assert to_sorted_rows(groups_df) == [(0, 100, 0, 1), (1, 90, 0, 1), (2, 80, 2, 0)]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = Random(1)
    long_text = generate_text(rng, 200_000)
    short_text = generate_text(rng, 80)
    retained_rows = [
        (1, edited(rng, long_text)),
        (3, short_text),
        (4, None),
        (4, None),
        (5, ""),
        (None, "alone"),
    ]
    duplicate_rows = [
        (2, long_text),
        (None, long_text),
        (3, short_text),
        (3, short_text.title()),
    ]
    conflicting_columns = ("row", "member", "owner", "is_open", "digest")
    docs, expected_df = (
        with_conflicting_columns(documents(spark, r), *conflicting_columns)
        for r in (duplicate_rows + retained_rows, retained_rows)
    )
    assert to_sorted_rows(drop_near_duplicates(docs)) == to_sorted_rows(expected_df)


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_data):
    rows = to_sorted_rows(
        read_corpus_table(spark, small_data, "documents"), "doc_id", "text"
    )
    actual = Counter(to_sorted_rows(queries.jaccard_groups(spark, small_data)))
    assert actual == brute_force_jaccard(rows, SimilarityConfig(3, 90))
