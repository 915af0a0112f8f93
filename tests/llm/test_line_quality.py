"""Test line quality: exact base counts and classification of clean and corrupted texts."""

import re
from collections import Counter
from random import Random

from marketlens.llm import queries
from marketlens.llm.line_quality import fit_line_model, with_line_quality
from marketlens.llm.tables import read_corpus_table
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_base_counts_match_plain_python(spark):
    rng = Random(0)
    noise = ["".join(rng.choices("ab é\n#", k=rng.randrange(300))) for _ in range(200)]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *noise, generate_text(rng, 400_000)]))
    rows += [rows[5], (None, "no id")]
    docs = documents(spark, rows)
    scored_df = with_line_quality(docs, fit_line_model(docs, max_examples=50))
    expected = Counter(
        (doc_id, *compute_base_counts(text or "")) for doc_id, text in rows
    )
    assert Counter(to_sorted_rows(scored_df, "doc_id", *COUNT_COLUMNS)) == expected


def test_content_share_determines_whether_document_is_kept(spark):
    rng = Random(1)

    def generate_menu(n_words):
        return " | ".join(generate_text(rng, n_words).split())

    body = generate_text(rng, 200).replace("\n", " ")
    test_texts = [
        f"{generate_menu(6)}\n\n{body}\nAll rights reserved.",
        f"{generate_menu(200)}\n{generate_menu(200)}\n{body}",
        body.upper().replace(" ", "!! "),
        body.replace(" ", "### "),
        generate_text(rng, 20),
    ]
    docs = documents(spark, test_texts + [generate_text(rng, 150) for _ in range(60)])
    model = fit_line_model(docs)
    actual = to_sorted_rows(
        with_line_quality(docs, model), "doc_id", "kept", "boilerplate_lines"
    )
    assert actual[:4] == [
        (0, True, [0, 3]),
        (1, False, [0, 1]),
        (2, False, [0]),
        (3, False, [0]),
    ]
    assert [doc_id for doc_id, is_kept, _ in actual[4:] if not is_kept] == [4]


def test_handles_empty_tables_and_conflicting_columns(spark):
    model = fit_line_model(documents(spark, []))
    assert with_line_quality(documents(spark, []), model).collect() == []
    scored_df = with_line_quality(
        with_conflicting_columns(documents(spark, [None]), "kept", "n_words"), model
    )
    actual = to_sorted_rows(scored_df, "my.notes", "n_words", "kept", "content_share")
    assert actual == [("mine", 0, False, 0.0)]


def test_query_agrees_with_held_out_quality_labels(spark, small_data):
    scored_df = queries.line_quality(spark, small_data).filter("NOT base_failed")
    labelled_df = scored_df.join(
        read_corpus_table(spark, small_data, "labels"), "doc_id"
    )
    confusion_matrix = Counter(to_sorted_rows(labelled_df, "quality", "kept"))
    assert confusion_matrix[0, False] > 20
    assert (
        confusion_matrix[0, True] + confusion_matrix[1, False]
        <= 0.01 * confusion_matrix.total()
    )
