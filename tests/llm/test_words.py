"""Test word splitting and batch slicing."""

import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.llm.batches import BATCH_BYTES, map_text_slices, slice_bounds
from marketlens.llm.words import ALPHANUMERIC, split_words

TEXTS_STRATEGY = st.lists(st.text("aZ9 \n\t\x00.É漢 ", max_size=12), max_size=6)


@given(TEXTS_STRATEGY)
def test_words_and_byte_spans_match_regex(texts):
    words = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], ALPHANUMERIC, lower=True
    )
    expected = [
        (i, *match.span(), match.group().lower().decode())
        for i, text in enumerate(texts)
        for match in re.finditer(rb"[0-9A-Za-z\x80-\xFF]+", text.encode())
    ]
    text_indices = words.text_numbers()
    spans = (
        words.starts - words.origins[text_indices],
        words.ends - words.origins[text_indices],
    )
    assert (
        list(zip(text_indices, *spans, words.vocabulary.take(words.codes).to_pylist()))
        == expected
    )


@given(TEXTS_STRATEGY)
def test_slices_cover_every_row_once_and_split_at_byte_limit(texts):
    slices = [
        texts[bounds] for bounds in slice_bounds(pa.array(texts, pa.string()), limit=10)
    ]
    assert [text for part in slices for text in part] == texts
    assert all(len("".join(part[:-1]).encode()) < 10 for part in slices)


def test_spark_limits_arrow_batch_size(spark):
    def get_batch_size(texts):
        return {"n_texts": [len(texts)] * len(texts)}

    docs = spark.range(0, 300, 1, 1).withColumn("text", F.repeat(F.lit("x"), 100_000))
    sizes_df = docs.select(
        map_text_slices(get_batch_size, "n_texts int", limit=1 << 30)["n_texts"].alias(
            "n"
        )
    )
    assert sizes_df.agg(F.max("n")).first()[0] <= BATCH_BYTES / 100_000 + 1


@given(st.lists(st.text("abé漢\x00 ", max_size=30), max_size=5))
def test_stem_hashes_are_equal_iff_stems_are_equal(texts):
    words = [word for text in texts for word in text.split()]
    actual = split_words(pa.array(texts, pa.string())).stem_hashes((2, 4))
    for length, (word_indices, hashes) in zip((2, 4), actual, strict=True):
        assert word_indices.tolist() == [
            i for i, word in enumerate(words) if len(word) > length
        ]
        stems = [words[i][:length] for i in word_indices]
        assert len(set(zip(stems, hashes))) == len(set(stems)) == len(set(hashes))
