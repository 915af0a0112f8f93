"""Test encoding, byte spans and decoding against the reference SentencePiece library."""

import hashlib
from functools import cache
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from marketlens.llm import queries
from marketlens.llm.pieces import Encoder, split_model, with_decoded, with_pieces
from marketlens.llm.tables import read_corpus_table
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Whitespace variants, ligatures, combining marks, half-width forms and unknown characters.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\x00\x07 　▁ﬁ½™¨éｶﾞ각漢\U0001fae8",
    "  ",
    "the",
    "Ing",
    "<s>",
    "<0x41>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map(
    "".join
) | st.text(max_size=20)


@cache
def variant(rule, collapse_spaces, dummy_prefix):
    """Return the reference encoder and ours, with one vocabulary and the given normalisation."""
    model = ModelProto.FromString(queries.read_tokenizer())
    if rule:
        normalizer = SentencePieceNormalizer(rule_name=rule)
        model.normalizer_spec.ParseFromString(normalizer.serialized_normalizer_spec())
    model.normalizer_spec.escape_whitespaces = True
    model.normalizer_spec.remove_extra_whitespaces = collapse_spaces
    model.normalizer_spec.add_dummy_prefix = dummy_prefix
    return build_encoders(model)


def build_encoders(model):
    serialized = model.SerializeToString()
    return SentencePieceProcessor(model_proto=serialized), Encoder(
        split_model(serialized)
    )


def assert_same_encoding(reference, encoder, texts):
    for text, ids, offsets in zip(
        texts, *pa.table(encoder(pa.array(texts))).to_pydict().values()
    ):
        expected = reference.encode_as_proto(text).pieces
        assert ids == [piece.id for piece in expected]
        assert list(zip(offsets, offsets[1:])) == [
            (piece.begin, piece.end) for piece in expected
        ]


@pytest.mark.parametrize(
    "rules",
    [
        (None, False, True),
        (None, True, False),
        ("nmt_nfkc_cf", True, True),
        ("nfkc", False, True),
    ],
)
@settings(max_examples=300)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_ids_and_spans_match_sentencepiece(rules, texts):
    assert_same_encoding(*variant(*rules), texts)


def test_unknown_and_multiword_pieces_match_sentencepiece():
    model = ModelProto.FromString(queries.read_tokenizer())
    model.trainer_spec.byte_fallback = False
    del model.pieces[3:259]
    texts = ["one of the \U0001fae8\U0001fae8 few\U0001fae8 of", "the rest"]
    assert_same_encoding(*build_encoders(model), texts)
    model.pieces.add(piece="▁of▁the", score=-1e6)
    assert_same_encoding(*build_encoders(model), texts)


def test_edge_case_rows_round_trip(spark):
    reference = variant(None, False, True)[0]
    model = queries.read_tokenizer()
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(Random(0), 400_000), "x" * 50_000])
    )
    rows.insert(3, rows[3])
    docs = with_conflicting_columns(documents(spark, rows), "ids", "decoded")
    actual = to_sorted_rows(
        with_decoded(with_pieces(docs, model), model), "doc_id", "ids", "decoded"
    )
    encoded = [(doc_id, reference.encode(text or "")) for doc_id, text in rows]
    assert actual == [
        (doc_id, ids, reference.decode(ids) or "") for doc_id, ids in encoded
    ]
    assert with_decoded(with_pieces(documents(spark, []), model), model).collect() == []
    null_ids_df = spark.sql("SELECT CAST(NULL AS array<int>) AS ids")
    assert to_sorted_rows(with_decoded(null_ids_df, model)) == [(None, "")]


def test_query_digests_match_sentencepiece(spark, tiny_data):
    reference = variant(None, False, True)[0]
    expected = []
    for doc_id, text in to_sorted_rows(
        read_corpus_table(spark, tiny_data, "documents"), "doc_id", "text"
    ):
        ids = reference.encode(text)
        hash_inputs = (",".join(map(str, ids)), reference.decode(ids))
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs]
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert to_sorted_rows(queries.token_round_trip(spark, tiny_data)) == expected
