"""SentencePiece encoding and decoding, with source byte offsets for every piece.

Text is normalised here to track its alignment. SentencePiece then segments only the distinct
normalised words of each slice, and piece boundaries are mapped back through the alignment.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from marketlens.llm.arrays import counts_to_offsets, concat_ranges
from marketlens.llm.batches import (
    Columns,
    BatchFunction,
    from_slices,
    text_or_empty,
    with_struct_fields,
)
from marketlens.llm.normalization import SPACE_MARK, Normalizer

# The model is serialised to every task. The largest public models are a few megabytes.
MAX_MODEL_BYTES = 64 << 20

# SentencePiece is fastest on inputs of roughly this many words.
WORDS_PER_CALL = 32

ENCODED_SCHEMA = "ids array<int>, offsets array<int>"


def read_model(path: str | Path) -> bytes:
    """Read a `.model` file from the submitting machine's local filesystem."""
    if Path(path).stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large to be a SentencePiece model")
    return Path(path).read_bytes()


class SplitModel(NamedTuple):
    """A model split into its `Normalizer` arguments and a segmentation-only model."""

    rules: tuple[bytes, bool, bool]
    segmenter: bytes
    joins_words: bool  # whether any piece spans a word boundary


def split_model(model: bytes) -> SplitModel:
    """Split a serialised model into normalisation rules and a segmenter.

    Raises `ValueError` if the model's settings do not allow alignment to be preserved.
    """
    proto = ModelProto.FromString(model)
    spec = proto.normalizer_spec
    has_user_symbols = any(piece.type == piece.USER_DEFINED for piece in proto.pieces)
    if proto.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
        raise ValueError(
            "Only models that mark spaces at the start of words are supported"
        )
    if has_user_symbols and spec.precompiled_charsmap:
        raise ValueError(
            "User-defined symbols are not supported beside a character map"
        )
    rules = (
        spec.precompiled_charsmap,
        spec.add_dummy_prefix,
        spec.remove_extra_whitespaces,
    )
    joins_words = any(
        SPACE_MARK in piece.piece.lstrip(SPACE_MARK) for piece in proto.pieces
    )
    spec.precompiled_charsmap = b""
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
    return SplitModel(rules, proto.SerializeToString(), joins_words)


class Encoder:
    """Encodes batches of text into token `ids` and source byte `offsets`."""

    def __init__(self, model: SplitModel) -> None:
        self._normalize = Normalizer(*model.rules)
        self._joins_words = model.joins_words
        self._library = processor = SentencePieceProcessor(model_proto=model.segmenter)
        ids = list(range(processor.vocab_size()))
        self._widths = np.where(
            processor.is_byte(ids), 1, _piece_byte_lengths(processor.id_to_piece(ids))
        )

    def __call__(self, texts: pa.Array) -> Columns:
        normalized_texts, alignments = zip(
            *map(self._normalize, texts.cast(pa.large_binary()).to_pylist())
        )
        data = np.frombuffer(b"".join(normalized_texts), np.uint8)
        text_offsets = counts_to_offsets([len(text) for text in normalized_texts])
        is_boundary = self._is_word_start(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _split_at_offsets(data, word_offsets).dictionary_encode()

        ids, byte_lengths, first_piece_indices = self._segment(words.dictionary)
        word_indices = words.indices.to_numpy()
        n_pieces = np.diff(first_piece_indices)[word_indices]
        piece_indices = concat_ranges(first_piece_indices[word_indices], n_pieces)
        id_row_splits = counts_to_offsets(n_pieces)[
            np.searchsorted(word_offsets, text_offsets)
        ].astype(np.int32)
        # Each alignment has an extra entry for the end offset, so advance by 1 after each text.
        positions = counts_to_offsets(
            np.insert(byte_lengths[piece_indices], id_row_splits[1:], 1)
        )[:-1]
        offset_row_splits = id_row_splits + np.arange(
            len(id_row_splits), dtype=np.int32
        )
        return {
            "ids": pa.ListArray.from_arrays(id_row_splits, ids[piece_indices]),
            "offsets": pa.ListArray.from_arrays(
                offset_row_splits, np.concatenate(alignments)[positions]
            ),
        }

    def _is_word_start(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the boundaries no piece can cross, where a run of spaces begins.

        The mask has one entry per byte, plus one for the end of the data.
        """
        is_start = np.zeros(len(data) + 1, bool)
        is_space = data == ord(" ")
        if not self._joins_words:
            is_start[1:-1] = is_space[1:] & ~is_space[:-1]
        return is_start

    def _segment(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the piece ids, their byte lengths, and the index of each word's first piece."""
        word_offsets = counts_to_offsets(pc.binary_length(words).to_numpy())
        data = np.frombuffer(words.buffers()[2], np.uint8, word_offsets[-1])
        # Batch words into one encode call only where no piece could span them.
        is_chunk_boundary = ~self._is_word_start(data)[word_offsets]
        is_chunk_boundary[::WORDS_PER_CALL] = True
        chunks = _split_at_offsets(data, word_offsets[is_chunk_boundary]).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(map(self._library.encode, chunks)), np.int32
        )
        byte_lengths = self._widths[ids]
        if self._library.unk_id() in ids:
            byte_lengths = _piece_byte_lengths(
                chain.from_iterable(map(self._library.encode_as_pieces, chunks))
            )
        return (
            ids,
            byte_lengths,
            np.searchsorted(counts_to_offsets(byte_lengths), word_offsets),
        )


def _piece_byte_lengths(pieces: Iterable[str]) -> np.ndarray:
    return np.array(
        [len(piece.replace(SPACE_MARK, " ").encode()) for piece in pieces], np.int32
    )


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def _build_decoder(model: bytes) -> BatchFunction:
    processor = SentencePieceProcessor(model_proto=model)

    def decode(ids: pa.Array) -> Columns:
        id_lists = ids.to_numpy(zero_copy_only=False)
        return {
            "decoded": [
                "" if row is None else processor.decode(row) for row in id_lists
            ]
        }

    return decode


def with_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Add each text's SentencePiece `ids`, without BOS or EOS tokens, and their `offsets`.

    Piece `i` covers the UTF-8 bytes from `offsets[i]` up to `offsets[i + 1]` of the original text.
    If one character produces several pieces, the last spans it and the others are empty. A null
    or empty text has no ids and one offset. Runs in one pass with no shuffle.
    """
    build_encoder = partial(Encoder, split_model(model))
    return with_struct_fields(
        docs, from_slices(build_encoder, ENCODED_SCHEMA, text_or_empty())
    )


def with_decoded(df: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column. Null or empty `ids` give an empty string."""
    return with_struct_fields(
        df, from_slices(partial(_build_decoder, model), "decoded string", df["ids"])
    )


def with_round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Combine `with_pieces` and `with_decoded`, using one Python worker per task instead of two."""
    model_parts = split_model(model)

    def build_round_trip() -> BatchFunction:
        encode = Encoder(model_parts)
        decode = _build_decoder(model)
        return lambda texts: (encoded := encode(texts)) | decode(encoded["ids"])

    return with_struct_fields(
        docs,
        from_slices(
            build_round_trip, f"{ENCODED_SCHEMA}, decoded string", text_or_empty()
        ),
    )
