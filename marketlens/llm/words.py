"""Tokenize a batch of texts without creating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from marketlens.llm.arrays import (
    combine_hashes,
    counts_to_offsets,
    counts_to_row_indices,
)


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table marking which of the 256 byte values match `pattern`."""
    return np.array(
        [re.match(pattern, bytes([value])) is not None for value in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# All non-ASCII characters are treated as letters.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in their original order."""

    vocabulary: pa.Array  # distinct words
    codes: np.ndarray  # vocabulary index of each word
    starts: np.ndarray  # start byte offset of each word in the joined texts
    ends: np.ndarray  # exclusive end byte offset of each word
    counts: np.ndarray  # word count of each text
    origins: np.ndarray  # start byte offset of each text in the joined texts

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return counts_to_row_indices(self.counts)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across tasks."""
        encoded_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded_words), np.uint64, len(encoded_words)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self.vocabulary_hashes()[self.codes]

    def stem_hashes(
        self, lengths: Sequence[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, ascending, yield the indices of longer words and their prefix hashes."""
        n_chars = pc.utf8_length(self.vocabulary).to_numpy()
        joined = "".join(self.vocabulary.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        offsets = counts_to_offsets(n_chars)[:-1]
        hashes = np.zeros(len(n_chars), np.uint64)
        for length in range(1, max(lengths) + 1):
            last_chars = code_points.take(offsets + length - 1, mode="clip")
            hashes = combine_hashes(hashes + last_chars, np.uint64(length))
            if length in lengths:
                word_indices = np.flatnonzero((n_chars > length)[self.codes])
                yield word_indices, hashes[self.codes[word_indices]]

    def padded_places(self, padding: int) -> tuple[np.ndarray, int]:
        """Return each word's position in a padded sequence, and the length of that sequence.

        `padding` empty positions around each text keep context windows from reaching another text.
        """
        positions = np.arange(len(self.codes)) + padding * (self.text_numbers() + 1)
        return positions, len(self.codes) + padding * (len(self.counts) + 1)


def find_word_spans(
    texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the joined texts and the byte offsets of word starts, word ends and text bounds."""
    encoded_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    text_offsets = (
        counts_to_offsets(
            np.fromiter(map(len, encoded_texts), np.int64, len(encoded_texts)) + 1
        )
        + 1
    )
    joined = b"\n".join([b"", *encoded_texts, b""])
    is_word_byte = np.frombuffer(joined.translate(word_bytes.tobytes()), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    return joined, boundaries[0::2], boundaries[1::2], text_offsets


def split_words(
    texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False
) -> Words:
    """Tokenize texts into maximal runs of `word_bytes`. `lower` lowercases ASCII letters only."""
    joined, starts, ends, text_offsets = find_word_spans(texts, word_bytes)
    separators = np.flatnonzero(~word_bytes).astype(np.uint8).tobytes()
    word_data = joined.translate(
        bytes(range(256)).lower() if lower else None, separators
    )
    buffers = pa.py_buffer(counts_to_offsets(ends - starts)), pa.py_buffer(word_data)
    encoded = pa.LargeStringArray.from_buffers(
        len(starts), *buffers
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, text_offsets))
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        ends,
        counts,
        text_offsets[:-1],
    )
