"""Per-line and per-text counts used as quality signals, computed over a slice of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.llm.arrays import factorize, counts_to_offsets
from marketlens.llm.words import Words, byte_class, split_words

SYMBOLS = byte_class(rb"[#*$%&|<>]")
DIGITS = byte_class(rb"[0-9]")
EXCLAMATIONS = byte_class(rb"!")
# UTF-8 leading bytes of letters, excluding those of the punctuation, arrow and emoji blocks.
LETTERS = byte_class(rb"[A-Za-z\xC3-\xE1\xE3-\xED]")
SENTENCE_ENDS = byte_class(rb"[.?!]")


@dataclass(frozen=True)
class LineStatistics:
    """Statistics for non-blank lines, in input order. Words are split on ASCII whitespace."""

    texts: pa.Array
    owners: np.ndarray  # index of each line's source text
    numbers: (
        np.ndarray
    )  # 0-based line number within the source text, counting blank lines
    counts: dict[str, np.ndarray]  # per-line counts of words, chars, etc.
    n_texts: int

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return np.bincount(self.owners, values, self.n_texts).astype(np.int64)


def compute_line_statistics(texts: pa.Array) -> LineStatistics:
    """Split texts on line feeds and compute the counts for each non-blank line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_ids = pc.list_parent_indices(line_lists).to_numpy()
    words = split_words(lines)
    non_blank = np.flatnonzero(words.counts)
    word_offsets = counts_to_offsets(words.counts)[non_blank]

    word_stats = {
        name: values[words.codes]
        for name, values in _word_character_statistics(words.vocabulary).items()
    }
    word_stats |= _flag_repetitions(words, np.repeat(text_ids, words.counts))
    counts = {
        name: np.add.reduceat(values, word_offsets, dtype=np.int64)
        for name, values in word_stats.items()
    }
    lines = lines.take(non_blank)
    text_ids = text_ids[non_blank]
    line_codes = lines.dictionary_encode().indices.to_numpy()
    counts["words"] = words.counts[non_blank]
    counts["duplicate"] = ~_is_first_occurrence(
        factorize(text_ids * len(lines) + line_codes)
    )
    return LineStatistics(
        lines,
        text_ids,
        non_blank - line_lists.offsets.to_numpy()[text_ids],
        counts,
        len(texts),
    )


def _word_character_statistics(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    """Compute character counts and flags for each vocabulary word."""
    offsets = counts_to_offsets(pc.binary_length(vocabulary).to_numpy())
    utf8_bytes = np.frombuffer(vocabulary.buffers()[2], np.uint8, offsets[-1])

    def count_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(byte_mask[utf8_bytes], offsets[:-1], dtype=np.int32)

    return {
        "chars": pc.utf8_length(vocabulary).to_numpy(),
        "symbols": count_bytes(SYMBOLS),
        "digits": count_bytes(DIGITS),
        "letterless_words": count_bytes(LETTERS) == 0,
        "exclaimed_words": count_bytes(EXCLAMATIONS) > 0,
        "upper_words": pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False),
        "sentence_ends": SENTENCE_ENDS[utf8_bytes[offsets[1:] - 1]],
    }


def _flag_repetitions(words: Words, text_ids: np.ndarray) -> dict[str, np.ndarray]:
    """Flag first occurrences, consecutive repeats and words in repeated trigrams, per text."""
    n_words = len(text_ids)
    text_word_codes = factorize(text_ids * n_words + words.codes)
    repeats_previous = np.zeros(n_words, bool)
    repeats_previous[1:] = text_word_codes[1:] == text_word_codes[:-1]

    # A trigram can repeat only if all of its words do, which prunes most candidates.
    is_repeated = np.bincount(text_word_codes)[text_word_codes] > 1
    starts = np.flatnonzero(
        is_repeated[:-2]
        & is_repeated[1:-1]
        & is_repeated[2:]
        & (text_ids[:-2] == text_ids[2:])
    )
    bigrams = factorize(text_word_codes[starts] * n_words + text_word_codes[starts + 1])
    trigrams = factorize(bigrams * n_words + text_word_codes[starts + 2])
    in_repeated_trigram = np.zeros(n_words, bool)
    in_repeated_trigram[
        starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)
    ] = True
    return {
        "new_words": _is_first_occurrence(text_word_codes),
        "echo_words": repeats_previous,
        "repeat_words": in_repeated_trigram,
    }


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Flag each code's first occurrence. Expects `factorize` codes, numbered by first appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
