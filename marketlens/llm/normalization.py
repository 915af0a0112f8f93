"""SentencePiece text normalisation with byte-level alignment to the source text."""

from __future__ import annotations

import numpy as np

# SentencePiece escapes spaces with this marker, so a literal marker in the input is also a space.
SPACE_MARK = "▁"

# Placeholder for a character deleted by a rule. This byte never occurs in valid UTF-8.
DELETED_BYTE = b"\xff"

# A byte array and, for each byte, the offset of its source character.
AlignedText = tuple[np.ndarray, np.ndarray]


class CharacterMap:
    """A model's precompiled replacement rules.

    The binary format is a 32-bit size, a double-array trie of that size keyed by the UTF-8 strings
    to replace, and the null-terminated replacements. Each trie unit stores its label in bits 0 to
    7, an end-of-key flag in bit 8, and its child offset from bit 10 up, multiplied by 256 if bit 9
    is set. A leaf has bit 31 set and stores the offset of its replacement.
    """

    def __init__(self, compiled: bytes) -> None:
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_size // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._ends_key = units & 0x100 > 0
        self._children = np.arange(len(units)) ^ (units >> 10) * np.where(
            units & 0x200, 256, 1
        )
        self._values = units & 0x7FFFFFFF
        self._replacements = compiled[4 + trie_size :]

    def longest_keys(
        self, data: np.ndarray, starts: np.ndarray
    ) -> dict[int, tuple[int, int]]:
        """Find the longest match at each start position with a vectorised trie traversal.

        Returns `{start: (end, replacement offset)}`.
        """
        matches, positions = {}, starts
        nodes = np.zeros_like(starts)
        while len(positions):
            nodes = self._children[nodes] ^ data[positions]
            has_transition = self._labels[nodes] == data[positions]
            starts, positions, nodes = (
                starts[has_transition],
                positions[has_transition] + 1,
                nodes[has_transition],
            )
            is_key = self._ends_key[nodes]
            offsets = self._values[self._children[nodes[is_key]]].tolist()
            matches.update(
                zip(starts[is_key].tolist(), zip(positions[is_key].tolist(), offsets))
            )
            starts, nodes, positions = (
                x[positions < len(data)] for x in (starts, nodes, positions)
            )
        return matches

    def replace(self, data: np.ndarray, alignment: np.ndarray) -> AlignedText:
        """Replace the longest non-overlapping matches from left to right."""
        chunks, alignment_chunks, cursor = [], [], 0
        char_starts = np.flatnonzero(alignment == np.arange(len(data)))
        for start, (end, offset) in sorted(
            self.longest_keys(data, char_starts).items()
        ):
            if start >= cursor:
                replacement = (
                    self._replacements[offset : self._replacements.index(0, offset)]
                    or DELETED_BYTE
                )
                chunks += [data[cursor:start], np.frombuffer(replacement, np.uint8)]
                alignment_chunks += [
                    alignment[cursor:start],
                    np.full(len(replacement), start, np.int32),
                ]
                cursor = end
        chunks.append(data[cursor:])
        alignment_chunks.append(alignment[cursor:])
        return np.concatenate(chunks), np.concatenate(alignment_chunks)


class Normalizer:
    """Applies a model's character map, which may be empty, and its whitespace rules."""

    def __init__(
        self, character_map: bytes, add_dummy_prefix: bool, collapse_spaces: bool
    ) -> None:
        self._map = CharacterMap(character_map) if character_map else None
        self._add_dummy_prefix = add_dummy_prefix
        self._collapse_spaces = collapse_spaces

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and each byte's offset in `text`, followed by an end offset.

        All bytes of a character or replacement map to the start of their source span.
        """
        data = np.frombuffer(text, np.uint8)
        is_char_start = data & 0xC0 != 0x80
        alignment = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * is_char_start
        )
        if self._map:
            data, alignment = self._map.replace(data, alignment)
        prefix_offset = (
            alignment[np.argmax(data != ord(" "))]
            if self._collapse_spaces and text
            else 0
        )
        if self._map:
            data, alignment = (
                data[data != ord(DELETED_BYTE)],
                alignment[data != ord(DELETED_BYTE)],
            )
        if self._collapse_spaces:
            is_space = data == ord(" ")
            is_extra_space = is_space & np.append(True, is_space)[:-1]
            data = data[~is_extra_space]
            alignment = alignment[~is_extra_space]

        normalized = data.tobytes()
        marker = SPACE_MARK.encode()
        if marker in normalized:
            windows = np.lib.stride_tricks.sliding_window_view(data, len(marker))
            marker_starts = np.flatnonzero((windows == list(marker)).all(axis=1))
            alignment = np.delete(
                alignment, (marker_starts[:, None] + np.arange(1, len(marker))).ravel()
            )
            normalized = normalized.replace(marker, b" ")

        alignment = np.append(alignment, np.int32(len(text)))
        if self._add_dummy_prefix and text:
            normalized = b" " + normalized
            alignment = np.append(np.int32(prefix_offset), alignment)
        if self._collapse_spaces:
            normalized = normalized.rstrip(b" ")
        return normalized, alignment[: len(normalized) + 1]
