"""Compute the word hashes of `split_words(texts, lower=True)` without building a vocabulary.

Nearly all words fit in 16 bytes, for which XXH3 needs only a few multiplications. Vectorizing these
over all words in NumPy is faster than deduplicating the words and calling xxhash on each one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from marketlens.llm.batches import slice_bounds
from marketlens.llm.words import find_word_spans

# Bytes of text per chunk, sized so that the intermediate arrays fit in the CPU cache.
CACHED_TEXT_BYTES = 1 << 17


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the signed hash of each ASCII-lowercased word and the word count of each text."""
    hashes = [np.empty(0, np.uint64)]
    counts = np.empty(len(texts), np.int64)
    for chunk in slice_bounds(texts, CACHED_TEXT_BYTES):
        joined, starts, ends, text_offsets = find_word_spans(texts[chunk])
        hashes.append(_hash_spans(joined.lower(), starts, ends - starts))
        counts[chunk] = np.diff(np.searchsorted(starts, text_offsets))
    return np.concatenate(hashes).view(np.int64), counts


def _hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    for min_size, max_size, hash_func in (
        (1, 3, _hash_up_to_3_bytes),
        (4, 8, _hash_up_to_8_bytes),
        (9, 16, _hash_up_to_16_bytes),
    ):
        indices = np.flatnonzero((sizes >= min_size) & (sizes <= max_size))
        if len(indices):
            hashes[indices] = hash_func(data, starts[indices], sizes[indices])
    indices = np.flatnonzero(sizes > 16)
    spans = zip(starts[indices].tolist(), sizes[indices].tolist())
    hashes[indices] = [
        xxhash.xxh3_64_intdigest(data[start : start + size]) for start, size in spans
    ]
    return hashes


def _read_little_endian(data: bytes, starts: np.ndarray, size: int) -> np.ndarray:
    """Read an unsigned little-endian integer of `size` bytes at each offset in `starts`."""
    strided_view = np.ndarray(len(data) - size + 1, f"<u{size}", data, strides=1)
    return strided_view[starts].astype(np.uint64, copy=False)


def _hash_up_to_3_bytes(
    data: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    first, middle, last = (
        _read_little_endian(data, starts + offset, 1)
        for offset in (0, sizes >> 1, sizes - 1)
    )
    acc = (middle << 24 | first << 16 | sizes.view(np.uint64) << 8 | last) ^ 0x87275A9B
    acc *= 0xC2B2AE3D27D4EB4F
    acc = (acc ^ acc >> 29) * 0x165667B19E3779F9
    return acc ^ acc >> 32


def _hash_up_to_8_bytes(
    data: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    acc = (
        _read_little_endian(data, starts, 4) << 32
        | _read_little_endian(data, starts + sizes - 4, 4)
    ) ^ 0xC73AB174C5ECD5A2
    acc ^= (acc << 49 | acc >> 15) ^ (acc << 24 | acc >> 40)
    acc *= 0x9FB21C651E98DF25
    acc ^= (acc >> 35) + sizes.view(np.uint64)
    acc *= 0x9FB21C651E98DF25
    return acc ^ acc >> 28


def _hash_up_to_16_bytes(
    data: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    first = _read_little_endian(data, starts, 8) ^ 0x6782737BEA4239B9
    last = _read_little_endian(data, starts + sizes - 8, 8) ^ 0xAF56BC3B0996523A
    folded_product = first * last ^ _multiply_high_64(first, last)
    acc = sizes.view(np.uint64) + first.byteswap() + last + folded_product
    acc = (acc ^ acc >> 37) * 0x165667919E3779F9
    return acc ^ acc >> 32


def _multiply_high_64(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of each 128-bit product."""
    (left_high, left_low), (right_high, right_low) = (
        (x >> 32, x & 0xFFFFFFFF) for x in (left, right)
    )
    cross_term = left_high * right_low + (left_low * right_low >> 32)
    return (
        left_high * right_high
        + (cross_term >> 32)
        + (((cross_term & 0xFFFFFFFF) + left_low * right_high) >> 32)
    )
