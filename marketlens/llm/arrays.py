"""NumPy helpers for ragged arrays, where one flat array holds the items of many rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the last row's end offset."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each item in the flat array."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first is always True."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, assigned in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def build_list_array(
    row_indices: np.ndarray, items: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group items into one list per row. The items must be sorted by row index."""
    offsets = counts_to_offsets(np.bincount(row_indices, minlength=n_rows)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, items)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into one 64-bit hash."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    return mixed
