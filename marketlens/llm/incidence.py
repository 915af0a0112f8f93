"""Build and multiply blocks of the sparse document-by-shingle incidence matrix."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from marketlens.llm.arrays import (
    combine_hashes,
    changes,
    counts_to_offsets,
    concat_ranges,
    counts_to_row_indices,
)
from marketlens.llm.words import split_words

# Columns that contribute to more than this fraction of the product's cells use dense multiplication.
DENSITY_THRESHOLD = 1 / 128

# Batch sizes for the dense and sparse paths, to bound memory usage.
DENSE_PANEL_COLUMNS = 2_048
SPARSE_RUN_ENTRIES = 16_384


class IncidenceMatrix(NamedTuple):
    """A binary matrix in coordinate (COO) format, one row per text, sorted by column and then row."""

    rows: np.ndarray
    columns: np.ndarray  # Indices into `shingles`
    shingles: np.ndarray  # 64-bit shingle hash for each column, in ascending order
    n_rows: int

    def sizes(self) -> np.ndarray:
        """Return the number of distinct shingles in each row."""
        return np.bincount(self.rows, minlength=self.n_rows)

    def column_counts(self) -> np.ndarray:
        """Return the number of rows that contain each shingle."""
        return np.bincount(self.columns)

    def row_sets(self) -> list[np.ndarray]:
        """Return the sorted shingle hashes of each row."""
        columns_by_row = np.sort(self.rows << 32 | self.columns).astype(np.int32)
        return np.split(self.shingles[columns_by_row], np.cumsum(self.sizes())[:-1])


def build_shingle_matrix(texts: pa.Array, width: int) -> IncidenceMatrix:
    """Build the incidence matrix of each text's `width`-word shingles.

    A text with at least one word but fewer than `width` yields a single shingle. Words are split on
    ASCII whitespace, with A to Z lowercased.
    """
    words = split_words(texts, lower=True)
    positions, padded_size = words.padded_places(width)
    padded = np.zeros(padded_size, np.uint64)
    padded[positions] = words.hashes()
    hashes = padded[: padded_size - width + 1]
    for shift in range(1, width):
        hashes = combine_hashes(hashes, padded[shift:][: len(hashes)])

    n_shingles = np.maximum(words.counts - width + 1, words.counts > 0)
    text_offsets = counts_to_offsets(words.counts + width)[:-1] + width
    hashes = hashes[concat_ranges(text_offsets, n_shingles)].view(np.int64)
    order = np.argsort(hashes)
    is_new = changes(hashes[order])
    entries = np.sort(
        np.cumsum(is_new) - 1 << 32 | counts_to_row_indices(n_shingles)[order]
    )
    entries = entries[changes(entries)]
    return IncidenceMatrix(
        entries & 0xFFFFFFFF, entries >> 32, hashes[order[is_new]], len(texts)
    )


def hash_shingle_set(shingles: np.ndarray) -> bytes:
    """Return the 128-bit digest of a sorted set of shingles."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def count_shared_shingles(
    matrix: IncidenceMatrix, left: range, right: range
) -> np.ndarray:
    """Count the shingles shared by each pair of rows, as the product `A[left] @ A[right].T`.

    The result is the sum of each column's outer product. Sparse columns are expanded into the cells
    they contribute to. Dense columns, typical of near-duplicate clusters, are multiplied in panels.
    """
    n_columns, operands = len(matrix.shingles), []
    for row_range in (left, right):
        in_range = (matrix.rows >= row_range.start) & (matrix.rows < row_range.stop)
        columns = matrix.columns[in_range]
        counts = np.bincount(columns, minlength=n_columns)
        operands.append((matrix.rows[in_range] - row_range.start, columns, counts))
    (left_rows, left_columns, left_counts), (
        right_rows,
        right_columns,
        right_counts,
    ) = operands
    n_cells = len(left) * len(right)
    is_dense = left_counts * right_counts > DENSITY_THRESHOLD * n_cells

    product = np.zeros((len(left), len(right)), np.int64)
    n_matches = np.where(is_dense, 0, right_counts)[left_columns]
    match_offsets = counts_to_offsets(right_counts)[left_columns]
    for start in range(0, len(left_rows), SPARSE_RUN_ENTRIES):
        batch = slice(start, start + SPARSE_RUN_ENTRIES)
        matched_rows = right_rows[concat_ranges(match_offsets[batch], n_matches[batch])]
        cells = (
            np.repeat(left_rows[batch] * len(right), n_matches[batch]) + matched_rows
        )
        product += np.bincount(cells, minlength=n_cells).reshape(product.shape)

    dense_indices = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    for offset in range(0, n_dense := is_dense.sum(), DENSE_PANEL_COLUMNS):
        width = min(DENSE_PANEL_COLUMNS, n_dense - offset)
        left_panel = _build_dense_panel(
            left_rows, dense_indices[left_columns] - offset, len(left), width
        )
        right_panel = _build_dense_panel(
            right_rows, dense_indices[right_columns] - offset, len(right), width
        )
        product += (left_panel @ right_panel.T).astype(np.int64)
    return product


def _build_dense_panel(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    panel = np.zeros((height, width), np.float32)
    in_panel = (columns >= 0) & (columns < width)
    panel[rows[in_panel], columns[in_panel]] = 1
    return panel


def least_reachable(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node of a small undirected graph with the minimum node in its connected component."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src, dst = src[roots_differ], dst[roots_differ]
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
