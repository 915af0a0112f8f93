"""Count the shingles in each document that appear in no other document.

The incidence matrix is partitioned into column blocks for counting, and the counts are aggregated
in row blocks. Both shuffles use packed arrays with at most one entry per shingle. Each slice emits
a shingle only once, so neither very common shingles nor heavily duplicated texts skew a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import (
    combine_hashes,
    changes,
    build_list_array,
    counts_to_offsets,
)
from marketlens.llm.batches import BATCH_BYTES, map_slices
from marketlens.llm.incidence import build_shingle_matrix
from marketlens.session import n_cores

# Approximate bytes of input text per column block (shingles) and per row block (counts).
COLUMN_BLOCK_BYTES = 8 << 20
ROW_BLOCK_BYTES = 16 << 20

COUNT_COLUMNS = ("n_shingles", "n_unique")


def count_unique_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Count the total (`n_shingles`) and exclusive (`n_unique`) shingles of `text` per `owner`.

    Within a block, shingles are identified by 32-bit fingerprints. A collision makes a shingle look
    shared, so `n_unique` is a close lower bound. Counts are summed for owners with multiple texts.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    n_column_blocks, n_row_blocks = (
        max(math.ceil(n_bytes / block_bytes), n_cores(texts.sparkSession))
        for block_bytes in (COLUMN_BLOCK_BYTES, ROW_BLOCK_BYTES)
    )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _partition_by_column_block(batch, width, n_column_blocks)

    base_schema = "block bigint, owner array<bigint>, n_shingles array<int>"
    packed_schema = (
        f"{base_schema}, n_private array<int>, private binary, common binary"
    )
    cells = map_slices(texts, partition_batches, packed_schema, BATCH_BYTES)
    by_column_block = cells.repartition(n_column_blocks, "block").groupBy("block")
    partial_counts = by_column_block.applyInArrow(
        lambda block: _count(block, n_row_blocks), f"{base_schema}, n_unique array<int>"
    )
    by_row_block = partial_counts.repartition(n_row_blocks, "block").groupBy("block")
    return by_row_block.applyInArrow(
        _sum_counts_by_owner, "owner bigint, n_shingles bigint, n_unique bigint"
    )


def _hash_partition_owners(owners: np.ndarray, n_blocks: int) -> np.ndarray:
    return (
        combine_hashes(owners.view(np.uint64), np.uint64(0)).view(np.int64) % n_blocks
    )


def _partition_by_column_block(
    batch: pa.RecordBatch, width: int, n_blocks: int
) -> pa.RecordBatch:
    """Partition a slice's incidence matrix into column blocks.

    Shingles found in multiple texts of the slice are `common`. The rest are `private` and are
    grouped by owner. Each owner's total shingle count is included in exactly one block.
    """
    matrix = build_shingle_matrix(batch["text"], width)
    owners, owner_indices = np.unique(batch["owner"].to_numpy(), return_inverse=True)
    column_blocks = (matrix.shingles >> 32) % n_blocks
    fingerprints = matrix.shingles.astype(np.uint32)
    is_common = matrix.column_counts() > 1
    column_bits = len(fingerprints).bit_length()

    # A cell is a (block, owner) pair.
    entry_cells = (
        column_blocks[matrix.columns] * len(owners) + owner_indices[matrix.rows]
    )
    private_entries = np.sort(
        (entry_cells << column_bits | matrix.columns)[~is_common[matrix.columns]]
    )
    private_cells = private_entries >> column_bits
    primary_cells = _hash_partition_owners(owners, n_blocks) * len(owners) + np.arange(
        len(owners)
    )
    cells = np.union1d(private_cells[changes(private_cells)], primary_cells)
    n_shingles = np.zeros(len(cells), np.int32)
    n_shingles[np.searchsorted(cells, primary_cells)] = np.bincount(
        owner_indices, matrix.sizes()
    )
    n_private = np.diff(
        np.searchsorted(private_cells, cells), append=len(private_entries)
    )
    common_columns = np.flatnonzero(is_common)
    blocks = np.union1d(cells // len(owners), column_blocks[common_columns])
    block_indices = np.searchsorted(blocks, cells // len(owners))

    def pack_fingerprints(columns: np.ndarray) -> pa.Array:
        offsets = 4 * np.append(
            np.searchsorted(column_blocks[columns], blocks), len(columns)
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(fingerprints[columns]),
        ]
        return pa.Array.from_buffers(pa.binary(), len(blocks), buffers)

    return pa.record_batch(
        {
            "block": blocks,
            "owner": build_list_array(
                block_indices, owners[cells % len(owners)], len(blocks)
            ),
            "n_shingles": build_list_array(block_indices, n_shingles, len(blocks)),
            "n_private": build_list_array(
                block_indices, n_private.astype(np.int32), len(blocks)
            ),
            "private": pack_fingerprints(
                private_entries - (private_cells << column_bits)
            ),
            "common": pack_fingerprints(
                common_columns[np.argsort(column_blocks[common_columns])]
            ),
        }
    )


def _flatten_list_columns(block: pa.Table, *names: str) -> pa.Table:
    return pa.table({name: pc.list_flatten(block[name]) for name in names})


def _count(block: pa.Table, n_row_blocks: int) -> pa.Table:
    """Count each owner's unique shingles in a column block and group the counts by row block."""
    buffers = block["private"].to_pylist() + block["common"].to_pylist()
    fingerprints = np.frombuffer(b"".join(buffers), np.uint32)
    entries = np.sort(
        fingerprints.astype(np.int64) << 31 | np.arange(len(fingerprints))
    )
    is_first = changes(entries >> 31)
    is_unique = np.zeros(len(fingerprints), bool)
    is_unique[entries[is_first & np.roll(is_first, -1)] & 0x7FFFFFFF] = True

    cells = _flatten_list_columns(block, "owner", "n_shingles", "n_private")
    owners, n_shingles, n_private = (column.to_numpy() for column in cells.columns)
    n_unique = np.diff(
        counts_to_offsets(is_unique)[counts_to_offsets(n_private)]
    ).astype(np.int32)
    row_blocks = _hash_partition_owners(owners, n_row_blocks)
    order = np.argsort(row_blocks, kind="stable")
    blocks, block_indices = np.unique(row_blocks[order], return_inverse=True)
    list_arrays = [
        build_list_array(block_indices, values[order], len(blocks))
        for values in (owners, n_shingles, n_unique)
    ]
    return pa.table([blocks, *list_arrays], names=["block", "owner", *COUNT_COLUMNS])


def _sum_counts_by_owner(block: pa.Table) -> pa.Table:
    by_owner = _flatten_list_columns(block, "owner", *COUNT_COLUMNS).group_by(
        "owner", use_threads=False
    )
    return by_owner.aggregate([(name, "sum") for name in COUNT_COLUMNS]).rename_columns(
        ["owner", *COUNT_COLUMNS]
    )
