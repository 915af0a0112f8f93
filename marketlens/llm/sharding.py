"""Partition a corpus into shards of equal byte size by histogram sort (Kale and Krishnan, 1993).

Rows are ordered by a 62-bit sort key. Each round computes the exact byte count below a set of probe
keys, over a narrow table of keys and sizes, and adds probes only for splitters that have not
converged. The full rows are then shuffled once. Only built-in Spark functions are used.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.batches import temp_column_name
from marketlens.session import materialize

ROW_OVERHEAD_BYTES = 16

# A sort key holds the group hash in its high bits and the within-group row hash in its low bits.
GROUP_BITS, MEMBER_BITS = 38, 24
PROBES_PER_ROUND = 1 << 15

# Large shards are sorted as several key ranges so that the shard count does not limit parallelism.
RANGE_BYTES = 128 << 20
MAX_RANGES = 1 << 16


class SplitPoint(NamedTuple):
    """A sort key with the exact byte and row counts below it."""

    key: int
    n_bytes: int
    n_rows: int


@dataclass
class Splitter:
    """The tightest known bounds on the range boundary that has `target` bytes below it."""

    target: float
    tolerance: float
    low: SplitPoint
    high: SplitPoint

    def best(self) -> SplitPoint:
        """Return the bound closest to the target."""
        return min(
            self.low, self.high, key=lambda point: abs(point.n_bytes - self.target)
        )

    def is_settled(self, max_row_bytes: int) -> bool:
        """Return whether a bound is within tolerance, or the bounds span one row-sized group."""
        is_small = self.high.n_bytes - self.low.n_bytes <= max_row_bytes
        within_tolerance = abs(self.best().n_bytes - self.target) <= self.tolerance
        return within_tolerance or (self._within_group() and is_small)

    def _within_group(self) -> bool:
        return self.low.key >> MEMBER_BITS == (self.high.key - 1) >> MEMBER_BITS

    def probes(self, n_probes: int) -> range:
        """Return evenly spaced keys between the bounds, group-aligned if spanning several groups."""
        alignment = 1 if self._within_group() else 1 << MEMBER_BITS
        step = (
            max((self.high.key - self.low.key) // alignment // n_probes, 1) * alignment
        )
        return range((self.low.key // step + 1) * step, self.high.key, step)


def row_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus a fixed per-row overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )


def shard_by_bytes(
    docs: DataFrame,
    n_shards: int,
    group_by: Sequence[str] = ("text",),
    tolerance: float = 0.001,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Add each row's `size`, 0-based `shard`, and consecutive 0-based `slot` within the shard.

    Groups are ordered pseudo-randomly, independent of the input partitioning. Each shard boundary
    is within `tolerance` times the shard size of its ideal position, or within half the size of the
    largest row. Rows with the same `group_by` values are adjacent, and a group is split only if it
    is larger than the largest row and the tolerance requires it, so nulls, hot keys and duplicate
    rows do not cause skew. With very few rows, some shards are empty.
    """
    row_id_col = temp_column_name()
    key_col = temp_column_name()
    range_col = temp_column_name()
    key = _sort_key(group_by, "doc_id")
    split_points, converged = find_splitters(
        docs, key, n_shards, tolerance, range_bytes
    )
    if not converged:
        # Many rows share a group and doc_id. Break ties with row ids, materialized to stay stable.
        docs = materialize(docs.withColumn(row_id_col, F.monotonically_increasing_id()))
        key = _sort_key(group_by, row_id_col)
        split_points, _ = find_splitters(docs, key, n_shards, tolerance, range_bytes)

    n_ranges = len(split_points) + 1
    range_id = _count_not_above([point.key for point in split_points], F.col(key_col))
    with_ranges = docs.withColumn(key_col, key).withColumn(range_col, range_id)
    range_window = Window.partitionBy(range_col).orderBy(key_col, "doc_id", "text")
    row_offsets = _array_literal([0, *(point.n_rows for point in split_points)])
    first_range_id = F.col(range_col) - F.col(range_col) % (n_ranges // n_shards)
    slot_offset = row_offsets[F.col(range_col)] - row_offsets[first_range_id]
    new_columns = {
        "size": row_size(),
        "shard": (first_range_id / (n_ranges // n_shards)).cast("int"),
        "slot": slot_offset + F.row_number().over(range_window) - 1,
    }
    return (
        with_ranges.repartitionById(n_ranges, range_col)
        .withColumns(new_columns)
        .drop(row_id_col, key_col, range_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`, without another shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _sort_key(group_by: Sequence[str], id_col: str) -> Column:
    group_hash = F.shiftrightunsigned(F.xxhash64(*group_by), 64 - GROUP_BITS)
    member_hash = F.shiftrightunsigned(F.xxhash64(id_col, F.lit(1)), 64 - MEMBER_BITS)
    return F.shiftleft(group_hash, MEMBER_BITS) + member_hash


def find_splitters(
    docs: DataFrame, key: Column, n_shards: int, tolerance: float, range_bytes: int
) -> tuple[list[SplitPoint], bool]:
    """Return split points giving each shard equally many key ranges, and whether all converged."""
    sizes = materialize(docs.select(key.alias("key"), row_size().alias("size")))
    n_rows, n_bytes, max_row_bytes = sizes.agg(
        F.count("*"), F.sum("size"), F.max("size")
    ).first()
    shard_bytes = (n_bytes or 0) / n_shards
    ranges_per_shard = max(
        min(math.ceil(shard_bytes / range_bytes), MAX_RANGES // n_shards), 1
    )
    bounds = SplitPoint(0, 0, 0), SplitPoint(
        1 << GROUP_BITS + MEMBER_BITS, n_bytes or 0, n_rows
    )
    # Split points inside a shard only balance tasks, so they get a looser tolerance.
    tolerances = [tolerance * shard_bytes] + [0.25 * shard_bytes / ranges_per_shard] * (
        ranges_per_shard - 1
    )
    splitters = [
        Splitter(
            i * shard_bytes / ranges_per_shard,
            tolerances[i % ranges_per_shard],
            *bounds,
        )
        for i in range(1, n_shards * ranges_per_shard)
    ]
    while True:
        unconverged = [
            splitter
            for splitter in splitters
            if not splitter.is_settled(max_row_bytes or 0)
        ]
        refinable = [splitter for splitter in unconverged if splitter.probes(2)]
        if not refinable:
            return sorted(splitter.best() for splitter in splitters), not unconverged
        _refine_splitters(sizes, refinable)


def _refine_splitters(sizes: DataFrame, splitters: list[Splitter]) -> None:
    """Compute one histogram and narrow each splitter to the bucket containing its target."""
    probes_per_splitter = max(PROBES_PER_ROUND // len(splitters), 4)
    probes = {
        key
        for s in splitters
        for key in (s.low.key, *s.probes(probes_per_splitter), s.high.key)
    }
    buckets = sizes.groupBy(
        _count_not_above(sorted(probes), F.col("key")).alias("bucket")
    )
    histogram = buckets.agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
    starts = []
    ends = []
    cumulative = SplitPoint(0, 0, 0)
    for _, min_key, max_key, n_bytes, n_rows in sorted(histogram.collect()):
        starts.append(cumulative._replace(key=min_key))
        cumulative = SplitPoint(
            max_key + 1, cumulative.n_bytes + n_bytes, cumulative.n_rows + n_rows
        )
        ends.append(cumulative)
    for splitter in splitters:
        bucket = (
            bisect_right(starts, splitter.target, key=lambda point: point.n_bytes) - 1
        )
        splitter.low, splitter.high = starts[bucket], ends[bucket]


def _array_literal(values: list[int]) -> Column:
    """Build a constant array that enters the query plan as one string literal at any length."""
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def _count_not_above(boundaries: list[int], key: Column) -> Column:
    """Count the sorted `boundaries` that are at most `key`, using binary search."""
    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length() or 1))]
    boundary_array = _array_literal(boundaries)

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(boundary_array, count + step) <= key, count + step
        ).otherwise(count)

    return F.aggregate(F.lit(steps), F.lit(0), advance)
