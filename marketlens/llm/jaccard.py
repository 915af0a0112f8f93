"""Exact Jaccard similarity join on word shingles, implemented as a blocked sparse matrix product.

Given the binary document-by-shingle matrix `A`, `A @ A.T` holds every pairwise intersection size.
Two documents are linked if their similarity meets the threshold. Bounds derived from the set sizes
prune candidates without false negatives:

1. A pass over column blocks counts the shingles unique to each document. Documents with too many
   unique shingles cannot meet the threshold and are pruned.
2. Identical sets are deduplicated, and rows are partitioned into blocks that colocate similar rows.
3. Prefix and length filtering: two rows can link only if they share one of their rarest shingles
   and have similar sizes. A row is sent to a tile (its own block paired with another) only if the
   other block contains such a candidate.
4. Each tile multiplies its rows and discards pairs below the threshold. It emits link counts and a
   spanning forest instead of the pairs, which keeps the output small for near-duplicate clusters.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import concat_ranges
from marketlens.llm.batches import (
    Columns,
    map_text_slices,
    text_or_empty,
    temp_column_name,
)
from marketlens.llm.incidence import (
    least_reachable,
    count_shared_shingles,
    hash_shingle_set,
    build_shingle_matrix,
)
from marketlens.llm.unique_shingles import count_unique_shingles
from marketlens.operators.graphs import connected_components
from marketlens.operators.skew import salted_join
from marketlens.session import broadcast_if_small, materialize, materialize_with_metric

# Target text size per row block. Each row counts as at least MIN_ROW_BYTES, which limits a block
# to roughly 500 rows.
ROW_BLOCK_BYTES = 1 << 20
MIN_ROW_BYTES = 2 << 10

# Sentinel for null ids in join keys. Ids shared by multiple rows are always treated as candidates.
NULL_ID = -(1 << 63)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width and Jaccard threshold.

    Two sets of `width`-word shingles are linked when 100 * intersection >= `percent` * union.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width must be positive, and the percentage from 1 to 100"
            )

    def links(self, overlap, size, other_size):
        """Return whether sets of these sizes that share `overlap` shingles meet the threshold."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def can_link(self, overlap, size):
        """Return whether a set that shares at most `overlap` shingles can meet the threshold."""
        return 100 * overlap >= self.percent * size

    def largest_partner(self, overlap: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set, given at most `overlap` shared shingles."""
        return (100 + self.percent) * overlap // self.percent - size


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `n_links` per row.

    `component_id` is the minimum `doc_id` in the row's connected component. `n_links` counts the
    other rows directly linked to it. A text with fewer words than the shingle width has one
    shingle; a text with no words has none and is never linked. Rows with duplicate or null ids are
    treated as separate documents. `component_id` is null only if all ids in the component are null.
    """
    texts = docs.select("doc_id", "text")
    profile, n_candidates = _profile_documents(texts, similarity)
    singletons = profile.filter(~F.col("is_open")).select(
        "doc_id",
        "n_shingles",
        F.col("doc_id").alias("component_id"),
        F.lit(0).alias("n_links"),
    )
    _, clusters = _cluster_documents(
        _join_candidate_ids(texts, profile, n_candidates, "left_semi"), similarity
    )
    component_id = F.when(F.col("n_links") > 0, F.col("leader.doc_id")).otherwise(
        F.col("doc_id")
    )
    return singletons.union(
        clusters.select("doc_id", "n_shingles", component_id, "n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per `near_duplicate_groups` cluster, leaving its columns unchanged.

    The row with the smallest `doc_id` is kept, nulls last. Rows with no words are always kept.
    """
    profile, n_candidates = _profile_documents(docs, similarity)
    members, clusters = _cluster_documents(
        _join_candidate_ids(docs, profile, n_candidates, "left_semi"), similarity
    )
    duplicates = clusters.filter(
        (F.col("n_links") > 0) & (F.col("member") != F.col("leader.member"))
    )
    deduplicated = members.join(
        duplicates.select("member"), "member", "left_anti"
    ).select("row.*")
    return _join_candidate_ids(docs, profile, n_candidates, "left_anti").union(
        deduplicated
    )


def _doc_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))


def _join_candidate_ids(
    docs: DataFrame, profile: DataFrame, n_candidates: int, how: str
) -> DataFrame:
    """Semi- or anti-join the documents with the ids of near-duplicate candidates."""
    key_column = temp_column_name()
    candidate_ids = profile.filter("is_open").select(_doc_key().alias(key_column))
    return docs.join(
        broadcast_if_small(candidate_ids, n_candidates),
        _doc_key() == F.col(key_column),
        how,
    )


def _profile_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Return `n_shingles` and the candidate flag `is_open` per `doc_id`, plus the candidate count."""
    texts = docs.select(_doc_key().alias("owner"), text_or_empty().alias("text"))
    shingle_counts = count_unique_shingles(texts, similarity.width)
    rows = docs.select(_doc_key().alias("owner"), "doc_id", F.lit(1).alias("n_rows"))
    by_doc = rows.unionByName(shingle_counts, allowMissingColumns=True).groupBy("owner")
    size = F.sum("n_shingles")
    n_unique = F.sum("n_unique")
    is_candidate = (F.sum("n_rows") > 1) | (
        (size > 0) & similarity.can_link(size - n_unique, size)
    )
    profile = by_doc.agg(
        F.max("doc_id").alias("doc_id"),
        size.alias("n_shingles"),
        is_candidate.alias("is_open"),
    )
    return materialize_with_metric(profile.drop("owner"), F.count_if("is_open"))


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Assign each row a `member` id and compute its `n_links` and cluster representative (`leader`).

    Returns the members with their original `row`, and a narrow DataFrame of cluster assignments.
    """

    def compute_signatures(texts: pa.Array) -> Columns:
        shingle_sets = build_shingle_matrix(texts, similarity.width).row_sets()
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [hash_shingle_set(shingles) for shingles in shingle_sets],
            "min_hash": [
                shingles[0] if len(shingles) else 0 for shingles in shingle_sets
            ],
        }

    with_signatures = docs.select(
        F.struct("*").alias("row"),
        map_text_slices(
            compute_signatures, "n_shingles bigint, digest binary, min_hash bigint"
        ).alias("set"),
        F.monotonically_increasing_id().alias("member"),
    )
    members = materialize(with_signatures)
    n_bytes = F.greatest(F.octet_length("row.text"), F.lit(MIN_ROW_BYTES)).alias(
        "n_bytes"
    )
    signatures = materialize(members.select("member", "row.doc_id", "set.*", n_bytes))

    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "digest", "member"
    )
    by_digest = signatures.filter(F.col("n_shingles") > 0).groupBy("digest", "min_hash")
    summary = by_digest.agg(
        F.min("member").alias("node"),
        F.count("*").alias("count"),
        F.min(sort_key).alias("leader"),
        F.min_by("n_bytes", "member").alias("n_bytes"),
    )
    shingle_sets, n_bytes = materialize_with_metric(summary, F.sum("n_bytes"))
    n_blocks = max(math.ceil(n_bytes / ROW_BLOCK_BYTES), 1)
    texts = members.select(
        F.col("member").alias("node"), text_or_empty("row.text").alias("text")
    )
    rows = materialize(texts.join(_assign_row_blocks(shingle_sets, n_blocks), "node"))

    components = _resolve_set_components(
        shingle_sets,
        _link_similar_rows(rows, _find_candidate_blocks(rows, similarity), similarity),
    )
    digest_counts = shingle_sets.select("digest", "count")
    clusters = salted_join(
        signatures, components, ["digest"], ["member"], "left", key_counts=digest_counts
    )
    return members, clusters.fillna({"n_links": 0})


def _assign_row_blocks(shingle_sets: DataFrame, n_blocks: int) -> DataFrame:
    """Partition shingle sets into blocks by `min_hash`, salting hot keys across several blocks."""
    salt_counts = shingle_sets.groupBy("min_hash").agg(
        F.ceil(F.sum("n_bytes") / ROW_BLOCK_BYTES).alias("n_pieces")
    )
    joined = shingle_sets.join(
        salt_counts.filter(F.col("n_pieces") > 1), "min_hash", "left"
    )
    salt = F.pmod(F.xxhash64("digest"), F.coalesce("n_pieces", F.lit(1)))
    block = (F.pmod(F.xxhash64("min_hash"), F.lit(n_blocks)) + salt) % n_blocks
    return joined.select("node", "count", block.alias("block"))


def _find_candidate_blocks(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each `node` with every `partner` block that contains a candidate match for it."""

    def count_block_shingles(block: pa.Table) -> pa.Table:
        matrix = build_shingle_matrix(block["text"].combine_chunks(), similarity.width)
        block_ids = pa.repeat(block["block"][0], len(matrix.shingles))
        return pa.table(
            {
                "block": block_ids,
                "shingle": matrix.shingles,
                "n": matrix.column_counts(),
            }
        )

    by_block = rows.groupBy("block")
    local_counts = materialize(
        by_block.applyInArrow(count_block_shingles, "block long, shingle long, n long")
    )
    global_counts = local_counts.groupBy("shingle").agg(
        F.sum("n").alias("total"), F.count("*").alias("count")
    )
    shared_shingles = local_counts.join(
        global_counts.filter(F.col("count") > 1), "shingle"
    )
    cogrouped = by_block.cogroup(
        shared_shingles.select("block", "shingle", "total").groupBy("block")
    )
    prefix_entries = materialize(
        cogrouped.applyInArrow(
            lambda block, counts: _prefix_entries(block, counts, similarity),
            "block long, node long, shingle long, size long, largest_partner long",
        )
    )
    block_bounds = prefix_entries.groupBy(
        "shingle", F.col("block").alias("partner")
    ).agg(
        F.min("size").alias("least_size"),
        F.max("largest_partner").alias("largest_wanted"),
        F.count("*").alias("n_rows"),
    )
    candidates = prefix_entries.join(block_bounds, "shingle").filter(
        (F.col("largest_partner") >= F.col("least_size"))
        & (F.col("size") <= F.col("largest_wanted"))
        & ((F.col("partner") != F.col("block")) | (F.col("n_rows") > 1))
    )
    return candidates.select("node", "partner").distinct()


def _prefix_entries(
    block: pa.Table, global_counts: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Return each row's prefix: the shingles that could be the rarest one it shares with a match.

    All rows use the same shingle order: global frequency, then hash. The overlap of two rows is
    bounded by the number of shingles remaining in either, starting at their first shared shingle.
    """
    matrix = build_shingle_matrix(block["text"].combine_chunks(), similarity.width)
    counts = matrix.column_counts()
    sizes = matrix.sizes()
    counts[np.searchsorted(matrix.shingles, global_counts["shingle"].to_numpy())] = (
        global_counts["total"]
    )
    frequency_order = np.argsort(counts, kind="stable")
    ranks = np.empty_like(frequency_order)
    ranks[frequency_order] = np.arange(len(ranks))

    entries = np.sort(matrix.rows << 32 | ranks[matrix.columns])
    rows = entries >> 32
    columns = frequency_order[entries.astype(np.int32)]
    n_remaining = sizes[rows] - concat_ranges(np.zeros_like(sizes), sizes)
    is_candidate = similarity.can_link(n_remaining, sizes[rows]) & (counts[columns] > 1)
    rows = rows[is_candidate]
    columns = columns[is_candidate]
    n_remaining = n_remaining[is_candidate]
    return pa.table(
        {
            "block": block["block"].take(rows),
            "node": block["node"].take(rows),
            "shingle": matrix.shingles[columns],
            "size": sizes[rows],
            "largest_partner": similarity.largest_partner(n_remaining, sizes[rows]),
        }
    )


def _link_similar_rows(
    rows: DataFrame, candidate_blocks: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `n_links` and component `root` of each linked `node` within each tile."""

    def link_tile_rows(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
        blocks, nodes, doc_counts = (
            tile[name].to_numpy() for name in ("block", "node", "count")
        )
        left = range(np.searchsorted(blocks, tile["low"][0].as_py(), "right"))
        right = range(np.searchsorted(blocks, tile["high"][0].as_py()), len(blocks))
        matrix = build_shingle_matrix(tile["text"].combine_chunks(), similarity.width)
        sizes = matrix.sizes()
        overlaps = count_shared_shingles(matrix, left, right)
        is_linked = similarity.links(
            overlaps, sizes[: left.stop, None], sizes[right.start :]
        )
        src, dst = np.nonzero(np.triu(is_linked, 1 - right.start))
        dst = dst + right.start

        endpoints = np.append(src, dst)
        neighbours = np.append(dst, src)
        n_links = np.bincount(endpoints, doc_counts[neighbours], len(nodes)).astype(
            np.int64
        )
        roots = nodes[least_reachable(len(nodes), src, dst)]
        return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    tiles = (
        rows.join(candidate_blocks, "node").withColumns(tile_keys).groupBy(*tile_keys)
    )
    return materialize(
        tiles.applyInArrow(link_tile_rows, "node long, root long, n_links long")
    )


def _resolve_set_components(shingle_sets: DataFrame, forests: DataFrame) -> DataFrame:
    """Return the per-document `n_links` and component representative (`leader`) for each `digest`."""
    degrees = forests.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(forests.select("node", "root"))
    joined = shingle_sets.join(degrees, "node", "left").join(roots, "node", "left")
    components = materialize(
        joined.select(
            "digest",
            "leader",
            F.coalesce("root", "node").alias("root"),
            (F.coalesce("n_links", F.lit(0)) + F.col("count") - 1).alias("n_links"),
        )
    )
    representatives = components.groupBy("root").agg(F.min("leader").alias("leader"))
    return salted_join(
        components.drop("leader"), representatives, ["root"], ["digest"]
    ).drop("root")
