"""Find symbols with correlated daily returns."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.statistics import correlation
from marketlens.functions.text import to_cashtag
from marketlens.operators.skew import (
    explode_tile_pairs,
    build_pair_tiles,
    top_per_group,
)
from marketlens.session import materialize

# At one row per symbol and date, this many symbols take a few megabytes per year of data.
MAX_BROADCAST_SYMBOLS = 500

_SIGNATURE_WORDS = 8
_SIGNATURE_BITS = 64 * _SIGNATURE_WORDS


def find_return_peers(
    returns: DataFrame, watchlist: DataFrame, k: int = 5, min_days: int = 60
) -> DataFrame:
    """Find the `k` most correlated symbols in the market for each watchlist symbol.

    The result is exact, and the cost scales with market size times watchlist size. Returns for a
    small watchlist are broadcast, so each pair's moments are aggregated in the peer's partition and
    only each task's top results are shuffled. A large watchlist is joined on date, which avoids
    skew from hot symbols.
    """
    is_watched = to_cashtag("symbol") == F.col("cashtag")
    if len(watchlist.take(MAX_BROADCAST_SYMBOLS + 1)) <= MAX_BROADCAST_SYMBOLS:
        watched_returns = F.broadcast(
            returns.join(F.broadcast(watchlist), is_watched, "left_semi")
        )
    else:
        watched_returns = returns.join(watchlist, is_watched, "left_semi")
    peer_returns = returns.withColumnsRenamed(
        {"symbol": "peer", "daily_return": "peer_return"}
    )
    candidates = (
        peer_returns.join(watched_returns, "trade_date")
        .where(F.col("symbol") != F.col("peer"))
        .groupBy("peer", "symbol")
        .agg(
            F.count("*").alias("n_days"),
            correlation("daily_return", "peer_return").alias("correlation"),
        )
        .where((F.col("n_days") >= min_days) & F.col("correlation").isNotNull())
    )
    # Round so that ties are broken by peer name rather than by floating-point noise.
    sort_order = [F.round("correlation", 9).desc(), "peer"]
    ranked = top_per_group(candidates, ["symbol"], sort_order, k, "place")
    return ranked.select("symbol", "place", "peer", "n_days", "correlation")


@dataclass(frozen=True)
class LshParams:
    """Parameters for random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002)."""

    bits_per_band: int
    n_bands: int
    max_signature_distance: int

    @classmethod
    def for_search(cls, n_series: int, threshold: float, miss_rate: float) -> LshParams:
        """Choose enough bits to make random collisions rare and enough bands for `miss_rate`."""
        mismatch_prob = math.acos(threshold) / math.pi
        bits = max(8, n_series.bit_length())
        bands = math.ceil(-math.log(miss_rate) / (1 - mismatch_prob) ** bits)
        distance_stddev = math.sqrt(
            _SIGNATURE_BITS * mismatch_prob * (1 - mismatch_prob)
        )
        return cls(
            bits,
            bands,
            math.ceil(_SIGNATURE_BITS * mismatch_prob + 4 * distance_stddev),
        )


def find_correlated_pairs(
    returns: DataFrame,
    threshold: float = 0.8,
    min_coverage_percent: int = 80,
    miss_rate: float = 0.03,
    seed: int = 0,
) -> DataFrame:
    """Find symbol pairs whose returns within a year have a correlation of at least `threshold`.

    Uses LSH to avoid an all-pairs comparison. The correlation of two series is the cosine
    similarity of their centred vectors, so series are hashed with random hyperplanes. Pairs that
    share a bucket and have similar signatures are then verified exactly, so there are no false
    positives. A pair at the threshold is missed with probability `miss_rate`, and more strongly
    correlated pairs far less often.
    """
    series = materialize(_normalize_series(returns, min_coverage_percent))
    (max_series_per_year,) = (
        series.groupBy("trade_year").count().agg(F.max("count")).first()
    )
    params = LshParams.for_search(max_series_per_year or 0, threshold, miss_rate)
    candidates = _find_candidate_pairs(
        materialize(_hash_series(series, params, seed)), params
    )
    for side in "ab":
        vectors = series.withColumnsRenamed(
            {"symbol": f"symbol_{side}", "unit": f"unit_{side}"}
        )
        candidates = candidates.join(vectors, ["trade_year", f"symbol_{side}"])
    products = F.zip_with("unit_a", "unit_b", lambda a, b: a * b)
    cosine = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    scored_pairs = candidates.select(
        "trade_year",
        "symbol_a",
        "symbol_b",
        F.least(cosine, F.lit(1.0)).alias("correlation"),
    )
    return scored_pairs.where(F.col("correlation") >= threshold)


def _normalize_series(returns: DataFrame, min_coverage_percent: int) -> DataFrame:
    """Convert each symbol-year to a centred `unit` vector of at most 366 days.

    Constant series and those below the minimum coverage are dropped.
    """
    year_window = Window.partitionBy("trade_year")
    calendar = (
        returns.select("trade_date", F.year("trade_date").alias("trade_year"))
        .distinct()
        .withColumn(
            "day_no", F.row_number().over(year_window.orderBy("trade_date")) - 1
        )
        .withColumn("n_days", F.count("*").over(year_window))
    )
    sparse = (
        returns.join(F.broadcast(calendar), "trade_date")
        .groupBy("trade_year", "symbol", "n_days")
        .agg(F.collect_list(F.struct("day_no", "daily_return")).alias("days"))
        .where(100 * F.size("days") >= min_coverage_percent * F.col("n_days"))
        .select("trade_year", "symbol", "n_days", "days.day_no", "days.daily_return")
    )

    def normalize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = []
            for n_days, day_no, values in zip(
                batch.n_days, batch.day_no, batch.daily_return
            ):
                dense = np.bincount(day_no, values, minlength=n_days)
                centred = dense - dense.mean()
                vectors.append(
                    centred / np.linalg.norm(centred) if np.ptp(dense) > 0 else None
                )
            yield batch[["trade_year", "symbol"]].assign(
                unit=pd.Series(vectors, dtype=object)
            )

    normalized = sparse.mapInPandas(
        normalize, "trade_year int, symbol string, unit array<double>"
    )
    return normalized.where(F.col("unit").isNotNull())


def _hash_series(series: DataFrame, params: LshParams, seed: int) -> DataFrame:
    """Compute each series' LSH bucket per band and a `signature` from separate hyperplanes."""
    n_bands = params.n_bands
    bits = params.bits_per_band

    def hash_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes = np.random.default_rng(seed).normal(
            size=(366, _SIGNATURE_BITS + n_bands * bits)
        )
        for batch in batches:
            for _, year_group in batch.groupby("trade_year"):
                vectors = np.stack(year_group.unit)
                sign_bits = vectors @ planes[: vectors.shape[1]] > 0
                signatures = np.packbits(sign_bits[:, :_SIGNATURE_BITS], axis=1).view(
                    np.int64
                )
                bands = sign_bits[:, _SIGNATURE_BITS:].reshape(
                    len(year_group), n_bands, bits
                )
                yield year_group[["trade_year", "symbol"]].assign(
                    signature=list(signatures),
                    buckets=list(bands @ (1 << np.arange(bits))),
                )

    return series.mapInPandas(
        hash_batches,
        "trade_year int, symbol string, signature array<bigint>, buckets array<bigint>",
    )


def _find_candidate_pairs(hashed: DataFrame, params: LshParams) -> DataFrame:
    """Find symbol pairs that share a bucket and are within the signature Hamming distance limit.

    Identical series collide in every band. To avoid generating those pairs repeatedly, each member
    stores its first-band bucket as `home`, and later bands skip pairs and whole tiles whose members
    have the same `home`.
    """
    member = F.struct(F.col("buckets")[0].alias("home"), "symbol", "signature")
    bucketed = hashed.select(
        "trade_year",
        F.posexplode("buckets").alias("band", "bucket"),
        member.alias("member"),
    )
    first_band_buckets = F.concat("low_members.home", "high_members.home")
    first_band_differs = F.array_min(first_band_buckets) < F.array_max(
        first_band_buckets
    )
    tiles = build_pair_tiles(bucketed, ["trade_year", "band", "bucket"], "member")
    hamming_distance = " + ".join(
        f"bit_count(a.signature[{word}] ^ b.signature[{word}])"
        for word in range(_SIGNATURE_WORDS)
    )
    return (
        explode_tile_pairs(tiles.where((F.col("band") == 0) | first_band_differs))
        .where("band = 0 OR a.home != b.home")
        .where(F.expr(hamming_distance) <= params.max_signature_distance)
        .select(
            "trade_year",
            F.least("a.symbol", "b.symbol").alias("symbol_a"),
            F.greatest("a.symbol", "b.symbol").alias("symbol_b"),
        )
        .distinct()
    )
