"""Joins, rankings and ordered scans that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

# Target rows per salt bucket. Many small buckets hash more evenly than a few large ones.
ROWS_PER_SALT = 10_000
MAX_SALTS = 100_000

# Caps the size of the broadcast hot-key table. Any key left out has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


def find_hot_keys(key_counts: DataFrame) -> DataFrame:
    """Return the keys with the highest row `count` and their number of salt buckets, `n_salts`."""
    keys = key_counts.drop("count").columns
    hot_keys = key_counts.filter(F.col("count") > ROWS_PER_SALT)
    n_salts = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS)).alias(
        "n_salts"
    )
    return (
        hot_keys.orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, n_salts)
    )


def with_salt_count(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add `n_salts` for each row's key, defaulting to 1 for keys that are not hot."""
    join_keys = hot_keys.drop("n_salts").columns
    return df.join(F.broadcast(hot_keys), join_keys, "left").fillna({"n_salts": 1})


def with_hash_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Hash each row into one of `n_salts` buckets, so salts are deterministic on task retry."""
    return df.withColumn("salt", F.pmod(F.xxhash64(*spread_by), "n_salts")).drop(
        "n_salts"
    )


def explode_salts(lookup: DataFrame) -> DataFrame:
    """Replicate each row once for each of its `n_salts` salt values."""
    salts = F.sequence(F.lit(0), F.col("n_salts") - 1)
    return lookup.withColumn("salt", F.explode(salts)).drop("n_salts")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join a skewed DataFrame to a lookup that may be too large to broadcast.

    Only hot keys are salted, which minimises replication of the lookup. Pass `key_counts`, the row
    `count` per key, to avoid the extra scan needed to detect hot keys.
    """
    hot_keys = find_hot_keys(
        df.groupBy(*join_keys).count() if key_counts is None else key_counts
    )
    salted = with_hash_salt(with_salt_count(df, hot_keys), spread_by)
    replicated_lookup = explode_salts(with_salt_count(lookup, hot_keys))
    return salted.join(replicated_lookup, [*join_keys, "salt"], how).drop("salt")


def top_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str,
) -> DataFrame:
    """Return the top `k` rows per group, numbered from 1 in the column named by `rank`.

    For `k` up to 1,000, Spark applies the group limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= k)


def with_running_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    weight: str | None = None,
    neighbour: Sequence[str] = (),
) -> DataFrame:
    """Compute running totals per group without forcing a whole group into a single task.

    Adds `before` and `total`: the sum of `weight` (the row count by default) over the group's
    preceding rows and over all its rows. If `neighbour` is given, also adds `previous` and `next`:
    the lag and lead of those columns, as structs. `order` must be unique within a group, and group
    keys must be non-null.

    Rows are range-partitioned and windows run within each partition. At most two groups per
    partition cross its boundaries, and a broadcast table of boundary values corrects their results.
    """
    partitioned = df.repartitionByRange(*group_keys, *order).withColumn(
        "slice", F.spark_partition_id()
    )
    materialized = materialize(partitioned)
    segment_keys = [*group_keys, "slice"]
    row_weight = F.col(weight) if weight else F.lit(1)
    neighbour_struct = F.struct(*(neighbour or order))

    segment_stats = materialized.groupBy(*segment_keys).agg(
        F.sum(row_weight).alias("amount"),
        F.min_by(neighbour_struct, F.struct(*order)).alias("first"),
        F.max_by(neighbour_struct, F.struct(*order)).alias("last"),
    )
    group_window = Window.partitionBy(*group_keys)
    cross_segment_window = group_window.orderBy("slice")
    boundary = F.struct(
        (F.sum("amount").over(cross_segment_window) - F.col("amount")).alias("before"),
        F.sum("amount").over(group_window).alias("total"),
        F.lag("last").over(cross_segment_window).alias("previous"),
        F.lead("first").over(cross_segment_window).alias("next"),
    )
    boundaries = (
        segment_stats.select(
            *segment_keys,
            boundary.alias("seam"),
            F.count("*").over(group_window).alias("n_pieces"),
        )
        .filter(F.col("n_pieces") > 1)
        .drop("n_pieces")
    )

    segment_window = Window.partitionBy(*segment_keys).orderBy(*order)
    running_frame = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_cols = {
        "before": F.sum(row_weight).over(running_frame)
        - row_weight
        + F.coalesce("seam.before", F.lit(0)),
        "total": F.coalesce("seam.total", F.sum(row_weight).over(full_frame)),
    }
    if neighbour:
        new_cols["previous"] = F.coalesce(
            F.lag(neighbour_struct).over(segment_window), "seam.previous"
        )
        new_cols["next"] = F.coalesce(
            F.lead(neighbour_struct).over(segment_window), "seam.next"
        )
    return (
        materialized.join(F.broadcast(boundaries), segment_keys, "left")
        .withColumns(new_cols)
        .drop("slice", "seam")
    )


def ranked_values(
    df: DataFrame, group_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct non-null values with `count`, `before` and `total` row counts."""
    counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_keys, value_col).count()
    )
    return with_running_totals(counts, group_keys, [value_col], weight="count")


def exact_median(
    ranked: DataFrame, group_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact `median` of each group from the output of `ranked_values`."""
    median_pos = (F.col("total") - 1) / 2
    first_pos = F.col("before")
    last_pos = F.col("before") + F.col("count") - 1
    middle_rows = ranked.filter(
        (first_pos <= F.ceil(median_pos)) & (last_pos >= F.floor(median_pos))
    )
    return middle_rows.groupBy(*group_keys).agg(F.avg(value_col).alias("median"))


def build_pair_tiles(
    df: DataFrame, group_keys: Sequence[str], member_col: str, block_size: int = 128
) -> DataFrame:
    """Split each group's distinct members into tiles so pairs can be generated in parallel.

    Groups are counted first and single-member groups are dropped. Members are hashed into blocks of
    about `block_size`, and each pair of blocks in a group forms a tile of `low_members` and
    `high_members`. Tiles are shuffled independently, so no task has to hold an entire large group.
    """
    counts = materialize(df.groupBy(*group_keys).count().filter(F.col("count") > 1))
    block_counts = counts.select(
        *group_keys, F.ceil(F.col("count") / block_size).alias("n_blocks")
    )
    members = salted_join(df, block_counts, group_keys, [member_col], key_counts=counts)
    block_id = F.pmod(F.xxhash64(member_col, F.lit("block")), "n_blocks").alias("block")
    blocks = members.groupBy(*group_keys, "n_blocks", block_id).agg(
        F.collect_list(member_col).alias("members")
    )
    partner_id = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    block_pairs = blocks.withColumn("partner", partner_id).withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    tile_keys = [*group_keys, "low", "high"]
    member_aggs = [
        F.max(F.when(F.col("block") == F.col(side), F.col("members"))).alias(
            f"{side}_members"
        )
        for side in ("low", "high")
    ]
    tiles = block_pairs.repartition(*tile_keys).groupBy(*tile_keys).agg(*member_aggs)
    return tiles.withColumn("is_diagonal", F.col("low") == F.col("high")).drop(
        "low", "high"
    )


def explode_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Explode tiles from `build_pair_tiles` into pairs `a` < `b`, keeping the group keys."""
    group_keys = tiles.drop("low_members", "high_members", "is_diagonal").columns
    return (
        tiles.withColumn("a", F.explode("low_members"))
        .withColumn("b", F.explode("high_members"))
        .filter(~F.col("is_diagonal") | (F.col("a") < F.col("b")))
        .select(
            *group_keys, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
    )
