"""Connected components and PageRank over edge tables, checkpointed after every iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.skew import (
    find_hot_keys,
    salted_join,
    explode_salts,
    with_hash_salt,
    with_salt_count,
)
from marketlens.session import cached, materialize, materialize_with_metric, n_cores

# One task processes this many links in about a second.
LINKS_PER_TASK = 1_000_000


def _join_node_attributes(
    links: DataFrame, n_links: int, nodes: DataFrame, end: str
) -> DataFrame:
    """Left-join node attributes on endpoint `end`, salting hot keys if the graph is large."""
    if n_links <= LINKS_PER_TASK:
        return links.join(nodes, end, "left")
    return salted_join(links, nodes, [end], spread_by=links.columns, how="left")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge table to `root`, the minimum node in its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until each component is
    a star around its root. Long paths shrink geometrically and the edge count never grows.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    links = links.filter(F.col("node") != F.col("root")).distinct()
    while True:
        links = materialize(links)
        n_links, n_unconverged = _convergence_counts(links)
        if not n_unconverged:
            return links.union(links.select("root", "root").distinct())
        links = _small_star(materialize(_large_star(links, n_links)), n_links)


def _convergence_counts(links: DataFrame) -> tuple[int, int]:
    """Count links and unconverged nodes, which have multiple roots or are both child and root."""
    endpoints = links.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "name")
    )
    n_roots = F.sum("has_root")
    is_root = 1 - F.min("has_root")
    nodes = endpoints.groupBy("name").agg(
        n_roots.alias("n_roots"), (n_roots + is_root > 1).alias("unsettled")
    )
    return tuple(nodes.agg(F.sum("n_roots"), F.count_if("unsettled")).first())


def _min_roots(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame, n_links: int) -> DataFrame:
    """Replace each link's root with that root's own minimum root, if it has one."""
    parent_roots = _min_roots(links).withColumnRenamed("node", "root")
    joined = _join_node_attributes(links, n_links, parent_roots, "root")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame, n_links: int) -> DataFrame:
    """Link each node and all its other roots to the node's minimum root."""
    joined = _join_node_attributes(links, n_links, _min_roots(links), "node")
    child = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(child.alias("node"), F.col("least").alias("root")).distinct()


def page_rank(
    links: DataFrame, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute `n_in`, `n_out` and `rank` per `node` from distinct `source` to `target` links.

    A node's rank is the damped sum of its incoming contributions plus a uniform base rank, chosen
    so that ranks sum to 1. The base rank accounts for both teleportation and dangling nodes. Links
    are partitioned once, with high-degree sources salted across tasks, so each iteration shuffles
    only per-node sums.
    """
    links, n_links = materialize_with_metric(links, F.count("*"))
    endpoints = links.select(
        F.posexplode(F.array("source", "target")).alias("incoming", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("incoming").alias("n_in"), F.sum(1 - F.col("incoming")).alias("n_out")
    )
    nodes, n_nodes = materialize_with_metric(degrees, F.count("*"))
    if not n_nodes:
        return nodes.withColumn("rank", F.lit(0.0))

    damped_inflow = damping * F.coalesce("received", F.lit(0.0))
    inflow_aggs = [
        F.sum(1 / F.col("n_out")).alias("per_floor"),
        F.sum(damped_inflow / F.col("n_out")).alias("passed_on"),
    ]
    node_inflows = nodes.select(
        "node", F.lit(1).alias("n_salts"), F.lit(0.0).alias("received")
    )
    base_rank = 1 / n_nodes
    with cached(_partition_by_source(links, n_links, nodes)) as out_links:
        for _ in range(n_iterations):
            sources = explode_salts(node_inflows.withColumnRenamed("node", "source"))
            contributions = out_links.join(
                sources.hint("shuffle_hash"), ["source", "salt"], "left"
            )
            sums = contributions.groupBy(F.col("target").alias("node"), "n_salts").agg(
                *inflow_aggs
            )
            # Apply the base rank after aggregating so all iterations reuse the join's generated code.
            inflow = base_rank * F.col("per_floor") + F.col("passed_on")
            sums, total_inflow = materialize_with_metric(sums, F.sum(inflow))
            node_inflows = sums.select("node", "n_salts", inflow.alias("received"))
            base_rank = (1 - damping * total_inflow) / n_nodes
    ranked = nodes.join(node_inflows, "node", "left")
    return ranked.select(*nodes.columns, (base_rank + damped_inflow).alias("rank"))


def _partition_by_source(links: DataFrame, n_links: int, nodes: DataFrame) -> DataFrame:
    """Partition links evenly, adding the source's `salt` and `n_out` and the target's `n_salts`."""
    sources = nodes.select(F.col("node").alias("source"), "n_out")
    hot_keys = find_hot_keys(sources.withColumnRenamed("n_out", "count"))
    salted = with_hash_salt(with_salt_count(links, hot_keys), spread_by=["target"])
    salted = salted.join(
        explode_salts(with_salt_count(sources, hot_keys)), ["source", "salt"]
    )
    salted = with_salt_count(salted, hot_keys.withColumnRenamed("source", "target"))
    n_partitions = max(n_cores(links.sparkSession), n_links // LINKS_PER_TASK)
    return materialize(salted).repartition(n_partitions, "source", "salt")
