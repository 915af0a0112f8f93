"""Graph analysis of posts: cashtag co-occurrence and account mention networks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import lower_case, mentioned_accounts
from marketlens.operators.graphs import connected_components, page_rank
from marketlens.operators.skew import explode_tile_pairs, salted_join, build_pair_tiles
from marketlens.session import materialize


def _post_tags(posts: DataFrame) -> DataFrame:
    return materialize(
        posts.select("post_id", "cashtag").dropna(subset="cashtag").distinct()
    )


def _jaccard() -> Column:
    return F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))


def co_mentions(posts: DataFrame) -> DataFrame:
    """Return cashtag pairs that co-occur in a post, with post counts and Jaccard similarity."""
    post_tags = _post_tags(posts)
    return _find_similar_tag_pairs(
        post_tags, materialize(post_tags.groupBy("cashtag").count())
    )


def _find_similar_tag_pairs(
    post_tags: DataFrame, tag_counts: DataFrame, min_jaccard: float = 0.0
) -> DataFrame:
    """Return co-occurring pairs of tags in `tag_counts` with similarity of at least `min_jaccard`.

    Each tag carries its post count. The ratio of the two counts is an upper bound on Jaccard
    similarity, so pairs with very different counts are pruned before the shuffle.
    """
    joined = salted_join(
        post_tags, tag_counts, ["cashtag"], ["post_id"], key_counts=tag_counts
    )
    tag_structs = materialize(
        joined.select("post_id", F.struct("cashtag", "count").alias("tag"))
    )
    struct_pairs = explode_tile_pairs(build_pair_tiles(tag_structs, ["post_id"], "tag"))
    pairs = struct_pairs.select("a.*", "b.*").toDF("tag_a", "n_a", "tag_b", "n_b")
    candidates = pairs.filter(
        F.least("n_a", "n_b") / F.greatest("n_a", "n_b") >= min_jaccard
    )
    pair_counts = candidates.groupBy(*pairs.columns).agg(F.count("*").alias("n_both"))
    similar = pair_counts.filter(_jaccard() >= min_jaccard)
    return similar.select(
        "tag_a", "tag_b", "n_both", "n_a", "n_b", _jaccard().alias("jaccard")
    )


def cashtag_groups(
    posts: DataFrame, min_jaccard: float = 0.04, min_posts: int = 2
) -> DataFrame:
    """Group cashtags into connected components of the co-mention graph.

    Two tags are linked if they share at least `min_posts` posts and meet `min_jaccard`, so tags
    with fewer posts are filtered out before pairing. Each group is named after the tag that sorts
    first, and an isolated tag forms its own group.
    """
    post_tags = _post_tags(posts)
    tag_counts = materialize(post_tags.groupBy("cashtag").count())
    frequent_tags = tag_counts.filter(F.col("count") >= min_posts)
    links = _find_similar_tag_pairs(post_tags, frequent_tags, min_jaccard).filter(
        F.col("n_both") >= min_posts
    )
    components = connected_components(links.select("tag_a", "tag_b")).toDF(
        "cashtag", "root"
    )
    sized_components = salted_join(
        components, components.groupBy("root").count(), ["root"], ["cashtag"]
    )
    tag_groups = tag_counts.select("cashtag").join(sized_components, "cashtag", "left")
    return tag_groups.select(
        "cashtag",
        F.coalesce("root", "cashtag").alias("group_tag"),
        F.coalesce("count", F.lit(1)).alias("group_size"),
    )


def author_influence(posts: DataFrame, n_iterations: int = 20) -> DataFrame:
    """Run PageRank on the mention graph, including retweets. Account names are lowercased."""
    mentions = posts.select(
        lower_case("author").alias("source"),
        F.explode(mentioned_accounts("title")).alias("target"),
    )
    links = mentions.filter(F.col("source") != F.col("target")).distinct()
    ranked = page_rank(links, n_iterations)
    return ranked.withColumnsRenamed({"node": "account", "rank": "influence"})
