"""Test that skew-resistant operators match reference implementations and distribute hot keys."""

import random
import statistics
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators import graphs, lists, skew
from marketlens.operators.as_of import as_of_join, build_daily_facts
from marketlens.operators.evaluation import area_under_roc
from marketlens.operators.networks import author_influence
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import entry, table


@pytest.fixture
def small_tasks(monkeypatch, set_conf):
    """Simulate large inputs: lower hot-key thresholds and disable coalescing and auto-broadcast."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(graphs, "LINKS_PER_TASK", 20)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def skewed():
    """Return (id, key, value) rows where key 0 and value 0 each appear in over half the rows."""
    rng = random.Random(1)
    return [
        (n, max(0, rng.randint(-30, 20)), max(0, rng.randint(-9, 9)))
        for n in range(900)
    ]


def create_skewed_df(spark, rows):
    return table(spark, "id int, key int, value int", rows)


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, small_tasks, skewed
):
    skewed_df = create_skewed_df(spark, [*skewed, (-1, None, 0)])
    lookup_df = table(
        spark, "key int, name string", [(key, f"name {key}") for key in range(10)]
    )
    joined_df = skew.salted_join(skewed_df, lookup_df, ["key"], ["id"], "left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    partition_sizes = Counter(to_sorted_rows(joined_df.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) < len(skewed) / 3


def test_running_totals_match_window_functions(spark, small_tasks, skewed):
    skewed_df = create_skewed_df(spark, skewed)
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("id")
    expected_df = skewed_df.select(
        "id",
        F.sum("value").over(ordered_window) - F.col("value"),
        F.sum("value").over(key_window),
        F.lag("id").over(ordered_window),
        F.lead("id").over(ordered_window),
    )
    actual_df = skew.with_running_totals(
        skewed_df, ["key"], ["id"], weight="value", neighbour=["id"]
    )
    neighbour_cols = [F.col(f"{side}.id").alias(side) for side in ("previous", "next")]
    assert_same_rows(
        actual_df.select("id", "before", "total", *neighbour_cols), expected_df
    )


def test_medians_are_exact(spark, small_tasks, skewed):
    ranked_df = skew.ranked_values(create_skewed_df(spark, skewed), ["key"], "value")
    expected = [
        (
            key,
            float(
                statistics.median(
                    value for _, row_key, value in skewed if row_key == key
                )
            ),
        )
        for key in {row[1] for row in skewed}
    ]
    assert_same_rows(skew.exact_median(ranked_df, ["key"], "value"), expected)


def test_roc_auc_matches_pairwise_calculation(spark, small_tasks, skewed):
    rows = [(n, key, value + (n % 3 == 0) * (n % 2)) for n, key, value in skewed]
    pos_scores, neg_scores = (
        [value for n, _, value in rows if n % 2 == label] for label in (1, 0)
    )
    expected_auc = statistics.mean(
        (a > b) + (a == b) / 2 for a in pos_scores for b in neg_scores
    )
    actual_df = area_under_roc(
        create_skewed_df(spark, rows), "value", F.col("id") % 2 == 1
    )
    assert_same_rows(actual_df, [(len(pos_scores), len(neg_scores), expected_auc)])


def test_pair_tiles_generate_each_pair_once(spark):
    groups = {0: range(23), 1: range(5), 2: range(1), 3: range(10)}
    df = table(
        spark, "key int, member int", [(k, m) for k in groups for m in groups[k]]
    )
    expected = [(key, *pair) for key in groups for pair in combinations(groups[key], 2)]
    assert (
        to_sorted_rows(
            skew.explode_tile_pairs(
                skew.build_pair_tiles(df, ["key"], "member", block_size=5)
            )
        )
        == expected
    )


def test_pair_tiles_distribute_large_group_across_partitions(
    spark, small_tasks, capsys
):
    group_df = spark.range(2_000).withColumn("key", F.lit(0))
    tiles_df = skew.build_pair_tiles(group_df, ["key"], "id", block_size=100)
    tiles_df.explain()
    assert "Window" not in capsys.readouterr().out
    tile_stats = to_sorted_rows(
        tiles_df.select(F.spark_partition_id(), F.size("low_members"))
    )
    assert len(tile_stats) == 20 * 21 // 2 and max(size for _, size in tile_stats) < 150
    assert (
        max(Counter(partition for partition, _ in tile_stats).values())
        < len(tile_stats) / 4
    )


def test_as_of_join_includes_same_day_fact_without_lookahead(spark):
    events_df = table(
        spark, "name string, at int", [("a", 2), ("a", 2), ("a", 5), ("b", 1)]
    )
    facts_df = build_daily_facts(events_df, F.col("name"), F.col("at"), F.struct("at"))
    left_df = table(
        spark, "name string, at int", [("a", 1), ("a", 2), ("a", 4), ("a", 9), ("c", 1)]
    )
    actual_df = as_of_join(left_df, facts_df, "name", "at").select(
        "name", "at", "known.at", "upcoming.at"
    )
    assert to_sorted_rows(actual_df.toDF("name", "at", "known", "upcoming")) == [
        ("a", 1, None, 2),
        ("a", 2, 2, 5),
        ("a", 4, 2, 5),
        ("a", 9, 5, None),
        ("c", 1, None, None),
    ]


def test_connected_components_handles_long_chains_and_hubs(spark, small_tasks):
    chain = random.Random(2).sample(range(20), 20)
    hub_edges = [(150, spoke) for spoke in range(100, 150)]
    edges_df = table(
        spark,
        "a int, b int",
        [*zip(chain, chain[1:]), *hub_edges, (201, 200), (200, 201)],
    )
    expected = [
        (node, node // 100 * 100) for node in (*range(20), *range(100, 151), 200, 201)
    ]
    assert to_sorted_rows(graphs.connected_components(edges_df)) == expected


def _reference_page_rank(edges, n_iterations):
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    nodes = out_degree | in_degree
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(n_iterations):
        dangling_mass = sum(
            rank for node, rank in ranks.items() if not out_degree[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in edges:
            contributions[target] += ranks[source] / out_degree[source]
        ranks = {
            node: 0.15 / len(nodes) + 0.85 * mass
            for node, mass in contributions.items()
        }
    return [
        (node, in_degree[node], out_degree[node], rank) for node, rank in ranks.items()
    ]


def test_page_rank_is_unchanged_by_splitting_hubs(spark, small_tasks):
    edges = (
        [(0, n) for n in range(1, 90)]
        + [(n, 0) for n in range(1, 90, 2)]
        + [(3, 4), (95, 3)]
    )
    actual_df = graphs.page_rank(
        table(spark, "source int, target int", edges), n_iterations=3
    )
    assert_same_rows(actual_df, _reference_page_rank(edges, 3))


def test_author_influence_matches_page_rank_over_distinct_mentions(spark):
    # The accounts and their posts are synthetic test data.
    author_titles = [
        ("Ann", "@BOB @bob @ann"),
        ("bob", "RT @cy: @ann"),
        ("dee", "x@cy"),
        (None, "@eve"),
    ]
    posts = [
        entry(n, title, author=author)
        for n, (author, title) in enumerate(author_titles * 2)
    ]
    edges = [("ann", "bob"), ("bob", "cy"), ("bob", "ann"), ("dee", "cy")]
    assert_same_rows(
        author_influence(table(spark, "post_archive", posts)),
        _reference_page_rank(edges, 20),
    )


@pytest.mark.parametrize("max_filter_values", [0, 10])
def test_list_filters_match_whether_inlined_or_joined(
    spark, monkeypatch, max_filter_values
):
    monkeypatch.setattr(lists, "MAX_FILTER_VALUES", max_filter_values)
    words_df = table(spark, "word string", [("it's",), ("it's",), ("other",), (None,)])
    values_df = table(spark, "word string", [("it's",), ("it's",), (None,)])
    assert to_sorted_rows(lists.listed(words_df, "word", values_df)) == [
        ("it's",),
        ("it's",),
    ]
    assert to_sorted_rows(lists.unlisted(words_df, "word", values_df)) == [
        (None,),
        ("other",),
    ]
