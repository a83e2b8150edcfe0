"""Tests for the generic operators, against brute-force implementations and under data skew."""

import random
from contextlib import suppress
from decimal import Decimal
from graphlib import CycleError, TopologicalSorter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from tallyhall.operators.graphs import find_nearest_seed, topological_levels
from tallyhall.operators.joins import broadcast_if_small, lookup_join
from tallyhall.operators.ordered import (
    distinct_in_blocks,
    assign_blocks,
    over_earlier_rows,
    over_later_rows,
    running_min,
    running_sum,
    sample_range_bounds,
)
from tallyhall.operators.slices import SLICE, distinct_in_slices
from tallyhall.operators.trees import (
    collect_subtree_items,
    paths_from_root,
    subtree_totals,
)
from tallyhall.sources.inputs import read_input
from tests.support import assert_same_rows, final_plan, make_df


@pytest.fixture
def crowded(spark):
    """Return a session with low AQE skew thresholds and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


def make_skewed_df(spark):
    return spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "id"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_uses_skew_join_against_aggregate(crowded, how):
    df = make_skewed_df(crowded)
    joined_df = lookup_join(
        df, df.filter("key % 2 = 0").groupBy("key").count(), ["key"], how
    )
    assert "skew=true" in final_plan(joined_df.groupBy("key").max())


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = make_df(spark, [(None,), (1,), (2,)], "key int")
    lookup_df = make_df(spark, [(None, "none"), (1, "one")], "key int, name string")
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"]), [(1, "one"), (2, None), (None, None)]
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], "inner", match_nulls=True),
        [(1, "one"), (None, "none")],
    )


def test_broadcasts_dimension_only_below_file_size_threshold(crowded, sample):
    members_df = read_input(crowded, sample, "segment_members")
    keys_df = members_df.select("pk")
    assert "BroadcastHashJoin" in final_plan(
        lookup_join(keys_df, broadcast_if_small(keys_df, members_df), ["pk"], "inner")
    )
    assert "Broadcast" not in final_plan(
        lookup_join(
            keys_df, broadcast_if_small(keys_df, members_df, 1000), ["pk"], "inner"
        )
    )


@pytest.mark.parametrize("key", [["key"], []])
@pytest.mark.parametrize("scan, sign", [(over_earlier_rows, 1), (over_later_rows, -1)])
def test_running_aggregates_match_brute_force(spark, scan, sign, key):
    rng = random.Random(3)
    keys = ["hot"] * 60 + [None] * 30 + list(map(str, range(30)))
    numbers = [None] * 18 + list(range(-9, 9))
    rows = [
        (rng.choice(keys), position**5, rng.choice(numbers))
        for position in range(-200, 400)
    ]
    expected = []
    for row in rows:
        window_rows = [
            other
            for other in rows
            if sign * other[1] < sign * row[1] and (not key or other[0] == row[0])
        ]
        values = [value for *_, value in window_rows if value is not None]
        expected.append((*row, sum(values), min(values, default=None)))
    input_df = make_df(spark, rows + rows[:50], "key string, place bigint, value int")
    assert_same_rows(
        scan(
            input_df,
            key,
            ["place"],
            total=running_sum("value"),
            least=running_min("value"),
        ),
        expected,
    )


def test_running_aggregates_split_hot_key_into_small_blocks(crowded):
    df = make_skewed_df(crowded)
    block_sizes_df = (
        assign_blocks(df, df.columns, sample_range_bounds(df, df.columns))
        .groupBy("_block")
        .count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < 90_000 / 20


def test_deduplicates_hot_rows_before_block_shuffle(crowded):
    deduplicated_df = distinct_in_blocks(make_skewed_df(crowded).select("key"), "key")
    keys, blocks = zip(*sorted(deduplicated_df.collect()))
    assert list(keys) == [key for key in range(90_000) if key % 3 or not key] and list(
        blocks
    ) == sorted(blocks)
    assert "Union" in final_plan(deduplicated_df)


def test_range_bounds_are_not_materialized_per_row(crowded):
    crowded.conf.set("spark.sql.shuffle.partitions", "4000")
    plan = final_plan(
        over_later_rows(
            make_skewed_df(crowded), ["key"], ["id"], least=running_min("id")
        )
        .groupBy()
        .max()
    )
    assert "AS _cuts" not in plan


@pytest.mark.parametrize("hot, columns", [("0", ["key"]), ("null", ["key", "id"])])
def test_slices_stay_balanced_with_duplicate_or_distinct_hot_key_rows(
    crowded, monkeypatch, hot, columns
):
    monkeypatch.setattr("tallyhall.operators.slices.MIN_SLICE_ROWS", 5_000)
    df = (
        make_skewed_df(crowded)
        .selectExpr(f"if(key = 0, {hot}, key) as key", "id")
        .select(*columns)
    )
    label = col("key") % 2
    sliced_df = distinct_in_slices(df, label, ["key"], lambda distinct_df: distinct_df)
    assert "Union" in final_plan(sliced_df)
    assert (
        sliced_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 10_000
    )
    counts_df = distinct_in_slices(
        df,
        label,
        ["key"],
        lambda distinct_df: distinct_df.groupBy(SLICE, "key").count(),
    )
    assert_same_rows(counts_df, df.distinct().groupBy("key").count())


@pytest.mark.parametrize(
    "n_rows, slices",
    [(0, []), (50, [(False, 1), (True, 1)]), (2_000, [(False, 20), (True, 1)])],
)
def test_slices_per_label_scale_with_row_count(spark, monkeypatch, n_rows, slices):
    monkeypatch.setattr("tallyhall.operators.slices.MAX_SLICE_ROWS", 100)
    label = col("id") < 10
    sliced_df = distinct_in_slices(
        spark.range(n_rows), label, ["id"], lambda distinct_df: distinct_df
    )
    partition_ids_df = sliced_df.withColumn("task", spark_partition_id())
    assert_same_rows(
        partition_ids_df.groupBy(label).agg(count_distinct("task")), slices
    )


def make_edge_case_parents() -> dict[int, int | None]:
    """Build a parent map with a deep chain, a wide star, cycles of several lengths with tails, orphans and random edges."""
    rng = random.Random(5)
    parents = (
        {0: None}
        | {node: node - 1 for node in range(1, 150)}
        | dict.fromkeys(range(150, 220), 7)
    )
    for start, length in ((300, 1), (310, 2), (320, 8), (330, 37)):
        parents |= {
            start + offset: start + (offset + 1) % length for offset in range(length)
        }
    parents |= {400: 335, 500: 9999} | {
        node: node - 1 for node in (*range(401, 420), *range(501, 510))
    }
    return parents | {node: rng.randrange(590, 700) for node in range(600, 700)}


def walk_up(parents: dict, node: int) -> tuple[list[int], str]:
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, "rooted" if node is None else "cycle" if node in parents else "orphan"


STRUCTURES = {
    "tangled": make_edge_case_parents(),
    "one long cycle": {node: (node + 1) % 70 for node in range(70)},
    "roots only": {1: None, 2: None},
}


@pytest.mark.parametrize("parents", STRUCTURES.values(), ids=STRUCTURES)
def test_paths_from_root_match_ancestor_traversal(spark, parents):
    expected = []
    for node in parents:
        path, status = walk_up(parents, node)
        root_path = [str(ancestor) for ancestor in reversed(path)]
        path_fields = (
            (path[-1], len(path) - 1, "/".join(root_path), root_path[:3])
            if status == "rooted"
            else (None,) * 4
        )
        expected.append((node, parents[node], str(node), status, *path_fields))
    nodes_df = make_df(
        spark, [row[:3] for row in expected], "id bigint, parent bigint, label string"
    )
    assert_same_rows(paths_from_root(nodes_df, 3), expected)


@pytest.mark.parametrize("parents", STRUCTURES.values(), ids=STRUCTURES)
def test_subtree_totals_count_every_node_once(spark, parents):
    subtree_amounts = {node: [] for node in parents}
    for node in parents:
        for ancestor in walk_up(parents, node)[0]:
            subtree_amounts[ancestor].append(Decimal(node) / 4)
    expected = [
        (
            node,
            parents[node],
            Decimal(node) / 4,
            len(subtree_amounts[node]),
            sum(subtree_amounts[node]),
        )
        for node in parents
    ]
    nodes_df = make_df(
        spark,
        [row[:3] for row in expected],
        "id bigint, parent bigint, amount decimal(38,2)",
    )
    assert_same_rows(subtree_totals(nodes_df), expected)


@pytest.mark.parametrize("parents", STRUCTURES.values(), ids=STRUCTURES)
def test_collects_subtree_items_for_every_labelled_node(spark, parents):
    labels = {node: str(node) for node in parents if node % 17 == 1}
    expected = {
        (ancestor, node % 50, labels[ancestor])
        for node in parents
        for ancestor in walk_up(parents, node)[0]
        if ancestor in labels
    }
    rows = [(node, parent, labels.get(node)) for node, parent in parents.items()]
    nodes_df = make_df(spark, rows, "id long, parent long, label string")
    items_df = make_df(
        spark, [(node, node % 50) for node in parents], "id long, item int"
    )
    assert_same_rows(collect_subtree_items(nodes_df, items_df), expected)


def build_clustered_edges() -> set[tuple[str, str]]:
    """Build the edges of three loosely connected clusters with a hub, a cycle and a self-loop."""
    rng = random.Random(8)
    pairs = [
        (cluster, *sorted(rng.sample(range(14), 2)))
        for cluster in "abc"
        for _ in range(20)
    ]
    edges = {(f"{cluster}{low}", f"{cluster}{high}") for cluster, low, high in pairs}
    edges |= {("a0", f"b{node}") for node in range(14)}
    return edges | {("b13", "c2"), ("c9", "c8"), ("c8", "c9"), ("a9", "a9")}


GRAPHS = {
    "whole neighbourhoods": (
        build_clustered_edges()
        | {(f"d{node}", f"d{node + 1}") for node in range(3000)},
        100_000,
    ),
    "split neighbourhoods": (build_clustered_edges(), 6),
}


def create_edges_df(spark, edges):
    return make_df(
        spark,
        [(*edge, edge[1][0]) for edge in edges],
        "source string, target string, neighbourhood string",
    )


@pytest.mark.parametrize("edges, block_edges", GRAPHS.values(), ids=GRAPHS)
def test_nearest_seed_matches_breadth_first_search(spark, edges, block_edges):
    seeds = ["a0", "a3", "b1", "d0", "alone"]
    visited = frontier = {seed: (0, seed) for seed in seeds}
    while frontier:
        candidates = [
            (dst, (frontier[src][0] + 1, frontier[src][1]))
            for src, dst in edges
            if src in frontier
        ]
        frontier = {
            node: route
            for node, route in sorted(candidates, reverse=True)
            if node not in visited
        }
        visited = visited | frontier
    actual_df = find_nearest_seed(
        create_edges_df(spark, edges),
        make_df(spark, zip(seeds), "node string"),
        block_edges,
    )
    assert_same_rows(actual_df, [(node, *route) for node, route in visited.items()])


@pytest.mark.parametrize("edges, block_edges", GRAPHS.values(), ids=GRAPHS)
def test_topological_levels_match_graphlib(spark, edges, block_edges):
    predecessors = {node: set() for edge in edges for node in edge} | {"alone": set()}
    for src, dst in edges:
        predecessors[dst].add(src)
    sorter = TopologicalSorter(predecessors)
    with suppress(CycleError):
        sorter.prepare()
    levels = {}
    for level, ready in enumerate(iter(sorter.get_ready, ())):
        levels |= dict.fromkeys(ready, level)
        sorter.done(*ready)
    actual_df = topological_levels(
        make_df(spark, zip(predecessors), "node string"),
        create_edges_df(spark, edges),
        block_edges,
    )
    assert_same_rows(
        actual_df,
        [(node, len(predecessors[node]), levels.get(node)) for node in predecessors],
    )


def test_topological_levels_converge_over_dozens_of_passes(spark):
    chain_df = spark.range(36).selectExpr(
        "string(id) as source", "string(id + 1) as target", "source as neighbourhood"
    )
    self_loops_df = spark.range(100, 200).selectExpr(
        "string(id) as source", "source as target", "source as neighbourhood"
    )
    nodes_df = spark.range(200).selectExpr("string(id) as node")
    levels_df = topological_levels(
        nodes_df, chain_df.union(self_loops_df), block_edges=1
    )
    assert_same_rows(
        levels_df.filter("wave > 0").select("node", "wave"),
        [(str(level), level) for level in range(1, 37)],
    )
