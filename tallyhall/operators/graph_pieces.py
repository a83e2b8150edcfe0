"""Partition a directed graph into bounded-size subgraphs (`piece`) so that long paths rarely cross between them.

A small enough neighbourhood forms a single subgraph. A larger one is first trimmed of its dangling edges,
those at source and sink nodes: they can be assigned anywhere, since a path contains few of them. The remaining
core is clustered by edge contraction, which keeps long sections of a chain together. Both steps take
a number of iterations that is logarithmic in the size of the graph.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, lit, xxhash64

from tallyhall.operators.joins import lookup_join
from tallyhall.session import saved

# Trimming continues while an iteration retains at most this fraction of the edges.
_TRIM_SHRINK_THRESHOLD = 0.8


def partition_by_neighbourhood(
    edges: DataFrame, max_edges: int, gather_inputs: bool
) -> DataFrame:
    """Replace `neighbourhood` with a `piece` id in the materialised `edges`, splitting only large neighbourhoods."""
    edges = edges.withColumn("piece", xxhash64("neighbourhood")).drop("neighbourhood")
    oversized = edges.groupBy("piece").count().filter(col("count") > max_edges)
    if oversized.isEmpty():
        return edges
    return partition_by_connectivity(
        edges,
        lookup_join(edges, oversized, ["piece"], "left_semi"),
        max_edges,
        gather_inputs,
    )


def partition_by_connectivity(
    edges: DataFrame, edges_to_split: DataFrame, max_edges: int, gather_inputs: bool
) -> DataFrame:
    """Return the materialised `edges`, with `piece` reassigned by connected cluster for the core of `edges_to_split`.

    `max_edges` is an approximate limit on subgraph size. With `gather_inputs`, trimmed edges that point into
    a cluster are also assigned to that cluster.
    """
    core = _trim_dangling_edges(edges_to_split.select("source", "target"))
    join_key = ["target"] if gather_inputs else ["source", "target"]
    cluster_edges = lookup_join(
        edges, core.select(*join_key).distinct(), join_key, "left_semi"
    ).select("source", "target")
    clusters = _cluster_nodes(
        cluster_edges.groupBy("target").agg(F.count("*").alias("weight")),
        core,
        max_edges,
    )
    assigned = edges.join(
        lookup_join(cluster_edges, clusters, ["target"]), ["source", "target"], "left"
    )
    assigned = saved(
        assigned.withColumn("piece", coalesce("cluster", "piece")).drop("cluster"),
        "pieces",
    )
    oversized = (
        assigned.groupBy("piece")
        .agg(ceil(F.count("*") / max_edges).alias("n_parts"))
        .filter("n_parts > 1")
    )
    salted_id = expr("xxhash64(piece, pmod(xxhash64(source, target), n_parts))")
    return (
        lookup_join(assigned, oversized, ["piece"])
        .withColumn("piece", salted_id)
        .drop("n_parts")
    )


def _trim_dangling_edges(edges: DataFrame) -> DataFrame:
    """Repeatedly remove edges that lack a predecessor or successor, until the graph stops shrinking significantly."""
    n_edges = edges.count()
    while True:
        with_predecessor = lookup_join(
            edges,
            edges.selectExpr("target as source").distinct(),
            ["source"],
            "left_semi",
        )
        edges = saved(
            lookup_join(
                with_predecessor,
                edges.selectExpr("source as target").distinct(),
                ["target"],
                "left_semi",
            ),
            "core",
        )
        n_edges_before, n_edges = n_edges, edges.count()
        if not 0 < n_edges <= _TRIM_SHRINK_THRESHOLD * n_edges_before:
            return edges


def _cluster_nodes(nodes: DataFrame, edges: DataFrame, max_weight: int) -> DataFrame:
    """Assign each weighted `target` a `cluster`. Adjacent clusters merge until they reach a quarter of `max_weight`."""
    members = saved(
        nodes.withColumn("cluster", xxhash64("target", lit("cluster"))), "members"
    )
    for iteration in count():
        weights = members.groupBy("cluster").agg(
            F.sum("weight").alias("cluster_weight")
        )
        candidates = lookup_join(
            members,
            weights.filter(col("cluster_weight") * 4 < max_weight),
            ["cluster"],
            "inner",
        )
        endpoints = candidates.selectExpr(
            "target", "struct(cluster, cluster_weight) as one"
        )
        links = lookup_join(
            lookup_join(edges, endpoints, ["target"], "inner"),
            endpoints.toDF("source", "other"),
            ["source"],
            "inner",
        )
        links = saved(links.filter("one != other"), "links")
        if links.isEmpty():
            return members.select("target", "cluster")
        reassigned = lookup_join(
            members, _merge(links, iteration, max_weight), ["cluster"]
        )
        members = saved(
            reassigned.selectExpr(
                "target", "weight", "coalesce(merged, cluster) as cluster"
            ),
            "members",
        )
        edges = links.select("source", "target")


def _merge(links: DataFrame, seed: int, max_weight: int) -> DataFrame:
    """Group each linked `cluster` by the minimum hash of itself and its neighbours, splitting oversized groups."""
    min_hash = f"min(least(xxhash64({seed}, own.cluster), xxhash64({seed}, neighbour.cluster))) as chosen"
    merge_targets = (
        links.selectExpr("stack(2, one, other, other, one) as (own, neighbour)")
        .groupBy("own")
        .agg(expr(min_hash))
    )
    split_counts = merge_targets.groupBy("chosen").agg(
        ceil(F.sum("own.cluster_weight") / (0.75 * max_weight)).alias("n_parts")
    )
    return lookup_join(merge_targets, split_counts, ["chosen"]).selectExpr(
        "own.cluster",
        "xxhash64(chosen, pmod(xxhash64(own.cluster), n_parts)) as merged",
    )
