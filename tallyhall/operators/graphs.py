"""Traversals of large directed graphs whose edges mostly stay within a neighbourhood.

Advancing one hop per shuffle would take as many shuffles as the longest path has edges. Instead, the
graph is partitioned into bounded-size subgraphs (`piece`) that keep paths together, and these are hashed
into blocks across all tasks. In each iteration, subgraphs with pending updates are traversed locally as far
as possible, and Spark merges the results and propagates them to the others. The number of iterations is then
the number of times a path crosses a block boundary. A high count means that paths span neighbourhoods, so the
graph is repartitioned by connectivity alone. The result never depends on the partitioning.

Edges are distinct rows of `source`, `target` and `neighbourhood`, all strings. The functions that run in
tasks are nested so that they are serialised by value and executors do not need this package installed.
"""

import heapq
import itertools
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, pmod, struct

from tallyhall.operators.graph_pieces import (
    partition_by_connectivity,
    partition_by_neighbourhood,
)
from tallyhall.operators.joins import lookup_join
from tallyhall.session import (
    checkpoint,
    checkpoint_and_measure,
    new_scratch_path,
    shuffle_partitions,
)
from tallyhall.sources.tables import Table

BLOCK_EDGES = 25_000
# Roughly the number of iterations that repartitioning itself takes.
_PASSES_BEFORE_REPARTITION = 9


def find_nearest_seed(
    edges: DataFrame, seeds: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return every `node` reachable from a `node` in `seeds`, including the seeds themselves.

    `seed` is the nearest seed and `distance` is the hop count from it. Ties go to the smallest seed.
    """
    result_schema = pa.schema(
        {"node": pa.string(), "distance": pa.int32(), "seed": pa.string()}
    )

    def find_shortest_paths(block: pa.Table) -> pa.Table:
        adjacency, frontier = defaultdict(list), set()
        columns = block.select(["source", "target", "distance", "seed"]).to_pydict()
        for source, target, distance, seed in zip(*columns.values()):
            adjacency[source].append(target)
            if distance is not None:
                frontier.add((distance, seed, source))
        queue, visited = sorted(frontier), {}
        while queue:
            distance, seed, node = heapq.heappop(queue)
            if node not in visited:
                visited[node] = {"node": node, "distance": distance, "seed": seed}
                for target in adjacency[node]:
                    heapq.heappush(queue, (distance + 1, seed, target))
        return pa.Table.from_pylist(list(visited.values()), result_schema)

    edges, metrics = checkpoint_and_measure(edges, n_edges=count("*"))
    n_blocks = metrics["n_edges"] // block_edges + 1
    edges = partition_by_neighbourhood(edges, block_edges, gather_inputs=False)
    reached = improved = seeds.selectExpr(
        "node", "0 as distance", "node as seed"
    ).distinct()
    for iteration in itertools.count():
        if iteration == _PASSES_BEFORE_REPARTITION:
            edges = partition_by_connectivity(
                edges, edges, block_edges, gather_inputs=False
            )
        updated_edges = lookup_join(
            edges, improved.withColumnRenamed("node", "source"), ["source"]
        )
        blocks = _blocks_with_news(updated_edges, "distance is not null", n_blocks)
        candidates = blocks.applyInArrow(
            find_shortest_paths, "node string, distance int, seed string"
        )
        path_rank = struct("distance", "seed")
        merged = (
            candidates.unionByName(
                reached.withColumn("before", path_rank), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(F.min(path_rank).alias("best"), F.min("before").alias("before"))
            .selectExpr("node", "best.*", "not best <=> before as is_improved")
        )
        merged, metrics = checkpoint_and_measure(
            merged, n_improved=count_if("is_improved")
        )
        reached = merged.drop("is_improved")
        improved = merged.filter("is_improved")
        if not metrics["n_improved"]:
            return reached


def topological_levels(
    nodes: DataFrame, edges: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return each distinct `node` with its in-degree (`n_inputs`) and topological level (`wave`).

    The level is 0 for nodes without incoming edges, otherwise the maximum predecessor level plus one. It is null
    for nodes on or downstream of a cycle. Both endpoints of every edge must be in `nodes`.
    """
    result_schema = pa.schema(
        {
            "node": pa.string(),
            "n_inputs": pa.int32(),
            "n_met": pa.int32(),
            "wave": pa.int32(),
        }
    )

    def compute_block_levels(block: pa.Table) -> pa.Table:
        adjacency = defaultdict(list)
        in_degrees = {}
        known_levels = {}
        columns = block.select(["source", "target", "n_inputs", "wave"]).to_pydict()
        for source, target, in_degree, level in zip(*columns.values()):
            adjacency[source].append(target)
            in_degrees[target] = in_degree
            if level is not None:
                known_levels[source] = level
        ready = list(known_levels.items())
        n_resolved = Counter()
        n_newly_resolved = Counter()
        levels = Counter()
        while ready:
            source, level = ready.pop()
            for target in adjacency.pop(source, ()):
                n_resolved[target] += 1
                n_newly_resolved[target] += source not in known_levels
                levels[target] = max(levels[target], level + 1)
                if n_resolved[target] == in_degrees[target]:
                    ready.append((target, levels[target]))
        rows = [
            dict(
                zip(
                    result_schema.names,
                    (node, in_degrees[node], n_newly_resolved[node], levels[node]),
                )
            )
            for node in +n_newly_resolved
        ]
        return pa.Table.from_pylist(rows, result_schema)

    spark = edges.sparkSession
    edges, metrics = checkpoint_and_measure(edges, n_edges=count("*"))
    n_blocks = metrics["n_edges"] // block_edges + 1
    edges = partition_by_neighbourhood(edges, block_edges, gather_inputs=True)
    in_degree_df = edges.groupBy("target").agg(count("*").cast("int").alias("n_inputs"))
    non_root_nodes = in_degree_df.selectExpr("target as source", "true as is_fed")
    # An edge stays pending until its target is resolved, and carries its source's level once that is known.
    pending_edges = lookup_join(
        lookup_join(edges, in_degree_df, ["target"]), non_root_nodes, ["source"]
    )
    pending_edges = checkpoint(
        pending_edges.selectExpr(
            "* except (is_fed)", "if(is_fed, null, 0) as wave", "wave as news"
        )
    )

    levels_table = Table(spark, new_scratch_path(spark, "waves"))
    for iteration in itertools.count():
        if iteration == _PASSES_BEFORE_REPARTITION:
            pending_edges = partition_by_connectivity(
                pending_edges, pending_edges, block_edges, gather_inputs=True
            )
        version_before = levels_table.manifest().version
        # Blocks report only the inputs they resolved locally, so add those resolved in earlier iterations.
        resolved_inputs = pending_edges.filter("wave is not null").selectExpr(
            "target", "n_inputs", "1", "wave + 1"
        )
        levels_table.append(
            _blocks_with_news(pending_edges, "news is not null", n_blocks)
            .applyInArrow(
                compute_block_levels, "node string, n_inputs int, n_met int, wave int"
            )
            .union(resolved_inputs)
            .groupBy("node", "n_inputs")
            .agg(F.sum("n_met").alias("n_met"), F.max("wave").alias("wave"))
            .filter("n_met = n_inputs")
            .select("node", "wave")
        )
        # Reading from files gives Spark an accurate size. With a checkpoint, every iteration would square the estimate.
        new_levels = levels_table.read(after_version=version_before)
        unresolved_edges = lookup_join(
            pending_edges.drop("news"),
            new_levels.selectExpr("node as target"),
            ["target"],
            "left_anti",
        )
        updated_edges = lookup_join(
            unresolved_edges,
            new_levels.selectExpr("node as source", "wave as news"),
            ["source"],
        )
        updated_edges, metrics = checkpoint_and_measure(
            updated_edges, n_news=count("news")
        )
        if not metrics["n_news"]:
            break
        pending_edges = updated_edges.withColumn("wave", coalesce("wave", "news"))
    return (
        nodes.join(in_degree_df.withColumnRenamed("target", "node"), "node", "left")
        .join(levels_table.read(), "node", "left")
        .selectExpr(
            "node",
            "coalesce(n_inputs, 0) as n_inputs",
            "if(n_inputs is null, 0, wave) as wave",
        )
    )


def _blocks_with_news(edges: DataFrame, has_news: str, n_blocks: int) -> GroupedData:
    """Group subgraphs with an edge matching `has_news` into blocks, using at least as many as shuffle partitions."""
    active_edges = lookup_join(
        edges, edges.filter(has_news).select("piece").distinct(), ["piece"], "left_semi"
    )
    block_id = pmod("piece", lit(max(n_blocks, shuffle_partitions(edges.sparkSession))))
    return active_edges.withColumn("block", block_id).groupBy("block")
