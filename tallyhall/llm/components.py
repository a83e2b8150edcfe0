"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

In each pass, every node points to the node with the minimum hash in its neighbourhood, then follows these
pointers for two hops. Nodes that reach the same representative are merged, and self-loops are dropped. Reusing the
hash lets a representative keep absorbing its neighbours, which contracts a dense cluster in a few passes. Every
fourth pass reseeds the hash and is expected to remove a quarter of the non-isolated nodes for any graph topology,
so the number of passes is logarithmic. All steps are distributed aggregations or joins; no task collects a
whole component.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from tallyhall.operators.joins import lookup_join
from tallyhall.session import saved

_PASSES_PER_HASH = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for each non-isolated `node`, given edges as long columns `one` and `other`.

    Two nodes share a label if and only if a path connects them. Edges are undirected and may contain duplicates.
    """
    mappings = []
    for pass_index in count():
        normalised_edges = edges.selectExpr(
            "least(one, other) as one", "greatest(one, other) as other"
        )
        edges = saved(normalised_edges.filter("one < other").distinct(), "links")
        if edges.isEmpty():
            break
        neighbours = edges.selectExpr(
            "stack(2, one, other, other, one) as (node, neighbour)"
        )
        seed = lit(pass_index // _PASSES_PER_HASH)
        hashed_nodes = [
            struct(xxhash64(seed, name), col(name).alias("to"))
            for name in neighbours.columns
        ]
        pointers = saved(
            neighbours.groupBy("node").agg(
                F.min(least(*hashed_nodes))["to"].alias("to")
            ),
            "pointers",
        )
        mapping = lookup_join(
            pointers, pointers.toDF("to", "further"), ["to"]
        ).selectExpr("node", "further as to")
        mappings.append(mapping)
        for endpoint in ("one", "other"):
            edges = (
                lookup_join(
                    edges, mapping.withColumnRenamed("node", endpoint), [endpoint]
                )
                .withColumn(endpoint, col("to"))
                .drop("to")
            )

    # Label each component with the pass in which it contracted to a single node, and that node's id.
    labels = edges.selectExpr(
        "one as node", "named_struct('pass', 0, 'node', one) as component"
    )
    for pass_index, mapping in reversed(list(enumerate(mappings))):
        labels = lookup_join(
            mapping, labels.withColumnRenamed("node", "to"), ["to"]
        ).selectExpr(
            "node",
            f"coalesce(component, named_struct('pass', {pass_index}, 'node', to)) as component",
        )
    return labels
