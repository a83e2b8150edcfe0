"""Traverse parent-child hierarchies of any depth using pointer doubling.

Every node points to an ancestor, and each iteration replaces that pointer with the ancestor's own.
The distance covered doubles each time, so a chain of a million nodes takes twenty iterations and no
closure table is ever built. Missing parents and cycles are expected and end the traversal.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    least,
    lit,
    size,
    when,
)

from tallyhall.functions.money import TOTAL_TYPE
from tallyhall.operators.joins import lookup_join
from tallyhall.session import checkpoint_and_measure, saved


def paths_from_root(nodes: DataFrame, n_levels: int) -> DataFrame:
    """Resolve each node's path from its root by following parent pointers.

    `nodes` has one row per `id`, with `parent` and `label`; other columns pass through. Adds
    `status` ('rooted', 'orphan' if an ancestor is missing, or 'cycle') and, for rooted nodes only,
    `root`, `depth`, `path` (ids joined by '/') and `levels` (the first `n_levels` labels on the path).
    """
    initial_state = nodes.withColumns(
        {
            "status": when(col("parent").isNull(), "rooted"),
            "up": col("parent"),
            "ids": array("id"),
            "levels": array("label"),
        }
    )
    unresolved_count = count_if(col("status").isNull())
    state, metrics = checkpoint_and_measure(initial_state, n_open=unresolved_count)
    n_unresolved_before = None
    # Each iteration resolves at least one node until only nodes that lead into cycles remain.
    while metrics["n_open"] not in (0, n_unresolved_before):
        n_unresolved_before = metrics["n_open"]
        state, metrics = checkpoint_and_measure(
            _extend_paths(state, n_levels), n_open=unresolved_count
        )

    is_rooted = col("status") == "rooted"
    return state.select(
        *nodes.columns,
        coalesce("status", lit("cycle")).alias("status"),
        when(is_rooted, col("ids")[0]).alias("root"),
        when(is_rooted, size("ids") - 1).alias("depth"),
        when(is_rooted, array_join(col("ids").cast("array<string>"), "/")).alias(
            "path"
        ),
        when(is_rooted, col("levels")).alias("levels"),
    )


def _extend_paths(state: DataFrame, n_levels: int) -> DataFrame:
    ancestors = state.selectExpr("id as up", "struct(status, up, ids, levels) as above")
    extended = lookup_join(
        state.filter("status is null"), ancestors, ["up"]
    ).withColumns(
        {
            "status": expr("if(above is null, 'orphan', above.status)"),
            "up": col("above.up"),
            "ids": concat("above.ids", "ids"),
            "levels": F.slice(concat("above.levels", "levels"), 1, n_levels),
        }
    )
    return (
        state.filter("status is not null")
        .unionByName(extended.drop("above"))
        .hint("rebalance")
    )


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Compute the node count and total amount of each node's subtree, including the node itself.

    `nodes` has one row per `id`, with `parent` and a non-null decimal `amount`; other columns pass
    through. Adds `n_nodes` and `total`. Every node is counted once, even on a cycle, where each
    node's subtree is the whole cycle and all its descendants.
    """
    initial_state = nodes.withColumns(
        {
            "up": col("parent"),
            "n_nodes": lit(1).cast("bigint"),
            "total": col("amount").cast(TOTAL_TYPE),
            "least_id": col("id"),
        }
    )
    state, metrics = checkpoint_and_measure(initial_state, n_reached=count("*"))
    # Once the number of reached nodes stops decreasing, they are exactly the nodes on cycles.
    # Iteration then continues until the nodes of each cycle converge on its minimum id.
    while metrics["n_reached"]:
        n_reached_before = metrics["n_reached"]
        state, metrics = checkpoint_and_measure(
            _propagate_totals_up(state),
            n_reached=count_if("is_reached"),
            n_disagreeing=count_if(expr("is_reached and disagrees")),
        )
        if metrics == {"n_reached": n_reached_before, "n_disagreeing": 0}:
            state = _compute_cycle_totals(state)
            break
    return state.select(*nodes.columns, "n_nodes", "total")


def _propagate_totals_up(state: DataFrame) -> DataFrame:
    """Add each node's totals to the ancestor it points to, doubling the depth that the totals cover."""
    descendant_totals = state.groupBy(col("up").alias("id")).agg(
        F.sum("n_nodes").alias("n_below"), F.sum("total").alias("total_below")
    )
    ancestors = state.selectExpr("id as up", "struct(up, least_id) as above")
    joined = lookup_join(state, ancestors, ["up"]).join(descendant_totals, "id", "left")
    return joined.withColumns(
        {
            "up": col("above.up"),
            "n_nodes": expr("n_nodes + coalesce(n_below, 0)"),
            "total": expr("total + coalesce(total_below, 0)"),
            "least_id": least("least_id", "above.least_id"),
            "cycle": col("above.least_id"),
            "disagrees": expr("least_id != above.least_id"),
            "is_reached": col("n_below").isNotNull(),
        }
    ).drop("above", "n_below", "total_below")


def _compute_cycle_totals(state: DataFrame) -> DataFrame:
    """Replace the overcounted totals of nodes on a cycle with the totals of that cycle and its descendants."""
    cycle_totals = state.groupBy("cycle").agg(
        count("*").alias("n_nodes"), F.sum("amount").cast(TOTAL_TYPE).alias("total")
    )
    cycle_nodes = lookup_join(
        state.filter("is_reached").drop("n_nodes", "total"), cycle_totals, ["cycle"]
    )
    return state.filter("not is_reached").unionByName(cycle_nodes)


def collect_subtree_items(nodes: DataFrame, items: DataFrame) -> DataFrame:
    """Return the `id` and `label` of each labelled node, paired with every distinct `item` in its subtree.

    `nodes` has one row per `id`, with `parent` and `label`, and `items` maps ids to items. Unlabelled nodes
    are collapsed first, so that items are only propagated to labelled nodes. On a cycle, every node is
    a descendant of every other.
    """
    labelled = nodes.filter("label is not null")
    nearest_labelled = _nearest_labelled_ancestor(nodes)
    pointers = lookup_join(
        labelled,
        nearest_labelled.withColumnRenamed("id", "parent"),
        ["parent"],
        "inner",
    ).select("id", "up")
    subtree_items = saved(
        lookup_join(items, nearest_labelled, ["id"], "inner")
        .selectExpr("up as id", "item")
        .distinct(),
        "gathered",
    )
    n_items_before, n_items = 0, subtree_items.count()
    # Once doubling the pointer distance adds no new items, no other distance will.
    while n_items > n_items_before:
        pointers = saved(pointers, "steps")
        propagated_items = lookup_join(
            subtree_items, pointers, ["id"], "inner"
        ).selectExpr("up as id", "item")
        subtree_items = saved(
            subtree_items.union(propagated_items).distinct(), "gathered"
        )
        pointers = lookup_join(
            pointers, pointers.toDF("up", "further"), ["up"], "inner"
        ).selectExpr("id", "further as up")
        n_items_before = n_items
        n_items = subtree_items.count()
    return lookup_join(subtree_items, labelled.select("id", "label"), ["id"], "inner")


def _nearest_labelled_ancestor(nodes: DataFrame) -> DataFrame:
    """Map each `id` to its nearest labelled ancestor (`up`), which may be itself. Nodes without one are omitted."""
    state = nodes.selectExpr(
        "id", "if(label is null, parent, id) as up", "label is not null as has_arrived"
    )
    n_resolved_before = None
    while True:
        state = saved(state, "walk")
        n_resolved, n_unresolved = state.selectExpr(
            "count_if(has_arrived)", "count_if(not has_arrived)"
        ).first()
        if not n_unresolved or n_resolved == n_resolved_before:
            return state.filter("has_arrived").select("id", "up")
        ancestors = state.selectExpr("id as up", "struct(up, has_arrived) as onward")
        state = lookup_join(
            state.select("id", "up"), ancestors, ["up"], "inner"
        ).select("id", "onward.*")
        n_resolved_before = n_resolved
