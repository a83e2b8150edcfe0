"""Resolve which users can view each cost centre's figures and approve its invoices.

A role assignment is scoped to a cost centre or cost-centre hierarchy level, an organisation unit, or
both. It covers every cost centre under that level, and every cost centre linked to the unit or one of
its descendants.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    max_by,
)

from tallyhall.audit.events import normalise_user_name
from tallyhall.ledger.lines import get_segment_members
from tallyhall.operators.joins import broadcast_if_small, lookup_join
from tallyhall.operators.trees import collect_subtree_items
from tallyhall.sources.inputs import LEVELS
from tallyhall.structures.extracts import get_latest_extract

# Ordered from least to most privileged.
ROLES = ("reader", "approver", "controller")
APPROVING_ROLES = ROLES[1:]


def filter_role_assignments(assignments: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Return the distinct assignments of `roles`, with `user_name` normalised and missing users dropped."""
    user_assignments = assignments.withColumn(
        "user_name", normalise_user_name()
    ).filter("user_name != ''")
    return user_assignments.filter(col("role").isin(*roles)).distinct()


def is_valid_on(day: Column) -> Column:
    """Return whether an assignment is valid on `day`. Both bounds are inclusive; null means unbounded."""
    return (coalesce("valid_from", day) <= day) & (day <= coalesce("valid_to", day))


def build_level_scopes(cost_centres: DataFrame, *columns: str) -> DataFrame:
    """Explode member rows into one row per `cost_centre` and `scope`: its own code and each of its hierarchy levels."""
    scope = explode(array("code", *LEVELS["cost_centre"])).alias("scope")
    return (
        cost_centres.select(scope, col("code").alias("cost_centre"), *columns)
        .dropna()
        .distinct()
    )


def build_unit_scopes(
    extracts: DataFrame, links: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Map each assigned unit code (`scope`) to every `cost_centre` linked to its subtree, per `extract_date`."""
    units = extracts.filter("value_set = 'org_unit'").selectExpr(
        "struct(extract_date, member_id) as id",
        "struct(extract_date, parent_id as member_id) as parent",
        "code as unit",
    )
    assigned_units = assignments.selectExpr("unit", "unit as label").distinct()
    nodes = lookup_join(units.distinct(), assigned_units, ["unit"])
    unit_items = lookup_join(
        units.distinct(),
        links.selectExpr("unit", "cost_centre as item").distinct(),
        ["unit"],
        "inner",
    )
    subtree_items = collect_subtree_items(
        nodes.drop("unit"), unit_items.select("id", "item")
    )
    return subtree_items.selectExpr(
        "id.extract_date", "label as scope", "item as cost_centre"
    ).distinct()


def join_scopes(
    assignments: DataFrame, scope_column: str, scopes: DataFrame
) -> DataFrame:
    """Join each assignment to every `cost_centre` covered by the code in its `scope_column`."""
    scoped_assignments = (
        assignments.withColumn("scope", col(scope_column))
        .drop("unit", "cost_centre")
        .distinct()
    )
    return lookup_join(scoped_assignments, scopes, ["scope"], "inner").drop("scope")


def get_current_scopes(members: DataFrame) -> DataFrame:
    """Apply `build_level_scopes` to the cost centres currently open for posting."""
    return build_level_scopes(
        get_segment_members(members, "cost_centre").filter(
            "is_latest_valid = 1 and is_sum_level = 0"
        )
    )


def expand_to_current_cost_centres(
    assignments: DataFrame, links: DataFrame, extracts: DataFrame, members: DataFrame
) -> DataFrame:
    """Expand each assignment to one row per current `cost_centre` it covers, or two rows if both its scopes match."""
    level_scopes = get_current_scopes(members)
    current_centres = broadcast_if_small(
        level_scopes.select("cost_centre").distinct(), members
    )
    unit_scopes = build_unit_scopes(
        get_latest_extract(extracts),
        lookup_join(links, current_centres, ["cost_centre"], "left_semi"),
        assignments,
    )
    level_assignments = join_scopes(
        assignments, "cost_centre", broadcast_if_small(level_scopes, members)
    )
    return level_assignments.unionByName(
        join_scopes(assignments, "unit", unit_scopes.drop("extract_date"))
    )


def get_last_logins(events: DataFrame) -> DataFrame:
    """Return `last_login_at` for each normalised `user_name`."""
    logins_by_user = events.filter("event_type = 'login'").groupBy(
        normalise_user_name().alias("user_name")
    )
    return logins_by_user.agg(F.max("occurred_at").alias("last_login_at"))


def cost_centre_access(
    assignments: DataFrame,
    links: DataFrame,
    extracts: DataFrame,
    members: DataFrame,
    events: DataFrame,
    day: date,
) -> DataFrame:
    """Return one row per user and current cost centre they can view on `day`.

    Each row has the most privileged `role`, the number of assignments granting access, and the user's last login.
    """
    active_assignments = filter_role_assignments(
        assignments.filter(is_valid_on(lit(day))), ROLES
    )
    access = (
        expand_to_current_cost_centres(active_assignments, links, extracts, members)
        .groupBy("user_name", "cost_centre")
        .agg(
            max_by("role", array_position(lit(list(ROLES)), col("role"))).alias("role"),
            count_distinct("assignment_id").alias("n_assignments"),
        )
    )
    return lookup_join(access, get_last_logins(events), ["user_name"])
