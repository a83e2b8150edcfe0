"""Periodic access reviews: role assignments to revoke, and cost centres without an approver."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    to_date,
    when,
)

from tallyhall.audit.access import (
    APPROVING_ROLES,
    ROLES,
    expand_to_current_cost_centres,
    get_current_scopes,
    filter_role_assignments,
    get_last_logins,
    is_valid_on,
)
from tallyhall.audit.events import normalise_user_name
from tallyhall.functions.money import sum_or_zero
from tallyhall.invoices.current import get_latest_versions
from tallyhall.operators.joins import broadcast_if_small, lookup_join
from tallyhall.reporting_dates import REPORTING_DAY
from tallyhall.session import saved
from tallyhall.sources.inputs import read_input
from tallyhall.structures.extracts import get_latest_extract

DORMANT_AFTER_DAYS = 30
AWAITING_APPROVAL = ("received", "coded", "on_hold")


def find_assignment_issues(
    assignments: DataFrame,
    extracts: DataFrame,
    members: DataFrame,
    events: DataFrame,
    day: date,
    dormant_days: int,
) -> DataFrame:
    """Return the assignments valid on `day` that have an issue. `finding` is the first of the following that applies.

    'no_user' and 'unknown_role' grant no access. 'no_scope' references neither a current unit nor a current
    cost centre or level. 'duplicate' has the same user, role, scope and limit as a valid assignment with a smaller id.
    'never_logged_in' and 'dormant' are based on the user's last login as of `day`.
    """
    dedup_keys = ["user_name", "role", "unit", "cost_centre", "approval_limit"]
    active = (
        assignments.filter(is_valid_on(lit(day)))
        .withColumn("user_name", normalise_user_name())
        .distinct()
    )
    units = (
        get_latest_extract(extracts)
        .filter("value_set = 'org_unit'")
        .selectExpr("code as unit", "true as has_unit")
    )
    levels = (
        get_current_scopes(members)
        .selectExpr("scope as cost_centre", "true as has_level")
        .distinct()
    )
    enriched = lookup_join(
        active,
        active.groupBy(*dedup_keys).agg(F.min("assignment_id").alias("first_id")),
        dedup_keys,
        match_nulls=True,
    )
    enriched = lookup_join(
        lookup_join(enriched, units.distinct(), ["unit"]),
        broadcast_if_small(levels, members),
        ["cost_centre"],
    )
    enriched = lookup_join(
        enriched,
        get_last_logins(events.filter(to_date("occurred_at") <= day)),
        ["user_name"],
    )
    finding = (
        when(expr("coalesce(user_name, '') = ''"), "no_user")
        .when(~col("role").isin(*ROLES).eqNullSafe(True), "unknown_role")
        .when(expr("has_unit is null and has_level is null"), "no_scope")
        .when(expr("assignment_id > first_id"), "duplicate")
        .when(isnull("last_login_at"), "never_logged_in")
        .when(datediff(lit(day), "last_login_at") > dormant_days, "dormant")
    )
    classified = enriched.select(
        "assignment_id", *dedup_keys[:-1], "last_login_at", finding.alias("finding")
    )
    return classified.filter("finding is not null")


def compute_approver_coverage(
    assignments: DataFrame,
    links: DataFrame,
    extracts: DataFrame,
    members: DataFrame,
    versions: DataFrame,
    day: date,
) -> DataFrame:
    """Summarise each current cost centre's approvers on `day` and the pending invoices none of them can approve.

    `highest_limit` is null if there are no approvers or if any approver has no limit.
    """
    active_assignments = filter_role_assignments(
        assignments.filter(is_valid_on(lit(day))), APPROVING_ROLES
    )
    approvers = (
        expand_to_current_cost_centres(active_assignments, links, extracts, members)
        .groupBy("cost_centre")
        .agg(
            count_distinct("user_name").alias("n_approvers"),
            expr(
                "if(bool_or(approval_limit is null), null, max(approval_limit)) as highest_limit"
            ),
        )
    )
    cost_centres = (
        get_current_scopes(members)
        .select("cost_centre")
        .distinct()
        .join(approvers, "cost_centre", "left")
    )
    cost_centres = saved(cost_centres.fillna(0, "n_approvers"), "approvers")

    invoices = get_latest_versions(
        versions.filter(to_date("changed_at") <= day), "cost_centre", "status", "amount"
    )
    pending_invoices = invoices.filter(col("status").isin(*AWAITING_APPROVAL))
    is_stuck = expr("n_approvers = 0 or abs(amount) > highest_limit")
    backlog = (
        lookup_join(
            pending_invoices,
            broadcast_if_small(cost_centres, members),
            ["cost_centre"],
            "inner",
        )
        .groupBy("cost_centre")
        .agg(
            count("*").alias("n_waiting"),
            count_if(is_stuck).alias("n_stuck"),
            sum_or_zero(when(is_stuck, col("amount"))).alias("stuck_amount"),
        )
    )
    return cost_centres.join(backlog, "cost_centre", "left").fillna(
        0, ["n_waiting", "n_stuck", "stuck_amount"]
    )


def access_review(
    spark: SparkSession,
    source: str,
    *,
    day: date = REPORTING_DAY,
    dormant_days: int = DORMANT_AFTER_DAYS
) -> DataFrame:
    """List active role assignments that are invalid, duplicated or unused, so their owners can revoke them."""
    table_names = (
        "role_assignments",
        "structure_extracts",
        "segment_members",
        "audit_events",
    )
    return find_assignment_issues(
        *(read_input(spark, source, name) for name in table_names), day, dormant_days
    )


def approver_coverage(
    spark: SparkSession, source: str, *, day: date = REPORTING_DAY
) -> DataFrame:
    """Report the number of approvers per cost centre and the pending invoices with no eligible approver."""
    table_names = (
        "role_assignments",
        "unit_cost_centres",
        "structure_extracts",
        "segment_members",
        "invoice_versions",
    )
    return compute_approver_coverage(
        *(read_input(spark, source, name) for name in table_names), day
    )
