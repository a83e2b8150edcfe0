"""Point-in-time validation of invoice approvals against the approver's authority."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    col,
    isnull,
    lit,
    nullif,
    to_date,
    year,
)

from tallyhall.audit.access import (
    APPROVING_ROLES,
    filter_role_assignments,
    build_level_scopes,
    build_unit_scopes,
    is_valid_on,
    join_scopes,
)
from tallyhall.audit.events import normalise_user_name
from tallyhall.ledger.lines import get_segment_members
from tallyhall.operators.joins import broadcast_if_small, lookup_join
from tallyhall.operators.unions import union_all
from tallyhall.session import saved
from tallyhall.sources.inputs import read_input
from tallyhall.structures.extracts import extract_dates_subquery


def validate_approvals(
    versions: DataFrame,
    assignments: DataFrame,
    unit_cost_centres: DataFrame,
    extracts: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Classify each approval's `outcome` as 'no_role', 'out_of_scope', 'over_limit' or 'authorised'.

    Scopes use the cost-centre hierarchy for the approval year and the latest organisation extract as of the
    approval date. Authority is resolved once per user, cost centre and day, so an assignment's join fan-out is
    bounded by the number of days, regardless of how many invoices the user approves.
    """
    approval_date = to_date("changed_at")
    approvals = (
        versions.filter("status = 'approved'")
        .withColumn("calendar", extract_dates_subquery(extracts))
        .select(
            "invoice_id",
            "version_no",
            nullif(normalise_user_name("handled_by"), lit("")).alias("user_name"),
            "cost_centre",
            "amount",
            approval_date.alias("day"),
            array_max(
                F.filter("calendar", lambda extract_date: extract_date <= approval_date)
            ).alias("extract_date"),
        )
    )
    approvals = saved(approvals.distinct(), "approvals")
    join_keys = ["user_name", "cost_centre", "day"]
    approval_keys = approvals.select(
        *join_keys, "extract_date", year("day").alias("yr")
    ).distinct()

    approver_roles = filter_role_assignments(assignments, APPROVING_ROLES).drop(
        "assignment_id", "role"
    )
    approver_roles = saved(
        lookup_join(
            approver_roles,
            approvals.select("user_name").distinct(),
            ["user_name"],
            "left_semi",
        ),
        "assignments",
    )
    validity_periods = approver_roles.select(
        "user_name", "valid_from", "valid_to"
    ).distinct()
    active_roles = lookup_join(
        approvals.select("user_name", "day").distinct(),
        validity_periods,
        ["user_name"],
        "inner",
    )
    active_roles = (
        active_roles.filter(is_valid_on(col("day")))
        .selectExpr("user_name", "day", "true as has_role")
        .distinct()
    )

    level_scopes = broadcast_if_small(
        build_level_scopes(get_segment_members(members, "cost_centre"), "yr"), members
    )
    grants = {
        "yr": join_scopes(approver_roles, "cost_centre", level_scopes),
        "extract_date": join_scopes(
            approver_roles,
            "unit",
            build_unit_scopes(extracts, unit_cost_centres, approver_roles),
        ),
    }
    matched_grants = union_all(
        lookup_join(
            approval_keys,
            scoped_grants.distinct(),
            ["user_name", "cost_centre", as_of_col],
            "inner",
        )
        for as_of_col, scoped_grants in grants.items()
    )
    limits = (
        matched_grants.filter(is_valid_on(col("day")))
        .groupBy(*join_keys)
        .agg(
            bool_or(isnull("approval_limit")).alias("is_unlimited"),
            F.max("approval_limit").alias("highest_limit"),
        )
    )
    outcome_expr = """case
        when has_role is null then 'no_role'
        when is_unlimited is null then 'out_of_scope'
        when not is_unlimited and abs(amount) > highest_limit then 'over_limit'
        else 'authorised' end as outcome"""
    enriched_approvals = lookup_join(
        lookup_join(approvals, active_roles, ["user_name", "day"]), limits, join_keys
    )
    return enriched_approvals.selectExpr(
        "invoice_id", "version_no", "user_name", "cost_centre", "amount", outcome_expr
    )


def approval_authority_check(spark: SparkSession, source: str) -> DataFrame:
    """Validate every invoice approval against the approver's role, scope and amount limit on the approval date."""
    table_names = (
        "invoice_versions",
        "role_assignments",
        "unit_cost_centres",
        "structure_extracts",
        "segment_members",
    )
    return validate_approvals(
        *(read_input(spark, source, name) for name in table_names)
    )
