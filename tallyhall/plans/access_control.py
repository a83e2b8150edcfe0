"""Daily access control pipeline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhall.audit.access import ROLES, cost_centre_access, build_level_scopes
from tallyhall.ledger.lines import get_segment_members
from tallyhall.plans.steps import Run
from tallyhall.quality.checks import AcceptedValues, NotNull, Relationship, Unique
from tallyhall.quality.suites import validate_and_publish
from tallyhall.reporting_dates import REPORTING_DAY
from tallyhall.sources.inputs import read_input
from tallyhall.structures.extracts import get_latest_extract

TABLE = "cost_centre_access"
CHECKS = (
    NotNull("key_not_null", TABLE, ["user_name", "cost_centre"]),
    Unique("key_unique", TABLE, ["user_name", "cost_centre"]),
    AcceptedValues("role_accepted", "role_assignments", "role", ROLES, warn_only=True),
    Relationship(
        "unit_exists", "role_assignments", "unit", "units", "code", warn_only=True
    ),
    Relationship(
        "scope_exists",
        "role_assignments",
        "cost_centre",
        "scopes",
        "scope",
        warn_only=True,
    ),
    Relationship(
        "unit_exists", "unit_cost_centres", "unit", "units", "code", warn_only=True
    ),
    Relationship(
        "cost_centre_exists",
        "unit_cost_centres",
        "cost_centre",
        "scopes",
        "cost_centre",
        warn_only=True,
    ),
)


def access_control_run(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_id: str | None = None,
    day: date = REPORTING_DAY,
) -> DataFrame:
    """Expand role assignments down both hierarchies, then validate and publish cost centre access per user.

    Each run overwrites the table, which removes expired permissions. Unknown references only produce warnings.
    """
    run = Run(spark, "access_control", target, run_id)
    assignments, unit_cost_centres, extracts, members, events = (
        read_input(spark, source, name)
        for name in (
            "role_assignments",
            "unit_cost_centres",
            "structure_extracts",
            "segment_members",
            "audit_events",
        )
    )
    reference_tables = {
        "role_assignments": assignments,
        "unit_cost_centres": unit_cost_centres,
        "units": get_latest_extract(extracts).filter("value_set = 'org_unit'"),
        "scopes": build_level_scopes(get_segment_members(members, "cost_centre")),
    }
    access = cost_centre_access(
        assignments, unit_cost_centres, extracts, members, events, day
    )
    published = validate_and_publish(run, TABLE, access, CHECKS, reference_tables)
    run.complete()
    return published
