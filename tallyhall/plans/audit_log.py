"""Nightly audit log pipeline."""

from datetime import datetime
from functools import partial
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhall.audit.events import APPS, deduplicate_and_validate_events, parse_events
from tallyhall.operators.unions import union_all
from tallyhall.plans.steps import Run
from tallyhall.quality.checks import AcceptedValues, NotNull, Unique
from tallyhall.quality.freshness import AUDIT_LOGS, freshness_step
from tallyhall.quality.suites import build_step, summarise_check_results
from tallyhall.reporting_dates import CHECKED_AT
from tallyhall.session import checkpoint
from tallyhall.sources.arrivals import IncrementalFileLoader
from tallyhall.sources.tables import Table, id_range_partition

TABLE = "audit_events"
EVENT_TYPES = (
    "login",
    "logout",
    "login_failed",
    "view",
    "edit",
    "approve",
    "export",
    "role_change",
)
KEY_CHECKS = (
    Unique("event_id_unique", TABLE, ["event_id"]),
    NotNull("event_complete", TABLE, ["occurred_at", "user_name", "event_type"]),
)
CHECKS = (
    AcceptedValues("app_accepted", TABLE, "app", APPS, warn_only=True),
    AcceptedValues(
        "event_type_accepted", TABLE, "event_type", EVENT_TYPES, warn_only=True
    ),
)


def add_unseen_events(logs: dict[str, Table], events: Table, quarantine: Table) -> None:
    """Append events added to `logs` since the last build to `events` if valid, or to `quarantine` otherwise.

    The first loaded version of an event determines its validity: IDs already in either table are skipped.
    """
    applied_versions = events.manifest().notes
    current_versions = {name: table.manifest().version for name, table in logs.items()}
    incoming = union_all(
        table.read(after_version=applied_versions.get(name, 0))
        for name, table in logs.items()
    )
    validated = checkpoint(
        deduplicate_and_validate_events(incoming.drop("landed_at", "file_stamp"))
    )
    new_events = quarantine.unseen(events.unseen(validated, ["event_id"]), ["event_id"])
    quarantine.append(new_events.filter("reason is not null"))
    events.append(parse_events(new_events.filter("reason is null")), current_versions)


def audit_log_run(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_id: str | None = None,
    checked_at: datetime = CHECKED_AT,
    stop_if_stale: bool = False,
) -> DataFrame:
    """Load application audit logs, check freshness, append new valid events, then validate and summarise.

    Files loaded by an earlier run are skipped.
    Freshness is evaluated as of `checked_at`; a stale source fails the run only if `stop_if_stale` is set.
    """
    run = Run(spark, "audit_log", target, run_id)
    app_filters = {app: col("app") == app for app in APPS} | {
        "other": ~col("app").isin(*APPS)
    }
    loaders = {
        app: IncrementalFileLoader(
            run.raw(f"audit_{app}"),
            source,
            TABLE,
            methodcaller("where", app_filter),
            ["app"],
        )
        for app, app_filter in app_filters.items()
    }
    run.steps_side_by_side(
        {
            f"load_{app}": partial(loader.load, run.run_id, run.started_at)
            for app, loader in loaders.items()
        }
    )
    latest_loads = {
        TABLE: union_all(loader.last_loaded() for loader in loaders.values())
    }
    freshness = freshness_step(
        run, [AUDIT_LOGS], latest_loads, checked_at, stop_if_stale
    )

    partition_expr = id_range_partition("event_id")
    quarantine = run.table(f"quarantine/{TABLE}", partition_expr)
    append_events = partial(
        add_unseen_events,
        {app: loader.raw.table for app, loader in loaders.items()},
        quarantine=quarantine,
    )
    published, check_results = build_step(
        run,
        TABLE,
        append_events,
        CHECKS,
        partition_by=partition_expr,
        partition_checks=KEY_CHECKS,
    )
    run.step(
        "summary",
        lambda: {
            "freshness": freshness,
            "tests": summarise_check_results(check_results),
        },
    )
    run.complete()
    return published
