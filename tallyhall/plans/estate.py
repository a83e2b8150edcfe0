"""Nightly property pipeline and staffing pipeline."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhall.estate.buildings import summarise_buildings
from tallyhall.estate.feeds import parse_feed_records, find_malformed_records
from tallyhall.estate.staffing import compute_monthly_staffing
from tallyhall.plans.steps import Run
from tallyhall.quality.checks import NotNull, Relationship, Unique
from tallyhall.quality.suites import validate_and_publish, report_step
from tallyhall.reporting_dates import REPORTING_DAY
from tallyhall.session import run_concurrently
from tallyhall.sources.arrivals import IncrementalFileLoader
from tallyhall.sources.raw_zone import Delivery, feed_rows
from tallyhall.sources.tables import run_partitioned_table

SERVICE_FEEDS = ("building", "area", "lease", "lease_item")
PROPERTY_CHECKS = (
    NotNull("key_not_null", "buildings", ["building_id"]),
    Unique("key_unique", "buildings", ["building_id"]),
    Relationship(
        "building_exists",
        "area",
        "building",
        "buildings",
        "building_id",
        warn_only=True,
    ),
    Relationship(
        "building_exists",
        "lease",
        "building",
        "buildings",
        "building_id",
        warn_only=True,
    ),
    Relationship("parent_exists", "lease", "parent", "lease", "id", warn_only=True),
    Relationship("lease_exists", "lease_item", "lease", "lease", "id", warn_only=True),
)
STAFFING_CHECKS = (NotNull("unit_exists", "staffing", ["member_id"], warn_only=True),)


def load_feed(run: Run, source: str, feed: str) -> list[Delivery]:
    """Load the feed's runs that have landed since the last load and report the row count per run.

    Malformed payloads go to `quarantine/<feed>`. The latest run's records are parsed once into
    `staging/<feed>`, so downstream builds and checks do not need to parse JSON.
    """
    raw = run.raw(feed)
    quarantine = run_partitioned_table(run.spark, f"{run.target}/quarantine/{feed}")
    staging = run.table(f"staging/{feed}")

    def stage_and_quarantine(run_ids: list[str]) -> None:
        actions = {
            "quarantine": lambda: quarantine.replace_partitions(
                find_malformed_records(raw.read(run_ids)), run_ids
            ),
            "staging": lambda: staging.replace(parse_feed_records(raw.latest(), feed)),
        }
        run_concurrently(run.spark, actions)

    return IncrementalFileLoader(
        raw, source, "landed_records", partial(feed_rows, feed=feed)
    ).load_runs(run.run_id, stage_and_quarantine)


def property_feed_load(
    spark: SparkSession, source: str, *, target: str, run_id: str, feed: str
) -> DataFrame:
    """Load a single feed for the nightly property run `run_id` and return its staged records."""
    run = Run(spark, "property", target, run_id)
    _load_feeds(run, source, [feed])
    return run.table(f"staging/{feed}").read()


def _load_feeds(run: Run, source: str, feeds: Sequence[str]) -> None:
    run.steps_side_by_side(
        {f"load_{feed}": partial(load_feed, run, source, feed) for feed in feeds}
    )


def property_nightly_run(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_id: str | None = None,
    day: date = REPORTING_DAY,
) -> DataFrame:
    """Load the property service's feeds, then build, validate and publish area, leases and rent per building."""
    run = Run(spark, "property", target, run_id)
    _load_feeds(run, source, SERVICE_FEEDS)
    staged_feeds = {feed: run.table(f"staging/{feed}").read() for feed in SERVICE_FEEDS}
    published = validate_and_publish(
        run,
        "buildings",
        summarise_buildings(*staged_feeds.values(), day),
        PROPERTY_CHECKS,
        staged_feeds,
    )
    report_step(run)
    run.complete()
    return published


def staffing_run(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load staff and the organisation structure, then build point-in-time monthly staffing per unit."""
    run = Run(spark, "staffing", target, run_id)
    structure_loader = IncrementalFileLoader(
        run.raw("structure"), source, "structure_extracts"
    )
    run.steps_side_by_side(
        {
            "load_staff": partial(load_feed, run, source, "staff"),
            "load_structure": partial(
                structure_loader.load, run.run_id, run.started_at
            ),
        }
    )
    staffing = compute_monthly_staffing(
        run.table("staging/staff").read(), structure_loader.as_in_source()
    )
    published = validate_and_publish(run, "staffing", staffing, STAFFING_CHECKS)
    run.complete()
    return published
