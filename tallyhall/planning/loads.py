"""Load the budgets and forecasts exported by the planning tool. Each run is a full snapshot."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from tallyhall.operators.unions import union_all
from tallyhall.planning.cells import (
    CELL_KEY,
    plan_cells,
    rejected_rows,
    reconcile_run_counts,
)
from tallyhall.session import new_scratch_path, run_concurrently
from tallyhall.sources.inputs import read_input
from tallyhall.sources.literals import nested_literal
from tallyhall.sources.raw_zone import Delivery, RawTable, feed_folder, feed_rows
from tallyhall.sources.tables import Table, run_partitioned_table

log = logging.getLogger(__name__)

NIGHTLY_FEEDS = ("budget", "forecast")
TERTIAL_FEED = "forecast_tertial"


class PlanFeed:
    """The raw and quarantine tables that store the runs of one plan feed."""

    def __init__(self, spark: SparkSession, target: str, name: str):
        self.name = name
        self.raw = RawTable(spark, target, name)
        self.quarantine = run_partitioned_table(
            spark, f"{target}/quarantine/{feed_folder(name)}"
        )

    def load(self, plan_lines: DataFrame, run_id: str | None = None) -> list[str]:
        """Load one or all runs of the feed, overwriting earlier loads of them, and return their run IDs."""
        run_ids = [
            run.run_id
            for run in self.raw.load(feed_rows(plan_lines, self.name, run_id))
        ]
        if run_id is not None and not run_ids:
            raise LookupError(f"Feed {self.name} has no run {run_id}.")
        self.quarantine.replace_partitions(
            rejected_rows(self.raw.read(run_ids)), run_ids
        )
        return run_ids


def budget_forecast_load(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    feeds: Sequence[str] = NIGHTLY_FEEDS,
    run_id: str | None = None,
) -> DataFrame:
    """Load the budget and forecast by run ID, validate them and publish the current typed plan.

    `marts/<feed>` holds the cells of the feed's latest run. The read, rejected, superseded and kept row
    counts for the loaded runs are logged and stored in the table's manifest notes.
    """
    target = target or new_scratch_path(spark, "plans")
    plan_lines = read_input(spark, source, "plan_lines")

    def load_feed(name: str) -> DataFrame:
        feed = PlanFeed(spark, target, name)
        loaded_run_ids = feed.load(plan_lines, run_id)
        sum_exprs = (
            f"coalesce(sum({column}), 0) as {column}"
            for column in ("n_read", "n_rejected", "n_superseded", "n_kept")
        )
        report = {
            "run_ids": loaded_run_ids,
            **reconcile_run_counts(feed.raw.read(loaded_run_ids))
            .selectExpr(*sum_exprs)
            .first()
            .asDict(),
        }
        log.info("Loaded %s: %s.", name, report)
        plan_table = Table(spark, f"{target}/marts/{name}")
        plan_table.replace(plan_cells(feed.raw.latest()), report)
        return plan_table.read()

    return union_all(
        run_concurrently(
            spark, {name: partial(load_feed, name) for name in feeds}
        ).values()
    )


def _tertial_label(delivery: Delivery) -> str:
    """Return the year and tertial (four-month period) in which a run landed, e.g. 2024-3."""
    return f"{delivery.landed_at.year}-{(delivery.landed_at.month + 3) // 4}"


def tertial_forecast_load(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load one or all runs of the four-monthly forecast and keep one edition per tertial.

    An edition is the latest run that landed in its tertial. Only stale editions are overwritten.
    """
    target = target or new_scratch_path(spark, "plans")
    feed = PlanFeed(spark, target, TERTIAL_FEED)
    loaded_run_ids = feed.load(read_input(spark, source, "plan_lines"), run_id)

    partition_expr = concat_ws("-", "edition_year", "tertial")
    editions = Table(
        spark, f"{target}/marts/{TERTIAL_FEED}", partition_expr, regroup=False
    )
    published_runs = editions.manifest().notes.get("runs", {})
    latest_runs = {
        _tertial_label(delivery): delivery.run_id for delivery in feed.raw.deliveries()
    }
    stale_editions = {
        edition
        for edition in {*published_runs, *latest_runs}
        if published_runs.get(edition) != latest_runs.get(edition)
        or latest_runs[edition] in loaded_run_ids
    }
    edition_by_run = {
        latest_runs[edition]: [*map(int, edition.split("-"))]
        for edition in stale_editions & latest_runs.keys()
    }
    cells = plan_cells(feed.raw.read(edition_by_run)).withColumn(
        "edition",
        nested_literal(edition_by_run, "map<string,array<int>>")[col("run_id")],
    )
    rows = cells.selectExpr(
        "row_id",
        "edition[0] as edition_year",
        "edition[1] as tertial",
        "run_id",
        *CELL_KEY,
        "amount",
    )
    editions.replace_partitions(rows, stale_editions, {"runs": latest_runs})
    return editions.read()
