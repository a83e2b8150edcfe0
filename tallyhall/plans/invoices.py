"""Nightly invoice pipeline."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, posexplode

from tallyhall.functions.money import zero_if_null
from tallyhall.invoices.current import build_invoice_overview
from tallyhall.operators.keyed import last_per_key
from tallyhall.operators.unions import union_all
from tallyhall.plans.steps import Run
from tallyhall.quality.checks import Satisfies, NotNull, Unique
from tallyhall.quality.freshness import FreshnessSource, freshness_step
from tallyhall.quality.suites import (
    alert_step,
    build_step,
    report_step,
    summarise_check_results,
)
from tallyhall.reporting_dates import CHECKED_AT
from tallyhall.session import checkpoint
from tallyhall.sources.arrivals import IncrementalFileLoader
from tallyhall.sources.tables import Table, id_range_partition, filter_by_ids

TABLE = "invoices"
KEY_CHECKS = (
    NotNull("key_not_null", TABLE, ["invoice_id"]),
    Unique("key_unique", TABLE, ["invoice_id"]),
)
CHECKS = (
    Satisfies(
        "order_exists",
        TABLE,
        "po_id is null or order_amount is not null",
        warn_only=True,
    ),
)
_QUEUE_STEP_COLUMNS = (
    "invoice_id",
    "version_no",
    "status",
    "handled_by",
    "changed_at",
    "loaded_at",
)


def _order_lines(orders: DataFrame) -> DataFrame:
    lines = orders.select(
        "po_id", "loaded_at", posexplode("po_lines").alias("place", "line")
    )
    return lines.select("po_id", "place", "line.*", "loaded_at")


# Raw table name -> (input table, transform), in load order.
LOADS = {
    "invoices": ("invoice_versions", lambda df: df.drop("handled_by", "changed_at")),
    "queue_steps": ("invoice_versions", lambda df: df.select(*_QUEUE_STEP_COLUMNS)),
    "order_headers": ("purchase_orders", lambda df: df.drop("po_lines")),
    "order_lines": ("purchase_orders", _order_lines),
}


def _build_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
    amounts = (
        lines.selectExpr("po_id", "place", "quantity * unit_price as amount")
        .distinct()
        .groupBy("po_id")
        .agg(F.sum("amount").alias("order_amount"))
    )
    orders = (
        headers.selectExpr("po_id", "status as order_status")
        .distinct()
        .join(amounts, "po_id", "left")
    )
    return orders.withColumn("order_amount", zero_if_null("order_amount"))


def _affected_invoice_ids(
    stored: DataFrame,
    versions: DataFrame,
    steps: DataFrame,
    headers: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Return the IDs of invoices affected by newly loaded rows, directly or through their purchase order."""
    new_po_ids = union_all(df.select("po_id") for df in (headers, lines)).distinct()
    affected_dfs = [versions, steps, filter_by_ids(stored, new_po_ids)]
    return union_all(df.select("invoice_id") for df in affected_dfs).distinct()


def _upsert_invoices(stored: DataFrame, built: DataFrame) -> DataFrame:
    combined = union_all([stored, built.withColumn("is_rebuilt", lit(True))])
    return last_per_key(combined, ["invoice_id"], ["version_no", "is_rebuilt"]).drop(
        "is_rebuilt"
    )


def update_invoices(run: Run, table: Table) -> None:
    """Upsert invoices with a new version or a newly loaded order since the last build.

    Each invoice is rebuilt from all its versions in the raw tables, so data may arrive out of order.
    Rows loaded by a failed run are processed by the next run.
    """
    raw_tables = [run.raw(name).table for name in LOADS]
    current_versions = [raw_table.manifest().version for raw_table in raw_tables]
    invoice_versions, steps, headers, lines = (
        raw_table.read() for raw_table in raw_tables
    )
    if table.exists():
        applied_versions = table.manifest().notes["applied"]
        incoming = (
            raw_table.read(after_version=version)
            for raw_table, version in zip(raw_tables, applied_versions)
        )
        invoice_ids = checkpoint(_affected_invoice_ids(table.read(), *incoming))
        invoice_versions, steps = (
            filter_by_ids(df, invoice_ids) for df in (invoice_versions, steps)
        )
        po_ids = checkpoint(invoice_versions.select("po_id").distinct())
        headers, lines = (filter_by_ids(df, po_ids) for df in (headers, lines))
    updates = build_invoice_overview(
        invoice_versions, steps, _build_orders(headers, lines)
    )
    table.merge(
        updates, ["invoice_id"], _upsert_invoices, {"applied": current_versions}
    )


def invoice_nightly_run(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_id: str | None = None,
    checked_at: datetime = CHECKED_AT,
    stop_if_stale: bool = False,
) -> DataFrame:
    """Load invoices and orders, check freshness, then update, validate and report on the invoice table.

    Files loaded by an earlier run are skipped.
    Freshness is evaluated as of `checked_at`; a stale source fails the run only if `stop_if_stale` is set.
    """
    run = Run(spark, "invoices", target, run_id)
    loaders = {
        name: IncrementalFileLoader(run.raw(name), source, table, transform)
        for name, (table, transform) in LOADS.items()
    }
    load_results = {
        name: run.step(
            f"load_{name}", partial(loaders[name].load, run.run_id, run.started_at)
        )
        for name in loaders
    }
    latest_loads = {name: loader.last_loaded() for name, loader in loaders.items()}
    freshness = freshness_step(
        run,
        [FreshnessSource(name) for name in load_results],
        latest_loads,
        checked_at,
        stop_if_stale,
    )

    update_table = partial(update_invoices, run)
    partition_expr = id_range_partition("invoice_id")
    published, check_results = build_step(
        run,
        TABLE,
        update_table,
        CHECKS,
        partition_by=partition_expr,
        partition_checks=KEY_CHECKS,
    )
    run.step(
        "summary",
        lambda: {
            "loads": load_results,
            "freshness": freshness,
            "tests": summarise_check_results(check_results),
        },
    )
    alert_step(run)
    report_step(run)
    run.complete()
    return published
