"""Source freshness checks and load latency metrics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhall.functions.times import month_start, seconds_between, time_literal
from tallyhall.operators.keyed import duration_quantiles
from tallyhall.operators.unions import union_all
from tallyhall.plans.steps import Run
from tallyhall.reporting_dates import CHECKED_AT
from tallyhall.session import new_scratch_path
from tallyhall.sources.inputs import read_input
from tallyhall.sources.literals import literal_rows
from tallyhall.sources.tables import run_partitioned_table

WARN_AFTER_HOURS = 24.0
ERROR_AFTER_HOURS = 48.0
WHOLE_TABLE = "all"


class StaleSourceError(RuntimeError):
    """Raised when a source that a run depends on is stale."""


@dataclass(frozen=True)
class FreshnessSource:
    """A table to monitor, as a whole or per `feed_column`. Missing `expected` feeds are reported as errors."""

    table: str
    time_column: str = "loaded_at"
    feed_column: str | None = None
    expected: Sequence[str] = (WHOLE_TABLE,)


AUDIT_LOGS = FreshnessSource(
    "audit_events", "loaded_at", "app", ("invoicing", "planning")
)
SOURCES = (
    FreshnessSource("ledger_lines"),
    FreshnessSource("invoice_versions"),
    FreshnessSource("purchase_orders"),
    AUDIT_LOGS,
    FreshnessSource("plan_lines", "landed_at", "feed", ("budget", "forecast")),
    FreshnessSource("landed_records", "landed_at", "feed", ()),
)
EVENT_TIMES = {
    "ledger_lines": "posted_at",
    "invoice_versions": "changed_at",
    "audit_events": "occurred_at",
}


def evaluate_freshness(
    sources: Sequence[FreshnessSource],
    tables: Mapping[str, DataFrame],
    checked_at: datetime,
    warn_after_hours: float = WARN_AFTER_HOURS,
    error_after_hours: float = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Return the latest load time, age at `checked_at` and status ('pass', 'warn' or 'error') per table and feed."""
    latest_loads = [
        tables[source.table]
        .groupBy(
            lit(source.table).alias("table_name"),
            (col(source.feed_column) if source.feed_column else lit(WHOLE_TABLE)).alias(
                "feed"
            ),
        )
        .agg(F.max(source.time_column).alias("loaded_at"))
        for source in sources
    ]
    feeds = (
        {"table_name": source.table, "feed": feed}
        for source in sources
        for feed in source.expected
    )
    expected_df = literal_rows(
        latest_loads[0].sparkSession, feeds, "table_name string, feed string"
    )
    age = col("age_seconds")
    status = (
        when(age.isNull() | (age > error_after_hours * 3600), "error")
        .when(age > warn_after_hours * 3600, "warn")
        .otherwise("pass")
    )
    return (
        union_all([*latest_loads, expected_df])
        .groupBy("table_name", "feed")
        .agg(F.max("loaded_at").alias("last_loaded_at"))
        .withColumn(
            "age_seconds",
            seconds_between(col("last_loaded_at"), time_literal(checked_at)),
        )
        .withColumn("status", status)
    )


def record_freshness(
    freshness_df: DataFrame, target: str, check_name: str
) -> DataFrame:
    """Store `grades` in `meta/freshness`, in place of an earlier check of that name, and return them."""
    table = run_partitioned_table(
        freshness_df.sparkSession, f"{target}/meta/freshness", "check_name"
    )
    table.replace_partitions(
        freshness_df.withColumn("check_name", lit(check_name)), [check_name]
    )
    return table.read([check_name]).drop("check_name")


def freshness_step(
    run: Run,
    sources: Sequence[FreshnessSource],
    tables: Mapping[str, DataFrame],
    checked_at: datetime,
    stop_if_stale: bool,
) -> dict[str, int]:
    """Run the `freshness` step and return the number of sources per status."""

    def check_freshness() -> dict[str, int]:
        freshness_df = record_freshness(
            evaluate_freshness(sources, tables, checked_at), run.target, run.name
        )
        counts = dict(map(tuple, freshness_df.groupBy("status").count().collect()))
        if stop_if_stale and "error" in counts:
            raise StaleSourceError(
                f"{counts['error']} sources have not delivered in time; see meta/freshness."
            )
        return counts

    return run.step("freshness", check_freshness)


def source_freshness(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    checked_at: datetime = CHECKED_AT,
    warn_after_hours: float = WARN_AFTER_HOURS,
    error_after_hours: float = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Check each source's latest load time against the freshness thresholds and store the results."""
    tables = {
        config.table: read_input(spark, source, config.table) for config in SOURCES
    }
    freshness_df = evaluate_freshness(
        SOURCES, tables, checked_at, warn_after_hours, error_after_hours
    )
    return record_freshness(
        freshness_df,
        target or new_scratch_path(spark, "freshness"),
        checked_at.isoformat(),
    )


def load_delay_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute load delay quantiles per source and month, for tuning freshness and late-arrival thresholds."""
    delays_df = union_all(
        read_input(spark, source, table)
        .dropna(subset=[event_time])
        .select(
            lit(table).alias("table_name"),
            month_start("loaded_at").alias("month_start"),
            seconds_between(col(event_time), col("loaded_at")).alias("seconds"),
        )
        for table, event_time in EVENT_TIMES.items()
    )
    return duration_quantiles(delays_df, ["table_name", "month_start"], "n_rows")
