"""Alerts, incidents and a per-table quality report derived from the test result history.

None of these contain sample rows, since the tested tables may be confidential.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    struct,
    try_divide,
    when,
)

from tallyhall.functions.times import month_label, seconds_between
from tallyhall.operators.joins import lookup_join
from tallyhall.operators.ordered import over_later_rows, running_min
from tallyhall.session import new_scratch_path
from tallyhall.sources.inputs import read_input
from tallyhall.sources.tables import Table, store

TEST_KEY = ["table_name", "test_name"]
# Statuses of evaluated tests, in order of increasing severity.
EVALUATED_STATUSES = ("pass", "warn", "fail", "error")
FAILING_STATUSES = ("fail", "error")


def evaluated_results(results_df: DataFrame) -> DataFrame:
    """Filter to evaluated results and add an `is_failing` flag. Skipped tests have no outcome and are excluded."""
    return results_df.filter(col("status").isin(*EVALUATED_STATUSES)).withColumn(
        "is_failing", col("status").isin(*FAILING_STATUSES)
    )


def result_sort_key(*extra_columns: str) -> Column:
    """Build a struct that orders a test's results chronologically and includes `extra_columns`."""
    return struct("executed_at", "result_id", *extra_columns)


def open_alerts(results_df: DataFrame) -> DataFrame:
    """Return tests whose latest evaluated result is failing, with the length and start of the failure streak."""
    evaluated_df = evaluated_results(results_df)
    failing_tests_df = (
        evaluated_df.groupBy(*TEST_KEY)
        .agg(
            F.max(result_sort_key("is_failing")).alias("last"),
            F.max(when(~col("is_failing"), result_sort_key())).alias("last_good"),
        )
        .filter("last.is_failing")
        .drop("last")
    )
    return (
        lookup_join(
            evaluated_df.filter("is_failing").distinct(),
            failing_tests_df,
            TEST_KEY,
            "inner",
        )
        .filter(col("last_good").isNull() | (result_sort_key() > col("last_good")))
        .groupBy(*TEST_KEY)
        .agg(
            F.max(result_sort_key("run_id", "status", "failures")).alias("last"),
            count("*").alias("n_failing"),
            F.min("executed_at").alias("failing_since"),
        )
        .selectExpr(
            *TEST_KEY,
            *(
                f"last.{name}"
                for name in ("result_id", "run_id", "executed_at", "status", "failures")
            ),
            "n_failing",
            "failing_since",
            "n_failing = 1 as is_new",
        )
    )


def raise_alerts(results_df: DataFrame, target: str) -> DataFrame:
    """Store and return the open alerts, and add to `meta/alert_outbox` those not raised before."""
    alerts_df = store(open_alerts(results_df), target, "meta/open_alerts")
    outbox = Table(
        results_df.sparkSession,
        f"{target}/meta/alert_outbox",
        month_label("executed_at"),
    )
    outbox.append_unseen(alerts_df, ["result_id"])
    return alerts_df


def incidents(results_df: DataFrame) -> DataFrame:
    """Group each test's consecutive failures into incidents, using the next non-failing result as the group key."""
    evaluated_df = evaluated_results(results_df).select(
        *TEST_KEY, "executed_at", "result_id", "is_failing", "failures"
    )
    next_non_failing = running_min(when(~col("is_failing"), result_sort_key()))
    incidents_df = (
        over_later_rows(
            evaluated_df,
            TEST_KEY,
            ["executed_at", "result_id"],
            repair=next_non_failing,
        )
        .filter("is_failing")
        .groupBy(*TEST_KEY, "repair")
        .agg(
            F.min(result_sort_key()).alias("first"),
            count("*").alias("n_results"),
            F.max("failures").alias("max_failures"),
        )
    )
    return incidents_df.selectExpr(
        "first.result_id as first_result_id",
        *TEST_KEY,
        "first.executed_at as opened_at",
        "repair.executed_at as resolved_at",
        "n_results",
        "max_failures",
    ).withColumn(
        "hours_to_repair", seconds_between(col("opened_at"), col("resolved_at")) / 3600
    )


def report_per_table(results_df: DataFrame) -> DataFrame:
    """Return each table's test and run counts, pass rate, and the most severe status among its latest results."""
    per_test_df = (
        results_df.select(*TEST_KEY, "result_id", "executed_at", "status")
        .distinct()
        .groupBy(*TEST_KEY)
        .agg(
            count("*").alias("n_results"),
            count_if(col("status") == "pass").alias("n_passed"),
            count_if(col("status").isin(*EVALUATED_STATUSES)).alias("n_verdicts"),
            F.max(result_sort_key("status")).alias("last"),
        )
    )
    severity = coalesce(
        array_position(lit(list(EVALUATED_STATUSES)), col("last.status")), lit(0)
    )
    per_table_df = per_test_df.groupBy("table_name").agg(
        count("*").alias("n_tests"),
        F.sum("n_results").alias("n_results"),
        try_divide(F.sum("n_passed"), F.sum("n_verdicts")).alias("pass_rate"),
        count_if(col("last.status").isin(*FAILING_STATUSES)).alias("n_failing"),
        get(lit(["unknown", *EVALUATED_STATUSES]), F.max(severity).cast("int")).alias(
            "last_status"
        ),
        F.max("last.executed_at").alias("last_executed_at"),
    )
    run_counts_df = results_df.groupBy("table_name").agg(
        count_distinct("run_id").alias("n_runs")
    )
    return per_table_df.join(run_counts_df, "table_name").select(
        "table_name", "n_tests", "n_runs", *per_table_df.columns[2:]
    )


def publish_report(results_df: DataFrame, target: str | None) -> DataFrame:
    """Publish the report as `meta/quality_report`, in place of the previous one, and return it."""
    return store(report_per_table(results_df), target, "meta/quality_report")


def quality_alerts(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Alert on every data test whose latest result is failing, distinguishing new failures from ongoing ones."""
    return raise_alerts(
        read_input(spark, source, "test_results"),
        target or new_scratch_path(spark, "alerts"),
    )


def quality_report(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Publish the per-table quality report: test and run counts, pass rate and current status."""
    return publish_report(read_input(spark, source, "test_results"), target)


def failure_incidents(spark: SparkSession, source: str) -> DataFrame:
    """Derive incidents and their time to repair from the test history, to identify flaky and broken tests."""
    return incidents(read_input(spark, source, "test_results"))
