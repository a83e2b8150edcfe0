"""Execute data test suites within a pipeline run and persist their results."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from tallyhall.functions.times import time_literal, utc_now
from tallyhall.ledger.lines import LEDGERS, get_segment_members
from tallyhall.plans.steps import Run
from tallyhall.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    CheckResult,
    Relationship,
    SumsTo,
    Tables,
    Unique,
    run_checks,
)
from tallyhall.quality.results import (
    FAILING_STATUSES,
    EVALUATED_STATUSES,
    publish_report,
    raise_alerts,
)
from tallyhall.sources.inputs import read_input
from tallyhall.sources.literals import literal_rows
from tallyhall.sources.tables import Table, run_partitioned_table

SOURCE_CHECKS = (
    NotNull("net_not_null", "ledger_lines", ["net"]),
    NotNull("cost_centre_not_null", "ledger_lines", ["cost_centre"]),
    Unique("line_id_unique", "ledger_lines", ["line_id"]),
    Unique("member_year_unique", "segment_members", ["segment", "code", "yr"]),
    AcceptedValues("ledger_accepted", "ledger_lines", "ledger", LEDGERS),
    Relationship(
        "state_account_exists",
        "ledger_lines",
        "fk_state_account",
        "state_accounts",
        "pk",
    ),
    Relationship(
        "invoice_exists", "ledger_lines", "invoice_id", "invoice_versions", "invoice_id"
    ),
    Relationship(
        "order_exists", "invoice_versions", "po_id", "purchase_orders", "po_id"
    ),
    SumsTo(
        "voucher_balanced",
        "ledger_lines",
        ["ledger", "voucher_id"],
        "net",
        0,
        row_id="line_id",
    ),
)


class DataTestError(RuntimeError):
    """Raised when a blocking data test fails or cannot be executed."""


def results_table(run: Run) -> Table:
    """Return the results table shared by all runs in the target, structured like the `test_results` input."""
    return run_partitioned_table(
        run.spark, f"{run.target}/meta/test_results", "suite_run"
    )


def record_check_results(run: Run, results: Sequence[CheckResult]) -> None:
    """Write test results to the run's partition, overwriting those of any earlier attempt."""
    results_df = literal_rows(
        run.spark,
        results,
        "table_name string, test_name string, status string, failures bigint",
    )
    with_metadata_df = results_df.withColumns(
        {
            "suite_run": lit(run.name),
            "run_id": lit(run.run_id),
            "executed_at": time_literal(utc_now()),
        }
    )
    with_id_df = with_metadata_df.withColumn(
        "result_id", xxhash64("suite_run", "table_name", "test_name")
    )
    results_table(run).replace_partitions(with_id_df, [run.name])


def build_step(
    run: Run,
    name: str,
    write: Callable[[Table], None],
    checks: Sequence[Check],
    reference_tables: Tables | None = None,
    partition_by: Column | None = None,
    partition_checks: Sequence[Check] = (),
) -> tuple[DataFrame, list[CheckResult]]:
    """Run the `build` step: apply `write` to `marts/<name>` and publish the result only if it passes `checks`.

    `checks` refer to the table as `name` and can also use `reference_tables`. `partition_checks` apply to each
    partition independently, so they only run on changed partitions. A failing test raises an alert, aborts the run
    and leaves the previous table version current; a warning does not. Returns the table's rows and the test results.
    """
    results = []

    def validate(df: DataFrame, changed_df: DataFrame) -> None:
        results[:] = run_checks(partition_checks, {name: changed_df}) + run_checks(
            checks, {name: df, **(reference_tables or {})}
        )
        record_check_results(run, results)
        failed_tests = [
            result["test_name"]
            for result in results
            if result["status"] in FAILING_STATUSES
        ]
        if failed_tests:
            raise_alerts(results_table(run).read(), run.target)
            raise DataTestError(f"Failed tests: {', '.join(failed_tests)}.")

    def build() -> list[CheckResult]:
        write(table)
        return results

    table = Table(run.spark, f"{run.target}/marts/{name}", partition_by, check=validate)
    recorded_results = run.step("build", build)
    return table.read(), recorded_results


def validate_and_publish(
    run: Run,
    name: str,
    df: DataFrame,
    checks: Sequence[Check],
    reference_tables: Tables | None = None,
) -> DataFrame:
    """Overwrite the whole table with `df` through `build_step` and return the published rows."""
    published_df, _ = build_step(
        run, name, lambda table: table.replace(df), checks, reference_tables
    )
    return published_df


def summarise_check_results(results: Sequence[CheckResult]) -> dict[str, list[str]]:
    """Group test names by status for the run summary."""
    return {
        status: [
            result["test_name"] for result in results if result["status"] == status
        ]
        for status in EVALUATED_STATUSES
    }


def alert_step(run: Run) -> None:
    """Run the `alerts` step, which refreshes the target's open alerts."""

    def refresh_alerts() -> None:
        raise_alerts(results_table(run).read(), run.target)

    run.step("alerts", refresh_alerts)


def report_step(run: Run) -> None:
    """Run the `report` step, which publishes the quality report from all test results in the target."""

    def refresh_report() -> None:
        publish_report(results_table(run).read(), run.target)

    run.step("report", refresh_report)


def table_tests(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_id: str | None = None,
    checks: Sequence[Check] = SOURCE_CHECKS,
) -> DataFrame:
    """Run the declared data tests on the ledger, invoices and segment members, and store the results."""
    table_names = (
        "ledger_lines",
        "invoice_versions",
        "purchase_orders",
        "segment_members",
    )
    tables = {name: read_input(spark, source, name) for name in table_names}
    tables["state_accounts"] = get_segment_members(
        tables["segment_members"], "state_account"
    )
    run = Run(spark, "table_tests", target, run_id)
    record_check_results(run, run_checks(checks, tables))
    return (
        results_table(run)
        .read([run.name])
        .selectExpr("test_name", "failures as n_failures", "status")
    )
