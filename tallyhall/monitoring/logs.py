"""Build log digests and a flat, searchable log table from job status documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    element_at,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from tallyhall.functions.times import month_label
from tallyhall.monitoring.jobs import (
    CHECKS_AND_BUILDS,
    FLOWS,
    POLL_ORDER,
    latest_polls,
    poll_state,
)
from tallyhall.operators.keyed import last_per_key
from tallyhall.session import checkpoint, new_scratch_path, run_concurrently
from tallyhall.sources.inputs import SCHEMAS, read_input
from tallyhall.sources.json_files import (
    UNREADABLE_COLUMN,
    read_documents,
    write_documents,
)
from tallyhall.sources.literals import nested_literal
from tallyhall.sources.tables import Table

PROBLEM_LEVELS = ("warning", "error")
# Log codes for a run's final statistics and for an individual test result.
STATISTICS_CODE = "E047"
TEST_RESULT_CODE = "Q007"
CODE_FENCE = "```"
# Title of the run summary message, and the digest section headings for each flow.
SUMMARY_TITLE = "Resultat fra kjøringen:"
SUMMARY_HEADINGS = {"invoice": ("dbt test:", "dbt run:"), "audit_log": ("dbt test:",)}


def _extract_messages(predicate: Callable[[Column], Column]) -> Column:
    entries = F.filter(
        "job_result.dbt_log", lambda entry: predicate(entry) & entry["msg"].isNotNull()
    )
    return coalesce(entries["msg"], array())


def _is_summary(entry: Column) -> Column:
    is_audit_test = (col("flow") == "audit_log") & (entry["code"] == TEST_RESULT_CODE)
    return (entry["code"] == STATISTICS_CODE) | is_audit_test


def summarise_logs(
    polls: DataFrame, state: str, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Concatenate the log entries matching `predicate` into one `message` per check or build currently in `state`.

    Each log is an ordered array within one document, so entries need no sorting and logs are never mixed.
    """
    is_selected = col("job_name").isin(*CHECKS_AND_BUILDS) & (poll_state() == state)
    lines = when(is_selected, _extract_messages(predicate))
    return (
        latest_polls(polls, lines.alias("lines"))
        .filter("lines is not null")
        .withColumns({"n_lines": size("lines"), "message": array_join("lines", "\n")})
        .drop("polled_at", "lines")
    )


def build_success_messages(polls: DataFrame) -> DataFrame:
    """Build a `summary` from the last job's digest for each run whose jobs all eventually succeeded."""
    jobs = nested_literal(FLOWS, "map<string,array<string>>")[col("flow")]
    has_succeeded = poll_state() == "succeeded"
    lines = when(
        has_succeeded & (col("job_name") == element_at(jobs, -1)),
        _extract_messages(_is_summary),
    )
    flow_polls = polls.filter(array_contains(jobs, col("job_name"))).select(
        "flow",
        "run_id",
        "job_name",
        *POLL_ORDER,
        has_succeeded.alias("has_succeeded"),
        lines.alias("lines"),
    )
    headings = nested_literal(SUMMARY_HEADINGS, "map<string,array<string>>")[
        col("flow")
    ]
    sections = transform(
        headings, lambda heading: _format_section(heading, array_join("lines", "\n"))
    )
    return (
        last_per_key(flow_polls, ["flow", "run_id", "job_name"], POLL_ORDER)
        .groupBy("flow", "run_id")
        .agg(
            count_if("has_succeeded").alias("n_succeeded"),
            F.max("lines").alias("lines"),
        )
        .filter(col("n_succeeded") == size(jobs))
        .withColumns(
            {
                "n_lines": size("lines"),
                "summary": concat_ws("\n", lit(SUMMARY_TITLE), sections),
            }
        )
        .drop("n_succeeded", "lines")
    )


def _format_section(heading: Column, digest: Column) -> Column:
    return concat_ws("\n", heading, lit(CODE_FENCE), digest, lit(CODE_FENCE))


def flatten_logs(polls: DataFrame) -> DataFrame:
    """Deduplicate documents by `poll_id` and explode their logs into one row per entry, with its position in `seq`."""
    poll_columns = ["job_id", "job_name", "polled_at"]
    return (
        polls.select("poll_id", *poll_columns, "job_result.dbt_log")
        .filter("size(dbt_log) > 0")
        .dropDuplicates(["poll_id"])
        .select("*", posexplode("dbt_log").alias("seq", "entry"))
        .selectExpr(
            "poll_id",
            "seq",
            *poll_columns,
            "entry.level as log_level",
            "entry.code",
            "entry.msg",
        )
    )


def load_status_documents(
    spark: SparkSession, archive_path: str, target: str
) -> DataFrame:
    """Append the logs from the JSON documents in `archive_path` to `marts/job_logs` and return that table.

    Documents that cannot be read or have no id go to `quarantine/status_documents`. The load is
    idempotent: reloading the same documents adds nothing to either table.
    """
    documents = checkpoint(
        read_documents(spark, archive_path, SCHEMAS["job_polls"], required="poll_id")
    )
    logs = Table(spark, f"{target}/marts/job_logs", month_label("polled_at"))
    quarantine = Table(spark, f"{target}/quarantine/status_documents")
    valid_documents = documents.filter(col(UNREADABLE_COLUMN).isNull())
    invalid_documents = documents.select(UNREADABLE_COLUMN).dropna().distinct()
    run_concurrently(
        spark,
        {
            "logs": lambda: logs.append_unseen(
                flatten_logs(valid_documents), ["poll_id", "seq"]
            ),
            "quarantine": lambda: quarantine.append_unseen(
                invalid_documents, [UNREADABLE_COLUMN]
            ),
        },
    )
    return logs.read()


def failure_digest(spark: SparkSession, source: str) -> DataFrame:
    """Concatenate the warnings and errors of each failed check or build into one message, in log order."""
    polls = read_input(spark, source, "job_polls")
    return summarise_logs(
        polls, "failed", lambda entry: entry["level"].isin(*PROBLEM_LEVELS)
    )


def summary_digest(spark: SparkSession, source: str) -> DataFrame:
    """Extract the summary lines of each successful check or build and format them under a heading."""
    digests = summarise_logs(
        read_input(spark, source, "job_polls"), "succeeded", _is_summary
    )
    return digests.withColumn(
        "summary", _format_section(concat("job_name", lit(":")), col("message"))
    )


def run_summary(spark: SparkSession, source: str) -> DataFrame:
    """Build one summary message for each nightly run that completed successfully."""
    return build_success_messages(read_input(spark, source, "job_polls"))


def status_log_load(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Archive the status documents as JSON, and flatten the archived logs into a searchable table."""
    target = target or new_scratch_path(spark, "status_logs")
    archive_path = write_documents(
        read_input(spark, source, "job_polls"), f"{target}/archive/status_documents"
    )
    return load_status_documents(spark, archive_path, target)
