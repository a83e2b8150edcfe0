"""Derive the state of jobs and nightly runs from polled status responses."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count_distinct,
    expr,
    map_from_entries,
    max_by,
    struct,
    when,
)

from tallyhall.functions.times import time_literal
from tallyhall.operators.keyed import last_per_key
from tallyhall.sources.inputs import read_input
from tallyhall.sources.literals import nested_literal

POLL_ORDER = ("polled_at", "poll_id")
# Checks and builds report a separate result, which can be a failure even when their status is 'done'.
CHECKS_AND_BUILDS = ("freshness", "build", "test")
FLOWS = {
    "invoice": (
        "invoice",
        "invoice_ko",
        "invoice_poheader",
        "invoice_polines",
        "freshness",
        "build",
    ),
    "audit_log": ("invoicing", "planning", "freshness", "test"),
}

Flows = Mapping[str, Sequence[str]]


def poll_state() -> Column:
    """Map a status response to a job state: 'error', 'running', 'exception', 'failed' or 'succeeded'."""
    result = col("job_result.dbt_run_result")
    return (
        when(col("status") == "error", "error")
        .when(~col("status").eqNullSafe("done"), "running")
        .when(~col("job_name").isin(*CHECKS_AND_BUILDS), "succeeded")
        .when(result["exception"] != "", "exception")
        .when(result["success"], "succeeded")
        .otherwise("failed")
    )


def latest_polls(polls: DataFrame, *columns: Column) -> DataFrame:
    """Return each job's latest poll with `columns`, which are projected first to avoid shuffling the logs."""
    projected_polls = polls.select(
        "job_id", "flow", "run_id", "job_name", *POLL_ORDER, *columns
    )
    return last_per_key(projected_polls, ["job_id"], POLL_ORDER).drop("poll_id")


def latest_states(polls: DataFrame) -> DataFrame:
    """Return each job's current `state`, with the error or exception `message` if there is one."""
    state, result = poll_state(), col("job_result")
    exception = when(state == "exception", result["dbt_run_result"]["exception"])
    message = when(state == "error", result["error_message"]).otherwise(exception)
    return latest_polls(polls, state.alias("state"), message.alias("message"))


def _aggregate_runs(polls: DataFrame, flows: Flows) -> DataFrame:
    """Return each run of `flows` with its expected `jobs`, their latest `states` across retries, and its time range."""
    jobs_by_flow = nested_literal(dict(flows), "map<string,array<string>>")
    is_expected = array_contains(jobs_by_flow[col("flow")], col("job_name"))
    return (
        polls.filter(col("flow").isin(*flows))
        .groupBy(
            "flow",
            "run_id",
            when(is_expected, col("job_name")).otherwise("").alias("listed_job"),
        )
        .agg(
            max_by(poll_state(), struct(*POLL_ORDER)).alias("state"),
            F.min("polled_at").alias("started_at"),
            F.max("polled_at").alias("last_polled_at"),
        )
        .groupBy("flow", "run_id")
        .agg(
            # At this point a run has one row per expected job, plus one for all other jobs combined.
            map_from_entries(collect_list(struct("listed_job", "state"))).alias(
                "state_of"
            ),
            F.min("started_at").alias("started_at"),
            F.max("last_polled_at").alias("last_polled_at"),
        )
        .withColumn("jobs", jobs_by_flow[col("flow")])
        .withColumn(
            "states",
            expr("transform(jobs, job -> coalesce(state_of[job], 'not_started'))"),
        )
    )


def check_load_readiness(polls: DataFrame, flows: Flows = FLOWS) -> DataFrame:
    """Count each run's expected loads that are done, failed, running or missing, and flag whether it is `ready`."""
    loads_by_flow = {
        flow: [job for job in jobs if job not in CHECKS_AND_BUILDS]
        for flow, jobs in flows.items()
    }
    state_by_column = {
        "n_done": "succeeded",
        "n_failed": "error",
        "n_running": "running",
        "n_missing": "not_started",
    }
    count_exprs = (
        f"size(filter(states, state -> state = '{state}')) as {name}"
        for name, state in state_by_column.items()
    )
    return (
        _aggregate_runs(polls, loads_by_flow)
        .selectExpr("flow", "run_id", "size(jobs) as n_expected", *count_exprs)
        .withColumn("ready", expr("n_done = n_expected"))
    )


def run_outcomes(polls: DataFrame, flows: Flows = FLOWS) -> DataFrame:
    """Return each run's first job, in flow order, that has not succeeded, along with that job's state."""
    attempts = polls.groupBy("flow", "run_id").agg(
        count_distinct("job_id").alias("n_attempts")
    )
    return (
        _aggregate_runs(polls, flows)
        .join(attempts, ["flow", "run_id"])
        .withColumn(
            "unfinished",
            expr("filter(arrays_zip(jobs, states), job -> job.states != 'succeeded')"),
        )
        .selectExpr(
            "flow",
            "run_id",
            "coalesce(get(unfinished, 0).states, 'succeeded') as outcome",
            "get(unfinished, 0).jobs as stopped_job",
            "size(jobs) - size(unfinished) as n_succeeded",
            "n_attempts",
            "started_at",
            "last_polled_at",
        )
    )


def read_polls(
    spark: SparkSession, source: str, as_of: datetime | None = None
) -> DataFrame:
    """Read the status responses from `source`, keeping only those polled at or before `as_of` if it is given."""
    polls = read_input(spark, source, "job_polls")
    return (
        polls
        if as_of is None
        else polls.filter(col("polled_at") <= time_literal(as_of))
    )


def job_latest_state(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Report the current state of every load, check and build job from its latest status response."""
    return latest_states(read_polls(spark, source, as_of))


def load_gate(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Check whether each nightly run has completed all its loads, so that the freshness check can start."""
    return check_load_readiness(read_polls(spark, source, as_of))


def run_outcome(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Report whether each nightly run succeeded, or at which job it stopped and why."""
    return run_outcomes(read_polls(spark, source, as_of))
