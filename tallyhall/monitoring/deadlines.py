"""Compute job durations and check whether jobs finish within their time limits."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tallyhall.functions.times import minute_interval, seconds_between, time_literal
from tallyhall.monitoring.jobs import CHECKS_AND_BUILDS, POLL_ORDER, read_polls
from tallyhall.operators.keyed import duration_quantiles

LOAD_LIMIT_HOURS = 8
INVOICE_BUILD_LIMIT_HOURS = 4
BUILD_LIMIT_HOURS = 2


def job_milestones(polls: DataFrame) -> DataFrame:
    """Return each job's `first_poll` and `first_ending`: its first terminal ('done' or 'error') poll, or null."""
    is_terminal = col("status").isin("done", "error")
    return merge_milestones(
        polls.select(
            "job_id",
            struct(*POLL_ORDER, "flow", "job_name").alias("first_poll"),
            when(is_terminal, struct(*POLL_ORDER, "status")).alias("first_ending"),
        )
    )


def merge_milestones(milestones: DataFrame) -> DataFrame:
    """Merge partial milestones into one row per job. Row order and duplicates do not affect the result."""
    return milestones.groupBy("job_id").agg(
        F.min("first_poll").alias("first_poll"),
        F.min("first_ending").alias("first_ending"),
    )


def evaluate_deadlines(milestones: DataFrame, now: Column) -> DataFrame:
    """Add each job's `deadline`, its `outcome` as of `now`, and the outcome's `decided_at` timestamp.

    The first terminal status within the time limit is final. Without one, a job is 'timed_out' once `now` is
    past its deadline and 'running' until then.
    """
    limit_hours = (
        when(~col("job_name").isin(*CHECKS_AND_BUILDS), LOAD_LIMIT_HOURS)
        .when(col("flow") == "invoice", INVOICE_BUILD_LIMIT_HOURS)
        .otherwise(BUILD_LIMIT_HOURS)
    )
    terminal_poll = col("first_ending")
    deadline = col("deadline")
    is_on_time = terminal_poll["polled_at"] <= deadline
    is_overdue = now > deadline
    return (
        milestones.selectExpr(
            "*",
            "first_poll.flow",
            "first_poll.job_name",
            "first_poll.polled_at as started_at",
        )
        .withColumn("deadline", col("started_at") + limit_hours * minute_interval(60))
        .withColumns(
            {
                "outcome": when(is_on_time, terminal_poll["status"])
                .when(is_overdue, "timed_out")
                .otherwise("running"),
                "decided_at": when(is_on_time, terminal_poll["polled_at"]).when(
                    is_overdue, deadline
                ),
            }
        )
    )


def poll_deadline(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Check every job against its time limit at `as_of`, which defaults to the latest poll time across all jobs."""
    polls = read_polls(spark, source, as_of)
    now = time_literal(as_of) if as_of else polls.select(F.max("polled_at")).scalar()
    return evaluate_deadlines(job_milestones(polls), now).drop(
        "first_poll", "first_ending"
    )


def job_duration_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute typical and worst-case durations per flow and job name, for tuning the polling timeouts."""
    finished_jobs = job_milestones(read_polls(spark, source)).filter(
        "first_ending is not null"
    )
    seconds = seconds_between(
        col("first_poll.polled_at"), col("first_ending.polled_at")
    )
    durations = finished_jobs.select(
        "first_poll.flow", "first_poll.job_name", seconds.alias("seconds")
    )
    return duration_quantiles(durations, ["flow", "job_name"], "n_jobs")
