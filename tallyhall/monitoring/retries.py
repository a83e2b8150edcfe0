"""Job retry and recovery statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from tallyhall.monitoring.jobs import POLL_ORDER, poll_state, read_polls


def retry_stats_per_job(polls: DataFrame) -> DataFrame:
    """Count total runs, retried runs and runs that succeeded after a retry, per flow and job name."""
    job_run_key = ["flow", "job_name", "run_id"]
    return (
        polls.groupBy(*job_run_key, "job_id")
        .agg(F.max(struct(*POLL_ORDER, poll_state().alias("state"))).alias("last"))
        .groupBy(*job_run_key)
        .agg(count("*").alias("n_attempts"), F.max("last")["state"].alias("state"))
        .groupBy("flow", "job_name")
        .agg(
            count("*").alias("n_runs"),
            expr("count_if(n_attempts > 1) as n_retried"),
            expr("count_if(n_attempts > 1 and state = 'succeeded') as n_recovered"),
            F.max("n_attempts").alias("max_attempts"),
        )
    )


def job_retry_report(spark: SparkSession, source: str) -> DataFrame:
    """Report how often each job type is retried and how often it recovers, to help tune retry limits."""
    return retry_stats_per_job(read_polls(spark, source))
