"""Streaming monitors for job deadlines and data quality alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, when, xxhash64

from tallyhall.functions.times import month_label, time_literal
from tallyhall.monitoring.deadlines import (
    merge_milestones,
    job_milestones,
    evaluate_deadlines,
)
from tallyhall.monitoring.jobs import POLL_ORDER
from tallyhall.operators.joins import lookup_join
from tallyhall.quality.results import (
    FAILING_STATUSES,
    TEST_KEY,
    result_sort_key,
    evaluated_results,
)
from tallyhall.session import checkpoint
from tallyhall.sources.inputs import stream_input
from tallyhall.sources.tables import CommitMetadata, id_range_partition
from tallyhall.streaming.refresh import Refresh

_RUNNING = "running"
_JOB_BUCKETS = 64
_TEST_BUCKETS = 16


def poll_deadline_stream(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None
) -> DataFrame:
    """Monitor incoming status polls and time out jobs that stop reporting.

    The event-time clock is the latest poll time across all jobs. Running jobs have a dedicated partition that
    every batch re-evaluates, so a job can time out without being polled again. A late poll can still
    change a final outcome. Only a job's earliest polls are kept, so duplicates have no effect.

    An index bucketed by job ID maps each polled job to its candidate months, so other months are pruned.
    """
    refresh = Refresh(spark, "job_deadlines", target, every)
    outcomes_table = refresh.table(
        "outcomes",
        when(col("outcome") == _RUNNING, _RUNNING).otherwise(month_label("started_at")),
    )
    index_table = refresh.table(
        "job_months", pmod(xxhash64("job_id"), lit(_JOB_BUCKETS))
    )

    def process_batch(polls_df: DataFrame) -> None:
        previous_max_polled_at = time_literal(
            outcomes_table.manifest().notes.get("clock")
        )
        max_polled_at = polls_df.select(
            greatest(F.max("polled_at"), previous_max_polled_at).cast("string")
        ).first()[0]
        milestones_df = checkpoint(job_milestones(polls_df))
        affected_partitions = {_RUNNING}
        job_months_df = milestones_df.select(
            "job_id", month_label("first_poll.polled_at").alias("month")
        )
        if outcomes_table.exists():
            indexed_df = checkpoint(index_table.rows_sharing(job_months_df, ["job_id"]))
            candidates_df = outcomes_table.read(
                [month for (month,) in indexed_df.select("month").distinct().collect()]
            )
            affected_partitions |= outcomes_table.partitions_of(
                lookup_join(
                    candidates_df,
                    job_months_df.select("job_id"),
                    ["job_id"],
                    "left_semi",
                )
            )
            job_months_df = job_months_df.join(
                indexed_df, job_months_df.columns, "left_anti"
            )
            milestones_df = merge_milestones(
                outcomes_table.read(affected_partitions)
                .select(*milestones_df.columns)
                .union(milestones_df)
            )
        index_table.append(job_months_df)
        outcomes_table.replace_partitions(
            evaluate_deadlines(milestones_df, time_literal(max_polled_at)),
            affected_partitions,
            {"clock": max_polled_at},
        )
        index_table.compact()
        outcomes_table.compact()

    stream_df = stream_input(spark, source, "job_polls").select(
        "job_id", *POLL_ORDER, "flow", "job_name", "status"
    )
    refresh.for_each_batch(stream_df, process_batch)
    return outcomes_table.read().drop("first_poll", "first_ending")


def _merge_test_states(states_df: DataFrame) -> DataFrame:
    """Merge the partial states of each test, summing failure counts and keeping the latest result."""
    return states_df.groupBy(*TEST_KEY).agg(
        F.max("last").alias("last"),
        F.sum("n_failed").alias("n_failed"),
        F.max("last_failed_at").alias("last_failed_at"),
    )


def quality_alerts_stream(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None
) -> DataFrame:
    """Maintain the alert state of each data quality test: a failure opens an alert and a later pass clears it.

    Tests that never failed are also stored, so that a late-arriving failure cannot override a newer pass.
    """
    refresh = Refresh(spark, "test_alerts", target, every)
    dedup_table = refresh.table("seen_results", id_range_partition("result_id"))
    states_table = refresh.table(
        "alerts", pmod(xxhash64("table_name"), lit(_TEST_BUCKETS))
    )

    def process_batch(results_df: DataFrame, notes: CommitMetadata) -> None:
        partial_states_df = results_df.select(
            *TEST_KEY,
            result_sort_key("status").alias("last"),
            col("is_failing").cast("int").alias("n_failed"),
            when(col("is_failing"), col("executed_at")).alias("last_failed_at"),
        )
        states_table.merge(
            _merge_test_states(partial_states_df),
            TEST_KEY,
            lambda existing_df, new_df: _merge_test_states(
                existing_df.unionByName(new_df)
            ),
            notes,
        )

    stream_df = evaluated_results(
        stream_input(spark, source, "test_results").drop("run_id", "failures")
    )
    alert = (
        when(col("last.status").isin(*FAILING_STATUSES), "open")
        .otherwise("cleared")
        .alias("alert")
    )
    return (
        refresh.for_new_rows(
            stream_df,
            ["result_id"],
            dedup_table,
            states_table,
            process_batch,
            keys_only=True,
        )
        .filter("n_failed > 0")
        .select(
            *TEST_KEY,
            alert,
            "last.result_id",
            "last.status",
            "last.executed_at",
            "n_failed",
            "last_failed_at",
        )
    )
