"""Wait times for invoice workflow queues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, when

from tallyhall.functions.times import month_start, seconds_between
from tallyhall.operators.ordered import over_later_rows, running_min
from tallyhall.sources.inputs import read_input

QUEUES = ("received", "coded", "on_hold", "approved")


def compute_queue_durations(versions: DataFrame) -> DataFrame:
    """Return versions in a queue status, with the `hours` until the invoice's next version (null if still open)."""
    steps = versions.select(
        "invoice_id", "version_no", "status", "cost_centre", "changed_at"
    )
    next_version = running_min(struct("version_no", "changed_at"))
    transitions = over_later_rows(
        steps, ["invoice_id"], ["version_no"], next_step=next_version
    )
    hours = seconds_between(col("changed_at"), col("next_step.changed_at")) / 3600
    queue_steps = transitions.filter(col("status").isin(*QUEUES))
    return queue_steps.withColumn("hours", when(hours < 0, 0.0).otherwise(hours)).drop(
        "next_step"
    )


def invoice_queue_times(spark: SparkSession, source: str) -> DataFrame:
    """Report invoice wait times and backlog per queue, cost centre and month."""
    return (
        compute_queue_durations(read_input(spark, source, "invoice_versions"))
        .groupBy(
            "status", "cost_centre", month_start("changed_at").alias("month_start")
        )
        .agg(
            count("*").alias("n_stays"),
            count_if(col("hours").isNull()).alias("n_open"),
            avg("hours").alias("mean_hours"),
            F.max("hours").alias("max_hours"),
        )
    )
