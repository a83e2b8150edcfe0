"""Streaming reconciliation of invoice approvals with ledger postings, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tallyhall.functions.money import sum_or_zero
from tallyhall.operators.ordered import over_later_rows, running_min, running_sum
from tallyhall.operators.unions import union_all
from tallyhall.sources.inputs import stream_input
from tallyhall.sources.tables import CommitMetadata, id_range_partition
from tallyhall.streaming.refresh import Refresh

BOOKING_HOURS = 24


def booking_events(versions_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Union approvals (with `version_no`) and accrual postings (with `line_id`), using `at` as the event time."""
    approvals_df = versions_df.filter("status = 'approved'").selectExpr(
        "invoice_id", "version_no", "changed_at as at"
    )
    postings_df = lines_df.filter("ledger = 'accrual' and invoice_id is not null")
    return union_all(
        [
            approvals_df,
            postings_df.selectExpr("invoice_id", "line_id", "posted_at as at", "net"),
        ]
    )


def match_bookings(
    events_df: DataFrame, window_hours: int = BOOKING_HOURS
) -> DataFrame:
    """For each approval, aggregate the invoice's postings over the next `window_hours`, both bounds inclusive.

    Instead of a range join, each approval adds a start and an end marker to the invoice's timeline.
    The window total is the total after the start marker minus the total after the end marker.
    """
    # On equal timestamps, `side` sorts the start marker before postings and the end marker after them.
    markers_df = events_df.filter("version_no is not null").selectExpr(
        "invoice_id",
        "version_no",
        f"stack(2, at, -1, at + interval {window_hours:d} hours, 1) as (at, side)",
    )
    timeline_df = union_all(
        [markers_df, events_df.filter("line_id is not null").withColumn("side", lit(0))]
    )
    is_posting = col("side") == 0
    running_totals_df = over_later_rows(
        timeline_df,
        ["invoice_id"],
        ["at", "side", "version_no", "line_id"],
        n_later=running_sum(is_posting.cast("int")),
        net_later=running_sum("net"),
        next_posting=running_min(when(is_posting, col("at"))),
    )
    return (
        running_totals_df.filter(~is_posting)
        .groupBy("invoice_id", "version_no")
        .agg(
            F.min("at").alias("approved_at"),
            expr("sum(-side * n_later) as n_lines"),
            sum_or_zero(expr("if(side < 0, net_later, -net_later)")).alias("booked"),
            F.min("next_posting").alias("first_posted_at"),
        )
        .withColumn("is_booked", col("n_lines") > 0)
        .withColumn("first_posted_at", when(col("is_booked"), col("first_posted_at")))
    )


def invoice_posting_stream(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally match invoice approvals with ledger postings, flagging approvals not booked within a day."""
    refresh = Refresh(spark, "invoice_postings", target, every)
    events_table = refresh.table("events", id_range_partition("invoice_id"))
    matches_table = refresh.table("matches", id_range_partition("invoice_id"))

    def process_batch(new_events_df: DataFrame, notes: CommitMetadata) -> None:
        history_df = (
            events_table.rows_sharing(new_events_df, ["invoice_id"])
            if matches_table.exists()
            else new_events_df
        )
        matches_table.upsert(
            match_bookings(history_df), ["invoice_id", "version_no"], notes
        )

    stream_df = booking_events(
        stream_input(spark, source, "invoice_versions"),
        stream_input(spark, source, "ledger_lines"),
    )
    return refresh.for_new_rows(
        stream_df,
        ["invoice_id", "version_no", "line_id"],
        events_table,
        matches_table,
        process_batch,
    )
