"""Posting totals in ten-minute tumbling windows during working hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import hour, lit, window

from tallyhall.functions.money import split_debit_credit, sum_or_zero
from tallyhall.sources.inputs import read_input

WORKING_HOURS = (4, 19)
INTERVAL = "10 minutes"


def filter_working_hours(lines: DataFrame) -> DataFrame:
    """Keep lines posted from 04:00 until 20:00 on any day, selecting only the columns needed for the totals."""
    return lines.filter(hour("posted_at").between(*WORKING_HOURS)).select(
        "line_id", "ledger", "posted_at", "net"
    )


def interval_shares(lines: DataFrame) -> DataFrame:
    """Add each line's window start and its contribution to that window's totals."""
    window_start = window("posted_at", INTERVAL)["start"]
    return lines.withColumns(
        {"window_start": window_start, "n_lines": lit(1), **split_debit_credit("net")}
    )


def interval_totals(shares: DataFrame) -> DataFrame:
    """Sum per-line contributions or previously aggregated totals by window and ledger."""
    return shares.groupBy("window_start", "ledger").agg(
        F.sum("n_lines").alias("n_lines"),
        sum_or_zero("debit").alias("debit"),
        sum_or_zero("credit").alias("credit"),
    )


def hot_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Compute all ten-minute posting totals in batch, to validate the streaming job's output table."""
    lines = filter_working_hours(read_input(spark, source, "ledger_lines")).distinct()
    return interval_totals(interval_shares(lines))
