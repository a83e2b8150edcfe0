"""Late postings: amounts posted to a period after its closing deadline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    lit,
    when,
)

from tallyhall.functions.money import split_debit_credit, sum_or_zero
from tallyhall.ledger.lines import deduplicate_lines
from tallyhall.sources.inputs import read_input

CLOSING_DAYS = 10


def summarise_late_postings(lines: DataFrame, closing_days: int) -> DataFrame:
    """Summarise voucher lines posted more than `closing_days` after period end, per ledger and period.

    Malformed period names are excluded. Closing period 13 ends on the last day of December.
    `most_days_late` is 0 for a period without late lines.
    """
    vouchers = lines.filter("is_voucher = 1").filter(
        col("period_name").rlike(r"\A[1-9][0-9]{3}-(0[1-9]|1[0-3])\z")
    )
    period_end = expr("last_day(try_cast(replace(period_name, '-13', '-12') as date))")
    days_late = (datediff("posted_at", period_end) - closing_days).alias("days_late")
    is_late = col("days_late") > 0
    return (
        deduplicate_lines(vouchers, "ledger", "period_name", "net", days_late)
        .groupBy("ledger", "period_name")
        .agg(
            count("*").alias("n_lines"),
            count_if(is_late).alias("n_late"),
            *(
                sum_or_zero(when(is_late, amount)).alias(f"late_{name}")
                for name, amount in split_debit_credit("net").items()
            ),
            greatest(F.max("days_late"), lit(0)).alias("most_days_late"),
        )
    )


def late_postings(
    spark: SparkSession, source: str, *, closing_days: int = CLOSING_DAYS
) -> DataFrame:
    """Report the amounts posted to each period after its close, which change figures already reported."""
    return summarise_late_postings(
        read_input(spark, source, "ledger_lines"), closing_days
    )
