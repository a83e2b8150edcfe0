"""Accounts payable controls."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit, struct, to_date, when

from tallyhall.audit.events import normalise_user_name
from tallyhall.functions.money import sum_or_zero
from tallyhall.invoices.current import get_latest_versions
from tallyhall.reporting_dates import REPORTING_DAY
from tallyhall.sources.inputs import read_input

# Ageing report columns mapped to their conditions on days past due.
AGEING_BUCKETS = {
    "not_due": "days_late <= 0",
    "late_1_30": "days_late between 1 and 30",
    "late_31_90": "days_late between 31 and 90",
    "late_over_90": "days_late > 90",
    "no_due_date": "days_late is null",
}


def age_payables(versions: DataFrame, day: date) -> DataFrame:
    """Sum open invoices (neither paid nor rejected) by supplier and ageing bucket, as of the end of `day`."""
    snapshot = get_latest_versions(
        versions.filter(to_date("changed_at") <= day),
        "supplier_id",
        "status",
        "due_date",
        "amount",
    )
    return (
        snapshot.filter("status is null or status not in ('paid', 'rejected')")
        .withColumn("days_late", datediff(lit(day), "due_date"))
        .groupBy("supplier_id")
        .agg(
            count("*").alias("n_invoices"),
            sum_or_zero("amount").alias("open_amount"),
            *(
                sum_or_zero(when(expr(condition), col("amount"))).alias(bucket)
                for bucket, condition in AGEING_BUCKETS.items()
            ),
        )
    )


def find_self_approvals(versions: DataFrame) -> DataFrame:
    """Find invoices coded and approved by the same user, with the time and amount of that user's latest approval."""
    approval = when(
        col("status") == "approved", struct("version_no", "changed_at", "amount")
    )
    return (
        versions.filter("status in ('coded', 'approved') and trim(handled_by) != ''")
        .groupBy("invoice_id", normalise_user_name("handled_by").alias("user_name"))
        .agg(
            expr("bool_or(status = 'coded') as has_coded"),
            F.max(approval).alias("approval"),
        )
        .filter("has_coded and approval is not null")
        .selectExpr(
            "invoice_id",
            "user_name",
            "approval.changed_at as approved_at",
            "approval.amount",
        )
    )


def open_payables_ageing(
    spark: SparkSession, source: str, *, day: date = REPORTING_DAY
) -> DataFrame:
    """Report open payables per supplier and ageing bucket as of the end of `day`."""
    return age_payables(read_input(spark, source, "invoice_versions"), day)


def self_approved_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Find invoices coded and approved by the same user, in violation of segregation of duties."""
    return find_self_approvals(read_input(spark, source, "invoice_versions"))
