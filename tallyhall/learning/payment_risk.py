"""Late payment risk model for invoices.

The model fits the time from arrival to payment, which is more informative than a binary late label.
That time is assumed to be log-normal. Its mean depends on the cost centre handling the invoice and on
whether the invoice has a purchase order, in which case it skips manual approval. The risk is the
probability that the time to payment exceeds the days remaining until the due date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    expr,
    greatest,
    lit,
    log1p,
    when,
)

from tallyhall.learning.evaluation import report_quality
from tallyhall.operators.joins import lookup_join
from tallyhall.reporting_dates import TRAINING_CUTOFF
from tallyhall.session import checkpoint, new_scratch_path
from tallyhall.sources.inputs import read_input
from tallyhall.sources.tables import Table, store

MODEL_NAME = "payment_risk"
# Pseudo-count, in invoices, used to shrink each estimate towards its prior.
PRIOR_INVOICES = 3
# Prior time to payment: about 20 days, within a factor of two.
PRIOR_LOG_DAYS = 3.0
PRIOR_VARIANCE = 0.5
# With this slope, the logistic function approximates the normal CDF to within 0.01.
_PROBIT_SLOPE = 1.702


def get_invoice_arrivals(versions: DataFrame) -> DataFrame:
    """Return each invoice's first version, if it has a due date, with the `paid_on` date (null if unpaid)."""
    arrival = "struct(date(changed_at) as arrived_on, due_date, cost_centre, po_id is not null as has_order)"
    return (
        versions.groupBy("invoice_id")
        .agg(
            expr(f"min_by({arrival}, version_no) as arrival"),
            expr("date(min(changed_at) filter (where status = 'paid')) as paid_on"),
        )
        .select("invoice_id", "arrival.*", "paid_on")
        .filter("due_date is not null")
    )


def _smoothed_mean(value: Column, prior_mean: Column | float) -> Column:
    return (coalesce(F.sum(value), lit(0)) + PRIOR_INVOICES * prior_mean) / (
        count(value) + PRIOR_INVOICES
    )


def _baseline_log_days(global_stats: dict[str, float]) -> Column:
    return when(col("has_order"), global_stats["with_order"]).otherwise(
        global_stats["without_order"]
    )


def train(paid_invoices: DataFrame, model: Table) -> None:
    """Fit each cost centre's `delay` and write it to `model`, with global statistics in the manifest notes."""
    log_days = log1p(greatest(datediff("paid_on", "arrived_on"), lit(0)))
    global_mean = _smoothed_mean(log_days, PRIOR_LOG_DAYS)
    global_stats = paid_invoices.select(
        _smoothed_mean(when(col("has_order"), log_days), global_mean).alias(
            "with_order"
        ),
        _smoothed_mean(when(~col("has_order"), log_days), global_mean).alias(
            "without_order"
        ),
        expr("avg(int(paid_on > due_date)) as late_share"),
    ).first()

    residual = log_days - _baseline_log_days(global_stats)
    delay = _smoothed_mean(residual, 0.0)
    delays = paid_invoices.groupBy("cost_centre").agg(
        delay.alias("delay"),
        count("*").alias("n_invoices"),
        (F.sum(residual * residual) - delay * F.sum(residual)).alias("unexplained"),
    )

    def build_notes(stored: DataFrame) -> dict[str, float]:
        sum_squares, n_invoices = (
            value or 0
            for value in stored.groupBy().sum("unexplained", "n_invoices").first()
        )
        variance = (sum_squares + PRIOR_INVOICES * PRIOR_VARIANCE) / (
            n_invoices + PRIOR_INVOICES
        )
        return {**global_stats.asDict(), "spread": variance**0.5}

    model.replace(delays, build_notes)


def with_risk(invoices: DataFrame, model: Table) -> DataFrame:
    """Score invoice arrivals with the stored model, adding the late payment probability as `risk`."""
    global_stats = model.manifest().notes
    # Payment on the due date is on time, so apply a half-day continuity correction.
    log_limit = log1p(greatest(datediff("due_date", "arrived_on") + 0.5, lit(-0.5)))
    z_score = (
        log_limit - _baseline_log_days(global_stats) - coalesce("delay", lit(0))
    ) / global_stats["spread"]
    joined = lookup_join(invoices, model.read(), ["cost_centre"], match_nulls=True)
    return joined.select(
        *invoices.columns, (1 / (1 + exp(_PROBIT_SLOPE * z_score))).alias("risk")
    )


def late_payment_risk(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on invoices paid before `cutoff` and score late payment risk for those received on or after it."""
    target = target or new_scratch_path(spark, MODEL_NAME)
    invoices = checkpoint(
        get_invoice_arrivals(read_input(spark, source, "invoice_versions"))
    )
    model = Table(spark, f"{target}/models/{MODEL_NAME}/delays")
    train(
        invoices.filter((col("arrived_on") < cutoff) & (col("paid_on") < cutoff)), model
    )
    scored = store(
        with_risk(invoices.filter(col("arrived_on") >= cutoff), model),
        target,
        "marts/payment_risks",
    )

    was_late = expr("int(paid_on > due_date)")
    base_rate = lit(model.manifest().notes["late_share"]).cast("double")
    metrics = scored.select(
        count(was_late).alias("n_paid"),
        avg((col("risk") - was_late) ** 2).alias("squared_error"),
        avg((base_rate - was_late) ** 2).alias("squared_error_of_late_share"),
    )
    report_quality(metrics, target, MODEL_NAME)
    return scored.select("invoice_id", "due_date", "risk")
