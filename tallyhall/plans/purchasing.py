"""Daily purchasing pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhall.invoices.current import order_lines
from tallyhall.plans.steps import Run
from tallyhall.quality.checks import Satisfies, Unique
from tallyhall.quality.suites import validate_and_publish, report_step
from tallyhall.sources.inputs import read_input

TABLE = "order_lines"
CHECKS = (
    Unique("key_unique", TABLE, ["po_id", "line_pos"]),
    Unique("line_no_unique", TABLE, ["po_id", "line_no"], warn_only=True),
    Satisfies(
        "line_has_amount",
        TABLE,
        "line_pos = 0 or line_amount is not null",
        warn_only=True,
    ),
)


def purchasing_run(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Build, validate and publish the order line table from the order headers and their nested lines."""
    run = Run(spark, "purchasing", target, run_id)
    lines = order_lines(read_input(spark, source, "purchase_orders"))
    published = validate_and_publish(
        run, TABLE, lines.withColumn("run_id", lit(run.run_id)), CHECKS
    )
    report_step(run)
    run.complete()
    return published.drop("run_id")
