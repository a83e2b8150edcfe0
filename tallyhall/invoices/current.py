"""Current invoice state and purchase order line items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, posexplode_outer

from tallyhall.functions.money import TOTAL_TYPE
from tallyhall.operators.joins import lookup_join
from tallyhall.operators.keyed import last_per_key

ORDER_HEADER_COLUMNS = ("supplier_id", "cost_centre", "order_date", "status")
ORDER_LINE_COLUMNS = ("line_no", "item", "account", "quantity", "unit_price")
INVOICE_STATE_COLUMNS = (
    "status",
    "supplier_id",
    "invoice_date",
    "due_date",
    "cost_centre",
    "account",
    "amount",
    "po_id",
)


def get_latest_versions(versions: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from each invoice's highest `version_no`, regardless of arrival order."""
    return last_per_key(
        versions.select("invoice_id", "version_no", *columns),
        ["invoice_id"],
        ["version_no"],
    )


def sum_order_amount() -> Column:
    """Sum quantity times unit price over an order's lines, skipping incomplete lines and defaulting to 0."""
    zero = f"cast(0 as {TOTAL_TYPE})"
    add_line = f"(so_far, line) -> cast(so_far + coalesce(line.quantity * line.unit_price, 0) as {TOTAL_TYPE})"
    return expr(f"coalesce(aggregate(po_lines, {zero}, {add_line}), {zero})")


def order_lines(orders: DataFrame) -> DataFrame:
    """Return one row per order line, with a 1-based `line_pos`. An order without lines gets one row at position 0."""
    return (
        orders.dropDuplicates(["po_id"])
        .withColumn("order_amount", sum_order_amount())
        .select("*", posexplode_outer("po_lines").alias("place", "line"))
        .selectExpr(
            "po_id",
            "coalesce(place + 1, 0) as line_pos",
            *ORDER_HEADER_COLUMNS,
            *(f"line.{name}" for name in ORDER_LINE_COLUMNS),
            f"cast(line.quantity * line.unit_price as {TOTAL_TYPE}) as line_amount",
            "order_amount",
        )
    )


def build_invoice_overview(
    versions: DataFrame, queue_steps: DataFrame, orders: DataFrame
) -> DataFrame:
    """Join each invoice's latest state with a summary of its queue history and its purchase order.

    `orders` has one row per `po_id`, with `order_status` and `order_amount`.
    """
    queue_stats = (
        queue_steps.select("invoice_id", "version_no", "status", "changed_at")
        .distinct()
        .groupBy("invoice_id")
        .agg(
            count("*").alias("n_versions"),
            F.min("changed_at").alias("first_changed_at"),
            expr("min(changed_at) filter (where status = 'paid') as paid_at"),
        )
    )
    return lookup_join(
        get_latest_versions(versions, *INVOICE_STATE_COLUMNS).join(
            queue_stats, "invoice_id"
        ),
        orders,
        ["po_id"],
    )
