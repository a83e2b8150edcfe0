"""Purchase order matching, ledger reconciliation and duplicate detection for invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallyhall.functions.money import zero_if_null, sum_or_zero
from tallyhall.invoices.current import get_latest_versions, sum_order_amount
from tallyhall.ledger.lines import deduplicate_lines
from tallyhall.operators.joins import lookup_join
from tallyhall.operators.unions import union_all
from tallyhall.session import checkpoint
from tallyhall.sources.inputs import read_input

_ORDER_OUTCOME = """case
    when ordered is null then 'unknown_order'
    when n_invoices = 0 then 'not_invoiced'
    when invoiced > ordered then 'over'
    when invoiced < ordered then 'under'
    else 'matched' end"""

_LEDGER_OUTCOME = """case
    when version_no is null then 'unknown_invoice'
    when amount is null then 'no_amount'
    when booked != if(status in ('approved', 'paid'), amount, 0) then 'booking_differs'
    when paid_out != if(status = 'paid', amount, 0) then 'payment_differs'
    else 'reconciled' end"""


def match_orders(versions: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare each purchase order's amount with the total of its non-rejected invoices."""
    headers = orders.select(
        "po_id",
        col("supplier_id").alias("ordered_from"),
        sum_order_amount().alias("ordered"),
    )
    headers = headers.distinct()
    invoices = get_latest_versions(
        versions, "status", "po_id", "supplier_id", "amount"
    ).filter("po_id is not null and not status <=> 'rejected'")
    return (
        union_all([lookup_join(invoices, headers, ["po_id"]), headers])
        .groupBy("po_id")
        .agg(
            F.max("ordered").alias("ordered"),
            sum_or_zero("amount").alias("invoiced"),
            count("invoice_id").alias("n_invoices"),
            expr("count_if(supplier_id != ordered_from) as n_other_supplier"),
        )
        .withColumn("outcome", expr(_ORDER_OUTCOME))
    )


def reconcile_with_ledger(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare invoiced, booked and paid amounts for every invoice in the invoice system or the ledger."""
    ledger_totals = (
        deduplicate_lines(
            lines.filter("invoice_id is not null"), "invoice_id", "ledger", "net"
        )
        .groupBy("invoice_id")
        .agg(
            expr("sum(net) filter (where ledger = 'accrual') as booked"),
            expr("sum(net) filter (where ledger = 'cash') as paid_out"),
        )
    )
    return (
        get_latest_versions(versions, "status", "amount")
        .join(ledger_totals, "invoice_id", "full")
        .withColumns(
            {"booked": zero_if_null("booked"), "paid_out": zero_if_null("paid_out")}
        )
        .withColumn("outcome", expr(_LEDGER_OUTCOME))
        .drop("version_no")
    )


def find_duplicate_invoices(versions: DataFrame) -> DataFrame:
    """Return invoices with the same supplier, amount and normalised invoice number as an earlier invoice.

    Each group is aggregated to its earliest invoice and earliest paid invoice to avoid a pairwise self-join.
    """
    match_keys = ["supplier_id", "number_key", "amount"]
    invoices = checkpoint(
        get_latest_versions(
            versions, "supplier_id", "invoice_no", "amount", "invoice_date", "status"
        )
        .selectExpr(
            "invoice_id",
            "supplier_id",
            "upper(regexp_replace(invoice_no, '[^A-Za-z0-9]', '')) as number_key",
            "amount",
            "status <=> 'paid' as is_paid",
            "struct(invoice_date is null as is_undated, invoice_date, invoice_id) as place",
        )
        .filter("supplier_id is not null and amount is not null and number_key != ''")
    )
    duplicate_groups = (
        invoices.groupBy(*match_keys)
        .agg(
            count("*").alias("n_invoices"),
            F.min("place").alias("original"),
            expr("min(place) filter (where is_paid) as first_paid"),
        )
        .filter("n_invoices > 1")
    )
    return (
        lookup_join(invoices, duplicate_groups, match_keys, "inner")
        .filter("invoice_id != original.invoice_id")
        .selectExpr(
            "invoice_id",
            "original.invoice_id as original_id",
            *match_keys,
            "is_paid and first_paid < place as paid_again"
        )
    )


def invoice_order_match(spark: SparkSession, source: str) -> DataFrame:
    """Match invoices to purchase orders to find over-billing, open commitments and supplier mismatches."""
    return match_orders(
        read_input(spark, source, "invoice_versions"),
        read_input(spark, source, "purchase_orders"),
    )


def invoice_ledger_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the invoice system with the accrual and cash ledgers, invoice by invoice."""
    return reconcile_with_ledger(
        read_input(spark, source, "invoice_versions"),
        read_input(spark, source, "ledger_lines"),
    )


def duplicate_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Find supplier invoices that were registered more than once, and flag duplicate payments."""
    return find_duplicate_invoices(read_input(spark, source, "invoice_versions"))
