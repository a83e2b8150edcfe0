"""ABC analysis of supplier spend concentration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, year

from tallyhall.functions.money import sum_or_zero
from tallyhall.invoices.current import get_latest_versions
from tallyhall.operators.joins import lookup_join
from tallyhall.operators.ordered import over_earlier_rows, running_sum
from tallyhall.session import saved
from tallyhall.sources.inputs import read_input

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def rank_suppliers(versions: DataFrame) -> DataFrame:
    """Rank suppliers within each invoice year by approved and paid `spend`, net of credit notes.

    A supplier is class 'A' if higher-ranked suppliers total less than 80 percent of the year's spend, 'B' if less
    than 95, and 'C' otherwise. Ties are broken by supplier ID. Suppliers without positive spend are excluded.
    """
    invoices = get_latest_versions(
        versions, "supplier_id", "invoice_date", "status", "amount"
    )
    spend = saved(
        invoices.filter(
            "status in ('approved', 'paid') and supplier_id is not null and invoice_date is not null"
        )
        .groupBy(year("invoice_date").alias("yr"), "supplier_id")
        .agg(count("*").alias("n_invoices"), sum_or_zero("amount").alias("spend"))
        .filter("spend > 0"),
        "supplier-spend",
    )
    aggs = {"n_above": running_sum(lit(1)), "spend_above": running_sum("spend")}
    ranked = over_earlier_rows(
        spend.withColumn("place", -col("spend")),
        ["yr"],
        ["place", "supplier_id"],
        **aggs,
    )
    return lookup_join(
        ranked, spend.groupBy("yr").agg(F.sum("spend").alias("all_spend")), ["yr"]
    ).selectExpr(
        *spend.columns,
        "n_above + 1 as spend_rank",
        "double(spend_above + spend) / double(all_spend) as cumulative_share",
        f"""case
            when 100 * spend_above < {CLASS_A_PERCENT} * all_spend then 'A'
            when 100 * spend_above < {CLASS_B_PERCENT} * all_spend then 'B'
            else 'C' end as spend_class""",
    )


def supplier_spend_classes(spark: SparkSession, source: str) -> DataFrame:
    """Classify suppliers as A, B or C by annual spend to help prioritise supplier agreements."""
    return rank_suppliers(read_input(spark, source, "invoice_versions"))
