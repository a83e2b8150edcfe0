"""Variance analysis of actuals against budget and forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, substring

from tallyhall.functions.money import TOTAL_TYPE, sum_or_zero
from tallyhall.ledger.lines import LEDGERS, deduplicate_lines, get_segment_members
from tallyhall.operators.joins import broadcast_if_small, lookup_join
from tallyhall.operators.keyed import first_per_key
from tallyhall.operators.unions import union_all
from tallyhall.planning.cells import plan_cells
from tallyhall.reporting_dates import REPORTING_DAY
from tallyhall.sources.inputs import read_input
from tallyhall.sources.raw_zone import latest_run

PLAN_KEY = ("period_name", "cost_centre", "account")
_UPPER_LEVELS = (1, 2, 3)


def actuals_against_plans(
    lines: DataFrame, budget: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Aggregate cash and accrual vouchers, budget and forecast by period, cost centre and account."""
    vouchers = lines.filter(col("ledger").isin(*LEDGERS) & (col("is_voucher") == 1))
    actuals = deduplicate_lines(vouchers, *PLAN_KEY, "ledger", "net").selectExpr(
        *PLAN_KEY,
        *(f"if(ledger = '{ledger}', net, null) as {ledger}_net" for ledger in LEDGERS),
    )
    amount_dfs = [
        actuals,
        budget.selectExpr(*PLAN_KEY, "amount as budget"),
        forecast.selectExpr(*PLAN_KEY, "amount as forecast"),
    ]
    return (
        union_all(amount_dfs)
        .groupBy(*PLAN_KEY)
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("cash_net", "accrual_net", "budget", "forecast")
            )
        )
        .withColumn("budget_left", expr("budget - cash_net").cast(TOTAL_TYPE))
    )


def variance_by_org_level(
    lines: DataFrame, budget: DataFrame, members: DataFrame, year: int
) -> DataFrame:
    """Compare a year's budget with cash vouchers on income and cost accounts at three organisation levels.

    Cost centres with a missing member or level roll up to a null unit, so totals match across levels.
    """
    periods = [f"{year}-{month:02d}" for month in range(1, 13)]
    in_income_statement = col("period_name").isin(periods) & substring(
        "account", 1, 1
    ).between("3", "8")
    vouchers = lines.filter("ledger = 'cash' and is_voucher = 1").filter(
        in_income_statement
    )
    amount_dfs = [
        budget.filter(in_income_statement).selectExpr(
            "cost_centre as code", "amount as budget"
        ),
        deduplicate_lines(vouchers, "cost_centre", "net").selectExpr(
            "cost_centre as code", "net as actual"
        ),
    ]
    sum_exprs = [
        sum_or_zero("budget").alias("budget"),
        sum_or_zero("actual").alias("actual"),
    ]
    cost_centre_totals = union_all(amount_dfs).groupBy("code").agg(*sum_exprs)

    cost_centres = get_segment_members(members, "cost_centre").filter(col("yr") == year)
    levels = cost_centres.select(
        "code", "pk", *(f"cost_level_{level}" for level in _UPPER_LEVELS)
    )
    units = broadcast_if_small(first_per_key(levels, ["code"], ["pk"]), members)
    stack_args = ", ".join(f"{level}, cost_level_{level}" for level in _UPPER_LEVELS)
    return (
        lookup_join(cost_centre_totals, units, ["code"])
        .selectExpr(
            f"stack({len(_UPPER_LEVELS)}, {stack_args}) as (org_level, unit_code)",
            "budget",
            "actual",
        )
        .groupBy("org_level", "unit_code")
        .agg(*sum_exprs)
        .withColumn("variance", expr("budget - actual").cast(TOTAL_TYPE))
    )


def budget_variance_by_org_level(
    spark: SparkSession, source: str, *, year: int = REPORTING_DAY.year
) -> DataFrame:
    """Compare the year's cash actuals with the current budget at the top three organisation levels."""
    return variance_by_org_level(
        read_input(spark, source, "ledger_lines"),
        plan_cells(latest_run(read_input(spark, source, "plan_lines"), "budget")),
        read_input(spark, source, "segment_members"),
        year,
    )
