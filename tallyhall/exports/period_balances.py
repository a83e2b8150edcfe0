"""The main export: cash vouchers summed per period and account string."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhall.exports.hand_over import Client, journal_only, publish_and_hand_over
from tallyhall.functions.money import sum_or_null
from tallyhall.ledger.lines import with_state_account
from tallyhall.plans.steps import Run
from tallyhall.reporting_dates import FIRST_EXPORT_YEAR
from tallyhall.sources.inputs import LINE_SEGMENTS, SEGMENTS, read_input

# The planning tool identifies a post by its code padded to the length of a state account code.
POST_PADDING = "000000"
BALANCE_KEY = ("period_name", *(f"{segment}_code" for segment in SEGMENTS))


def period_balances(
    lines: DataFrame, members: DataFrame, first_year: int = FIRST_EXPORT_YEAR
) -> DataFrame:
    """Sum net cash voucher amounts since `first_year` by period, state-account post and five segment codes.

    `pk` matches the planning tool's existing key for these rows: the MD5 of the seven key columns
    concatenated without a separator. It is null if any of them is null, and is not guaranteed unique.
    Lines without a state account are excluded, and duplicate lines are not removed before summing.
    """
    vouchers = lines.filter("ledger = 'cash' and is_voucher = 1").filter(
        col("ledger_date") >= date(first_year, 1, 1)
    )
    return (
        with_state_account(
            vouchers, members, f"concat(post, '{POST_PADDING}') as state_account_code"
        )
        .withColumnsRenamed({segment: f"{segment}_code" for segment in LINE_SEGMENTS})
        .groupBy(*BALANCE_KEY)
        .agg(sum_or_null("net").alias("sum_net"))
        .selectExpr(f"md5(concat({', '.join(BALANCE_KEY)})) as pk", "*")
    )


def read_period_balances(
    spark: SparkSession, source: str, first_year: int = FIRST_EXPORT_YEAR
) -> DataFrame:
    """Read the ledger from `source` and compute its period balances."""
    return period_balances(
        read_input(spark, source, "ledger_lines"),
        read_input(spark, source, "segment_members"),
        first_year,
    )


def ledger_period_balance(
    spark: SparkSession,
    source: str,
    *,
    first_year: int = FIRST_EXPORT_YEAR,
    target: str | None = None,
    run_id: str | None = None,
    client: Client = journal_only,
) -> DataFrame:
    """Sum the cash vouchers per period and account string, and publish the file for the planning tool.

    The ledger is scanned once to build `marts/period_balances`, and the file is exported from that table.
    """
    run = Run(spark, "ledger_export", target, run_id)
    balances = run.build(
        "period_balances", read_period_balances(spark, source, first_year)
    )
    export = publish_and_hand_over(run, "period_balances", balances, client)
    run.complete({"n_rows": export["n_rows"]})
    return balances
