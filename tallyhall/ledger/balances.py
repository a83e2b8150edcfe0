"""Account balances and rollups over the account and state-account hierarchies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_count,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    grouping_id,
    lead,
    map_from_entries,
    month,
    posexplode,
    struct,
    substring,
    when,
    year,
)

from tallyhall.functions.money import (
    TOTAL_TYPE,
    split_debit_credit,
    zero_if_null,
    sum_or_zero,
)
from tallyhall.ledger.lines import (
    deduplicate_lines,
    get_segment_members,
    with_state_account,
)
from tallyhall.operators.joins import broadcast_if_small, lookup_join
from tallyhall.operators.keyed import first_per_key
from tallyhall.session import checkpoint
from tallyhall.sources.inputs import read_input

ACCOUNT_HIERARCHY = ("account_class", "account_group", "budget_level", "account_3digit")


def roll_up_account_balances(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate vouchers by ledger and period at each `depth` of the account hierarchy, from 0 to 4.

    Each line uses the hierarchy for the year of its ledger date. Lines with no matching dimension member are
    grouped under null levels, so that every depth sums to the same totals.
    """
    account_totals = (
        deduplicate_lines(
            lines.filter("is_voucher = 1"),
            "ledger",
            "period_name",
            "account",
            "net",
            "ledger_date",
        )
        .groupBy(
            "ledger",
            "period_name",
            col("account").alias("code"),
            year("ledger_date").alias("yr"),
        )
        .agg(count("*").alias("n_lines"), F.sum("net").alias("net"))
    )
    accounts = get_segment_members(members, "account").select(
        "code", "yr", "pk", *ACCOUNT_HIERARCHY
    )
    hierarchy_paths = broadcast_if_small(
        first_per_key(accounts, ["code", "yr"], ["pk"]), members
    )

    levels = [
        ["ledger", "period_name", *ACCOUNT_HIERARCHY[:depth]]
        for depth in range(len(ACCOUNT_HIERARCHY) + 1)
    ]
    return (
        lookup_join(account_totals, hierarchy_paths, ["code", "yr"])
        .groupingSets(levels, *levels[-1])
        .agg(
            (len(ACCOUNT_HIERARCHY) - bit_count(grouping_id())).alias("depth"),
            F.sum("n_lines").alias("n_lines"),
            sum_or_zero("net").alias("sum_net"),
        )
        .select(
            "ledger", "period_name", "depth", *ACCOUNT_HIERARCHY, "n_lines", "sum_net"
        )
    )


def compute_cash_year_to_date(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Compute monthly, YTD and prior-year YTD cash voucher totals per chapter and post, for all twelve months."""
    vouchers = lines.filter(
        "ledger = 'cash' and is_voucher = 1 and ledger_date is not null"
    )
    postings = with_state_account(
        deduplicate_lines(vouchers, "fk_state_account", "ledger_date", "net"),
        members,
        "chapter",
        "post",
    )
    keys = ["chapter", "post", "yr"]
    monthly_totals = (
        postings.withColumns(
            {"yr": year("ledger_date"), "month_no": month("ledger_date")}
        )
        .groupBy(*keys, "month_no")
        .agg(F.sum("net").alias("net"))
        .groupBy(*keys)
        .agg(
            map_from_entries(collect_list(struct("month_no", "net"))).alias(
                "net_by_month"
            )
        )
        .selectExpr(*keys, "net_by_month", "explode(sequence(1, 12)) as month_no")
        .selectExpr(
            *keys,
            "month_no",
            f"cast(coalesce(net_by_month[month_no], 0) as {TOTAL_TYPE}) as month_net",
        )
    )
    ytd_window = Window.partitionBy(*keys).orderBy("month_no")
    prior_year_window = (
        Window.partitionBy("chapter", "post", "month_no")
        .orderBy("yr")
        .rangeBetween(-1, -1)
    )
    return monthly_totals.withColumn(
        "ytd_net", F.sum("month_net").over(ytd_window)
    ).withColumn("prior_ytd_net", F.max("ytd_net").over(prior_year_window))


def compute_account_balances(lines: DataFrame) -> DataFrame:
    """Compute opening balance, turnover and closing balance per ledger, account and period with vouchers or a balance.

    Balance sheet accounts (starting with 1 or 2) carry forward across years; all others reset to 0 each year.
    The calendar covers every month of each year with vouchers, plus closing periods that have vouchers, up to
    the latest posted period. Lines with a malformed period are grouped under a null period and ordered last,
    so that totals stay complete.
    """
    period = when(
        col("period_name").rlike(r"\A[0-9]{4}-(0[1-9]|1[0-3])\z"), col("period_name")
    )
    turnover = checkpoint(
        deduplicate_lines(
            lines.filter("is_voucher = 1"), "ledger", "account", "period_name", "net"
        )
        .groupBy("ledger", "account", period.alias("period_name"))
        .agg(
            *(
                sum_or_zero(amount).alias(side)
                for side, amount in split_debit_credit("net").items()
            )
        )
    )

    def carry_scope(period_name: Column) -> Column:
        return when(expr("left(account, 1) in ('1', '2')"), "all years").otherwise(
            substring(period_name, 1, 4)
        )

    def is_gap_period(candidate: Column) -> Column:
        posted = col("period_name")
        next_posted = col("next_posted")
        return (
            (candidate > posted)
            & (next_posted.isNull() | (candidate < next_posted))
            & (carry_scope(candidate) == carry_scope(posted))
        )

    account_window = Window.partitionBy(
        "ledger", "account", carry_scope(col("period_name"))
    )
    running_window = account_window.orderBy(asc_nulls_last("period_name"))
    gap_periods = when(
        col("closing") != 0, F.filter("calendar", is_gap_period)
    ).otherwise(array())
    return (
        turnover.withColumn(
            "closing", F.sum(expr("debit - credit")).over(running_window)
        )
        .withColumn("next_posted", lead("period_name").over(running_window))
        .withColumn("calendar", _periods_subquery(turnover))
        .select(
            "*",
            posexplode(concat(array("period_name"), gap_periods)).alias(
                "n_idle", "shown"
            ),
        )
        .withColumns(
            {
                side: zero_if_null(when(col("n_idle") == 0, col(side)))
                for side in ("debit", "credit")
            }
        )
        .withColumn("opening", expr("closing - debit + credit"))
        .selectExpr(
            "ledger",
            "account",
            "shown as period_name",
            "opening",
            "debit",
            "credit",
            "closing",
        )
    )


def _periods_subquery(turnover: DataFrame) -> Column:
    """Return the array of all accounting periods as a scalar subquery."""
    months = "flatten(transform(posted, p -> transform(sequence(1, 12), m -> format_string('%.4s-%02d', p, m))))"
    posted_periods = turnover.select(collect_set("period_name").alias("posted"))
    return posted_periods.selectExpr(
        f"filter(array_union(posted, {months}), p -> p <= array_max(posted))"
    ).scalar()


def trial_balance(spark: SparkSession, source: str) -> DataFrame:
    """Build the trial balance: opening balance, debit, credit and closing balance per account and period."""
    return compute_account_balances(read_input(spark, source, "ledger_lines"))


def account_hierarchy_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up period balances to every level of the account hierarchy, as of the posting year."""
    return roll_up_account_balances(
        read_input(spark, source, "ledger_lines"),
        read_input(spark, source, "segment_members"),
    )


def state_account_year_to_date(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly, YTD and prior-year YTD cash totals by state-account chapter and post."""
    return compute_cash_year_to_date(
        read_input(spark, source, "ledger_lines"),
        read_input(spark, source, "segment_members"),
    )
