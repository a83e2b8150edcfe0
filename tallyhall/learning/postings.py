"""Anomaly detection for postings, relative to others with the same account and cost centre.

The anomaly score sums three components, each the log of how much rarer than usual the posting is: its
amount, its side (debit or credit), and its combination of account and cost centre. Postings are compared
with leave-one-out statistics, so an outlier cannot mask itself by skewing its own baseline.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    when,
)

from tallyhall.ledger.lines import deduplicate_lines
from tallyhall.operators.joins import lookup_join
from tallyhall.operators.ordered import over_earlier_rows, running_sum
from tallyhall.session import checkpoint, new_scratch_path
from tallyhall.sources.inputs import read_input
from tallyhall.sources.tables import store

PAIR = ["account", "cost_centre"]
# Corresponds to a likelihood of about 1 in 1,000.
MIN_SCORE = 7.0
# Pseudo-count, in postings, used to shrink each pair's statistics towards the account-level statistics.
PRIOR_POSTINGS = 5
_SUM_COLUMNS = ("n", "n_credit", "sizes", "squares")


def _log_amount() -> Column:
    return log1p(F.abs("net"))


def build_posting_profiles(postings: DataFrame) -> DataFrame:
    """Aggregate counts, credit counts and log-amount moments per account/cost centre (`pair`) and account (`whole`).

    `n_expected` is the pair's expected posting count if account and cost centre were independent.
    """
    pairs = checkpoint(
        postings.groupBy(*PAIR).agg(
            count("*").alias("n"),
            count_if(col("net") < 0).alias("n_credit"),
            F.sum(_log_amount()).alias("sizes"),
            F.sum(_log_amount() ** 2).alias("squares"),
        )
    )
    accounts = pairs.groupBy("account").agg(
        struct(*(F.sum(name).alias(name) for name in _SUM_COLUMNS)).alias("whole")
    )
    cost_centres = pairs.groupBy("cost_centre").agg(
        F.sum("n").alias("n_of_cost_centre")
    )
    n_expected = (
        col("n_of_cost_centre") / pairs.select(F.sum("n")).scalar() * col("whole.n")
    )
    profiles = lookup_join(pairs, accounts, ["account"], match_nulls=True)
    profiles = lookup_join(profiles, cost_centres, ["cost_centre"], match_nulls=True)
    return profiles.select(
        *PAIR,
        struct(*_SUM_COLUMNS).alias("pair"),
        "whole",
        n_expected.alias("n_expected"),
    )


def score_postings(postings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `usual_amount`, anomaly `score` and main `reason`. `profiles` must be built from the same postings."""
    log_amount = col("size")
    pair = col("pair")
    account = col("whole")

    def leave_one_out_mean(name: str, value: Column) -> Column:
        account_mean = coalesce(
            try_divide(account[name] - value, account["n"] - 1), value
        )
        return (pair[name] - value + PRIOR_POSTINGS * account_mean) / (
            pair["n"] - 1 + PRIOR_POSTINGS
        )

    mean = col("mean")
    # Inflate the variance to allow for small samples and to keep it non-zero for constant amounts such as fixed fees.
    variance = (
        greatest(leave_one_out_mean("squares", log_amount**2) - mean**2, lit(0))
        + PRIOR_POSTINGS / account["n"]
        + 0.05
    )
    n_same_side = when(col("net") < 0, account["n_credit"]).otherwise(
        account["n"] - account["n_credit"]
    )
    subscores = {
        "amount": (log_amount - mean) ** 2 / (2 * variance),
        "side": log(account["n"] / n_same_side),
        "combination": greatest(log(col("n_expected") / pair["n"]), lit(0)),
    }
    top_subscore = greatest(
        *(
            struct(col(name).alias("surprise"), lit(name).alias("name"))
            for name in subscores
        )
    )
    return (
        lookup_join(
            postings.withColumn("size", _log_amount()), profiles, PAIR, match_nulls=True
        )
        .withColumn("mean", leave_one_out_mean("sizes", log_amount))
        .withColumns(subscores)
        .select(
            *postings.columns,
            expm1(mean).alias("usual_amount"),
            sum(map(col, subscores)).alias("score"),
            top_subscore["name"].alias("reason"),
        )
    )


def unusual_postings(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    min_score: float = MIN_SCORE
) -> DataFrame:
    """Score every voucher line and rank those at or above `min_score` for review, highest score first."""
    target = target or new_scratch_path(spark, "unusual_postings")
    vouchers = read_input(spark, source, "ledger_lines").filter(
        "is_voucher = 1 and net is not null"
    )
    postings = checkpoint(
        deduplicate_lines(vouchers, "ledger", "voucher_id", "ledger_date", *PAIR, "net")
    )
    profiles = store(
        build_posting_profiles(postings), target, "models/posting_profiles"
    )

    flagged = score_postings(postings, profiles).filter(col("score") >= min_score)
    rounded_columns = {
        "usual_amount": F.round("usual_amount", 2),
        "score": F.round("score", 3),
    }
    anomalies = checkpoint(flagged.withColumns(rounded_columns))
    ranked = over_earlier_rows(
        anomalies.withColumn("place", -col("score")),
        [],
        ["place", "line_id"],
        n_above=running_sum(lit(1)),
    )
    return ranked.selectExpr("n_above + 1 as review_rank", *anomalies.columns)
