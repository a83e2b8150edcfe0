"""Naive Bayes classifier that suggests an invoice's account from its text, supplier, cost centre and amount.

The model is stored as two count-based tables, so it scales with the vocabulary and the number of suppliers
without having to fit on one machine. Training is an aggregation and scoring is a join.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    inline_outer,
    least,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
)

from tallyhall.invoices.current import get_latest_versions
from tallyhall.learning.evaluation import report_quality
from tallyhall.operators.joins import lookup_join
from tallyhall.reporting_dates import TRAINING_CUTOFF
from tallyhall.session import checkpoint, new_scratch_path
from tallyhall.sources.inputs import read_input
from tallyhall.sources.tables import store

MODEL_NAME = "account_suggestion"
# Smoothing pseudo-count, in invoices, that limits the influence of rare features.
PRIOR_INVOICES = 6


def explode_features(invoices: DataFrame) -> DataFrame:
    """Return one row per invoice and distinct feature (`clue`), or one with a null `clue` if it has no features."""
    tokens = regexp_extract_all(
        lower(coalesce("invoice_text", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    categoricals = expr(
        "array('supplier=' || supplier_id, 'cost_centre=' || cost_centre, 'size=' || floor(log2(abs(amount) + 1)))"
    )
    return invoices.withColumn(
        "clue", explode_outer(array_except(concat(tokens, categoricals), lit([None])))
    )


def compute_account_priors(train_df: DataFrame) -> DataFrame:
    """Compute each account's prior probability as its `share` of the `n_coded` training invoices."""
    counts = train_df.groupBy("account").count()
    counts_with_total = counts.withColumn(
        "n_coded", counts.select(F.sum("count")).scalar()
    )
    return counts_with_total.selectExpr(
        "account", "count / n_coded as share", "n_coded"
    )


def compute_feature_weights(train_df: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute each feature's log-odds weight for every account it co-occurs with."""
    counts = (
        explode_features(train_df)
        .filter("clue is not null")
        .groupBy("clue", "account")
        .count()
    )
    # Tokens recur by chance more often in larger training sets, so their smoothing grows with the invoice count.
    pseudo_count = PRIOR_INVOICES + expr("if(contains(clue, '='), 0, sqrt(n_coded))")
    weight = log1p(col("count") / (pseudo_count * col("share"))).alias("weight")
    return (
        lookup_join(counts, priors, ["account"], "inner").groupBy("clue")
        # Each feature's list is bounded by the size of the chart of accounts.
        .agg(collect_list(struct("account", "share", weight)).alias("votes"))
    )


def suggest_accounts(
    invoices: DataFrame, priors: DataFrame, weights: DataFrame
) -> DataFrame:
    """Predict each invoice's most probable account, with its posterior probability as `confidence`.

    Accounts that match none of an invoice's features are scored by their prior alone. Only the most frequent
    of them can rank first, and their combined prior is 1 minus the priors of the matched accounts.
    """
    scores = (
        lookup_join(
            explode_features(invoices).select("invoice_id", "clue"), weights, ["clue"]
        )
        .select("invoice_id", inline_outer("votes"))
        .groupBy("invoice_id", "account", "share")
        # Sum as decimals so that ties, and therefore predictions, do not depend on row order.
        .agg(expr("double(sum(cast(weight as decimal(12,8)))) as evidence"))
        .withColumn("score", log("share") + col("evidence"))
    )
    best_matches = scores.groupBy("invoice_id").agg(
        expr(
            "min(struct(-score as cost, account)) filter (where account is not null) as voted"
        ),
        collect_list("score").alias("scores"),
        expr("greatest(1 - coalesce(sum(share), 0), 0) as unvoted_share"),
    )
    majority_class = priors.selectExpr(
        "min(struct(-ln(share) as cost, account))"
    ).scalar()
    normaliser = "aggregate(scores, unvoted_share * exp(winner.cost), (sum, score) -> sum + exp(score + winner.cost))"
    return best_matches.withColumn("winner", least("voted", majority_class)).selectExpr(
        "invoice_id",
        "winner.account as suggested_account",
        f"if(winner is null, null, round(1 / greatest({normaliser}, 1), 6)) as confidence",
    )


def invoice_account_suggestion(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on coded invoices dated before `cutoff` and suggest accounts for all other invoices."""
    target = target or new_scratch_path(spark, MODEL_NAME)
    feature_columns = ("invoice_text", "supplier_id", "cost_centre", "amount")
    invoices = checkpoint(
        get_latest_versions(
            read_input(spark, source, "invoice_versions"),
            "account",
            "invoice_date",
            *feature_columns,
        )
    )
    is_training = (
        col("account").isNotNull() & (col("invoice_date") < cutoff)
    ).eqNullSafe(True)
    train_df = invoices.filter(is_training)
    scoring_df = invoices.filter(~is_training)

    priors = store(
        compute_account_priors(train_df), target, f"models/{MODEL_NAME}/shares"
    )
    weights = store(
        compute_feature_weights(train_df, priors),
        target,
        f"models/{MODEL_NAME}/weights",
    )
    predictions = suggest_accounts(
        scoring_df.select("invoice_id", *feature_columns), priors, weights
    )
    suggestions = store(predictions, target, "marts/account_suggestions")

    eval_df = suggestions.join(scoring_df.filter("account is not null"), "invoice_id")
    report_quality(
        eval_df.selectExpr(
            "count(*) as n_invoices",
            "avg(int(suggested_account = account)) as accuracy",
        ),
        target,
        MODEL_NAME,
    )
    return suggestions
