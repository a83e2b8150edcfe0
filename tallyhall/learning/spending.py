"""Monthly cash spend forecasts per cost centre.

A single cost centre's series is too noisy to estimate seasonality, and one large voucher can dominate a year.
Seasonality and growth are therefore estimated from a spend index pooled across all cost centres, with outliers
capped. Only the level is fitted per cost centre, as the weighted median of its monthly spend relative to that
index. The full history is used, with weights that decay exponentially with age.
"""

import math
from datetime import date
from statistics import fmean, median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    struct,
    year,
)

from tallyhall.functions.money import zero_if_null, sum_or_zero
from tallyhall.learning.evaluation import report_quality
from tallyhall.ledger.lines import deduplicate_lines
from tallyhall.reporting_dates import TRAINING_CUTOFF
from tallyhall.session import checkpoint, new_scratch_path
from tallyhall.sources.inputs import read_input
from tallyhall.sources.literals import nested_literal
from tallyhall.sources.tables import store

MODEL_NAME = "spend_forecast"
FORECAST_MONTHS = 6
HALF_LIFE_MONTHS = 18.0
# In the pooled spend index, each month is capped at this multiple of its cost centre's monthly average.
DAMPING = 2.0
# Keeps the forecast finite when a mistyped year would compound growth over centuries.
_MAX_LOG_FACTOR = 100.0


def compute_monthly_spend(lines: DataFrame, first_month: date) -> DataFrame:
    """Sum cash spend on cost accounts by cost centre and `month`, the offset in months from `first_month`."""
    costs = lines.filter(
        "ledger = 'cash' and is_voucher = 1 and left(account, 1) between '4' and '8'"
    )
    month_offset = (
        (year("ledger_date") - first_month.year) * 12
        + F.month("ledger_date")
        - first_month.month
    )
    return (
        deduplicate_lines(costs, "cost_centre", month_offset.alias("month"), "net")
        .dropna(subset=["cost_centre", "month"])
        .groupBy("cost_centre", "month")
        .agg(sum_or_zero("net").alias("spend"))
    )


def forecast_spend(
    history: DataFrame, half_life_months: float = HALF_LIFE_MONTHS
) -> DataFrame:
    """Return each cost centre's `forecast` and `last_year_spend` from month 0 onwards, based on earlier months."""
    spend_by_month = map_from_entries(collect_list(struct("month", "spend")))
    series = history.groupBy("cost_centre").agg(spend_by_month.alias("spend_in"))
    index = _compute_spend_index(series)
    weights = _recency_weights(list(index), half_life_months)
    months = [
        {"month": month, "factor": index[month], "weight": weight}
        for month, weight in zip(index, weights)
    ]

    sorted_levels = """sort_array(transform(months, m ->
        struct(coalesce(double(spend_in[m.month]), 0) / m.factor as level, m.weight as weight)))"""
    weighted_median = f"""aggregate({sorted_levels}, struct(0D as level, 0D as weight), (below, next) ->
        if(below.weight < 0.5, struct(next.level as level, below.weight + next.weight as weight), below)).level"""
    return (
        series.withColumn(
            "months",
            nested_literal(
                months, "array<struct<month int, factor double, weight double>>"
            ),
        )
        .withColumn("level", expr(weighted_median))
        .select(
            "*",
            posexplode(lit(_forecast_spend_index(index, half_life_months))).alias(
                "month", "factor"
            ),
        )
        .select(
            "cost_centre",
            "month",
            zero_if_null(expr("spend_in[month - 12]")).alias("last_year_spend"),
            expr("level * factor as forecast"),
        )
    )


def _recency_weights(months: list[int], half_life_months: float) -> list[float]:
    """Return an exponential decay weight for each month, normalised to sum to 1."""
    latest_month = max(months, default=0)
    weights = [0.5 ** ((latest_month - month) / half_life_months) for month in months]
    total_weight = math.fsum(weights)
    return [weight / total_weight for weight in weights]


def _compute_spend_index(series: DataFrame) -> dict[int, float]:
    """Compute the pooled index for months with positive spend, scaling each cost centre by its monthly average."""
    n_months = (
        series.select(explode(map_keys("spend_in")))
        .distinct()
        .select(count("*"))
        .scalar()
    )
    average = (
        expr("aggregate(map_values(spend_in), 0D, (sum, spend) -> sum + abs(spend))")
        / n_months
    )
    index_df = (
        series.select(
            average.alias("average"), explode("spend_in").alias("month", "spend")
        )
        .filter("spend > 0")
        .groupBy("month")
        .agg(F.sum(least(col("spend") / col("average"), lit(DAMPING))))
    )
    return dict(sorted(index_df.collect()))


def _forecast_spend_index(
    index: dict[int, float], half_life_months: float
) -> list[float]:
    """Project each forecast month's index from the same month in earlier years, adjusted for annual growth."""
    growth = median(
        [index[month] / index[month - 12] for month in index if month - 12 in index]
        or [1.0]
    )

    def forecast_factor(horizon: int) -> float:
        months = [month for month in index if month % 12 == horizon]
        if not months:
            return median(index.values() or [1.0])
        log_factors = [
            math.log(index[month]) + math.log(growth) * ((horizon - month) // 12)
            for month in months
        ]
        return math.exp(
            min(
                fmean(log_factors, _recency_weights(months, half_life_months)),
                _MAX_LOG_FACTOR,
            )
        )

    return [forecast_factor(horizon) for horizon in range(FORECAST_MONTHS)]


def spend_forecast(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    first_month: date = TRAINING_CUTOFF,
    half_life_months: float = HALF_LIFE_MONTHS,
) -> DataFrame:
    """Forecast each cost centre's cash spend for six months from `first_month`, as a planning baseline."""
    target = target or new_scratch_path(spark, MODEL_NAME)
    spend = checkpoint(
        compute_monthly_spend(read_input(spark, source, "ledger_lines"), first_month)
    )
    month_start = add_months(lit(first_month.replace(day=1)), "month").alias(
        "month_start"
    )
    predictions = forecast_spend(spend.filter("month < 0"), half_life_months)
    forecast = store(
        predictions.select("cost_centre", month_start, "last_year_spend", "forecast"),
        target,
        "marts/spend_forecast",
    )

    actuals = spend.select("cost_centre", month_start, "spend")
    metrics = forecast.join(actuals, ["cost_centre", "month_start"], "left").selectExpr(
        "sum(abs(forecast - coalesce(spend, 0))) as absolute_error",
        "double(sum(abs(last_year_spend - coalesce(spend, 0)))) as absolute_error_of_last_year",
    )
    report_quality(metrics, target, MODEL_NAME)
    return forecast
