"""Nightly accounting pipeline."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhall.planning.cells import plan_cells
from tallyhall.planning.loads import NIGHTLY_FEEDS
from tallyhall.planning.variance import PLAN_KEY, actuals_against_plans
from tallyhall.plans.steps import Run
from tallyhall.quality.checks import NotNull, Unique
from tallyhall.quality.suites import validate_and_publish, report_step
from tallyhall.sources.arrivals import IncrementalFileLoader
from tallyhall.sources.inputs import read_input
from tallyhall.sources.raw_zone import feed_rows

TABLE = "actuals_and_plans"
CHECKS = (
    NotNull("key_not_null", TABLE, PLAN_KEY, warn_only=True),
    Unique("key_unique", TABLE, PLAN_KEY),
)


def accounting_nightly_run(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load the budget and forecast, then build, validate and publish the table comparing them with actuals.

    Only feeds with rows in new files are loaded. The run's `success` record signals that downstream exports
    to the planning tool can start.
    """
    run = Run(spark, "accounting", target, run_id)
    loaders = {
        name: IncrementalFileLoader(
            run.raw(name), source, "plan_lines", partial(feed_rows, feed=name)
        )
        for name in NIGHTLY_FEEDS
    }
    run.steps_side_by_side(
        {
            f"load_{name}": partial(loader.load_runs, run.run_id)
            for name, loader in loaders.items()
        }
    )

    budget, forecast = (plan_cells(run.raw(feed).latest()) for feed in NIGHTLY_FEEDS)
    actuals_and_plans = actuals_against_plans(
        read_input(spark, source, "ledger_lines"), budget, forecast
    )
    published = validate_and_publish(run, TABLE, actuals_and_plans, CHECKS)
    report_step(run)
    run.complete()
    return published
