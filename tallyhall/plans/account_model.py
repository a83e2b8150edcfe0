"""Daily account model pipeline."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.plans.steps import Run
from tallyhall.quality.checks import SumsTo
from tallyhall.quality.suites import validate_and_publish
from tallyhall.sources.inputs import read_input
from tallyhall.structures.hierarchies import yearly_members
from tallyhall.structures.history import MemberHistory, extract_sizes

TABLE = "yearly_members"
CHECKS = (SumsTo("one_latest_row", TABLE, ["member_id"], "is_latest_valid", 1),)


def account_model_run(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Snapshot the source structures into the member history, then build yearly member versions with flags."""
    run = Run(spark, "account_model", target, run_id)
    extracts = read_input(spark, source, "structure_extracts")
    run.step(
        "snapshot",
        lambda: MemberHistory(spark, run.target).catch_up(
            extracts, extract_sizes(extracts)
        ),
    )
    published = validate_and_publish(run, TABLE, yearly_members(extracts), CHECKS)
    run.complete()
    return published
