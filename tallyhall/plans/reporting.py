"""Daily reporting pipeline."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.ledger.members import enrich_account_strings
from tallyhall.plans.steps import Run
from tallyhall.quality.checks import Satisfies, Unique
from tallyhall.quality.suites import validate_and_publish
from tallyhall.sources.inputs import read_input

TABLE = "possible_account_strings"
CHECKS = (
    Unique("string_id_unique", TABLE, ["string_id"]),
    Satisfies("codes_resolved", TABLE, "n_unresolved = 0", warn_only=True),
)


def reporting_run(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    preproduction_target: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the possible account strings with current member names to production and pre-production.

    Production rows are copied to pre-production (`<target>/preproduction` by default) after passing validation.
    """
    production = Run(spark, "reporting", target, run_id)
    enriched = enrich_account_strings(
        read_input(spark, source, "account_strings"),
        read_input(spark, source, "segment_members"),
    )
    published = validate_and_publish(production, TABLE, enriched, CHECKS)
    production.complete()

    preproduction_target = preproduction_target or f"{production.target}/preproduction"
    preproduction = Run(spark, "reporting", preproduction_target, production.run_id)
    preproduction.build(TABLE, published)
    preproduction.complete()
    return published
