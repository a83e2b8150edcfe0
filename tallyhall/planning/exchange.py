"""Exchange plan rows with the planning tool through CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyhall.session import checkpoint_and_measure, new_scratch_path
from tallyhall.sources.csv_files import MALFORMED_COLUMN, publish_csv, read_export
from tallyhall.sources.inputs import SCHEMAS, read_input
from tallyhall.sources.tables import store
from tallyhall.sources.text_files import Export


def ingest_plan_rows(spark: SparkSession, export: Export, target: str) -> DataFrame:
    """Read an export of plan rows using the declared schema and return the well-formed records.

    Malformed records go to `quarantine/plan_files`. Raises `ValueError` if the header is not the
    expected one, or if the record count does not match the manifest.
    """
    records = read_export(spark, export, SCHEMAS["plan_lines"])
    records, metrics = checkpoint_and_measure(records, n_records=count("*"))
    store(records.select(MALFORMED_COLUMN).dropna(), target, "quarantine/plan_files")
    if metrics["n_records"] != export["n_rows"]:
        raise ValueError(
            f"{export['n_rows']} records were written, but {metrics['n_records']} were read."
        )
    return records.filter(col(MALFORMED_COLUMN).isNull()).drop(MALFORMED_COLUMN)


def csv_round_trip(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write all plan rows as CSV and read them back. Values are preserved, except that empty strings become null."""
    target = target or new_scratch_path(spark, "plan_exchange")
    export = publish_csv(
        read_input(spark, source, "plan_lines"), f"{target}/exports/plan_lines"
    )
    return ingest_plan_rows(spark, export, target)
