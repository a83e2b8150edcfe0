"""Ingest the CSV files that the planning tool exports to a landing directory.

Files may have any name and be nested at any depth; the feed and run are identified by the row contents. A
delivery consists of a run's files in one directory. Redelivering a run, to the same directory or a newer
one, overwrites the previous delivery.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StructType

from tallyhall.operators.joins import lookup_join
from tallyhall.planning.cells import reconcile_run_counts
from tallyhall.planning.loads import PlanFeed
from tallyhall.session import checkpoint, saved, run_concurrently
from tallyhall.sources.arrivals import filter_by_files, list_file_fingerprints
from tallyhall.sources.csv_files import MALFORMED_COLUMN, read_csv
from tallyhall.sources.inputs import SCHEMAS
from tallyhall.sources.tables import Table

RUN_KEY = ["feed", "run_id"]


def load_plan_files(spark: SparkSession, source: str, *, target: str) -> DataFrame:
    """Load new and redelivered runs from the landing directory `source` and reconcile row counts.

    Files with an invalid header and malformed records go to `quarantine/landed_plan_files`, and invalid rows
    to their feed's quarantine, each with its file path and rejection reason. The cumulative load report is
    stored in `meta/plan_loads`.
    """
    processed_files, report = (
        Table(spark, f"{target}/meta/{name}") for name in ("plan_files", "plan_loads")
    )
    quarantine = Table(spark, f"{target}/quarantine/landed_plan_files")
    source_files = checkpoint(list_file_fingerprints(spark, source))
    new_files = (
        source_files.join(processed_files.read(), "file_stamp", "left_anti")
        if processed_files.exists()
        else source_files
    )
    records = _read_files(source, new_files)
    rejected = records.filter("reason is not null").select(
        "file_stamp", "file", "reason", "record"
    )
    quarantine.append_unseen(rejected, ["file_stamp"])

    # Rejected files get an entry with a null run key so that they are not reprocessed.
    new_entries = checkpoint(
        records.select("file_stamp", "file", "written_at", *RUN_KEY).distinct()
    )
    all_entries = (
        new_entries.union(
            processed_files.read().join(source_files, "file_stamp", "left_semi")
        )
        if processed_files.exists()
        else new_entries
    )
    files_to_load = checkpoint(
        _latest_deliveries(all_entries.join(new_entries, RUN_KEY, "left_semi"))
    )
    files_to_reread = files_to_load.select("file_stamp").subtract(
        new_entries.select("file_stamp")
    )
    if not files_to_reread.isEmpty():
        records = records.union(_read_files(source, files_to_reread))
    rows = lookup_join(records, files_to_load, files_to_load.columns, "left_semi").drop(
        "file_stamp", "written_at", "reason", "record"
    )

    feeds = [feed for (feed,) in files_to_load.select("feed").distinct().collect()]
    run_concurrently(
        spark,
        {feed: partial(PlanFeed(spark, target, feed).load, rows) for feed in feeds},
    )
    report.upsert(reconcile_run_counts(rows), RUN_KEY)
    # Mark the files as processed last. The steps above are idempotent, so a failed load is safe to retry.
    processed_files.append(new_entries)
    return _mark_latest(report.read())


def _mark_latest(runs: DataFrame) -> DataFrame:
    latest = runs.groupBy("feed").agg(
        F.max(struct("landed_at", "run_id"))["run_id"].alias("latest")
    )
    count_columns = runs.drop(*RUN_KEY, "landed_at").columns
    return lookup_join(runs, latest, ["feed"]).selectExpr(
        *RUN_KEY, "landed_at", "run_id = latest as is_latest", *count_columns
    )


def _read_files(landing_path: str, fingerprints: DataFrame) -> DataFrame:
    """Read the files matching `fingerprints` as typed records.

    Rejected records have a `reason`, their CSV text in `record` and a null run key.
    """
    schema = StructType.fromDDL(SCHEMAS["plan_lines"])
    # Read headers as data, since Spark's header validation would fail the load on the first mismatch.
    lines = read_csv(
        fingerprints.sparkSession,
        [landing_path],
        ", ".join(f"{name} string" for name in schema.names),
        header=False,
    )
    lines = filter_by_files(
        lines, [fingerprint for (fingerprint,) in fingerprints.collect()]
    ).select(
        "*",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_modification_time").alias("written_at"),
        monotonically_increasing_id().alias("place"),
    )
    lines = saved(lines, "plan-records")
    is_header = isnull(MALFORMED_COLUMN) & (array(*schema.names) == lit(schema.names))
    header_checks = lines.groupBy("file_stamp").agg(
        F.min("place").alias("first"), min_by(is_header, "place").alias("is_right")
    )

    def parse_column(name: str) -> Column:
        if name in RUN_KEY:
            return when(isnull("reason"), coalesce(name, lit(""))).alias(name)
        return col(name).try_cast(schema[name].dataType)

    reason = (
        when(~col("is_right"), "wrong_header")
        .when(isnotnull(MALFORMED_COLUMN), "wrong_number_of_fields")
        .when(
            parse_column("row_id").isNull() | parse_column("landed_at").isNull(),
            "bad_row_id_or_time",
        )
    )
    raw_record = when(
        isnotnull("reason"),
        coalesce(MALFORMED_COLUMN, to_csv(struct(*schema.names), {"escape": '"'})),
    )
    return (
        lookup_join(lines, header_checks, ["file_stamp"])
        .filter("place > first or not is_right")
        .withColumn("reason", reason)
        .select(
            *map(parse_column, schema.names),
            "file",
            "file_stamp",
            "written_at",
            "reason",
            raw_record.alias("record"),
        )
    )


def _latest_deliveries(entries: DataFrame) -> DataFrame:
    """Return each run's files from the directory that contains its most recently modified file."""
    with_folder = entries.withColumn("folder", regexp_replace("file", "/[^/]*$", ""))
    latest_folders = with_folder.groupBy(*RUN_KEY).agg(
        F.max(struct("written_at", "folder"))["folder"].alias("folder")
    )
    return with_folder.join(latest_folders, [*RUN_KEY, "folder"]).select(
        "file_stamp", *RUN_KEY
    )
