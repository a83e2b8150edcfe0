"""Atomic export of a large text file as ordered part files.

Concatenating the parts in manifest order yields the full file: a header, the records written by each task,
and an optional trailer. Each export is written to a new folder and committed by adding its manifest,
so an interrupted run leaves the previous export in place.
"""

import logging
import uuid
from collections.abc import Sequence
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, spark_partition_id

from tallyhall.session import run_concurrently
from tallyhall.sources.folders import Folder, numbered_file_name

log = logging.getLogger(__name__)


class ExportFile(TypedDict):
    """Metadata for one part file of an export."""

    name: str
    n_rows: int
    n_bytes: int


class Export(TypedDict):
    """The manifest of a published export. The header and trailer count towards `n_bytes` but not `n_rows`."""

    location: str
    columns: list[str]
    n_rows: int
    n_bytes: int
    files: list[ExportFile]


def publish_text(
    records_df: DataFrame,
    target: str,
    columns: Sequence[str],
    line_sep: str,
    header: bytes,
    trailer: bytes = b"",
) -> Export:
    """Publish a single column of encoded records in their current order, each terminated by `line_sep`.

    Each partition becomes a part file and is counted in a separate action, so `records_df` must have stable
    partitioning, for example from a checkpoint.
    """
    folder = Folder(records_df.sparkSession, target)
    version = folder.last_number("manifests") + 1
    export_dir = f"files/{version:010d}-{uuid.uuid4().hex}"
    location = f"{folder.path}/{export_dir}"

    def write_part(file_name: str, content: bytes) -> list[ExportFile]:
        if not content:
            return []
        folder.add_file(f"{export_dir}/{file_name}", content)
        return [ExportFile(name=file_name, n_rows=0, n_bytes=len(content))]

    # The explode forces the partition ID to be evaluated in the task, even when the rows are literals in the plan.
    partition_ids_df = records_df.select(
        explode(array(spark_partition_id())).alias("task")
    )
    writer = records_df.write.option("maxRecordsPerFile", 0)
    results = run_concurrently(
        records_df.sparkSession,
        {
            "write": lambda: writer.text(location, "none", line_sep),
            "count": partition_ids_df.groupBy("task").count().collect,
        },
    )
    row_counts = dict(results["count"])
    data_files = [
        ExportFile(
            name=file_name,
            n_rows=row_counts[int(file_name.split("-")[1])],
            n_bytes=size,
        )
        for file_name, size in sorted(
            folder.sizes(f"{export_dir}/part-*").items(),
            key=lambda entry: len(entry[0]),
        )
        if size
    ]
    files = [
        *write_part("header.txt", header),
        *data_files,
        *write_part("trailer.txt", trailer),
    ]
    export = Export(
        location=location,
        columns=list(columns),
        n_rows=sum(file["n_rows"] for file in files),
        n_bytes=sum(file["n_bytes"] for file in files),
        files=files,
    )
    folder.add_json(numbered_file_name("manifests", version), export)
    log.info("Published %d rows at %s.", export["n_rows"], location)
    return export


def current_export(spark: SparkSession, target: str) -> Export:
    """Return the manifest of the latest export published to `target`."""
    folder = Folder(spark, target)
    version = folder.last_number("manifests")
    if not version:
        raise FileNotFoundError(f"No export has been published at {target}.")
    return folder.read_json(numbered_file_name("manifests", version))
