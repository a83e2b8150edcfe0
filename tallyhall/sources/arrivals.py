"""Incremental loading of files that have arrived since the last run.

Each file is identified by a fingerprint of its path, size and modification time. A rewritten file
therefore counts as new, and a late-arriving file is loaded regardless of its age or that of its rows.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyhall.operators.joins import lookup_join
from tallyhall.sources.inputs import read_input
from tallyhall.sources.literals import literal_rows
from tallyhall.sources.raw_zone import Delivery, RawTable
from tallyhall.sources.tables import CommitMetadata, run_partitioned_table

_FILE_FINGERPRINT_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def list_file_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    """Return the fingerprint (`file_stamp`) of each file at or below `path`, without opening any files."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(f"{_FILE_FINGERPRINT_EXPR} as file_stamp")


def filter_by_files(df: DataFrame, fingerprints: Collection[int]) -> DataFrame:
    """Filter the file scan `df` to files matching `fingerprints` and add `file_stamp`. Other files are not opened."""
    predicate = (
        f"{_FILE_FINGERPRINT_EXPR} in ({', '.join(map(str, fingerprints))})"
        if fingerprints
        else "false"
    )
    return df.filter(predicate).withColumn("file_stamp", expr(_FILE_FINGERPRINT_EXPR))


class IncrementalFileLoader:
    """Load files of the input `table` into a raw table, skipping those already processed by another run.

    `transform` maps input rows to the raw table's schema. The latest load time is tracked for each
    value of `feed_columns`, so freshness checks do not need to scan the table.
    """

    def __init__(
        self,
        raw: RawTable,
        source: str,
        table: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        feed_columns: Sequence[str] = (),
    ):
        self.raw, self._spark = raw, raw.table.spark
        self._source = source
        self._table = table
        self._reshape = transform
        self._feed_columns = feed_columns
        self._taken = run_partitioned_table(
            self._spark, f"{raw.table.folder.path}/taken_files"
        )

    def load(self, run_id: str, landed_at: datetime) -> Delivery:
        """Load rows from new files under `run_id`. Retrying an interrupted run reprocesses the same files."""
        fingerprints = self._new_stamps(run_id)
        df = self._reshape(filter_by_files(self._read(), fingerprints))
        delivery = self.raw.load_as(df, run_id, landed_at)
        has_load_times = fingerprints and "loaded_at" in df.columns
        self._mark_taken(
            fingerprints,
            run_id,
            {"last_loaded": self._last_loaded_with(run_id)} if has_load_times else None,
        )
        return delivery

    def load_runs(
        self, run_id: str, on_loaded: Callable[[list[str]], Any] | None = None
    ) -> list[Delivery]:
        """Reload each source run that has rows in a new file, for inputs that carry their own run IDs.

        `run_id` identifies the run performing the load. `on_loaded` receives the loaded run IDs, and the files
        are marked as processed only after it succeeds.
        """
        fingerprints = self._new_stamps(run_id)
        df = self._reshape(self._read())
        if self._taken.exists():
            affected_runs = (
                self._reshape(filter_by_files(self._read(), fingerprints))
                .select("run_id")
                .distinct()
                .collect()
            )
            df = df.filter(col("run_id").isin([run.run_id for run in affected_runs]))
        deliveries = self.raw.load(df)
        if on_loaded and (deliveries or not self._taken.exists()):
            on_loaded([delivery.run_id for delivery in deliveries])
        self._mark_taken(fingerprints, run_id)
        return deliveries

    def last_loaded(self) -> DataFrame:
        """Return the latest `loaded_at` per feed from the manifest."""
        schema = ", ".join(
            [
                *(f"{name} string" for name in self._feed_columns),
                "loaded_at timestamp_ntz",
            ]
        )
        return literal_rows(
            self._spark, self._taken.manifest().notes.get("last_loaded", []), schema
        )

    def as_in_source(self) -> DataFrame:
        """Return stored rows from files still present in the source, excluding overwritten file versions."""
        return lookup_join(
            self.raw.read(), self._present(), ["file_stamp"], "left_semi"
        )

    def _read(self) -> DataFrame:
        return read_input(self._spark, self._source, self._table)

    def _new_stamps(self, run_id: str) -> list[int]:
        files_df = self._present()
        if self._taken.exists():
            files_df = files_df.join(
                self._taken.read().filter(col("run_id") != run_id),
                "file_stamp",
                "left_anti",
            )
        return [fingerprint for (fingerprint,) in files_df.collect()]

    def _mark_taken(
        self, fingerprints: Sequence[int], run_id: str, metadata: CommitMetadata = None
    ) -> None:
        """Mark files as processed. Called after the write, so a crash in between may duplicate rows but loses none."""
        processed_df = literal_rows(
            self._spark,
            ({"file_stamp": fingerprint} for fingerprint in fingerprints),
            "file_stamp bigint",
        )
        self._taken.replace_partitions(
            processed_df.withColumn("run_id", lit(run_id)), [run_id], metadata
        )

    def _present(self) -> DataFrame:
        return list_file_fingerprints(
            self._spark, f"{self._source}/{self._table}.parquet"
        )

    def _last_loaded_with(self, run_id: str) -> list[dict]:
        previous_df = self.last_loaded()
        load_times_df = (
            self.raw.read([run_id])
            .select(*previous_df.columns)
            .union(previous_df)
            .dropna(subset=["loaded_at"])
        )
        latest_rows = (
            load_times_df.groupBy(*self._feed_columns)
            .agg(F.max("loaded_at").alias("loaded_at"))
            .collect()
        )
        return [
            {**row.asDict(), "loaded_at": row.loaded_at.isoformat()}
            for row in latest_rows
            if row.loaded_at
        ]
