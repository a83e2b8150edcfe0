"""Versioned Parquet tables with atomic commits.

Spark writes each change to a new folder under `data/`. The write is then committed by adding a numbered
manifest under `versions/` that lists the table's folders. No files are overwritten or deleted, so an
interrupted job leaves the previous version readable. Concurrent writers are not supported.
"""

import hashlib
import heapq
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from typing import Any, NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    least,
    length,
    lit,
    md5,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhall.operators.joins import lookup_join
from tallyhall.session import checkpoint, new_scratch_path
from tallyhall.sources.folders import Folder, numbered_file_name

IDS_PER_RANGE = 1 << 20
# Larger IDs are not sequential. They are hashed into a fixed number of partitions to avoid one partition per ID.
MAX_SEQUENCE_ID = 1 << 40
SCATTERED_ID_PARTITIONS = 256
# One working day of appends at ten-minute intervals.
COMPACTION_FOLDER_THRESHOLD = 96

_PARTITION_COLUMN = "part_label"
_EMPTY_LABEL = "__HIVE_DEFAULT_PARTITION__"
_MAX_LABEL_LENGTH = 80
_MAX_ID_FILTERS = 32

# Either a mapping, or a callback that builds one from the newly written rows.
CommitMetadata = Mapping[str, Any] | Callable[[DataFrame], Mapping[str, Any]] | None


class Part(NamedTuple):
    """A manifest entry: a data folder, its partition label and the version that added its latest rows."""

    folder: str
    partition: str
    version: int
    is_compacted: bool = False


@dataclass(frozen=True)
class Manifest:
    """A snapshot of one table version. `notes` holds job metadata committed together with the data."""

    version: int = 0
    schema: dict[str, Any] | None = None
    parts: Sequence[Part] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)


class Table:
    """A versioned table. `partition_by` computes each row's partition label, used to scope writes and prune reads.

    Writes first rebalance rows by label, so that a small partition gets one file and a large one is split
    across tasks. Disable `regroup` to skip that shuffle when each task already holds only a few labels.

    `check` is a pre-commit validation hook, run after the data is written but before it is visible. It receives
    the full pending table and the partitions that received rows. If it raises, the previous version stays current.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | None = None,
        *,
        regroup: bool = True,
        check: Callable[[DataFrame, DataFrame], Any] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._label = (
            lit("all") if partition_by is None else _label_column(partition_by)
        )
        self._regroup = regroup and partition_by is not None
        self._check = check

    def without_regrouping(self) -> Self:
        """Return a handle to this table that skips the rebalance, for data already clustered by partition label."""
        table = copy(self)
        table._regroup = False
        return table

    def manifest(self) -> Manifest:
        """Return the current manifest, or an empty one with version 0 if nothing has been committed."""
        version = self.folder.last_number("versions")
        if not version:
            return Manifest()
        payload = self.folder.read_json(numbered_file_name("versions", version))
        return Manifest(
            **{**payload, "parts": [Part(*part) for part in payload["parts"]]}
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.folder.holds(numbered_file_name("versions", 1))

    def partitions(self) -> set[str]:
        """Return the labels of all non-empty partitions."""
        return {part.partition for part in self.manifest().parts}

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition labels of `rows`."""
        return {label for (label,) in rows.select(self._label).distinct().collect()}

    def read(
        self, partitions: Collection[str] | None = None, after_version: int = 0
    ) -> DataFrame:
        """Read the current version, optionally limited to `partitions` and to rows written after `after_version`."""
        current = self.manifest()
        if current.schema is None:
            raise FileNotFoundError(
                f"No table has been published at {self.folder.path}."
            )
        parts = (
            current.parts
            if partitions is None
            else _prune_parts(current.parts, partitions)
        )
        return self._scan(
            [part for part in parts if part.version > after_version], current.schema
        )

    def rows_sharing(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return existing rows that match `rows` on `key`, reading only the partitions `rows` belong to."""
        if dict(rows.dtypes)[key[0]] == "bigint":
            id_bounds = (
                rows.groupBy(self._label).agg(F.min(key[0]), F.max(key[0])).collect()
            )
            existing_df = self.read([label for label, *_ in id_bounds]).filter(
                _id_range_predicate(key[0], id_bounds)
            )
        else:
            existing_df = self.read(self.partitions_of(rows))
        return lookup_join(
            existing_df,
            rows.select(*key).distinct(),
            key,
            "left_semi",
            match_nulls=True,
        )

    def unseen(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the input rows whose key does not yet exist in the partitions they belong to."""
        if not self.exists():
            return rows
        # Semi-join on the incoming keys first, so a small batch can filter the table without shuffling it.
        return lookup_join(
            rows,
            self.rows_sharing(rows, key).select(*key),
            key,
            "left_anti",
            match_nulls=True,
        )

    def replace(self, rows: DataFrame, notes: CommitMetadata = None) -> None:
        """Overwrite the entire table with `rows`."""
        self.replace_partitions(rows, self.partitions(), notes)

    def append(self, rows: DataFrame, notes: CommitMetadata = None) -> None:
        """Append `rows` without rewriting existing files."""
        self.replace_partitions(rows, (), notes)

    def append_unseen(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Append only rows with a new key, making the write idempotent."""
        self.append(self.unseen(rows, key))

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        notes: CommitMetadata = None,
    ) -> None:
        """Write `rows` and drop the existing rows in `partitions`. Defaults to dynamic partition overwrite."""
        current = self.manifest()
        schema = rows.schema.jsonValue()
        added_parts = self._write(rows, current.version + 1)
        if callable(notes):
            notes = notes(self._scan(added_parts, schema))
        if partitions is None:
            partitions = [part.partition for part in added_parts]
        removed_parts = set(_prune_parts(current.parts, partitions))
        parts = [
            part for part in current.parts if part not in removed_parts
        ] + added_parts
        if self._check:
            affected_parts = _prune_parts(
                parts, [part.partition for part in added_parts]
            )
            self._check(self._scan(parts, schema), self._scan(affected_parts, schema))
        if added_parts or removed_parts or notes or not current.version:
            self._publish(
                Manifest(
                    current.version + 1,
                    schema,
                    parts,
                    {**current.notes, **(notes or {})},
                )
            )

    def merge(
        self,
        updates_df: DataFrame,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: CommitMetadata = None,
        truncate_partitions: Collection[str] = (),
    ) -> None:
        """Replace existing rows that match `updates_df` on `key` with `merge_fn(matched_df, updates_df)`.

        Only the partitions that `updates_df` belongs to are rewritten, so a key must not move between partitions.
        Existing rows in `truncate_partitions` are dropped in the same commit.
        """
        if not self.exists():
            self.append(updates_df, notes)
            return
        updates_df = checkpoint(updates_df)
        partitions = self.partitions_of(updates_df)
        existing_df = self.read(partitions.difference(truncate_partitions))
        keys_df = updates_df.select(*key).distinct()
        matched_df, unmatched_df = (
            lookup_join(existing_df, keys_df, key, how, match_nulls=True)
            for how in ("left_semi", "left_anti")
        )
        self.replace_partitions(
            unmatched_df.unionByName(merge_fn(matched_df, updates_df)),
            partitions.union(truncate_partitions),
            notes,
        )

    def upsert(
        self, updates_df: DataFrame, key: Sequence[str], notes: CommitMetadata = None
    ) -> None:
        """Insert `updates_df`, replacing any existing rows with the same key."""
        self.merge(updates_df, key, lambda existing_df, new_df: new_df, notes)

    def compact(self, min_folders: int = COMPACTION_FOLDER_THRESHOLD) -> None:
        """Compact a partition's uncompacted folders into one when there are at least `min_folders` of them.

        Rows are compacted at most once. Incremental readers using `after_version` must have caught up first.
        """
        current = self.manifest()
        uncompacted_parts = [part for part in current.parts if not part.is_compacted]
        folder_counts = Counter(part.partition for part in uncompacted_parts)
        parts_to_compact = [
            part
            for part in uncompacted_parts
            if folder_counts[part.partition] >= min_folders
        ]
        if parts_to_compact:
            max_version = max(part.version for part in parts_to_compact)
            written_parts = self._write(
                self._scan(parts_to_compact, current.schema), current.version + 1
            )
            compacted_parts = [
                part._replace(version=max_version, is_compacted=True)
                for part in written_parts
            ]
            parts = (
                sorted(set(current.parts).difference(parts_to_compact))
                + compacted_parts
            )
            self._publish(
                Manifest(current.version + 1, current.schema, parts, current.notes)
            )

    def superseded_folders(self) -> list[str]:
        """List the data folders not referenced by the current version, for retention cleanup."""
        referenced = {part.folder.split("/")[1] for part in self.manifest().parts}
        return [
            f"{self.folder.path}/data/{name}"
            for name in self.folder.sizes("data/*")
            if name not in referenced
        ]

    def _publish(self, manifest: Manifest) -> None:
        self.folder.add_json(
            numbered_file_name("versions", manifest.version), vars(manifest)
        )

    def _write(self, rows: DataFrame, version: int) -> list[Part]:
        folder = f"data/{version:010d}-{uuid.uuid4().hex}"
        labelled_df = rows.withColumn(_PARTITION_COLUMN, self._label)
        if self._regroup:
            labelled_df = labelled_df.hint("rebalance", _PARTITION_COLUMN)
        labelled_df.write.parquet(
            f"{self.folder.path}/{folder}", partitionBy=_PARTITION_COLUMN
        )
        labels = {
            name: unquote(name.partition("=")[2])
            for name in self.folder.sizes(f"{folder}/*=*")
        }
        return [
            Part(f"{folder}/{name}", "" if label == _EMPTY_LABEL else label, version)
            for name, label in labels.items()
        ]

    def _scan(self, parts: Sequence[Part], schema: dict[str, Any]) -> DataFrame:
        paths = [f"{self.folder.path}/{part.folder}" for part in parts]
        return self.spark.read.load(paths, "parquet", StructType.fromJson(schema))


def _label_column(value: Column) -> Column:
    """Convert a value to a partition label. Null becomes an empty string; long or non-ASCII values are MD5-hashed."""
    label = concat_ws("", value)
    is_short_ascii = octet_length(label) <= least(length(label), lit(_MAX_LABEL_LENGTH))
    return when(is_short_ascii, label).otherwise(md5(label))


def _prune_parts(parts: Sequence[Part], partitions: Collection[str]) -> list[Part]:
    """Return the parts in `partitions`, converting partition values to labels as `_label_column` does."""
    labels = {
        (
            value
            if value.isascii() and len(value) <= _MAX_LABEL_LENGTH
            else hashlib.md5(value.encode()).hexdigest()
        )
        for value in partitions
    }
    return [part for part in parts if part.partition in labels]


def store(
    rows: DataFrame, target: str | None, name: str, partition_by: Column | None = None
) -> DataFrame:
    """Overwrite the table `name` under `target` (or a new scratch path) with `rows`, and read it back."""
    spark = rows.sparkSession
    table = Table(
        spark, f"{target or new_scratch_path(spark, 'tables')}/{name}", partition_by
    )
    table.replace(rows)
    return table.read()


def run_partitioned_table(
    spark: SparkSession, path: str, run_column: str = "run_id"
) -> Table:
    """Return a table partitioned by run. Rows arrive clustered by run, so writes skip the rebalance."""
    return Table(spark, path, col(run_column), regroup=False)


def id_range_partition(column: str) -> Column:
    """Build a label that range-partitions by ID, since new rows mostly have recent IDs."""
    range_index = expr(f"{column} div {IDS_PER_RANGE}")
    hash_bucket = concat(
        lit("scattered"),
        pmod(xxhash64(range_index), lit(SCATTERED_ID_PARTITIONS)).cast("string"),
    )
    return when(
        col(column).between(0, MAX_SEQUENCE_ID), range_index.cast("string")
    ).otherwise(hash_bucket)


def filter_by_ids(rows: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Semi-join stored `rows` with the single-column `ids_df`, using ID range predicates to skip files."""
    (column,) = ids_df.columns
    id_bounds = (
        ids_df.groupBy(id_range_partition(column))
        .agg(F.min(column), F.max(column))
        .collect()
    )
    return lookup_join(
        rows.filter(_id_range_predicate(column, id_bounds)),
        ids_df,
        [column],
        "left_semi",
    )


def _id_range_predicate(column: str, id_bounds: Sequence[tuple]) -> Column:
    """Build a predicate matching nulls and at least the IDs within the `(label, min, max)` ranges in `id_bounds`.

    IDs increase over time, so predicate pushdown skips most Parquet files. If there are too many ranges,
    those separated by the smallest gaps are merged.
    """
    ranges = sorted((low, high) for _, low, high in id_bounds if low is not None)
    running_max = list(accumulate((high for _, high in ranges), max))
    split_indices = heapq.nlargest(
        _MAX_ID_FILTERS,
        range(1, len(ranges)),
        lambda i: ranges[i][0] - running_max[i - 1],
    )
    boundaries = sorted({0, *split_indices, len(ranges)})
    predicates = (
        f"`{column}` between {ranges[start][0]} and {running_max[end - 1]}"
        for start, end in pairwise(boundaries)
    )
    return expr(" or ".join([*predicates, f"`{column}` is null"]))
