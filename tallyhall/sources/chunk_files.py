"""Split a distributed file into fixed-size chunks for upload."""

import hashlib
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    substring,
)

from tallyhall.sources.folders import Folder
from tallyhall.sources.tables import store

MANIFEST = "manifest.json"
# One chunk is shuffled per partition boundary. With 40 MB chunks, this keeps tasks close to the input split size.
CHUNKS_PER_TASK = 4

# Each row is a zero-copy slice of its batch, so buffering a chunk's parts does not copy their content.
RecordBatches = list[pa.RecordBatch]


def merge_adjacent_pieces(pieces_df: DataFrame) -> DataFrame:
    """Concatenate contiguous byte ranges within each Arrow batch, so that chunking shuffles fewer rows."""

    def merge_contiguous(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            starts = batch["byte_offset"].to_numpy()
            content = batch["content"]
            ends = starts + pc.binary_length(content).to_numpy()
            group_start_indices = np.flatnonzero(
                np.append(True, starts[1:] != ends[:-1])
            )
            groups = pa.ListArray.from_arrays(
                np.append(group_start_indices, len(batch)), content
            )
            merged = pc.binary_join(groups, pa.scalar(b"", content.type))
            yield pa.record_batch(
                {"byte_offset": starts[group_start_indices], "content": merged}
            )

    return pieces_df.mapInArrow(merge_contiguous, "byte_offset bigint, content binary")


def write_chunks(
    pieces_df: DataFrame, target: str, chunk_bytes: int, file_bytes: int | None = None
) -> DataFrame:
    """Write a file as numbered chunks, and return their `chunk_no`, `n_bytes` and MD5 `checksum`.

    `pieces_df` holds the file as binary `content` at each `byte_offset`, without gaps. Chunk boundaries
    may fall inside a record or a multi-byte character. Each task buffers one chunk at a time.

    Chunks contained in one partition are written directly; only those spanning partitions are shuffled. If the
    total size `file_bytes` is given, partitions too small to hold a few chunks are coalesced first.

    Chunks are written to `<target>/chunks`, their index to the table `<target>/index`, and finally their
    count to the manifest. A retry reuses existing chunks, and fails if one differs from the
    expected content, since the directory then belongs to another file.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk must hold at least one byte.")
    folder = Folder(pieces_df.sparkSession, target)
    # Spark has no raw binary sink, so tasks write through Arrow, which uses s3:// instead of s3a://.
    chunks_uri = f"{folder.uri.rstrip('/')}/chunks".replace("s3a://", "s3://", 1)

    def write_chunk(chunk_no: int, parts: RecordBatches) -> RecordBatches:
        sorted_parts = sorted(parts, key=partial(_value, "byte_offset"))
        n_bytes = sum(_value("n_bytes", part) for part in parts)
        digest = hashlib.md5(usedforsecurity=False)

        def iter_contents() -> Iterator[bytes]:
            return (_value("content", part) for part in sorted_parts)

        filesystem, root = fs.FileSystem.from_uri(chunks_uri)
        path = f"{root}/{chunk_no:012d}"
        if filesystem.get_file_info(path).is_file:
            with filesystem.open_input_file(path) as existing:
                if existing.size() != n_bytes or any(
                    existing.read(len(content)) != content
                    for content in iter_contents()
                ):
                    raise FileExistsError(f"{path} is a chunk of another file.")
        else:
            temp_path = f"{root}/.pending-{uuid.uuid4().hex}"
            filesystem.create_dir(root)
            with filesystem.open_output_stream(temp_path) as output:
                output.writelines(iter_contents())
            filesystem.move(temp_path, path)
        for content in iter_contents():
            digest.update(content)
        chunk_summary = {
            "content": b"",
            "n_bytes": n_bytes,
            "checksum": digest.hexdigest(),
        }
        return [
            pa.RecordBatch.from_pylist(
                [sorted_parts[0].to_pylist()[0] | chunk_summary], sorted_parts[0].schema
            )
        ]

    def write_if_complete(chunk_no: int, parts: RecordBatches) -> RecordBatches:
        n_bytes = sum(_value("n_bytes", part) for part in parts)
        is_complete = (
            n_bytes == chunk_bytes or chunk_no * chunk_bytes + n_bytes == file_bytes
        )
        return write_chunk(chunk_no, parts) if is_complete else parts

    def write_if_pending(chunk_no: int, parts: RecordBatches) -> RecordBatches:
        return parts if _value("checksum", parts[0]) else write_chunk(chunk_no, parts)

    if file_bytes is not None:
        pieces_df = pieces_df.coalesce(
            file_bytes // (CHUNKS_PER_TASK * chunk_bytes) + 1
        )
    # Writing a chunk replaces its parts with a single row that has a checksum and empty content.
    pending_df = _split_at_chunk_boundaries(pieces_df, chunk_bytes).selectExpr(
        "*", "bigint(length(content)) as n_bytes", "'' as checksum"
    )
    first_pass_df = _map_chunks(pending_df, write_if_complete)
    written_df = _map_chunks(
        first_pass_df.repartition("chunk_no").sortWithinPartitions("chunk_no"),
        write_if_pending,
    )
    index_df = store(
        written_df.select("chunk_no", "n_bytes", "checksum"), target, "index"
    )

    manifest = {"chunk_bytes": chunk_bytes, "n_chunks": index_df.count()}
    if not folder.holds(MANIFEST) or folder.read_json(MANIFEST) != manifest:
        folder.add_json(MANIFEST, manifest)
    return index_df


def _map_chunks(
    df: DataFrame, func: Callable[[int, RecordBatches], RecordBatches]
) -> DataFrame:
    """Apply `func` to each group of consecutive rows with the same `chunk_no` within a partition."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_slices = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
        for chunk_no, group in groupby(row_slices, partial(_value, "chunk_no")):
            yield from func(chunk_no, list(group))

    return df.mapInArrow(map_partition, df.schema)


def _value(column: str, row: pa.RecordBatch) -> Any:
    return row[column][0].as_py()


def _split_at_chunk_boundaries(pieces_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each byte range at the chunk boundaries that fall inside it."""
    chunk_numbers_expr = f"sequence(byte_offset div {chunk_bytes}, (byte_offset + length(content) - 1) div {chunk_bytes})"
    chunk_start = col("chunk_no") * chunk_bytes - col("byte_offset")
    start = greatest(chunk_start, lit(0)).cast("int")
    end = least(chunk_start + chunk_bytes, length("content")).cast("int")
    return (
        pieces_df.filter("length(content) > 0")
        .withColumn("chunk_no", explode(expr(chunk_numbers_expr)))
        .select(
            "chunk_no",
            "byte_offset",
            substring("content", start + 1, end - start).alias("content"),
        )
    )
