"""Large sorted extracts of ledger lines, written as CSV files or upload chunks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, octet_length

from tallyhall.functions.csv_text import LINE_TERMINATOR, csv_header, csv_record
from tallyhall.operators.ordered import (
    distinct_in_blocks,
    over_earlier_rows,
    running_sum,
)
from tallyhall.operators.unions import union_all
from tallyhall.session import (
    checkpoint,
    checkpoint_and_measure,
    new_scratch_path,
    run_concurrently,
)
from tallyhall.sources.chunk_files import merge_adjacent_pieces, write_chunks
from tallyhall.sources.csv_files import publish_records
from tallyhall.sources.inputs import read_input

CHUNK_BYTES = 40_000_000
DRY_RUN_CHUNK_BYTES = 40_000
EXTRACT_COLUMNS = (
    "line_id",
    "period_name",
    "ledger_date",
    "account",
    "cost_centre",
    "net",
    "description",
    "posted_at",
)
UPLOAD_COLUMNS = ("line_id", "net", "description")


def encode_csv_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode each row as CSV, returning `line_id`, `line` and `n_bytes` (including the line terminator)."""
    records = lines.select(
        "line_id", csv_record(lines.select(*columns).schema).alias("line")
    )
    return records.withColumn(
        "n_bytes", octet_length("line").cast("bigint") + len(LINE_TERMINATOR)
    )


def with_byte_offsets(records: DataFrame, header: bytes) -> DataFrame:
    """Deduplicate the records and add each one's `byte_offset` in a file sorted by `line_id`."""
    with_offsets = over_earlier_rows(
        records, [], ["line_id"], byte_offset=running_sum("n_bytes")
    )
    return with_offsets.withColumn("byte_offset", col("byte_offset") + len(header))


def csv_lines(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Encode every ledger line as a CSV record, and publish the records in order with a manifest."""
    lines = read_input(spark, source, "ledger_lines").select(*EXTRACT_COLUMNS)
    sorted_lines = distinct_in_blocks(lines, "line_id").sortWithinPartitions("line_id")
    records = checkpoint(encode_csv_lines(sorted_lines, EXTRACT_COLUMNS))
    output_dir = (
        f"{target or new_scratch_path(spark, 'ledger_extract')}/exports/ledger_lines"
    )
    publish_records(records.select("line"), EXTRACT_COLUMNS, output_dir)
    return records


def upload_chunk_plan(
    spark: SparkSession, source: str, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Compute each upload record's byte offset and chunk range, so a failed chunk can be traced to its rows."""
    record_sizes = encode_csv_lines(
        read_input(spark, source, "ledger_lines"), UPLOAD_COLUMNS
    ).drop("line")
    return with_byte_offsets(record_sizes, csv_header(UPLOAD_COLUMNS)).selectExpr(
        "line_id",
        "byte_offset",
        "n_bytes",
        f"byte_offset div {chunk_bytes} as first_chunk",
        f"(byte_offset + n_bytes - 1) div {chunk_bytes} as last_chunk",
    )


def upload_chunks(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    chunk_sizes: Sequence[int] = (CHUNK_BYTES,),
) -> DataFrame:
    """Split the sorted upload into chunks of each size, and write them with checksums and a manifest."""
    header = csv_header(UPLOAD_COLUMNS)
    records = with_byte_offsets(
        encode_csv_lines(read_input(spark, source, "ledger_lines"), UPLOAD_COLUMNS),
        header,
    )
    body_df = records.select(
        "byte_offset",
        concat("line", lit(LINE_TERMINATOR)).cast("binary").alias("content"),
    )
    header_df = spark.range(1, numPartitions=1).select(
        col("id").alias("byte_offset"), lit(header).alias("content")
    )
    merged_df, metrics = checkpoint_and_measure(
        merge_adjacent_pieces(body_df), n_bytes=F.sum(length("content"))
    )
    byte_ranges = header_df.unionByName(merged_df)
    file_bytes = len(header) + (metrics["n_bytes"] or 0)
    output_dir = f"{target or new_scratch_path(spark, 'ledger_upload')}/uploads"

    def write_chunks_of_size(size: int) -> DataFrame:
        chunks = write_chunks(byte_ranges, f"{output_dir}/{size}", size, file_bytes)
        return chunks.select(lit(size).cast("bigint").alias("chunk_bytes"), "*")

    return union_all(
        run_concurrently(
            spark,
            {str(size): partial(write_chunks_of_size, size) for size in chunk_sizes},
        ).values()
    )


def upload_rehearsal(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write chunks at both the default and dry-run sizes, to test a multi-chunk upload on a small ledger."""
    return upload_chunks(
        spark, source, target=target, chunk_sizes=(CHUNK_BYTES, DRY_RUN_CHUNK_BYTES)
    )
