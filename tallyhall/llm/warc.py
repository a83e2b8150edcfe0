"""Write web pages to a sharded WARC archive and read them back.

Pages are range-partitioned and sorted by id into shards of roughly equal size. Each shard is written as a series
of files that roll over by compressed size. Headers, ids and digests are derived only from the pages, so the same
pages and settings produce byte-identical files. Files in `<target>/files` get their final names only once fully
written, and become part of the archive once they are listed in the `<target>/manifest` table.
"""

import hashlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import count, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
)

from tallyhall.llm.ranges import RangePartitioner
from tallyhall.llm.shard_files import PendingFile, resolve_files_uri, open_file
from tallyhall.llm.tasks import map_rows
from tallyhall.llm.warc_records import (
    Capture,
    extract_http_payload,
    build_warcinfo_record,
    build_page_record,
    read_records,
)
from tallyhall.operators.joins import lookup_join
from tallyhall.session import saved, shuffle_partitions
from tallyhall.sources.tables import Table, store

FILE_BYTES = 1_000_000_000
MIN_REVISIT_BYTES = 100
_HEADER_BYTES = 500
_MAX_SHARD_BYTES = 8_000_000_000
_SORT_KEY = "struct(page_id, digest)"
_MANIFEST_SCHEMA = """shard int, file string, n_bytes long, sha256 string, n_pages long,
    first_page_id long, last_page_id long"""
_RECORD_SCHEMA = """page_id long, url string, record_type string, refers_to long, payload binary,
    payload_bytes long, payload_digest string, record_id string, file string"""


def write_warc(
    pages: DataFrame,
    target: str,
    *,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    file_bytes: int = FILE_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    n_shards: int | None = None,
) -> DataFrame:
    """Write a record for each `page_id`, `url` and `html`, and return the manifest, with one row per file.

    The payload is the UTF-8 html, or empty if null. Among identical payloads of at least `min_revisit_bytes`, the one
    with the smallest id is written as a response and the rest as revisits. A file exceeds `file_bytes` only if it holds
    a single oversized page. Rows are deduplicated on all three columns, and pages that share an id are ordered by
    digest and url. A null id sorts first, and a null or empty url is written as about:blank. A naive `captured_at`
    is treated as UTC. Other columns are ignored, and empty input produces an archive with no files.
    """
    files_uri = resolve_files_uri(pages.sparkSession, target)
    date = datetime(*captured_at.utctimetuple()[:6]).isoformat() + "Z"

    def write_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            yield from _write_files(
                files_uri, shard, _serialise_records(shard_rows, date), file_bytes, date
            )

    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        col("page_id").cast("long"),
        sha2(payload, 256).alias("digest"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
    )
    digests = saved(
        captures.withColumn("n_bytes", length("payload")).drop("payload"),
        "page-digests",
    )
    partitioner = RangePartitioner(
        digests, _SORT_KEY, n_shards, f"n_bytes + {_HEADER_BYTES}L", _MAX_SHARD_BYTES
    )
    # Detect revisits from the digests and sort them next to their pages, so payloads are shuffled only once.
    sorted_captures = (
        captures.unionByName(
            _find_revisits(digests.filter(col("n_bytes") >= min_revisit_bytes)),
            allowMissingColumns=True,
        )
        .select(
            partitioner.of(expr(_SORT_KEY)).alias("shard"),
            *Capture._fields,
            "payload",
            "original",
        )
        .repartitionById(partitioner.count, "shard")
        .sortWithinPartitions(*Capture._fields)
    )
    return store(
        map_rows(sorted_captures, write_shards, _MANIFEST_SCHEMA), target, "manifest"
    )


def read_warc(spark: SparkSession, target: str) -> DataFrame:
    """Read an archive's pages one record at a time, validating them against their digests and the manifest.

    Returns `page_id`, `url`, `record_type`, `refers_to` (the page that a revisit duplicates), `payload` (null
    for a revisit), `payload_bytes` and `payload_digest` (both of the full payload), `record_id` and `file`.
    """
    files_uri = resolve_files_uri(spark, target)

    def read_files(files: Iterator[tuple]) -> Iterator[tuple]:
        for name, n_expected in files:
            n_found = 0
            with open_file(files_uri, name) as file:
                for fields, block in read_records(file):
                    if fields["WARC-Type"] != "warcinfo":
                        n_found += 1
                        yield *_parse_page_record(fields, block), name
            if n_found != n_expected:
                raise ValueError(
                    f"{name} holds {n_found} pages, but the manifest lists {n_expected}."
                )

    manifest = (
        Table(spark, f"{target}/manifest")
        .read()
        .repartitionById(shuffle_partitions(spark), "shard")
    )
    return map_rows(manifest.select("file", "n_pages"), read_files, _RECORD_SCHEMA)


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return each capture that duplicates an earlier payload, with the earliest capture as its `original`."""
    capture = struct(*Capture._fields)
    originals = digests.groupBy("digest").agg(
        F.min(capture).alias("original"), F.count("*").alias("n_pages")
    )
    duplicates = lookup_join(
        digests, originals.filter("n_pages > 1"), ["digest"], "inner"
    )
    return duplicates.filter(capture != col("original")).select(
        *Capture._fields, "original"
    )


def _serialise_records(
    rows: Iterable[tuple], date: str
) -> Iterator[tuple[int | None, bytes]]:
    """Yield the page id and serialised record of each capture. Its payload and original arrive in separate rows."""
    for capture, capture_rows in groupby(rows, lambda row: Capture(*row[1:4])):
        payload, original = b"", None
        for *_, row_payload, row_original in capture_rows:
            if row_original:
                original = Capture(**row_original)
            else:
                payload = row_payload
        yield capture.page_id, build_page_record(capture, payload, original, date)


def _write_files(
    files_uri: str, shard: int, records: Iterator[tuple], file_bytes: int, date: str
) -> Iterator[tuple]:
    """Write a shard's records, rolling over to a new file when the next would not fit, and yield the manifest rows."""
    page_id, record = next(records)
    for file_index in count():
        stem = f"{shard:06d}-{file_index:06d}"
        first_id = page_id
        n_pages = 0
        with PendingFile(files_uri) as file:
            file.write(build_warcinfo_record(stem, date))
            while record and (not n_pages or file.n_bytes + len(record) <= file_bytes):
                file.write(record)
                last_id, n_pages = page_id, n_pages + 1
                page_id, record = next(records, (None, None))
            file_metadata = file.commit(stem, ".warc.gz")
        yield shard, *file_metadata, n_pages, first_id, last_id
        if not record:
            return


def _parse_page_record(fields: dict[str, str], block: bytes) -> tuple:
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    if fields["WARC-Type"] == "revisit":
        payload_fields = (
            None,
            int(fields["Payload-Length"]),
            fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        )
    else:
        payload = extract_http_payload(block)
        payload_fields = payload, len(payload), hashlib.sha256(payload).hexdigest()
    return (
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        refers_to,
        *payload_fields,
        fields["WARC-Record-ID"],
    )
