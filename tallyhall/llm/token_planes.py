"""Store a corpus as a single stream of token ids in compressed bit or byte planes.

The high bytes of token ids are far more predictable than the low ones, so they compress better separately.
The stream is split into blocks with a fixed number of ids. Each block is transposed into planes, each holding
one byte or one bit of every id, and each plane is compressed independently with Zstandard.

`<target>/files` contains one file per shard of the stream. Each file is a series of chunks, one per block:

    uint32 number of ids, uint8 bytes per id, uint8 bits per plane, uint32 size of each plane, the planes

Numbers are little-endian and the least significant plane comes first. The table `<target>/index` has one
row per chunk: its `start` in the stream, `n_ids`, `file`, `byte_offset` and `n_bytes`, and the `doc_ids`
and `doc_lengths` of the documents that start in it. Publishing the index commits the files.
"""

import struct
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from tallyhall.llm.corpus import document_id, text_or_empty
from tallyhall.llm.ranges import RangePartitioner
from tallyhall.llm.shard_files import PendingFile, resolve_files_uri, open_file
from tallyhall.llm.tasks import map_rows
from tallyhall.llm.tokens import broadcast_encoder
from tallyhall.session import saved, shuffle_partitions
from tallyhall.sources.tables import Table, store

BLOCK_IDS = 65_536
_MAX_SHARD_DOCUMENTS = 500_000
_HEADER_FORMAT = "<IBB"
_CHUNK_SCHEMA = """shard int, file string, start long, n_ids int, byte_offset long, n_bytes int,
    doc_ids array<long>, doc_lengths array<long>"""


def write_tokens(
    docs: DataFrame,
    target: str,
    vocabulary_path: str,
    end_id: int,
    *,
    block_ids: int = BLOCK_IDS,
    plane_bits: int = 8,
    n_shards: int | None = None,
) -> DataFrame:
    """Write each text's token ids followed by `end_id`, ordered by `doc_id`, and return the index.

    `plane_bits` is 8 for byte planes or 1 for bit planes. Only the last block of a shard can hold fewer than
    `block_ids` ids. An empty or null text produces only `end_id`, and a long text spans multiple blocks. Null
    ids sort first, ties on `doc_id` are broken by text, and duplicate rows are all written.
    """
    if plane_bits not in (1, 8) or block_ids < 1:
        raise ValueError(
            "A plane is 1 or 8 bits wide, and a block holds at least one id."
        )
    spark = docs.sparkSession
    files_uri = resolve_files_uri(spark, target)
    encoder = broadcast_encoder(spark, vocabulary_path, end_id)

    def write_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, documents in groupby(rows, itemgetter(0)):
            encoded = encoder.get().encode(
                (doc_id, text) for _, doc_id, text in documents
            )
            entries = []
            with PendingFile(files_uri) as file:
                for block_index, (block, doc_ids, lengths) in enumerate(
                    _split_into_blocks(encoded, block_ids)
                ):
                    chunk = encode_chunk(block, plane_bits)
                    entries.append(
                        (
                            block_index * block_ids,
                            len(block),
                            file.n_bytes,
                            len(chunk),
                            doc_ids,
                            lengths,
                        )
                    )
                    file.write(chunk)
                file_name = file.commit(f"{shard:06d}", ".planes").name
            yield from ((shard, file_name, *entry) for entry in entries)

    texts = docs.select(document_id(), text_or_empty().cast("binary"))
    partitioner = RangePartitioner(
        texts, "doc_id", n_shards, max_weight=_MAX_SHARD_DOCUMENTS
    )
    sorted_texts = (
        texts.select(partitioner.of(col("doc_id")).alias("shard"), "doc_id", "text")
        .repartitionById(partitioner.count, "shard")
        .sortWithinPartitions("doc_id", "text")
    )
    chunks = saved(map_rows(sorted_texts, write_shards, _CHUNK_SCHEMA), "token-chunks")

    # The unpartitioned window and the broadcast only process one row per shard.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_totals = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shard_offsets = shard_totals.select(
        "shard", coalesce(F.sum("n_ids").over(preceding_shards), lit(0)).alias("base")
    )
    index = (
        chunks.join(broadcast(shard_offsets), "shard")
        .withColumn("start", expr("base + start"))
        .drop("base")
    )
    return store(index, target, "index")


def read_tokens(spark: SparkSession, target: str) -> DataFrame:
    """Read each stored document's `doc_id`, `start` in the stream, `n_tokens` and `ids` (little-endian uint32)."""
    files_uri = resolve_files_uri(spark, target)

    def read_documents(chunks: Iterator[tuple]) -> Iterator[tuple]:
        pending_docs, buffer = deque(), bytearray()
        for ids, (start, doc_ids, lengths) in _read_chunks(files_uri, chunks):
            position = start - len(buffer) // 4
            pending_docs.extend(zip(doc_ids, lengths))
            buffer += ids.data
            while pending_docs and 4 * pending_docs[0][1] <= len(buffer):
                doc_id, length = pending_docs.popleft()
                yield doc_id, position, length, bytes(buffer[: 4 * length])
                del buffer[: 4 * length]
                position += length

    chunks = (
        Table(spark, f"{target}/index")
        .read()
        .repartitionById(shuffle_partitions(spark), "shard")
        .sortWithinPartitions("start")
        .select("file", "byte_offset", "n_bytes", "start", "doc_ids", "doc_lengths")
    )
    return map_rows(
        chunks, read_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_span(
    spark: SparkSession, target: str, span_start: int, span_end: int
) -> DataFrame:
    """Read tokens in [`span_start`, `span_end`) as rows of `start` and `ids`. Only overlapping chunks are read."""
    files_uri = resolve_files_uri(spark, target)

    def read_slices(chunks: Iterator[tuple]) -> Iterator[tuple]:
        for ids, (start,) in _read_chunks(files_uri, chunks):
            yield max(start, span_start), ids[
                max(span_start - start, 0) : span_end - start
            ].tobytes()

    chunks = (
        Table(spark, f"{target}/index")
        .read()
        .filter(f"greatest(start, {span_start}) < least(start + n_ids, {span_end})")
    )
    partitioned = chunks.select("file", "byte_offset", "n_bytes", "start").repartition(
        shuffle_partitions(spark), "start"
    )
    return map_rows(
        partitioned.sortWithinPartitions("start"), read_slices, "start long, ids binary"
    )


def encode_chunk(ids: np.ndarray, plane_bits: int) -> bytes:
    """Encode a block of unsigned token ids as a compressed chunk."""
    planes = ids.astype(f"<u{ids.itemsize}").view(np.uint8).reshape(len(ids), -1).T
    if plane_bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    frames = [compressor.compress(plane.tobytes()) for plane in planes]
    header = struct.pack(
        f"{_HEADER_FORMAT}{len(frames)}I",
        len(ids),
        ids.itemsize,
        plane_bits,
        *map(len, frames),
    )
    return b"".join([header, *frames])


def decode_chunk(chunk: bytes) -> np.ndarray:
    """Decode a chunk into little-endian uint32 token ids. Raises `ZstdError` if a plane is corrupt."""
    n_ids, id_bytes, plane_bits = struct.unpack_from(_HEADER_FORMAT, chunk)
    header_format = f"{_HEADER_FORMAT}{8 * id_bytes // plane_bits}I"
    bounds = accumulate(
        struct.unpack_from(header_format, chunk)[3:],
        initial=struct.calcsize(header_format),
    )
    planes = np.stack(
        [
            np.frombuffer(zstandard.decompress(chunk[a:b]), np.uint8)
            for a, b in pairwise(bounds)
        ]
    )
    if plane_bits == 1:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=n_ids), axis=0, bitorder="little"
        )
    ids = np.zeros((n_ids, 4), np.uint8)
    for byte_index, plane in enumerate(planes):
        ids[:, byte_index] = plane
    return ids.view("<u4").ravel()


def _split_into_blocks(
    documents: Iterable[tuple[int, np.ndarray]], block_ids: int
) -> Iterator[tuple[np.ndarray, list, list]]:
    """Split token ids into blocks, yielding each with the ids and lengths of the documents that start in it."""
    parts = []
    doc_ids = []
    lengths = []
    remaining = block_ids
    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        lengths.append(len(ids))
        while len(ids) >= remaining:
            yield np.concatenate([*parts, ids[:remaining]]), doc_ids, lengths
            ids = ids[remaining:]
            parts = []
            doc_ids = []
            lengths = []
            remaining = block_ids
        parts.append(ids)
        remaining -= len(ids)
    if remaining < block_ids:
        yield np.concatenate(parts), doc_ids, lengths


def _read_chunks(
    files_uri: str, index_rows: Iterable[tuple]
) -> Iterator[tuple[np.ndarray, list]]:
    """Yield the decoded ids and remaining fields for each index row of (file, byte offset, size, ...)."""
    for file_name, entries in groupby(index_rows, itemgetter(0)):
        with open_file(files_uri, file_name) as file:
            for _, byte_offset, n_bytes, *rest in entries:
                yield decode_chunk(file.read_at(n_bytes, byte_offset)), rest
