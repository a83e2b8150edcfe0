"""Tests for best-fit sequence packing against a linear-search reference implementation."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tallyhall.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from tallyhall.llm.queries import packed_sequences
from tallyhall.llm.tokens import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    reference_token_ids,
    table_rows,
)

BYTE_TOKENIZER = "byte_bpe_50k.json"


def offsets_by_linear_search(lengths, capacity):
    sequence_lengths, offsets = [], []
    for length in lengths:
        offset = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if offset:
            sequence_lengths.remove(offset)
        sequence_lengths.append(offset + length)
        offsets.append(offset)
    return offsets


def expected_pieces(rows, capacity):
    pieces = Counter()
    for doc_id, text, *_ in rows:
        ids = reference_token_ids(BYTE_TOKENIZER, text, 2)
        start = 0
        piece_index = 0
        while start < len(ids):
            length = (len(ids) - start) % capacity or capacity
            pieces[
                doc_id,
                piece_index,
                start,
                length,
                zlib.crc32(ids[start : start + length]),
            ] += 1
            start = start + length
            piece_index = piece_index + 1
    return pieces


def collect_sequences(packed, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(previous.length for previous in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_matches_linear_search(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=600)
    for ordering in (lengths, sorted(lengths, reverse=True)):
        assert [
            offset for _, offset in pack_best_fit(ordering, capacity)
        ] == offsets_by_linear_search(ordering, capacity)


def test_sequence_count_matches_best_fit_decreasing(spark, sample):
    packed = packed_sequences(spark, sample).collect()
    texts = table_rows(sample, "documents", "doc_id", "text")
    assert Counter(row[:5] for row in packed) == expected_pieces(texts, 1024)
    lengths_desc = sorted((row.length for row in packed), reverse=True)
    assert len(collect_sequences(packed, 1024)) == offsets_by_linear_search(
        lengths_desc, 1024
    ).count(0)


def test_packs_all_edge_case_and_duplicate_documents(spark):
    rows = (
        EDGE_CASE_DOCUMENTS
        + [(20, "a copy")] * 400
        + [(21, " a" * 255), (22, " a" * 256)]
    )
    result = pack_documents(
        make_documents(spark, rows),
        resolve_vocabulary_path(BYTE_TOKENIZER),
        2,
        256,
        shard_pieces=100,
    )
    packed = result.collect()
    assert Counter(
        (*row[:4], zlib.crc32(row.ids)) for row in packed
    ) == expected_pieces(rows, 256)
    duplicates = [row for row in packed if row.doc_id == 20]
    assert max(Counter(row.sequence_id >> 32 for row in duplicates).values()) < 200

    assembled = {
        row.sequence_id: (row.ids, row.offsets)
        for row in assemble_sequences(result).collect()
    }
    assert assembled == {
        sequence_id: (
            b"".join(row.ids for row in pieces),
            [row.offset for row in pieces],
        )
        for sequence_id, pieces in collect_sequences(packed, 256).items()
    }


def test_empty_input_produces_no_sequences(spark):
    assert pack_documents(
        make_documents(spark, []), resolve_vocabulary_path(BYTE_TOKENIZER), 2, 16
    ).isEmpty()
