"""Tests for text encoding and lossless round trips through token plane files."""

import weakref
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tallyhall.llm.queries import stored_tokens
from tallyhall.llm.tasks import WordCache
from tallyhall.llm.token_planes import (
    decode_chunk,
    encode_chunk,
    read_token_span,
    read_tokens,
    write_tokens,
)
from tallyhall.llm.tokens import Encoder, resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    nulls_first,
    reference_token_ids,
    random_text,
    table_rows,
)
from tests.support import collect_sorted

WORD_TOKENIZER = "word_bpe_49k.json"
EDGE_CASE_CHARS = (
    "    \t\n\r\x1c\x85\xa0\u180e\u2003\u3000'stAΣİé\u0301\u0308´1.<|>中\U0001f600"
)


@cache
def encoder(name):
    return Encoder(
        Path(resolve_vocabulary_path(name)).read_text(encoding="utf-8"),
        end_id=1,
        known_bytes=5_000,
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=30) | st.text("a. \n") | st.text()))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    actual = [
        (i, ids.tolist())
        for i, ids in encoder(name).encode(enumerate(map(str.encode, texts)))
    ]
    assert actual == [
        (i, reference_token_ids(name, text, 1).tolist()) for i, text in enumerate(texts)
    ]


def test_encodes_full_text_when_vocabulary_merges_across_spaces():
    tokenizer = Tokenizer(
        models.BPE(
            {"f": 0, " ": 1, "t": 2, "f ": 3, "f t": 70_000}, [("f", " "), ("f ", "t")]
        )
    )
    [(_, ids)] = Encoder(tokenizer.to_str(), end_id=5).encode([(0, b"f t")])
    assert ids.tolist() == [70_000, 5]


def test_word_cache_respects_size_limit():
    length_cache = WordCache(len, max_words=8)
    assert [length_cache["x" * length] for length in range(100)] == list(
        range(100)
    ) and len(length_cache) <= 8


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_type", [np.uint16, np.uint32])
@pytest.mark.parametrize("n_ids", [1, 7, 8, 1001])
def test_chunk_round_trip_preserves_ids(plane_bits, id_type, n_ids):
    ids = np.random.default_rng(n_ids).integers(
        np.iinfo(id_type).max, size=n_ids, dtype=id_type, endpoint=True
    )
    assert decode_chunk(encode_chunk(ids, plane_bits)).tolist() == ids.tolist()


def test_detects_corrupted_plane():
    # Flip a bit to simulate corruption.
    chunk = bytearray(
        encode_chunk(reference_token_ids(WORD_TOKENIZER, random_text(1, 500), 1), 8)
    )
    chunk[100] ^= 1
    with pytest.raises(zstandard.ZstdError):
        decode_chunk(bytes(chunk))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_documents_round_trip_in_id_order(spark, target, plane_bits):
    docs = make_documents(spark, EDGE_CASE_DOCUMENTS)
    index = write_tokens(
        docs,
        target,
        resolve_vocabulary_path(WORD_TOKENIZER),
        1,
        block_ids=500,
        plane_bits=plane_bits,
        n_shards=11,
    )
    expected, stream = [], b""
    for doc_id, text, *_ in sorted(
        EDGE_CASE_DOCUMENTS, key=lambda row: (nulls_first(row[0]), row[1] or "")
    ):
        ids = reference_token_ids(WORD_TOKENIZER, text, 1)
        expected.append((doc_id, len(stream) // 4, len(ids), ids.tobytes()))
        stream += ids.tobytes()
    assert collect_sorted(read_tokens(spark, target)) == collect_sorted(expected)
    assert (
        index.filter("n_ids != 500")
        .groupBy("file")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    assert (
        b"".join(
            ids for _, ids in collect_sorted(read_token_span(spark, target, 490, 2_345))
        )
        == stream[1_960:9_380]
    )


def test_empty_input_produces_empty_stream(spark, target):
    write_tokens(
        make_documents(spark, []), target, resolve_vocabulary_path(WORD_TOKENIZER), 1
    )
    assert read_tokens(spark, target).isEmpty()


def test_stored_tokens_match_reference_encoding(spark, sample):
    expected, start = [], 0
    for doc_id, text in sorted(table_rows(sample, "documents", "doc_id", "text")):
        ids = reference_token_ids(WORD_TOKENIZER, text, 1)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted(stored_tokens(spark, sample)) == expected


def test_encoder_is_freed_without_cyclic_garbage_collection():
    encoder = Encoder(
        Path(resolve_vocabulary_path("byte_bpe_50k.json")).read_text(encoding="utf-8"),
        end_id=2,
    )
    assert len(dict(encoder.encode([(1, b"some words")]))[1]) == 3
    encoder_ref = weakref.ref(encoder)
    del encoder
    assert encoder_ref() is None
