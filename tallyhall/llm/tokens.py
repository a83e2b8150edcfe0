"""Tokenize text into token ids using a vocabulary file from the `tokenizers` library."""

import os
import string
from array import array
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhall.llm.tasks import WorkerSingleton

WORD_CACHE_BYTES = 32 << 20
_WORD_CACHE_PART_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BATCH_TEXTS = 65_536
_WORD_BATCH_SIZE = 256
_WORD_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})
_PROBE_TEXT = "It's one  of the\n 12 345 best, ( isn't it )?\t Ærø é ́x.\n中 a; b: c! d? e... \n\nf  "

# Lookup tables indexed by byte. In UTF-8, every whitespace character starts with a byte <= 0x20 or C2, E1, E2 or E3.
_IS_SEPARATOR = bytes(byte in b" \n" for byte in range(256))
_STARTS_NON_WHITESPACE = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)
_IS_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_IS_PUNCTUATION = bytes(byte in b".,;:!?" for byte in range(256))


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of vocabulary file `name` in `directory` (default: the TOKENIZER_DIR environment variable)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_encoder(
    spark: SparkSession, vocabulary_path: str, end_id: int
) -> WorkerSingleton:
    """Provide one `Encoder` per worker. `vocabulary_path` only needs to exist on the submitting machine."""
    return WorkerSingleton(
        spark, Encoder, Path(vocabulary_path).read_text(encoding="utf-8"), end_id
    )


class Encoder:
    """Encodes full texts, appending `end_id` as the only special token. Special tokens in the input are plain text.

    Most vocabularies never merge tokens across the whitespace before a word, or merge a word with its trailing
    punctuation. In that case each distinct word is encoded once and cached, which gives the same ids several
    times faster. The cache holds up to `known_bytes` of words and ids. If the two methods disagree on a probe
    text, the encoder falls back to encoding each text as a whole.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, known_bytes: int = WORD_CACHE_BYTES
    ):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._type_code = (
            "H" if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16 else "I"
        )
        self._end = array(self._type_code, [end_id]).tobytes()
        self._known_bytes = known_bytes
        self._known = _WORD_SCHEMA.empty_table()
        probe = [_PROBE_TEXT.encode()]
        self._is_wordwise = self._word_by_word(probe) == self._in_one_piece(probe)

    def encode(
        self, texts: Iterable[tuple[Any, bytes]]
    ) -> Iterator[tuple[Any, np.ndarray]]:
        """Yield (key, token ids) for each (key, UTF-8 text). Ids are 16-bit if the vocabulary fits, else 32-bit."""
        encode_batch = self._word_by_word if self._is_wordwise else self._in_one_piece
        for batch in _batch_texts(texts):
            keys, contents = zip(*batch)
            for key, ids in zip(keys, encode_batch(contents)):
                yield key, np.frombuffer(ids + self._end, self._type_code)
            pa.default_memory_pool().release_unused()

    def _in_one_piece(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [
            array(self._type_code, encoding.ids).tobytes() for encoding in encodings
        ]

    def _word_by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        words, offsets = _split_words(texts)
        dict_array = words.dictionary_encode()
        ids_by_text = pa.LargeListArray.from_arrays(
            offsets, self._look_up(dict_array.dictionary).take(dict_array.indices)
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct `words`, encoding and caching any cache misses."""
        indices = pc.index_in(self._known["word"], words)
        cached_indices = indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(indices.is_valid())
        new_indices = np.delete(np.arange(len(words)), cached_indices)
        new_words = words.take(new_indices)
        batches = (
            new_words.slice(start, _WORD_BATCH_SIZE)
            for start in range(0, len(new_words), _WORD_BATCH_SIZE)
        )
        encoded = [
            ids
            for batch in batches
            for ids in self._in_one_piece(batch.to_numpy(zero_copy_only=False))
        ]
        new_entries = pa.record_batch([new_words, encoded], schema=_WORD_SCHEMA)
        self._remember(new_entries)
        ids = pa.concat_arrays([*cached_ids.chunks, new_entries["ids"]])
        return ids.take(np.argsort(np.concatenate([cached_indices, new_indices])))

    def _remember(self, new_entries: pa.RecordBatch) -> None:
        batches = [*self._known.to_batches(), new_entries]
        if self._known.nbytes + new_entries.nbytes > self._known_bytes:
            # Evict the newest entries, since frequent words tend to be cached early.
            del batches[len(batches) * 3 // 4 :]
        elif sum(batch.nbytes for batch in batches[-2:]) < _WORD_CACHE_PART_BYTES:
            batches[-2:] = [pa.concat_batches(batches[-2:])]
        self._known = pa.Table.from_batches(batches, _WORD_SCHEMA)


def _batch_texts(
    texts: Iterable[tuple[Any, bytes]],
) -> Iterator[list[tuple[Any, bytes]]]:
    batch, n_bytes = [], 0
    for key, text in texts:
        batch.append((key, text))
        n_bytes += len(text)
        if n_bytes >= _BATCH_BYTES or len(batch) == _BATCH_TEXTS:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _split_words(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, each with its leading separator, and the word offsets of the text boundaries."""
    content = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])

    def byte_mask(table: bytes) -> np.ndarray:
        return np.frombuffer(content.translate(table), bool)

    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[:-2] = (
        byte_mask(_IS_SEPARATOR)[:-1] & byte_mask(_STARTS_NON_WHITESPACE)[1:]
    )
    # Ignore the lookahead at a text's last byte, since the following byte belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= byte_mask(_IS_LETTER)[:-1] & byte_mask(_IS_PUNCTUATION)[1:]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(content)],
    )
    return words, np.searchsorted(boundaries, text_offsets)
