"""Helpers for the Python code that runs inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 1024
_BATCH_BYTES = 8 << 20
_MAX_CACHED_WORD_LENGTH = 64


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `func` as tuples, using Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _tuples_to_batches(
            func(_batches_to_tuples(batches)), arrow_schema
        ),
        schema,
    )


def _batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(offset, _BATCH_ROWS).columns
                )
            )


def _tuples_to_batches(
    rows: Iterable[tuple], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += sum(
            len(value) for value in row if isinstance(value, (bytes, str, list))
        )
        if len(buffer) == _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)


class WorkerSingleton:
    """An object built once per Python worker from broadcast arguments and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class WordCache(dict):
    """A cache where `cache[word]` returns `compute(word)`, storing results for up to `max_words` short words."""

    def __init__(self, compute: Callable[[str], Any], max_words: int = 300_000):
        super().__init__()
        self._compute = compute
        self._max_words = max_words

    def __missing__(self, word: str) -> Any:
        value = self._compute(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= self._max_words:
                # Evict the newest entries, since frequent words tend to be cached early.
                for _ in range(self._max_words // 4 + 1):
                    self.popitem()
            self[word] = value
        return value
