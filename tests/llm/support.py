"""Edge-case documents and simple reference implementations for testing the corpus operators."""

import random
import re
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyhall.llm.tokens import resolve_vocabulary_path
from tallyhall.specifications import get_reference_sql
from tests.support import assert_same_rows, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CLASHING_NAMES = (
    "checksum",
    "copies",
    "digest",
    "document",
    "held_out",
    "host",
    "keep_id",
    "kept",
    "key",
    "length",
    "node",
    "page",
    "payload",
    "row",
    "score",
    "shard",
    "size",
    "toxic",
    "unit",
    "vector",
    "with.dot",
)


def random_text(seed: int, n_words: int) -> str:
    """Generate a reproducible text of `n_words` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioustrnlm", k=rng.randint(1, 7))) for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n\x0b\x0c ", "en", None),
    (4, "One", "en", "books"),
    (5, "one  TWO", "en", "books"),
    (
        6,
        "ÆØÅ æøå 中文 \U0001f600 e\u0301\u00a0x\x00y\u2028z <|endoftext|> it's \n\n 12,5 ",
        "no",
        "Ørsted",
    ),
    (7, "a repeated row", "en", "web"),
    (7, "a repeated row", "en", "web"),
    (8, "the first text of a shared id", "en", "web"),
    (8, "another text that has it too", "en", "web"),
    (None, "a text without an id", "en", "web"),
    (None, None, None, None),
    (-(2**63), random_text(1, 300), "en", "books"),
    (2**63 - 1, random_text(1, 300), "en", ""),
    (9, random_text(2, 70_000), "en", "books"),
    (10, "x" * 20_000, "en", "web"),
    (11, "123 456 !?", "en", "web"),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns to `df` whose names could collide with an operator's internal columns."""
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples and add the clashing columns."""
    return with_clashing_columns(
        make_df(spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA)
    )


def table_rows(source: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of row tuples."""
    return list(
        zip(
            *pq.read_table(f"{source}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def nulls_first(value) -> tuple:
    """Return a sort key that orders None before all other values."""
    return (False, 0) if value is None else (True, value)


def split_words(text: str | None) -> list[str]:
    """Split `text` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None, eos_id: int) -> np.ndarray:
    """Encode `text` in a single tokenizer call and append the end-of-sequence token ID."""
    return np.array(
        [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id],
        "<u4",
    )


def assert_query_matches_sql(spark: SparkSession, query, source: str) -> None:
    """Assert that `query` returns the same columns and rows as its reference SQL run in DuckDB."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.execute(
                f"create view {name} as from '{Path(source) / name}.parquet'"
            )
        cursor = connection.execute(get_reference_sql(query))
        expected_columns = [column[0] for column in cursor.description]
        expected_rows = cursor.fetchall()
    result = query(spark, source)
    assert result.columns == expected_columns
    assert_same_rows(result, expected_rows)
