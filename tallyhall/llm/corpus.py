"""Corpus table reader and document helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    min_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)


def read_corpus(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table from the `source` directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def document_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 sequences replaced by the Unicode replacement character."""
    return make_valid_utf8(text_or_empty()).alias("text")


def text_checksum() -> Column:
    """Return a 64-bit hash of the text. Together with `doc_id`, it identifies a document even if ids are not unique."""
    return xxhash64(text_or_empty()).alias("checksum")


def hash_to_uniform(*values: Column | str) -> Column:
    """Hash `values` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(1 << 52)


def select_documents(docs: DataFrame, selection: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each `doc_id` and `checksum` in `selection`. Id matching is null-safe.

    Among rows with the same id and text, keep the one whose other columns sort first as JSON.
    """
    keyed_docs = docs.select(
        concat_ws(" ", text_checksum(), document_id()).alias("document"),
        struct("*").alias("row"),
        to_json(struct("*").dropFields("text")).alias("others"),
    )
    # The aggregation and the join use the same key, so the texts are shuffled only once.
    deduplicated = keyed_docs.groupBy("document").agg(
        min_by("row", "others").alias("row")
    )
    selected_keys = selection.select(
        concat_ws(" ", "checksum", "doc_id").alias("document")
    )
    return deduplicated.join(selected_keys, "document", "left_semi").select("row.*")
