"""Read and write document archives in JSON Lines format."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, when

from tallyhall.functions.json_text import STRICT_JSON_OPTIONS
from tallyhall.functions.times import utc_now

UNREADABLE_COLUMN = "unreadable_document"


def write_documents(documents_df: DataFrame, archive_path: str) -> str:
    """Write the rows as JSON Lines to a new subdirectory of `archive_path` and return its path."""
    path = f"{archive_path}/{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    documents_df.write.option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).json(path)
    return path


def read_documents(
    spark: SparkSession, path: str, schema: str, required: str
) -> DataFrame:
    """Read JSON Lines documents with an explicit schema.

    Documents that do not match the schema or lack the `required` field keep their raw text in `UNREADABLE_COLUMN`.
    """
    options = {"columnNameOfCorruptRecord": UNREADABLE_COLUMN, **STRICT_JSON_OPTIONS}
    parsed = from_json("value", f"{schema}, {UNREADABLE_COLUMN} string", options)
    lines_df = spark.read.text(path).filter("trim(value) != ''")
    documents_df = lines_df.select(
        col("value").alias("_text"), parsed.alias("document")
    ).select("_text", "document.*")
    is_unreadable = col(UNREADABLE_COLUMN).isNotNull() | col(required).isNull()
    return documents_df.withColumn(
        UNREADABLE_COLUMN, when(is_unreadable, col("_text"))
    ).drop("_text")
