"""Helpers for embedding small Python values, such as settings or per-test results, in a query plan as literals."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert a nested value of lists, mappings, numbers, strings and dates to a literal of `data_type`."""
    value_json = json.dumps(value, default=lambda date: date.isoformat())
    return from_json(lit(value_json), data_type, {"mode": "FAILFAST"})


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from `rows`. Unlike `createDataFrame`, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(list(rows), f"array<struct<{schema}>>"))
    )
