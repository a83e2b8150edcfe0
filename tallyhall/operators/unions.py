"""DataFrame unions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls.

    A union followed by a group-by can replace a full outer join of aggregates: it needs one
    shuffle, and null keys are grouped like any others.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
