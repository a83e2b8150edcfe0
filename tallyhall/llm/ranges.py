"""Deterministic range partitioning, independent of the input's partitioning and row order.

Spark's built-in range partitioning samples randomly and does not expose its boundaries. Writers that guarantee
reproducible files, and joins that replicate an interval to each range it overlaps, need stable, known boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_set,
    expr,
    from_json,
    lit,
    sort_array,
    to_json,
)

from tallyhall.llm.corpus import hash_to_uniform
from tallyhall.operators.ordered import count_bounds_up_to
from tallyhall.session import shuffle_partitions

SAMPLES_PER_RANGE = 32
MAX_ROWS = 10_000_000


class RangePartitioner:
    """Splits the values of `key_expr` into `count` ranges of roughly equal `weight`.

    `key_expr` and `weight` are SQL expressions. Boundaries come from a hash-based sample of about
    SAMPLES_PER_RANGE keys per range, regardless of the size of `rows`, and only affect partition assignment.
    `count` defaults to the session's shuffle partition count, or more if ranges would exceed `max_weight`.
    """

    def __init__(
        self,
        rows: DataFrame,
        key_expr: str,
        count: int | None = None,
        weight: str = "1",
        max_weight: int = MAX_ROWS,
    ):
        weighted = rows.selectExpr(f"{key_expr} as position", f"{weight} as weight")
        total = weighted.select(F.sum("weight")).first()[0] or 0
        self.count = (
            max(shuffle_partitions(rows.sparkSession), total // max_weight + 1)
            if count is None
            else count
        )
        if self.count < 1:
            raise ValueError("There must be at least one range.")
        sample = weighted.filter(
            hash_to_uniform("position") * total
            < col("weight") * float(SAMPLES_PER_RANGE * self.count)
        )
        sorted_sample = sample.select(
            sort_array(collect_set("position")).alias("sample")
        )
        bounds_expr = f"transform(sequence(1L, {self.count}L), n -> get(sample, int(n * size(sample) div {self.count})))"
        bounds_json = sorted_sample.select(
            to_json(array_compact(expr(bounds_expr)))
        ).first()[0]
        self._cuts = from_json(
            lit(bounds_json), sorted_sample.schema["sample"].dataType
        )

    def of(self, key: Column) -> Column:
        """Return the index of the range containing `key`, using binary search. Nulls go to the first range."""
        return count_bounds_up_to(self._cuts, self.count, key)
