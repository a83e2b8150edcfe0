"""Many-to-one joins for keys that may be heavily skewed."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallyhall.sources.folders import file_size

BROADCAST_FILE_BYTES = 16 * 1024 * 1024


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join `df` to `lookup_df` on the `join_key` columns in a way that lets Spark split a hot key.

    Adaptive query execution splits a skewed join partition across tasks only when both sides come
    directly from a shuffle and no downstream step relies on the join's partitioning. A table that
    was just aggregated by the key breaks the first condition, and a later grouping by the key breaks
    the second. Joining on the key's hash as well as on the key satisfies both, at the cost of one more
    shuffle of the already aggregated table. A table that turns out to be small is broadcast as usual.

    `how` is "left", "inner", "left_semi" or "left_anti". A key containing a null matches nothing,
    unless `match_nulls` is set to make the join null-safe.
    """
    left_keys = [f"`{name}`" for name in join_key]
    right_keys = [f"_key_{i}" for i in range(len(join_key))]
    dtypes = dict(df.dtypes)
    aliased_lookup = lookup_df.selectExpr(
        *(
            f"cast(`{name}` as {dtypes[name]}) as {alias}"
            for name, alias in zip(join_key, right_keys)
        ),
        *(f"`{name}`" for name in lookup_df.columns if name not in join_key),
    )
    key_conditions = [
        f"{left} {'<=>' if match_nulls else '='} {right}"
        for left, right in zip(left_keys, right_keys)
    ]
    condition = " and ".join(
        [
            f"hash({', '.join(left_keys)}) = hash({', '.join(right_keys)})",
            *key_conditions,
        ]
    )
    return df.join(aliased_lookup, expr(condition), how).drop(*right_keys)


def broadcast_if_small(
    df: DataFrame, dimension_df: DataFrame, max_bytes: int = BROADCAST_FILE_BYTES
) -> DataFrame:
    """Mark `df` for broadcast if the input files of `dimension_df` total at most `max_bytes`.

    `dimension_df` is the dimension that `df` was selected or aggregated from. If it exceeds the limit or
    is not file-backed, `df` is returned unchanged and can use a shuffle join.
    """
    return broadcast(df) if files_fit_size_limit(dimension_df, max_bytes) else df


def files_fit_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Return whether `df` is file-backed and its input files total at most `max_bytes`."""
    files = df.inputFiles()
    return bool(files) and all(
        size <= max_bytes
        for size in accumulate(file_size(df.sparkSession, uri) for uri in files)
    )
