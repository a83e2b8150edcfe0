"""Usage filters, member lookups and hierarchy checks for the six segment dimensions."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    expr,
    lit,
    size,
    sort_array,
)

from tallyhall.operators.joins import broadcast_if_small, lookup_join
from tallyhall.operators.keyed import first_per_key
from tallyhall.sources.inputs import LEVELS, SEGMENTS, read_input


def unpivot_segments(segments: tuple[str, ...]) -> Column:
    """Unpivot the `segments` columns into one (`segment`, `code`) row each."""
    pairs = ", ".join(f"'{segment}', {segment}" for segment in segments)
    return expr(f"stack({len(segments)}, {pairs}) as (segment, code)")


def filter_used_or_unknown_members(
    members: DataFrame, account_strings: DataFrame, segments: tuple[str, ...] = SEGMENTS
) -> DataFrame:
    """Keep members whose segment and code appear in an account string, and members with a null code."""
    used_codes = (
        account_strings.select(unpivot_segments(segments))
        .distinct()
        .withColumn("_is_used", lit(True))
    )
    flagged_members = lookup_join(members, used_codes, ["segment", "code"])
    return flagged_members.filter("_is_used or code is null").drop("_is_used")


def get_current_members(members: DataFrame, *columns: str) -> DataFrame:
    """Return one row per segment and code, with `columns` (SQL expressions) from its latest valid version.

    If several rows are flagged as the latest, ties are broken by highest year, then lowest primary key.
    """
    latest = members.filter("is_latest_valid = 1 and code is not null")
    newest_first = [col("yr").isNull(), -col("yr").cast("bigint"), "pk"]
    key = ["segment", "code"]
    return first_per_key(
        latest.selectExpr(*key, "yr", "pk", *columns), key, newest_first
    ).drop("yr", "pk")


def with_members(
    df: DataFrame, attributes: DataFrame, members: DataFrame, suffix: str = ""
) -> DataFrame:
    """For each of the six code columns `<segment><suffix>`, add the column `<segment>_member`.

    `attributes` is derived from `members` and has one row per `segment` and `code`, with the value in `member`.
    All six joins use the same lookup table and join key, so the table is built and broadcast only once.
    """
    lookup = broadcast_if_small(
        attributes.selectExpr("segment || ':' || code as _member_key", "member"),
        members,
    )
    for segment in SEGMENTS:
        keyed_df = df.withColumn(
            "_member_key", expr(f"'{segment}:' || {segment}{suffix}")
        )
        df = lookup_join(keyed_df, lookup, ["_member_key"]).withColumnRenamed(
            "member", f"{segment}_member"
        )
    return df.drop("_member_key")


def enrich_account_strings(account_strings: DataFrame, members: DataFrame) -> DataFrame:
    """Enrich each account string with the current names of its six codes and an `is_budgetable` flag."""
    enriched = with_members(
        account_strings,
        get_current_members(members, "struct(description, is_budgetable) as member"),
        members,
    )
    columns = ["string_id"]
    for segment in SEGMENTS:
        columns += [segment, f"{segment}_member.description as {segment}_name"]
    n_unresolved = " + ".join(f"int({segment}_member is null)" for segment in SEGMENTS)
    is_budgetable = " and ".join(
        f"{segment}_member.is_budgetable <=> 1" for segment in SEGMENTS
    )
    return enriched.selectExpr(
        *columns,
        "is_enabled",
        f"{n_unresolved} as n_unresolved",
        f"{is_budgetable} as is_budgetable",
    )


def find_codes_with_multiple_parents(members: DataFrame) -> DataFrame:
    """Return codes with more than one parent in a year, which a hierarchy import cannot accept."""
    edge_exprs = [
        f"'{child}', if(segment = '{segment}', {child}, null), {parent}"
        for segment, levels in LEVELS.items()
        for child, parent in pairwise(levels)
    ]
    stack_expr = f"stack({len(edge_exprs)}, {', '.join(edge_exprs)}) as (level_name, child_code, parent)"
    return (
        members.selectExpr("segment", "yr", stack_expr)
        .dropna(subset=["child_code", "parent"])
        .groupBy("segment", "yr", "level_name", "child_code")
        # The collected set is bounded by the number of codes in one level, and the dimensions do not grow.
        .agg(sort_array(collect_set("parent")).alias("codes"))
        .withColumns({"n_parents": size("codes"), "parents": array_join("codes", ",")})
        .filter("n_parents > 1")
        .drop("codes")
    )


def used_members_or_unknown(spark: SparkSession, source: str) -> DataFrame:
    """Filter all six dimensions to the members in use, always keeping the unknown member."""
    filtered_members = filter_used_or_unknown_members(
        read_input(spark, source, "segment_members"),
        read_input(spark, source, "account_strings"),
    )
    return filtered_members.selectExpr(
        "pk", "segment", "code", "description", "yr", "code is null as is_unknown"
    )


def hierarchy_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find the codes in the flattened dimensions that have more than one parent in a year."""
    return find_codes_with_multiple_parents(
        read_input(spark, source, "segment_members")
    )
