"""Validation of the segment codes and code combinations on ledger lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tallyhall.functions.money import sum_or_zero
from tallyhall.ledger.lines import deduplicate_lines, with_state_account
from tallyhall.ledger.members import unpivot_segments
from tallyhall.operators.joins import broadcast_if_small, lookup_join
from tallyhall.sources.inputs import LINE_SEGMENTS, SEGMENTS, read_input

_BOOKABLE_JOIN_CONDITION = """
    line.segment = member.segment and line.code = member.code
    and (ledger_date is null or (
        yr = year(ledger_date) and is_bookable = 1
        and ledger_date between coalesce(bookable_from, ledger_date) and coalesce(bookable_to, ledger_date)))
"""


def find_invalid_codes(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per line and segment whose code is 'missing', 'unknown', or 'not_bookable' on the ledger date.

    Valid codes are filtered out during the scan, so only the few invalid ones are shuffled.
    """
    line_codes = lines.select(
        "line_id", unpivot_segments(LINE_SEGMENTS), "ledger_date"
    ).alias("line")
    member_versions = broadcast_if_small(members.alias("member"), members)
    invalid_codes = line_codes.join(
        member_versions, expr(_BOOKABLE_JOIN_CONDITION), "left_anti"
    ).distinct()

    known_codes = members.select(
        "segment", "code", lit(True).alias("is_known")
    ).distinct()
    problem_expr = "case when code is null then 'missing' when is_known then 'not_bookable' else 'unknown' end"
    return lookup_join(
        invalid_codes, broadcast_if_small(known_codes, members), ["segment", "code"]
    ).selectExpr(*line_codes.columns, f"{problem_expr} as problem")


def find_invalid_combinations(
    lines: DataFrame, members: DataFrame, account_strings: DataFrame
) -> DataFrame:
    """Return the complete code combinations in the ledger whose account string is 'disabled' or 'unlisted'."""
    fully_coded_lines = with_state_account(
        lines, members, "code as state_account"
    ).dropna(subset=SEGMENTS)
    posted_combinations = (
        deduplicate_lines(fully_coded_lines, *SEGMENTS, "net", "posted_at")
        .groupBy(*SEGMENTS)
        .agg(
            count("*").alias("n_lines"),
            sum_or_zero("net").alias("sum_net"),
            F.max("posted_at").alias("last_posted_at"),
        )
    )
    listed_combinations = account_strings.groupBy(*SEGMENTS).agg(
        expr("bool_or(is_enabled <=> 1) as is_enabled")
    )
    return (
        posted_combinations.join(listed_combinations, list(SEGMENTS), "left")
        .filter("is_enabled is not true")
        .withColumn("problem", expr("if(is_enabled is null, 'unlisted', 'disabled')"))
        .select(*SEGMENTS, "problem", "n_lines", "sum_net", "last_posted_at")
    )


def posting_validity(spark: SparkSession, source: str) -> DataFrame:
    """Find ledger lines posted to a missing, unknown or closed segment member."""
    return find_invalid_codes(
        read_input(spark, source, "ledger_lines"),
        read_input(spark, source, "segment_members"),
    )


def unlisted_account_strings(spark: SparkSession, source: str) -> DataFrame:
    """Find code combinations that have postings but no enabled account string."""
    return find_invalid_combinations(
        read_input(spark, source, "ledger_lines"),
        read_input(spark, source, "segment_members"),
        read_input(spark, source, "account_strings"),
    )
