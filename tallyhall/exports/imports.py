"""Validation and import of the ledger export by its hash key."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhall.exports.period_balances import (
    BALANCE_KEY,
    period_balances,
    read_period_balances,
)
from tallyhall.functions.money import sum_or_null
from tallyhall.functions.times import time_literal
from tallyhall.ledger.lines import get_segment_members
from tallyhall.ledger.members import filter_used_or_unknown_members, with_members
from tallyhall.operators.joins import lookup_join
from tallyhall.reporting_dates import PREVIOUS_EXPORT_AT
from tallyhall.session import checkpoint, new_scratch_path, run_concurrently
from tallyhall.sources.inputs import SEGMENTS, read_input
from tallyhall.sources.tables import Table, store


def find_invalid_keys(balances: DataFrame) -> DataFrame:
    """Return the export rows whose key is null ('null_key') or duplicated ('shared_key')."""
    key_counts = balances.groupBy("pk").count()
    invalid_keys = key_counts.filter("pk is null or count > 1").selectExpr(
        "pk", "if(pk is null, 'null_key', 'shared_key') as problem"
    )
    invalid_rows = lookup_join(
        balances, invalid_keys, ["pk"], "inner", match_nulls=True
    )
    return invalid_rows.select(*BALANCE_KEY, "pk", "problem", "sum_net")


def find_rows_with_unknown_codes(
    balances: DataFrame, members: DataFrame, account_strings: DataFrame
) -> DataFrame:
    """Return rows with codes missing from the dimension exports, listing the affected segments in `bad_segments`."""
    state_accounts = filter_used_or_unknown_members(
        get_segment_members(members, "state_account"),
        account_strings,
        ("state_account",),
    )
    exported_members = members.filter("segment != 'state_account'").unionByName(
        state_accounts
    )
    known_codes = exported_members.selectExpr(
        "segment", "code", "true as member"
    ).distinct()
    joined = with_members(balances, known_codes, members, "_code")
    bad_segments_sql = ", ".join(
        f"if({segment}_member, null, '{segment}')" for segment in SEGMENTS
    )
    flagged = joined.selectExpr(
        *BALANCE_KEY, f"concat_ws(',', {bad_segments_sql}) as bad_segments", "sum_net"
    )
    return flagged.filter("bad_segments != ''")


def import_balances(balances: DataFrame, target: str) -> DataFrame:
    """Import balances into the planning tables in `target`, and return the action taken for each key.

    Rows with a null key are quarantined in `planning/keyless`. New keys are added to `planning/keys` before
    any value references them, then changed values are upserted into `planning/values`. Rows with duplicate
    keys are summed. The import is idempotent for both keys and values.
    """
    spark = balances.sparkSession
    quarantine_table, keys_table, values_table, actions_table = (
        Table(spark, f"{target}/planning/{name}")
        for name in ("keyless", "keys", "values", "last_import")
    )
    balances = checkpoint(balances)
    incoming = (
        balances.filter("pk is not null")
        .groupBy("pk")
        .agg(sum_or_null("sum_net").alias("net"))
    )
    existing = values_table.read() if values_table.exists() else incoming.limit(0)
    diff = incoming.join(
        existing.selectExpr("pk", "struct(net) as old"), "pk", "left"
    ).selectExpr(
        "pk",
        "old.net as old_net",
        "net as new_net",
        "case when old is null then 'inserted' when old.net <=> net then 'unchanged' else 'updated' end"
        " as import_action",
    )
    run_concurrently(
        spark,
        {
            "set_aside": lambda: quarantine_table.replace(
                balances.filter("pk is null")
            ),
            "compare": lambda: actions_table.replace(diff),
        },
    )
    actions = actions_table.read()
    keys_table.append_unseen(
        actions.filter("import_action = 'inserted'").select("pk"), ["pk"]
    )
    values_table.upsert(
        actions.filter("import_action != 'unchanged'").selectExpr(
            "pk", "new_net as net"
        ),
        ["pk"],
    )
    return actions


def export_key_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find export rows with a null or duplicate hash key, since importing by that key would drop amounts."""
    return find_invalid_keys(checkpoint(read_period_balances(spark, source)))


def planning_import_rejects(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Return the export rows that the planning tool would reject, and store them as an error dump."""
    rejected = find_rows_with_unknown_codes(
        read_period_balances(spark, source),
        read_input(spark, source, "segment_members"),
        read_input(spark, source, "account_strings"),
    )
    return store(rejected, target, "planning/error_dump")


def planning_import_upsert(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    previous_export_at: datetime = PREVIOUS_EXPORT_AT,
) -> DataFrame:
    """Upsert the ledger export into the planning table, reporting each key as inserted, updated or unchanged.

    If the planning table does not exist, it is first seeded with the export as of `previous_export_at`.
    """
    target = target or new_scratch_path(spark, "planning_import")
    lines = read_input(spark, source, "ledger_lines")
    members = read_input(spark, source, "segment_members")
    if not Table(spark, f"{target}/planning/values").exists():
        previous_lines = lines.filter(
            col("loaded_at") < time_literal(previous_export_at)
        )
        import_balances(period_balances(previous_lines, members), target)
    return import_balances(period_balances(lines, members), target)
