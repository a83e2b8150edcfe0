"""The ledger's hot tables, refreshed every ten minutes during the working day.

Cash and accrual rows are stored in separate partitions of the same table, so both are updated atomically.

Tables that include a line's state account are synced with the dimension members at the start of a refresh and
on every batch of new lines, so they match a full refresh of the same input.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
    year,
)

from tallyhall.functions.money import split_debit_credit, sum_or_zero, sum_or_null
from tallyhall.ledger.intervals import (
    interval_shares,
    interval_totals,
    filter_working_hours,
)
from tallyhall.ledger.lines import LEDGERS
from tallyhall.operators.joins import lookup_join
from tallyhall.operators.slices import SLICE, distinct_in_slices
from tallyhall.operators.unions import union_all
from tallyhall.reporting_dates import FIRST_EXPORT_YEAR
from tallyhall.sources.inputs import LINE_SEGMENTS, stream_input
from tallyhall.sources.tables import CommitMetadata, Table, id_range_partition
from tallyhall.streaming.refresh import Refresh
from tallyhall.streaming.state_accounts import (
    PENDING_PARTITION,
    StateAccounts,
    partition_or_pending,
)

VOUCHER_KEY = ["ledger", "voucher_id"]
# Lines posted together have similar values, so co-locating them improves compression.
_IDS_PER_GROUP = 256


def _ledger_partition(label: Column) -> Column:
    return concat_ws(
        ".", when(col("ledger").isin(*LEDGERS), col("ledger")).otherwise("other"), label
    )


def _period_partition() -> Column:
    """Return the period as a partition label. Malformed periods share one label to bound the partition count."""
    return when(
        col("period_name").rlike(r"\A20[0-9]{2}-[01][0-9]\z"), col("period_name")
    ).otherwise("other")


def _maintain_totals(
    refresh: Refresh,
    lines_df: DataFrame,
    key: Sequence[str],
    partition_by: Column,
    to_partials: Callable[[DataFrame], DataFrame],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally maintain an aggregate table.

    `to_partials` maps each line to a partial aggregate. `aggregate` combines partials by key,
    and is used both to aggregate new lines and to merge the result with the existing totals on `key`.
    """
    dedup_table = refresh.table("seen_lines", id_range_partition("line_id"))
    totals_table = refresh.table("totals", partition_by)

    def process_batch(new_lines_df: DataFrame, notes: CommitMetadata) -> None:
        updates_df = aggregate(to_partials(new_lines_df))
        totals_table.merge(
            updates_df,
            key,
            lambda existing_df, new_df: aggregate(existing_df.unionByName(new_df)),
            notes,
        )

    return refresh.for_new_rows(
        lines_df, ["line_id"], dedup_table, totals_table, process_batch, keys_only=True
    )


def _line_count() -> Column:
    return F.sum("n_lines").alias("n_lines")


def hot_ledger_details_refresh(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Enrich new ledger lines with their state account and append them to the cash and accrual details."""
    refresh = Refresh(spark, "ledger_details", target, every)
    details_table = refresh.table(
        "details", partition_or_pending(_ledger_partition(_period_partition()))
    )
    accounts = StateAccounts(
        refresh, source, "code as state_account_code", "post", "chapter"
    )
    leading_columns = ["line_id", *VOUCHER_KEY, "period_name", "ledger_date"]
    trailing_columns = [*LINE_SEGMENTS, "net", "fk_state_account"]

    def enrich_lines(lines_df: DataFrame) -> DataFrame:
        return accounts.resolve(lines_df).select(
            *leading_columns,
            "state_account_code",
            "post",
            "chapter",
            *trailing_columns,
            "waits_for",
        )

    def reprocess_partitions(stale_partitions: set[str]) -> None:
        details_table.replace_partitions(
            enrich_lines(details_table.read(stale_partitions)), stale_partitions
        )

    def process_batch(new_lines_df: DataFrame, notes: CommitMetadata) -> None:
        sync_accounts()
        id_group = expr(f"line_id div {_IDS_PER_GROUP}")
        details_df = distinct_in_slices(
            new_lines_df,
            _ledger_partition(_period_partition()),
            [id_group],
            enrich_lines,
        )
        table = (
            details_table.without_regrouping()
            if accounts.resolves_in_place()
            else details_table
        )
        table.append(details_df, notes)
        details_table.compact()

    sync_accounts = partial(
        accounts.catch_up, details_table, col("fk_state_account"), reprocess_partitions
    )
    sync_accounts()
    lines_df = stream_input(spark, source, "ledger_lines")
    dedup_table = refresh.table("seen_lines", id_range_partition("line_id"))
    refresh.for_new_rows(
        lines_df.select(*leading_columns, *trailing_columns),
        ["line_id"],
        dedup_table,
        details_table,
        process_batch,
        keys_only=True,
        with_copies=True,
    )
    return details_table.read().drop("fk_state_account", "waits_for")


def hot_vouchers_refresh(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain cash and accrual voucher totals, handling lines that arrive late or in separate batches."""

    def to_partials(lines_df: DataFrame) -> DataFrame:
        renamed_df = lines_df.withColumnsRenamed(
            {"ledger_date": "voucher_date", "loaded_at": "last_loaded_at"}
        )
        return renamed_df.withColumns({"n_lines": lit(1), **split_debit_credit("net")})

    def aggregate(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*VOUCHER_KEY).agg(
            F.min("voucher_date").alias("voucher_date"),
            _line_count(),
            sum_or_zero("debit").alias("debit"),
            sum_or_zero("credit").alias("credit"),
            (sum_or_zero("debit") == sum_or_zero("credit")).alias("is_balanced"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )

    voucher_lines_df = stream_input(spark, source, "ledger_lines").filter(
        "is_voucher = 1"
    )
    lines_df = voucher_lines_df.select(
        "line_id", "loaded_at", *VOUCHER_KEY, "ledger_date", "net"
    )
    refresh = Refresh(spark, "vouchers", target, every)
    return _maintain_totals(
        refresh,
        lines_df,
        VOUCHER_KEY,
        _ledger_partition(id_range_partition("voucher_id")),
        to_partials,
        aggregate,
    )


def voucher_party_links_refresh(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the bridge table that links vouchers to their customers and suppliers."""

    def to_partials(lines_df: DataFrame) -> DataFrame:
        unpivot_expr = "stack(2, 'supplier', supplier_id, 'customer', customer_id) as (party_kind, party_id)"
        return lines_df.selectExpr(
            *VOUCHER_KEY, unpivot_expr, "1 as n_lines", "net as sum_net"
        ).filter("party_id is not null")

    def aggregate(partials_df: DataFrame) -> DataFrame:
        links_df = partials_df.groupBy(*VOUCHER_KEY, "party_kind", "party_id").agg(
            _line_count(), sum_or_zero("sum_net").alias("sum_net")
        )
        return lookup_join(
            links_df,
            links_df.groupBy(*VOUCHER_KEY).agg(count("*").alias("n_parties")),
            VOUCHER_KEY,
        )

    party_lines_df = stream_input(spark, source, "ledger_lines").filter(
        "supplier_id is not null or customer_id is not null"
    )
    lines_df = party_lines_df.select(
        "line_id", *VOUCHER_KEY, "supplier_id", "customer_id", "net"
    )
    refresh = Refresh(spark, "voucher_parties", target, every)
    return _maintain_totals(
        refresh,
        lines_df,
        VOUCHER_KEY,
        _ledger_partition(id_range_partition("voucher_id")),
        to_partials,
        aggregate,
    )


def hot_refresh_stream(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ten-minute posting totals per ledger during working hours, updating them as late lines arrive."""
    lines_df = filter_working_hours(stream_input(spark, source, "ledger_lines"))
    refresh = Refresh(spark, "posting_totals", target, every)
    key = ["window_start", "ledger"]
    return _maintain_totals(
        refresh, lines_df, key, year("window_start"), interval_shares, interval_totals
    )


def period_balance_stream(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
    first_year: int = FIRST_EXPORT_YEAR,
) -> DataFrame:
    """Maintain period balances per post, account and cost centre between the nightly exports.

    Each balance stores a subtotal per state account in `shares`, which is reassigned if that account's post changes.
    """
    refresh = Refresh(spark, "period_balances", target, every)
    totals_table = refresh.table("totals", partition_or_pending(_period_partition()))
    accounts = StateAccounts(refresh, source, "post")
    balance_key = ["ledger", "period_name", "post", "account", "cost_centre"]
    merge_key = [*balance_key, "waits_for"]

    def aggregate(subtotals_df: DataFrame, *extra_keys: str) -> DataFrame:
        agg_exprs = (
            _line_count(),
            sum_or_null("sum_net").alias("sum_net"),
            F.max("last_posted_at").alias("last_posted_at"),
        )
        subtotal = struct("fk_state_account", "n_lines", "sum_net", "last_posted_at")
        # A state account's subtotals are either all pending or all resolved. Aggregating the `waits_for` string makes
        # Spark use one sort instead of two hash aggregates, and leaves the subtotals ordered for `collect_list`.
        waits_for = F.max("waits_for").alias("waits_for")
        account_totals_df = subtotals_df.groupBy(
            *balance_key, "fk_state_account", *extra_keys
        ).agg(*agg_exprs, waits_for)
        return account_totals_df.groupBy(*merge_key, *extra_keys).agg(
            *agg_exprs, collect_list(subtotal).alias("shares")
        )

    def explode_subtotals(*balance_dfs: DataFrame) -> DataFrame:
        return union_all(balance_dfs).select(*merge_key, inline("shares"))

    def compute_balances(lines_df: DataFrame) -> DataFrame:
        subtotals_df = lines_df.selectExpr(
            "*", "1 as n_lines", "net as sum_net", "posted_at as last_posted_at"
        )
        return aggregate(accounts.resolve(subtotals_df), SLICE)

    def merge_balances(
        table: Table,
        updates_df: DataFrame,
        notes: CommitMetadata = None,
        truncate_partitions: Collection[str] = (),
    ) -> None:
        table.merge(
            updates_df,
            merge_key,
            lambda *dfs: aggregate(explode_subtotals(*dfs)),
            notes,
            truncate_partitions,
        )

    def reprocess_partitions(stale_partitions: set[str]) -> None:
        merge_balances(
            totals_table,
            aggregate(
                accounts.resolve(explode_subtotals(totals_table.read(stale_partitions)))
            ),
            truncate_partitions=stale_partitions,
        )

    def process_batch(new_lines_df: DataFrame, notes: CommitMetadata) -> None:
        sync_accounts()
        updates_df = distinct_in_slices(
            new_lines_df,
            _period_partition(),
            [name for name in balance_key if name != "post"],
            compute_balances,
        )
        # Merging with existing balances redistributes the updates, so they are no longer clustered by slice.
        can_skip_rebalance = accounts.resolves_in_place() and not totals_table.exists()
        merge_balances(
            totals_table.without_regrouping() if can_skip_rebalance else totals_table,
            updates_df,
            notes,
        )

    sync_accounts = partial(
        accounts.catch_up,
        totals_table,
        explode("shares.fk_state_account"),
        reprocess_partitions,
    )
    sync_accounts()
    voucher_lines_df = stream_input(spark, source, "ledger_lines").filter(
        f"is_voucher = 1 and fk_state_account is not null and ledger_date >= make_date({first_year:d}, 1, 1)"
    )
    lines_df = voucher_lines_df.select(
        "line_id",
        "ledger",
        "period_name",
        "account",
        "cost_centre",
        "fk_state_account",
        "posted_at",
        "net",
    )
    dedup_table = refresh.table("seen_lines", id_range_partition("line_id"))
    refresh.for_new_rows(
        lines_df,
        ["line_id"],
        dedup_table,
        totals_table,
        process_batch,
        keys_only=True,
        with_copies=True,
    )
    return totals_table.read(totals_table.partitions() - {PENDING_PARTITION}).drop(
        "waits_for", "shares"
    )
