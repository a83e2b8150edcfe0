"""Exports of the six segment dimensions in the planning tool's import schema.

The tool's older models still read the legacy column names, so every export includes its values twice:
under the current names, then under the legacy ones. Imports are positional, so column order is fixed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.exports.hand_over import Client, journal_only, publish_and_hand_over
from tallyhall.ledger.lines import get_segment_members
from tallyhall.ledger.members import filter_used_or_unknown_members
from tallyhall.plans.steps import Run
from tallyhall.session import checkpoint, new_scratch_path, run_concurrently
from tallyhall.sources.csv_files import publish_csv
from tallyhall.sources.inputs import LEVELS, read_input
from tallyhall.sources.literals import literal_rows

FULL_ACCOUNT_LENGTH = 12
MEMBER_COLUMNS = (
    *("pk", "code", "description", "yr", "bookable_from", "bookable_to"),
    *(
        "is_sum_level",
        "is_bookable",
        "is_budgetable",
        "is_active",
        "is_latest_valid",
        "has_hierarchy",
    ),
)


def get_member_columns(segment: str) -> list[str]:
    """Return the shared member columns, followed by the segment's level and level description columns."""
    return [
        *MEMBER_COLUMNS,
        *(name for level in LEVELS[segment] for name in (level, f"{level}_desc")),
    ]


@dataclass(frozen=True)
class Dimension:
    """A segment's export definition. `further_columns` are SQL expressions selected after its member columns."""

    segment: str
    further_columns: Sequence[str]
    only_used: bool = False

    def extract(self, members: DataFrame, account_strings: DataFrame) -> DataFrame:
        """Select the segment's members for all years in the export schema."""
        df = get_segment_members(members, self.segment)
        if self.only_used:
            df = filter_used_or_unknown_members(df, account_strings, (self.segment,))
        return df.selectExpr(
            *get_member_columns(self.segment),
            *self.further_columns,
            "has_hierarchy as _has_hierarchy",
        )

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        """Build the export from the tables in `source`."""
        return self.extract(
            read_input(spark, source, "segment_members"),
            read_input(spark, source, "account_strings"),
        )

    def publish(
        self, spark: SparkSession, source: str, target: str | None
    ) -> DataFrame:
        """Publish the export as CSV under `<target>/exports/<segment>` and return its rows."""
        df = self.read(spark, source)
        if self.only_used:
            # Checkpoint the small result so the caller does not rescan the large account strings table.
            df = checkpoint(df)
        publish_csv(
            df,
            f"{target or new_scratch_path(spark, 'dimension')}/exports/{self.segment}",
        )
        return df


def _code_exprs(levels: Mapping[str, str]) -> list[str]:
    return [
        "code as segment_code",
        *(f"{level} as code_level_{number}" for number, level in levels.items()),
    ]


def _description_exprs(levels: Mapping[str, str]) -> list[str]:
    legacy_exprs = (
        f"{level}_desc as desc_level_{number}" for number, level in levels.items()
    )
    return ["description as segment_desc", *legacy_exprs]


def _code_description_exprs(levels: Mapping[str, str]) -> list[str]:
    return [
        column
        for pair in zip(_code_exprs(levels), _description_exprs(levels))
        for column in pair
    ]


# Legacy level numbers mapped to level columns, in export column order.
_ACCOUNT_LEVELS = dict(zip(("4", "3", "2_5", "2", "1", "0"), LEVELS["account"]))
_COST_LEVELS = dict(zip("012345", reversed(LEVELS["cost_centre"])))
_PRODUCT_LEVELS = dict(zip("43210", LEVELS["product"]))
_TASK_LEVELS = dict(zip("0123", reversed(LEVELS["task"])))
_STATE_LEVELS = dict(zip("3210", LEVELS["state_account"]))

ACCOUNTS = Dimension(
    "account",
    [
        *_code_exprs(_ACCOUNT_LEVELS),
        *_description_exprs(_ACCOUNT_LEVELS),
        "0 as is_benefit_account",
    ],
)
COST_CENTRES = Dimension("cost_centre", _code_description_exprs(_COST_LEVELS))
PRODUCTS = Dimension(
    "product", [*_description_exprs(_PRODUCT_LEVELS), *_code_exprs(_PRODUCT_LEVELS)]
)
TASKS = Dimension(
    "task",
    [
        *("funding_source", "categorisation", "product_area", "owner_cost_centre"),
        *(
            "owner_cost_centre as responsible_cost_centre",
            "product_area as main_responsible",
        ),
        *_description_exprs(_TASK_LEVELS),
        *_code_exprs(_TASK_LEVELS),
    ],
)
COMMON = Dimension("common", [*_description_exprs({}), *_code_exprs({})])
STATE_ACCOUNTS = Dimension(
    "state_account",
    [*_code_description_exprs(_STATE_LEVELS), "right(post, 2) as post_code"],
    only_used=True,
)
DIMENSIONS = (ACCOUNTS, COST_CENTRES, PRODUCTS, TASKS, COMMON, STATE_ACCOUNTS)


def dim_accounts(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Export the account dimension with its flattened levels."""
    return ACCOUNTS.publish(spark, source, target)


def dim_cost_centres(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Export the cost-centre dimension with its ragged organisation hierarchy."""
    return COST_CENTRES.publish(spark, source, target)


def dim_products(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Export the product dimension with its flattened levels."""
    return PRODUCTS.publish(spark, source, target)


def dim_tasks(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Export the task dimension with its funding, owner and levels."""
    return TASKS.publish(spark, source, target)


def dim_common(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Export the common segment, which has no hierarchy."""
    return COMMON.publish(spark, source, target)


def dim_state_accounts(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Export the state accounts referenced by an account string, plus the unknown member."""
    return STATE_ACCOUNTS.publish(spark, source, target)


def full_length_accounts_export(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    length: int = FULL_ACCOUNT_LENGTH,
) -> DataFrame:
    """Export accounts with a full-length code (12 characters by default), excluding the shorter summary levels."""
    accounts = get_segment_members(
        read_input(spark, source, "segment_members"), "account"
    )
    df = accounts.filter(F.length("code") == length).selectExpr(
        *get_member_columns("account")
    )
    publish_csv(
        df,
        f"{target or new_scratch_path(spark, 'dimension')}/exports/full_length_accounts",
    )
    return df


def hierarchy_export_run(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_id: str | None = None,
    client: Client = journal_only,
) -> DataFrame:
    """Publish and deliver all six dimensions concurrently, and return the run manifest.

    A failed export does not stop the others, but the run succeeds only when all six are delivered.
    Restarting with the same `run_id` reruns only the incomplete steps.
    """
    run = Run(spark, "hierarchy_export", target, run_id)

    def export_dimension(dimension: Dimension) -> dict:
        export = publish_and_hand_over(
            run, dimension.segment, dimension.read(spark, source), client
        )
        summary = {name: export[name] for name in ("n_rows", "n_bytes", "location")}
        return {
            "segment": dimension.segment,
            "n_columns": len(export["columns"]),
            **summary,
        }

    exports = run_concurrently(
        spark,
        {
            dimension.segment: partial(export_dimension, dimension)
            for dimension in DIMENSIONS
        },
    )
    manifest = run.step("manifest", lambda: list(exports.values()))
    run.complete()
    return literal_rows(
        spark,
        manifest,
        "segment string, n_columns int, n_rows bigint, n_bytes bigint, location string",
    )
