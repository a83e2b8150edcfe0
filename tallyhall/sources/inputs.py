"""Schemas and readers for the input tables.

Each table is stored in the source directory as `<name>.parquet`, either a single file or a directory of files.
Timestamps are in UTC. Codes are stored as strings to preserve leading zeros.
"""

from pyspark.sql import DataFrame, SparkSession

# The flattened hierarchy levels of each segment, leaf first. Each level has a matching _desc column.
LEVELS = {
    "account": (
        "account",
        "account_3digit",
        "budget_level",
        "account_group",
        "account_class",
        "account_total",
    ),
    "cost_centre": (
        *(f"cost_level_{level}" for level in (5, 4, 3, 2, 1)),
        "cost_total",
    ),
    "product": (
        "product",
        "product_group",
        "product_category",
        "product_type",
        "product_total",
    ),
    "task": ("task", "task_level_3", "task_level_2", "task_level_1"),
    "common": (),
    "state_account": ("state_account", "post", "chapter", "state_total"),
}

# The segment codes stored directly on a ledger line, and the six that make up an account string.
LINE_SEGMENTS = ("account", "cost_centre", "product", "task", "common")
SEGMENTS = ("state_account", *LINE_SEGMENTS)


def _string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


_LEVEL_COLUMNS = ", ".join(
    _string_columns_ddl(level, f"{level}_desc")
    for levels in LEVELS.values()
    for level in levels
)

SCHEMAS = {
    "ledger_lines": f"""
        line_id bigint, voucher_id bigint, ledger string, period_name string, ledger_date date,
        fk_state_account string, {_string_columns_ddl(*LINE_SEGMENTS)}, is_voucher int, net decimal(18,2),
        supplier_id bigint, customer_id bigint, invoice_id bigint, description string,
        posted_at timestamp_ntz, loaded_at timestamp_ntz""",
    "segment_members": f"""
        pk string, segment string, code string, description string, yr int,
        bookable_from date, bookable_to date, is_sum_level int, is_bookable int, is_budgetable int,
        is_active int, is_latest_valid int, has_hierarchy int, {_LEVEL_COLUMNS},
        funding_source string, categorisation string, product_area string, owner_cost_centre string""",
    "account_strings": f"string_id bigint, {_string_columns_ddl(*SEGMENTS)}, is_enabled int",
    "structure_extracts": """
        member_id bigint, extract_date date, value_set string, code string, description string,
        parent_id bigint, is_active int""",
    "plan_lines": f"""
        row_id bigint, feed string, run_id string, landed_at timestamp_ntz, period_name string,
        {_string_columns_ddl(*SEGMENTS)}, amount string, remark string""",
    "invoice_versions": """
        invoice_id bigint, version_no int, status string, handled_by string, supplier_id bigint,
        supplier_name string, invoice_no string, invoice_date date, due_date date, po_id bigint,
        cost_centre string, invoice_text string, account string, amount decimal(18,2),
        changed_at timestamp_ntz, loaded_at timestamp_ntz""",
    "purchase_orders": """
        po_id bigint, supplier_id bigint, cost_centre string, order_date date, status string,
        po_lines array<struct<
            line_no int, item string, account string, quantity int, unit_price decimal(18,2)>>,
        loaded_at timestamp_ntz""",
    "landed_records": "record_id bigint, feed string, run_id string, landed_at timestamp_ntz, payload string",
    "audit_events": """
        event_id bigint, app string, occurred_at timestamp_ntz, user_name string, event_type string,
        object_ref string, details string, loaded_at timestamp_ntz""",
    "job_polls": """
        poll_id bigint, job_id string, flow string, run_id string, job_name string,
        polled_at timestamp_ntz, status string,
        job_result struct<
            error_message string,
            dbt_run_result struct<exception string, success boolean>,
            dbt_log array<struct<msg string, level string, code string>>>""",
    "test_results": """
        result_id bigint, run_id string, table_name string, test_name string,
        executed_at timestamp_ntz, status string, failures bigint""",
    "db_objects": """
        entry_id bigint, listing string, data_product string, full_name string, kind string,
        size_bytes bigint, last_read_at timestamp_ntz, depends_on array<string>""",
    "role_assignments": """
        assignment_id bigint, user_name string, role string, unit string, cost_centre string,
        approval_limit decimal(18,2), valid_from date, valid_to date""",
    "unit_cost_centres": "link_id bigint, unit string, cost_centre string",
}


def read_input(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table from the `source` directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def stream_input(
    spark: SparkSession, source: str, name: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read an input table as a file stream, with roughly `batch_bytes` per micro-batch."""
    # Use a glob pattern so the path can match either a single file or a directory.
    pattern = f"{source}/{{{name}.parquet}}"
    # Raise maxFileAge: by default Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return reader.schema(SCHEMAS[name]).parquet(pattern)
