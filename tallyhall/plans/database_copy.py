"""Pipeline that copies tables from a source warehouse into the raw zone."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhall.plans.steps import Run
from tallyhall.sources.databases import Database
from tallyhall.sources.literals import literal_rows

JDBC_CONF_PREFIX = "spark.tallyhall.jdbc."


def database_copy_run(
    spark: SparkSession,
    source: str,
    *,
    tables: Sequence[str],
    target: str | None = None,
    run_id: str | None = None,
    connections_per_table: int = Database.connections_per_table,
) -> DataFrame:
    """Copy relational database tables into the raw zone in parallel and return the row count per table.

    `source` is a JDBC URL. Each entry in `tables` is `name:column`, where `column` is the integer column used
    to partition the read. Session settings such as `spark.tallyhall.jdbc.password` are passed as connection
    options, which keeps secrets off the command line. If one table fails, the others remain loaded, and a
    restart copies only the missing tables.
    """
    malformed = [table for table in tables if table.count(":") != 1]
    if malformed:
        raise ValueError(f"Expected name:column, but got {', '.join(malformed)}.")
    settings = spark.conf.getAll.items()
    options = {
        name.removeprefix(JDBC_CONF_PREFIX): value
        for name, value in settings
        if name.startswith(JDBC_CONF_PREFIX)
    }
    database = Database(source, options, connections_per_table)
    run = Run(spark, "database_copy", target, run_id)
    partition_columns = dict(table.split(":") for table in tables)

    def copy_table(table: str) -> dict:
        df = database.read(spark, table, partition_columns[table])
        delivery = run.raw(table).load_as(df, run.run_id, run.started_at)
        return {"table_name": table, "run_id": run.run_id, "n_rows": delivery.n_rows}

    report = run.steps_side_by_side(
        {f"load_{table}": partial(copy_table, table) for table in partition_columns}
    )
    run.complete()
    return literal_rows(
        spark, report.values(), "table_name string, run_id string, n_rows bigint"
    )
