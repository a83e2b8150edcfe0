"""Size metrics for the planning tool exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, octet_length

from tallyhall.exports.dimensions import DIMENSIONS
from tallyhall.exports.line_files import CHUNK_BYTES
from tallyhall.exports.period_balances import read_period_balances
from tallyhall.functions.csv_text import LINE_TERMINATOR, csv_header, csv_record
from tallyhall.operators.unions import union_all


def compute_export_size(name: str, df: DataFrame) -> DataFrame:
    """Return one row with an export's row count (`n_rows`) and CSV size including the header (`n_bytes`)."""
    body_bytes = coalesce(
        F.sum(octet_length(csv_record(df.schema)) + len(LINE_TERMINATOR)), lit(0)
    )
    n_bytes = body_bytes + len(csv_header(df.columns))
    return df.select(
        lit(name).alias("extract"), count("*").alias("n_rows"), n_bytes.alias("n_bytes")
    )


def extract_row_count(
    spark: SparkSession, source: str, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Count the rows, bytes and upload chunks of all seven exports without publishing them."""
    exports = {
        dimension.segment: dimension.read(spark, source) for dimension in DIMENSIONS
    }
    exports["period_balances"] = read_period_balances(spark, source)
    sizes = union_all(compute_export_size(name, df) for name, df in exports.items())
    return sizes.withColumn("n_chunks", expr(f"(n_bytes - 1) div {chunk_bytes:d} + 1"))
