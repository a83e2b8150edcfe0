"""Read and write CSV exports in the planning tool's dialect.

An export consists of a header file followed by data files. Concatenated in manifest order, they
form a single CSV file.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhall.functions.csv_text import LINE_TERMINATOR, csv_header, csv_record
from tallyhall.session import checkpoint
from tallyhall.sources.folders import Folder
from tallyhall.sources.text_files import Export, publish_text

MALFORMED_COLUMN = "malformed_record"


def publish_csv(
    df: DataFrame,
    target: str,
    order_by: Sequence[str] = (),
    upper_case_header: bool = False,
) -> Export:
    """Publish `df` as the current export in `target`, optionally sorted by `order_by`."""
    duplicate_columns = [
        name for name, count in Counter(map(str.lower, df.columns)).items() if count > 1
    ]
    if duplicate_columns:
        raise ValueError(
            f"An export cannot repeat a column name: {', '.join(duplicate_columns)}."
        )
    records_df = df.select(*order_by, csv_record(df.schema).alias("_record"))
    if order_by:
        records_df = records_df.orderBy(*order_by)
    header = [name.upper() for name in df.columns] if upper_case_header else df.columns
    return publish_records(checkpoint(records_df.select("_record")), header, target)


def publish_records(
    records_df: DataFrame, columns: Sequence[str], target: str
) -> Export:
    """Publish a checkpointed column of CSV-encoded records, preserving their order, with `columns` as the header."""
    return publish_text(
        records_df, target, columns, LINE_TERMINATOR, csv_header(columns)
    )


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: str, header: bool = True
) -> DataFrame:
    """Read CSV files with an explicit schema, which each file's header must match.

    Records with the wrong number of fields, or a value that cannot be parsed as its type, keep their
    raw text in the additional `MALFORMED_COLUMN`. Empty fields are read as null.
    """
    reader = spark.read.schema(f"{schema}, {MALFORMED_COLUMN} string").options(
        header=header,
        enforceSchema=False,
        recursiveFileLookup=True,
        multiLine=True,
        lineSep=LINE_TERMINATOR,
        escape='"',
        charToEscapeQuoteEscaping='"',
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]",
        columnNameOfCorruptRecord=MALFORMED_COLUMN,
    )
    return reader.csv(list(paths))


def read_export(spark: SparkSession, export: Export, schema: str) -> DataFrame:
    """Read a published export using `read_csv`. Raises `ValueError` if its header does not match `schema`."""
    header_file, *part_files = (file["name"] for file in export["files"])
    df = read_csv(
        spark,
        [f"{export['location']}/{name}" for name in part_files],
        schema,
        header=False,
    )
    actual_header = Folder(spark, export["location"]).read_file(header_file).decode()
    expected_header = csv_header(df.columns[:-1]).decode()
    if actual_header.lower() != expected_header.lower():
        raise ValueError(
            f"Expected the header {expected_header!r} but found {actual_header!r}."
        )
    return df
