"""Spark expressions that serialise rows in the planning tool's CSV dialect.

Fields are comma-delimited and records end in CRLF. A field is quoted only if it contains a comma, a
double quote, CR or LF, and embedded quotes are doubled. Nulls and empty strings both become empty fields.
Spark's built-in CSV writer cannot produce this, because it rewrites line breaks inside values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

LINE_TERMINATOR = "\r\n"
_NEEDS_QUOTES = ',"\r\n'


def csv_header(columns: Sequence[str]) -> bytes:
    """Return the encoded CSV header, including the line terminator."""
    fields = (
        '"' + name.replace('"', '""') + '"' if set(name) & set(_NEEDS_QUOTES) else name
        for name in columns
    )
    return (",".join(fields) + LINE_TERMINATOR).encode()


def csv_record(schema: StructType) -> Column:
    """Serialise the columns in `schema` as a CSV record, without the line terminator."""
    fields = [f"coalesce({_format_field(field)}, '')" for field in schema]
    if len(fields) == 1:
        # Quote a single empty field so readers do not treat the record as a blank line.
        return expr(f"""coalesce(nullif({fields[0]}, ''), '""')""")
    return expr(f"concat_ws(',', {', '.join(fields)})")


def _format_field(field: StructField) -> str:
    col_expr = "`" + field.name.replace("`", "``") + "`"
    str_expr = f"try_cast({col_expr} as string)"
    match field.dataType:
        case StringType():
            needs_quoting = " or ".join(
                f"contains({col_expr}, chr({ord(char)}))" for char in _NEEDS_QUOTES
            )
            return f"""if({needs_quoting}, concat('"', replace({col_expr}, '"', '""'), '"'), {col_expr})"""
        case IntegralType() | DecimalType() | DateType():
            return str_expr
        case BooleanType():
            return (
                f"case when {col_expr} then 'True' when not {col_expr} then 'False' end"
            )
        case TimestampNTZType() | TimestampType():
            return f"if(contains({str_expr}, '.'), rpad({str_expr}, instr({str_expr}, '.') + 6, '0'), {str_expr})"
        case DoubleType() | FloatType():
            return _format_float(col_expr, str_expr)
    raise TypeError(
        f"Column {field.name} of type {field.dataType.simpleString()} has no CSV form."
    )


def _format_float(col_expr: str, str_expr: str) -> str:
    """Build SQL to format a float: fixed-point for magnitudes in [1e-4, 1e16), otherwise scientific (1.5e+16)."""
    return f"""case
        when isnan({col_expr}) then 'nan'
        when endswith({str_expr}, 'Infinity') then replace({str_expr}, 'Infinity', 'inf')
        when {col_expr} is null or not contains({str_expr}, 'E') then {str_expr}
        when abs({col_expr}) >= 1e-4 and abs({col_expr}) < 1e16 then regexp_replace(
            try_cast(cast({str_expr} as decimal(38,21)) as string), '(?<=[0-9])0+$', '')
        else format_string('%se%+03d',
            regexp_replace({str_expr}, '([.]0)?E.*', ''), cast(substring_index({str_expr}, 'E', -1) as int))
    end"""
