"""Strict parsing of JSON objects in string columns."""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    size,
    transform,
    when,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_end_of_text"
# The sentinel is random so that input data cannot spoof it.
_SENTINEL_VALUE = secrets.token_hex(12)
_HIGH_PRECISION_PATTERN = "[0-9.]{16}|[0-9][eE][+]?[0-9]{2}"


def parse_json_object(text: Column | str, fields: Iterable[str]) -> Column:
    """Parse `fields` from `text` as strings, returning null unless `text` is exactly one JSON object.

    `from_json` stops after the first value and ignores trailing content. To detect this, the text is
    parsed as the first element of an array and accepted only if the second element is the sentinel.
    Fields are read as strings so that a non-numeric value in a numeric field invalidates only that field.
    """
    schema = ", ".join(f"`{name}` string" for name in (*fields, _SENTINEL_FIELD))
    wrapped_json = concat(
        lit("["), text, lit(f',{{"{_SENTINEL_FIELD}":"{_SENTINEL_VALUE}"}}]')
    )
    parsed = from_json(wrapped_json, f"array<struct<{schema}>>", STRICT_JSON_OPTIONS)

    def unwrap_if_valid(values: Column) -> Column:
        return when(
            (size(values) == 2) & (get(values, 1)[_SENTINEL_FIELD] == _SENTINEL_VALUE),
            get(values, 0),
        )

    # Bind the array to a lambda variable so the JSON is parsed once rather than once per reference.
    return get(transform(array(parsed), unwrap_if_valid), 0)


def parse_exact_decimal(
    text: Column, field: str, parsed_value: Column, decimal_type: str
) -> Column:
    """Parse `field` of the JSON `text` as a decimal, rounded half up. `parsed_value` comes from `parse_json_object`.

    Fractional numbers read as strings pass through a double, so objects that could lose precision are reparsed.
    """
    exact_value = from_json(text, f"`{field}` {decimal_type}", STRICT_JSON_OPTIONS)[
        field
    ]
    needs_reparse = parsed_value.try_cast("double").isNotNull() & text.rlike(
        _HIGH_PRECISION_PATTERN
    )
    return coalesce(
        when(needs_reparse, exact_value), parsed_value.try_cast(decimal_type)
    )


def whole_number(text: Column) -> Column:
    """Parse `text` as a bigint, returning null for fractional or invalid values."""
    number = text.try_cast("decimal(38,18)")
    return when(number % 1 == 0, number.try_cast("bigint"))
