"""Parse the JSON feeds from the property service, the property warehouse and the staff system."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, inline

from tallyhall.functions.json_text import parse_exact_decimal, parse_json_object
from tallyhall.functions.money import TOTAL_TYPE
from tallyhall.functions.times import iso_date
from tallyhall.operators.keyed import last_per_key
from tallyhall.sources.raw_zone import latest_run

ADDRESS_FIELDS = ("street", "house", "postcode")


def _parse_text(field: str) -> Column:
    return col(field)


def _parse_number(field: str) -> Column:
    return parse_exact_decimal(col("payload"), field, col(field), TOTAL_TYPE)


def _parse_date(field: str) -> Column:
    return iso_date(col(field))


def _parse_address(field: str) -> Column:
    return parse_json_object(field, ADDRESS_FIELDS)


# Field parsers for each feed, excluding `id`. Unparseable values become null.
FEEDS = {
    "building": {"name": _parse_text, "kind": _parse_text, "address": _parse_address},
    "area": {"building": _parse_text, "usage": _parse_text, "m2": _parse_number},
    "lease": {
        "building": _parse_text,
        "parent": _parse_text,
        "cost_centre": _parse_text,
        "m2": _parse_number,
        "starts": _parse_date,
        "ends": _parse_date,
    },
    "lease_item": {
        "lease": _parse_text,
        "article": _parse_text,
        "annual_amount": _parse_number,
        "starts": _parse_date,
        "ends": _parse_date,
    },
    "registry_address": dict.fromkeys(ADDRESS_FIELDS, _parse_text),
    "correction": {
        "building": _parse_text,
        "field": _parse_text,
        "value": _parse_text,
        "made": _parse_date,
    },
    "custom_field": {
        "building": _parse_text,
        "field": _parse_text,
        "value": _parse_text,
    },
    "staff": {
        "unit": _parse_text,
        "building": _parse_text,
        "period": _parse_text,
        "fte": _parse_number,
    },
}


def parse_feed_records(raw_records: DataFrame, feed: str) -> DataFrame:
    """Parse one run of `feed` into `id`, `record_id` and the feed's typed fields.

    Payloads that are not a complete JSON object with an id are dropped. Records are deduplicated by id,
    keeping the last to arrive.
    """
    field_parsers = FEEDS[feed]
    # The generator blocks predicate pushdown, which would otherwise repeat the JSON parsing.
    parsed = raw_records.select(
        "record_id",
        "payload",
        inline(array(parse_json_object("payload", ["id", *field_parsers]))),
    )
    typed = parsed.select(
        "id",
        "record_id",
        *(parse(name).alias(name) for name, parse in field_parsers.items())
    )
    return last_per_key(typed.filter("id is not null"), ["id"], ["record_id"])


def get_current_records(landed_records: DataFrame, feed: str) -> DataFrame:
    """Return the parsed records from the latest run of `feed` in `landed_records`."""
    return parse_feed_records(latest_run(landed_records, feed), feed)


def find_malformed_records(raw_records: DataFrame) -> DataFrame:
    """Return the rows that `parse_feed_records` rejects, unchanged apart from an added `reason` column."""
    reason_sql = """case
        when payload is null or payload = '' then 'no_payload'
        when parsed is null then 'not_a_json_object'
        when parsed.id is null then 'no_id' end"""
    parsed = raw_records.withColumn(
        "parsed", explode(array(parse_json_object("payload", ["id"])))
    )
    return (
        parsed.withColumn("reason", expr(reason_sql))
        .filter("reason is not null")
        .drop("parsed")
    )
