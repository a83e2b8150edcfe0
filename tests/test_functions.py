"""Tests for JSON, date and timestamp column expressions."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql.functions import col

from tallyhall.functions.json_text import whole_number, parse_json_object
from tallyhall.functions.times import iso_date, seconds_between, time_literal
from tests.support import make_df


def apply_to_texts(spark, function, texts):
    return dict(
        map(
            tuple,
            make_df(spark, zip(texts), "text string")
            .select("text", function(col("text")))
            .collect(),
        )
    )


def test_parse_json_object_accepts_only_a_single_valid_object(spark):
    valid = {
        ' {"id": "a", "more": [1]}\n': "a",
        '{"id": 5}': "5",
        '{"id": ""}': "",
        '{"id": "\\u00f8"}': "ø",
    }
    # Synthetic inputs that are not a single valid JSON object.
    invalid = [
        *(
            None,
            "",
            "null",
            "[]",
            '[{"id":"a"}]',
            '"a"',
            '{"id":"a"',
            '{"id":"a",}',
            "{'id':'a'}",
            '{"id":NaN}',
        ),
        *(
            '{"id":"a"} x',
            '{"id":"a"}]',
            '{"id":"a"},{"id":"b"}',
            '{"id":"a"},{"id":"b"}]',
            '{"id":"a"}{"id":"b"}',
        ),
        *('{"id":"a"},{"_end_of_text":1}] junk', '{"id":"a"},{"_end_of_text":"."}]'),
    ]
    assert (
        apply_to_texts(spark, lambda text: parse_json_object(text, ["id"])["id"], valid)
        == valid
    )
    assert apply_to_texts(
        spark, lambda text: parse_json_object(text, ["id"]), invalid
    ) == dict.fromkeys(invalid)


def test_whole_number_parses_only_integral_values(spark):
    expected = {
        "12": 12,
        "12.0": 12,
        "1.0E7": 10**7,
        "12.5": None,
        "many": None,
        "9" * 19: None,
    }
    assert apply_to_texts(spark, whole_number, expected) == expected


def test_iso_date_requires_valid_yyyy_mm_dd(spark):
    invalid = ["2023-02-29", "0000-01-01", "2024-2-9", "2024", "2024-02-29\n"]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert apply_to_texts(spark, iso_date, expected) == expected


def test_timestamps_ignore_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    start_in_dst_gap = time_literal(datetime(2024, 3, 31, 2, 30))
    end = time_literal(
        datetime(2024, 3, 31, 6, 0, 0, 1, tzinfo=timezone(timedelta(hours=2)))
    )
    assert (
        session.range(1).select(seconds_between(start_in_dst_gap, end)).first()[0]
        == 5400.000001
    )
