"""Tests for column functions, using deliberately malformed synthetic input."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from docklane.functions import clock, csv_text, geo, json_text, numbers, parsing
from tests import brute_force
from tests.made_up import make_df


def assert_maps(spark, column_fn, expected: dict, input_type: str = "string") -> None:
    input_df = make_df(spark, f"given {input_type}", [(value,) for value in expected])
    assert (
        dict(input_df.select("given", column_fn(F.col("given"))).collect()) == expected
    )


def test_parse_timestamp_requires_date_and_full_time(spark):
    expected = {
        "2025-05-01 10:00:00": datetime(2025, 5, 1, 10),
        " 2025-05-01T10:00:00.25 ": datetime(2025, 5, 1, 10, 0, 0, 250_000),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
    }
    invalid = [
        "2025-05-01",
        "2025-05-01 10:00",
        "2025-05-01 10:00:00Z",
        "2025-02-30 10:00:00",
    ]
    assert_maps(
        spark, parsing.parse_timestamp, expected | dict.fromkeys([*invalid, "", None])
    )


def test_parse_minute_accepts_only_one_format(spark):
    invalid = [
        "2025-05-01",
        "2025-05-01 13:00",
        "2025-05-01T13:00:00",
        "2025-05-01T24:00",
        None,
    ]
    expected = {
        "2025-05-01T13:30": datetime(2025, 5, 1, 13, 30),
        "2025-05-01T13:30\n": None,
    }
    assert_maps(spark, parsing.parse_minute, expected | dict.fromkeys(invalid))


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid = [
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "1d",
        "2f",
        "0x1p3",
        "40,7",
        "",
        None,
    ]
    expected = {" 40.7 ": 40.7, "-74": -74.0, "4e1": 40.0}
    assert_maps(spark, parsing.parse_number, expected | dict.fromkeys(invalid))


def test_parse_integer_accepts_only_64_bit_integers(spark):
    invalid = ["3.0", "2.5", "1e3", "n/a", "", "9223372036854775808", None]
    expected = {" 3 ": 3, "+3": 3, "-1": -1, "9223372036854775807": 2**63 - 1}
    assert_maps(spark, parsing.parse_integer, expected | dict.fromkeys(invalid))


def test_parse_flag_is_case_insensitive_and_rejects_whitespace(spark):
    expected = {"1": 1, "TRUE": 1, "0": 0, "False": 0}
    assert_maps(
        spark, parsing.parse_flag, expected | dict.fromkeys(["yes", " 1", "1.0", None])
    )


def test_json_scalar_extraction_preserves_original_text(spark):
    def extract_scalar(document):
        parsed = json_text.parse_object(json_text.numbers_as_text(document), "k string")
        return json_text.scalar_text(document, parsed, "k")

    expected = {
        '{"k": "caf\\u00e9"}': "café",
        '{"k": 11047.10}': "11047.10",
        '{"x":{"k":1},"y":"\\":1.0,","k":11047.10}': "11047.10",
        '{"k": 1e400}': "1e400",
        '{"k": -0 }': "-0",
        '{"k": "x: 1.50, y"}': "x: 1.50, y",
        '{"k": -7}': "-7",
        '{"k": true}': "true",
        '{"k": "[not a list]"}': "[not a list]",
        ' {"other": {"k": 1}, "k": ""} ': "",
    }
    missing_scalar = [
        '{"k": null}',
        '{"k": [1]}',
        '{"k": {}}',
        '{"K": 1}',
        '{"other": {"k": 1}}',
    ]
    invalid = [
        '{"k": 1',
        '{"k": 1} x',
        '{"k": 1}{"k": 2}',
        "{'k': 1}",
        '[{"k": 1}]',
        "",
        None,
    ]
    trailing_data = [
        '{"k": 1}, "other": 2',
        '{"k": 1}, {"k": 2}',
        '{"k": 1}]',
        '{"k": {:}, "k": 1}',
    ]
    invalid += ['{"k": 01.5}', '{"k": 1.}', '{"k": 1.5, 2.5: 3}', '{"k": 1.5.5}']
    assert_maps(
        spark,
        extract_scalar,
        expected | dict.fromkeys(missing_scalar + invalid + trailing_data),
    )


def test_csv_parsing_handles_quoted_fields(spark):
    expected = {
        'a,"b,c","d""e"': ["a", "b,c", 'd"e'],
        ' a ,,""': [" a ", "", ""],
        'say "x,y"': ['say "x', 'y"'],
    }
    assert_maps(spark, csv_text.fields, expected)
    assert_maps(
        spark,
        csv_text.field_count,
        {line: len(fields) for line, fields in expected.items()},
    )


def test_division_rounds_half_up(spark):
    expected = {0: 0, 1: 0, 2: 1, 5: 1, 6: 2, 2**61 + 2: 2**59 + 1}
    assert_maps(
        spark, lambda value: numbers.divide_round_half_up(value, 4), expected, "bigint"
    )


def test_period_number_rounds_down_before_and_after_epoch(spark):
    epoch = datetime(1970, 1, 1)
    microsecond = timedelta(microseconds=1)
    expected = {
        epoch - microsecond: -1,
        epoch: 0,
        epoch + clock.HOUR - microsecond: 0,
        epoch + clock.HOUR: 1,
    }
    assert_maps(
        spark, lambda ts: clock.period_number(ts, clock.HOUR), expected, "timestamp"
    )


def test_jersey_city_bounding_box_excludes_boundaries_and_nulls(spark):
    cases = [
        (40.661, -74.021, "jc"),
        (40.66, -74.021, "nyc"),
        (40.661, -74.02, "nyc"),
        (None, -74.1, "nyc"),
        (40.7, None, "nyc"),
    ]
    positions_df = make_df(spark, "lat double, lon double", cases)
    city = geo.city_of_position(positions_df.lat, positions_df.lon)
    assert positions_df.select("*", city).collect() == cases


def test_distance_matches_reference_across_antimeridian_and_between_poles(spark):
    pairs = [
        (40.7, -74.0, 40.71, -74.01),
        (10.0, 179.99, 10.0, -179.99),
        (90.0, 0.0, -90.0, 0.0),
    ]
    pairs_df = make_df(spark, "a double, b double, c double, d double", pairs)
    actual = [
        row[0] for row in pairs_df.select(geo.distance_m(*map(F.col, "abcd"))).collect()
    ]
    assert actual == pytest.approx(
        [brute_force.distance_m(pair[:2], pair[2:]) for pair in pairs]
    )
