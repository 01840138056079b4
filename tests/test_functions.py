"""Tests for column expressions against hand-computed values and Python's standard parsers."""

import json
import math
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.frames import create_local_df
from blotter.functions import csv_values, geo, json_values, severity, times

EPOCH = datetime(1970, 1, 1)
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def apply_column_function(spark, function, values, type_name="string") -> list:
    df = create_local_df(
        spark, [{"value": value} for value in values], f"value {type_name}"
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def check(spark, function, expected: dict, type_name="string") -> None:
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, type_name)))
        == expected
    )


@few_examples
@given(
    st.lists(
        st.datetimes().map(lambda ts: ts.replace(microsecond=0)),
        min_size=20,
        max_size=60,
    )
)
def test_all_three_date_formats_round_trip(spark, timestamps):
    texts, expected = [], []
    for ts in timestamps:
        texts += [f"{ts:%m/%d}/{ts.year:04} {ts:%I:%M:%S %p}", str(ts), str(ts.date())]
        seconds = (ts - EPOCH) // timedelta(seconds=1)
        expected += [seconds, seconds, seconds - seconds % 86_400]
    assert (
        apply_column_function(
            spark, lambda text: F.unix_seconds(times.parse_date_text(text)), texts
        )
        == expected
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.datetimes(EPOCH, datetime(9998, 1, 1)), st.integers(-840, 840)),
        min_size=20,
    )
)
def test_parse_iso_time_respects_utc_offset(spark, samples):
    timestamps = [
        ts.replace(tzinfo=timezone(timedelta(minutes=offset))) for ts, offset in samples
    ]
    expected = [
        (ts - EPOCH.replace(tzinfo=timezone.utc)) // timedelta(microseconds=1)
        for ts in timestamps
    ]
    texts = [ts.isoformat() for ts in timestamps]
    assert (
        apply_column_function(
            spark, lambda text: F.unix_micros(times.parse_iso_time(text)), texts
        )
        == expected
    )


@few_examples
@given(st.lists(st.integers(0, times.MAX_EPOCH_SECONDS * 10**6 - 1), min_size=20))
def test_epoch_text_round_trips_to_the_microsecond(spark, micros):
    def round_trip(value):
        return F.unix_micros(
            times.parse_epoch_text(times.format_epoch_text(F.timestamp_micros(value)))
        )

    assert apply_column_function(spark, round_trip, micros, "long") == micros


def test_epoch_text_keeps_at_least_one_decimal(spark):
    expected = {
        0: "0.0",
        1708007400_000000: "1708007400.0",
        100_250000: "100.25",
        10_000010: "10.00001",
    }
    check(
        spark,
        lambda micros: times.format_epoch_text(F.timestamp_micros(micros)),
        expected,
        "long",
    )


def test_parse_clock_pads_or_truncates_to_four_characters(spark):
    expected_clocks = {
        1: 1,
        45: 45,
        930: 930,
        1275: 1275,
        2400: 2400,
        12345: 1234,
        -5: None,
        -1234: -123,
    }
    expected_hours = {
        1: 0,
        45: 0,
        930: 9,
        1275: 12,
        2400: 24,
        12345: 12,
        -5: None,
        -1234: -1,
    }
    check(spark, times.parse_clock, expected_clocks, "int")
    check(
        spark,
        lambda value: times.clock_hour(times.parse_clock(value)),
        expected_hours,
        "int",
    )


def test_day_ordinal_matches_python_toordinal(spark):
    days = [date.min, date(1582, 10, 10), date(1970, 1, 1), date(2024, 2, 29), date.max]
    check(spark, times.day_ordinal, {day: day.toordinal() for day in days}, "date")


def test_json_object_accepts_exactly_one_strict_object(spark):
    # Synthetic, deliberately malformed JSON.
    invalid = [
        '{"a":1,}',
        '{"a":NaN}',
        '{"b":Infinity,"a":1}',
        '{"a":01}',
        '{"a":+1}',
        "{a:1}",
        '{"b":"\\q","a":1}',
    ]
    invalid += [
        '{"b":"tab\t","a":1}',
        '{"a":1}//',
        '{"a":1},',
        '{"a":1}]',
        '{"a":{"x":tru},"b":1}',
        "\ufeff{}",
    ]
    invalid += [
        '{"a":1}],"x":[1',
        '],"items":[{"a":1}',
        '{"a":1},{}],"x":[1',
        '{"a":1}]}',
        '{"a":1},{"a":1}',
        "null",
    ]
    valid = {
        '{"a":1}': True,
        ' {"a":"mistyped"}\n': True,
        '{"a":1,"a":2}': True,
        '{"a":99999999999}': True,
    }
    check(
        spark,
        lambda text: json_values.json_object(text, "a int").isNotNull(),
        dict.fromkeys(invalid, False) | valid,
    )


JSON_PIECES = [*'{}[]",:1 ', '"x":', '"items":', '],"x":[', "]}", "{}", "null", "true"]
json_noise = st.lists(st.sampled_from(JSON_PIECES), max_size=6).map("".join)


@few_examples
@given(
    st.lists(
        st.tuples(
            st.integers(0, 70),
            st.integers(0, 2),
            st.text('{}[]",:\\ 1e.-n', max_size=2),
        ),
        min_size=150,
    ),
    st.lists(json_noise, min_size=40),
)
def test_json_object_matches_python_on_corrupt_input(spark, mutations, fragments):
    valid_json = (
        '{"a": 12, "p": {"x": 1.5, "y": [1, {"z": null}]}, "s": "t\\n", "n": true}'
    )
    texts = [
        valid_json[:start] + inserted + valid_json[start + length :]
        for start, length, inserted in mutations
    ]
    texts += [
        prefix + valid_json + suffix
        for prefix in ["", *fragments]
        for suffix in ["", *fragments]
    ]

    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    def is_parseable(text):
        return json_values.json_object(
            text, "a int, p struct<x double, y variant>, s string"
        ).isNotNull()

    check(spark, is_parseable, {text: is_object(text) for text in texts})


def test_as_whole_number_validates_type_and_value(spark):
    expected = {
        "30": 30,
        "30.0": 30,
        "1200.00": 1200,
        '"30"': 30,
        '"-4"': -4,
        str(2**63 - 1): 2**63 - 1,
    }
    expected |= {
        "3e1": 30,
        "1e10": 10**10,
        "15e-1": None,
        "1e19": None,
        "1e999": None,
        '"3e1"': None,
    }
    expected |= dict.fromkeys(
        ["30.5", "true", "null", '""', '"3 0"', "[30]", str(2**63)]
    )
    check(spark, lambda text: json_values.as_whole_number(F.parse_json(text)), expected)


def test_count_fields_ignores_quoted_commas(spark):
    expected = {
        "": 1,
        ",,": 3,
        '"a,b",c': 2,
        'a,"say ""x,y""",b': 3,
        '12" PIPE,2" NAIL,c': 3,
        'a,"open,b': 2,
    }
    check(spark, csv_values.count_fields, expected)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (severity.predicted_label, {0.5: 0, math.nextafter(0.5, 1): 1, None: None}),
        (
            severity.severity_level,
            {0.0: 2, 1 / 3: 2, 0.34: 1, 2 / 3: 1, 0.67: 0, 1.0: 0},
        ),
        (severity.confidence, {0.25: 0.75, 0.5: 0.5, 1.0: 1.0}),
        (
            geo.is_finite,
            {
                1e308: True,
                math.inf: False,
                -math.inf: False,
                math.nan: False,
                None: False,
            },
        ),
    ],
)
def test_boundary_values(spark, function, expected):
    check(spark, function, expected, "double")
