"""Tests for column expressions on boundary values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playmart.functions import numbers, text, times
from playmart.schemas import BIGINT, DECIMAL, DOUBLE, INT
from tests.helpers import create_df


def evaluate_expression(spark, dtype, values, expression):
    rows = (
        create_df(spark, f"x {dtype}", [(value,) for value in values])
        .select(expression)
        .collect()
    )
    return dict(zip(values, (row[0] for row in rows)))


def test_rounds_half_away_from_zero(spark):
    expected = {
        0.5: 1,
        2.5: 3,
        -0.5: -1,
        -2.5: -3,
        0.49999999999999994: 0,
        152.92036: 153,
        4503599627370497.0: 4503599627370497,
        1e18: None,
        -1e300: None,
        None: None,
    }
    assert (
        evaluate_expression(spark, "double", expected, numbers.round_to_integer("x"))
        == expected
    )


def test_floor_div_rounds_toward_negative_infinity(spark):
    values = [-(2**63), -11, -10, -1, 0, 9, 10, 2**63 - 1]
    expected = {value: value // 10 for value in values}
    assert (
        evaluate_expression(spark, "long", values, numbers.floor_div("x", 10))
        == expected
    )


@pytest.mark.parametrize(
    ("dtype", "expected"),
    [
        (
            INT,
            {
                " 39 ": 39,
                "-7": -7,
                "3.0": 3,
                "1e2": 100,
                "3.5": None,
                "2147483648": None,
            },
        ),
        (
            BIGINT,
            {str(2**63 - 1): 2**63 - 1, str(2**63): None, "0x10": None, "1 2": None},
        ),
        (
            DECIMAL,
            {"152.5": Decimal(153), "-0.5": Decimal(-1), "1e18": None, "3:20": None},
        ),
        (
            DOUBLE,
            {
                "1.5e12": 1.5e12,
                ".5": 0.5,
                "NaN": None,
                "1d": None,
                "1e999": None,
                "": None,
            },
        ),
    ],
)
def test_parse_number_returns_null_for_invalid_or_out_of_range_values(
    spark, dtype, expected
):
    assert (
        evaluate_expression(spark, "string", expected, numbers.parse_number("x", dtype))
        == expected
    )


def test_event_time_is_utc_and_keeps_milliseconds(spark):
    expected = {
        "1541105830796": datetime(2018, 11, 1, 20, 57, 10, 796_000),
        # This wall-clock time falls in a DST gap in the session time zone.
        "1615689000000": datetime(2021, 3, 14, 2, 30),
        "-1": datetime(1969, 12, 31, 23, 59, 59, 999_000),
        "1.5": None,
        "soon": None,
        str(2**63 - 1): None,
        None: None,
    }
    assert (
        evaluate_expression(spark, "string", expected, times.event_time("x"))
        == expected
    )


def test_digit_encoding_fails_on_epoch_milliseconds(spark):
    timestamp_expr = times.event_time("x", "digits")
    expected = {"20181101205710": datetime(2018, 11, 1, 20, 57, 10), None: None}
    assert evaluate_expression(spark, "string", expected, timestamp_expr) == expected
    with pytest.raises(PySparkException, match="1541105830796 does not spell"):
        evaluate_expression(spark, "string", ["1541105830796"], timestamp_expr)
    with pytest.raises(ValueError, match="unknown time encoding"):
        times.event_time("x", "seconds")


def test_format_digits_left_pads_with_zeros(spark):
    expected = {
        20210102030405: "2021-01-02 03:04:05",
        1541105830796: "0154-11-05 83:07:96",
        0: "0000-00-00 00:00:00",
        -1: None,
        10**14: None,
    }
    assert (
        evaluate_expression(spark, "long", expected, times.format_digits("x"))
        == expected
    )


def test_parse_timestamp_returns_null_instead_of_rolling_over(spark):
    expected = {
        "2021-01-02 03:04:05": 1609556645,
        "2000-02-29 23:59:59": 951868799,
        "0001-01-01 00:00:00": -62135596800,
        "1582-10-10 00:00:00": -12219724800,
        "1900-02-29 00:00:00": None,
        "0000-01-01 00:00:00": None,
        "2021-04-31 00:00:00": None,
        "2021-01-01 24:00:00": None,
        "2021-01-01 00:00:60": None,
        "tomorrow": None,
    }
    seconds = times.epoch_seconds(times.parse_timestamp("x"))
    assert evaluate_expression(spark, "string", expected, seconds) == expected


def test_calendar_parts_at_year_boundary(spark):
    expected = {
        datetime(2018, 12, 31): (0, 31, 1, 12, 2018, 1),
        datetime(2021, 1, 3, 23, 59): (23, 3, 53, 1, 2021, 0),
    }
    parts = F.struct(*times.calendar_parts("x"))
    assert evaluate_expression(spark, "timestamp_ntz", expected, parts) == expected


def test_utc_date_handles_dates_before_1970(spark):
    expected = {-1: date(1969, 12, 31), 0: date(1970, 1, 1), 2**62: None}
    assert evaluate_expression(spark, "long", expected, times.utc_date("x")) == expected


def test_normalizes_case_and_whitespace(spark):
    expected = {"  B\u00e9  TA\t": "b\u00e9 ta", "PLAIN": "plain", "": "", None: None}
    assert (
        evaluate_expression(spark, "string", expected, text.normalize("x")) == expected
    )


def test_strings_within_one_edit_share_a_blocking_key(spark):
    prefix = "x" * 1500
    words = [
        "abc",
        "ab",
        "abcd",
        "axc",
        "a\U0001f3b5c",
        "cab-",
        f"{prefix}y",
        f"{prefix}z",
    ]
    keys = evaluate_expression(
        spark, "string", words, text.one_edit_blocking_keys("x", F.lit("scope"))
    )
    assert [word for word in words if set(keys[word]) & set(keys["abc"])] == words[:5]
    assert set(keys[f"{prefix}y"]) & set(keys[f"{prefix}z"])


def test_extracts_platform_from_user_agent(spark):
    expected = {
        '"Nav/5 (Slate OS; rev 3) (x)"': "Slate OS",
        "Tri/1 ( Hand )": "Hand",
        "(Open": "Open",
        "Two (;) (x)": "unknown",
        "Bare/2": "unknown",
        None: "unknown",
    }
    assert (
        evaluate_expression(spark, "string", expected, text.extract_platform("x"))
        == expected
    )
