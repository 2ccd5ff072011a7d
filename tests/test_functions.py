"""Tests for column expressions, using hand-computed edge cases and exact decimal arithmetic."""

import re
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldops.channels import STATE_SUFFIX, SUFFIXED_CITIES
from fieldops.functions import numbers, text, times


@pytest.fixture(scope="module")
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` (of ``input_type``) to its value."""

    def assert_cases(function, input_type, cases):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {input_type}"
        )
        assert (
            dict(input_df.select("value", function(F.col("value"))).collect()) == cases
        )

    return assert_cases


def test_suffix_is_appended_only_on_exact_city_match(check):
    unchanged = {
        name: name for name in ("Catalao", "CATALAO ", "CATALAO - GO", "", None)
    }
    cases = {"CATALAO": "CATALAO - GO", **unchanged}
    check(
        lambda city: text.append_suffix_if_in(city, SUFFIXED_CITIES, STATE_SUFFIX),
        "string",
        cases,
    )


def test_replace_prefix_matches_only_at_start(check):
    unchanged = {code: code for code in ("APIR1", "pir01", "PI", None)}
    cases = {"PIR01": "PRI01", "PIR": "PRI", "PIRPIR": "PRIPIR", **unchanged}
    check(lambda crew: text.replace_prefix(crew, "PIR", "PRI"), "string", cases)


def test_unmapped_values_recode_to_null(check):
    check(
        lambda value: text.recode(value, {"a": 1, "b": 2}),
        "string",
        {"a": 1, "b": 2, "c": None, None: None},
    )


def test_normalize_place_name_uppercases_and_strips_accents_and_one_suffix(check):
    cases = {
        "Catalão": "CATALAO",
        "Catala\N{COMBINING TILDE}o - go": "CATALAO",
        "X - GO - GO": "X - GO",
        " Açaí - GO\n": " ACAI - GO\n",
        None: None,
    }
    check(lambda name: text.normalize_place_name(name, STATE_SUFFIX), "string", cases)


def test_numeric_strings_truncate_to_exact_integers(check):
    cases = {
        "12.7": 12,
        "-1.5": -1,
        "1e3": 1000,
        " 7\t": 7,
        "+007": 7,
        ".5E1": 5,
        "5.": 5,
        "0." + "9" * 50: 0,
        "9007199254740993.9": 9007199254740993,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "0e99999999999999999999": 0,
        "1e-99999999999999999999": 0,
        "0." + "0" * 60 + "42e62": 42,
    }
    invalid = [
        "9223372036854775808",
        "1e400",
        "8,0",
        "",
        ".",
        "e3",
        "1e",
        "NaN",
        "Infinity",
        "1d",
        "0x1",
        None,
    ]
    non_ascii = ["\N{ARABIC-INDIC DIGIT ONE}", "\N{NO-BREAK SPACE}1"]
    check(
        lambda value: numbers.to_int_or(value, None),
        "string",
        cases | dict.fromkeys(invalid + non_ascii),
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.from_regex(
            r" ?[+-]?[0-9]{0,21}\.?[0-9]{0,21}(e-?[0-9]{1,2})?", fullmatch=True
        ),
        min_size=40,
    )
)
def test_number_parsing_matches_decimal_arithmetic(check, cells):
    def expected_int(cell):
        value = int(Decimal(cell)) if re.match(r" ?[+-]?\.?[0-9]", cell) else 0
        return value if -(2**63) <= value < 2**63 else 0

    check(numbers.to_int_or, "string", {cell: expected_int(cell) for cell in cells})


def test_leading_number_ends_at_first_hyphen(check):
    cases = {
        " 123 -4": 123,
        "77": 77,
        "12.0-1-B": 12,
        "-5": 0,
        "S/N": 0,
        "1e-3": 0,
        "4\N{EN DASH}1": 0,
        None: 0,
    }
    check(numbers.leading_number, "string", cases)


def test_rounding_is_half_to_even(check):
    check(numbers.round_to_int, "double", {2.5: 2, 3.5: 4, -31.5: -32, None: -1})
    cases = {
        70.0: "70.00",
        0.5: "0.50",
        0.125: "0.12",
        -0.001: "0.00",
        1e12: "1000000000000.00",
        None: None,
    }
    check(numbers.fixed_decimals, "double", cases)


def test_timestamp_parsing_accepts_only_supported_formats(check):
    cases = {
        "2024-03-10": datetime(2024, 3, 10),
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:05.25": datetime(2024, 3, 10, 2, 30, 5, 250000),
        "01/02/2024 08:00": datetime(2024, 2, 1, 8),
        "29/02/2024 08:00:59": datetime(2024, 2, 29, 8, 0, 59),
    }
    unsupported_formats = [
        "2024-3-10",
        " 2024-03-10",
        "2024-03-10\n",
        "01/02/2024",
        "2024-03-10 08:00:00Z",
        "2024",
    ]
    out_of_range = [
        "2023-02-29",
        "0000-01-01",
        "2024-03-10 24:00",
        "2024-03-10 08:00:60",
        "31/04/2024 08:00",
    ]
    rejected = [
        *unsupported_formats,
        *out_of_range,
        "2024-03-10 08:00:00.1234567",
        None,
    ]
    check(times.to_timestamp_or_null, "string", cases | dict.fromkeys(rejected))


def test_excel_serial_dates_round_to_seconds_and_are_null_out_of_range(check):
    cases = {
        2.0: datetime(1900, 1, 1),
        45361.104166: datetime(2024, 3, 10, 2, 30),
        2958465.0: datetime(9999, 12, 31),
    }
    check(
        times.from_day_serial,
        "double",
        cases | dict.fromkeys([1.5, -1.0, 2958466.0, 1e300, float("inf"), None]),
    )


def test_elapsed_minutes_ignore_dst_transitions(check):
    start = times.timestamp_ntz_literal("2024-03-10 01:00:00")
    later = datetime(2024, 3, 10, 3, 31, 30)
    earlier = datetime(2024, 3, 10, 0, 58, 30)
    check(
        lambda end: times.whole_minutes(start, end),
        "timestamp_ntz",
        {later: 151, earlier: -1, None: 0},
    )
    check(
        lambda end: times.fractional_minutes(start, end),
        "timestamp_ntz",
        {later: 151.5, earlier: -1.5, None: None},
    )


def test_month_and_quarter_arithmetic(check):
    november = datetime(2024, 11, 30, 10)
    february = datetime(2025, 2, 28, 10)
    check(
        lambda timestamp: times.shift_months(timestamp, 3),
        "timestamp_ntz",
        {november: february, None: None},
    )
    check(
        times.quarter_ordinal,
        "timestamp_ntz",
        {february: 220, datetime(1969, 12, 31): -1, None: None},
    )
    check(
        lambda month: times.offset_month_number(month, 3), "int", {11: 14, None: None}
    )
    check(
        lambda month: times.offset_month_number(month, 3, wrap=True),
        "int",
        {11: 2, 9: 12},
    )
