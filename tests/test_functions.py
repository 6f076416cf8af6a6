"""Tests for column expressions on edge cases that a plain cast or split would mishandle."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from pricewright.functions import columns, json_text, numbers, text
from pricewright.session import create_local_dataframe


@pytest.fixture
def check(spark):
    def assert_cases(function, cases, data_type="string"):
        df = create_local_dataframe(
            spark, [(value,) for value, _ in cases], f"value {data_type}"
        )
        results = [row[0] for row in df.select(function(F.col("value"))).collect()]
        assert list(zip((value for value, _ in cases), results)) == list(cases)

    return assert_cases


def test_finite_number(check):
    valid = {
        " 0.25 ": 0.25,
        "2": 2.0,
        "-0.5": -0.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1.5E-1": 0.15,
    }
    invalid = [
        None,
        "",
        ".",
        "e5",
        "n/a",
        "1,50",
        "€0.40",
        "NaN",
        "-Infinity",
        "1e999",
        "1d",
        "0x1p3",
    ]
    check(numbers.finite_number, (valid | dict.fromkeys(invalid)).items())


def test_digits_to_int(check):
    invalid = [None, "", "*", "-1", "+2", " 3", "4\n", "1.5", "٣", "2147483648"]
    valid = {"3": 3, "007": 7, "2147483647": 2**31 - 1, "0" * 20 + "5": 5}
    check(numbers.digits_to_int, (valid | dict.fromkeys(invalid)).items())


def test_iso_date(check):
    invalid = [
        None,
        "",
        "unknown",
        "2024",
        "2024-1-5",
        "2023-02-29",
        "2024-01-01 ",
        "2024-01-01T00",
    ]
    check(
        numbers.iso_date,
        ({"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)).items(),
    )


def test_round_decimal_rounds_half_away_from_zero(check):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        1.0049999999999: 1.01,
        1.0049: 1.0,
        1e300: 1e300,
        None: None,
    }
    check(numbers.round_decimal, cases.items(), "double")


def test_words_are_runs_of_ascii_letters(check):
    cases = {
        "a b?": ["a", "b"],
        "1 a": ["a"],
        "café x": ["caf", "x"],
        "It's": ["It", "s"],
        None: [],
    }
    check(text.words, cases.items())


def test_lower_words_does_not_convert_non_ascii_to_ascii(check):
    check(
        text.lower_words, [("DRAW Two", ["draw", "two"]), ("aKb İt", ["a", "b", "t"])]
    )


def test_contains_value_never_returns_null(check):
    cases = [
        (None, False),
        ([], False),
        ([None], False),
        (["g", None], False),
        ([None, "G"], True),
    ]
    check(lambda values: columns.contains_value(values, "G"), cases, "array<string>")


def test_tagged_terms_prefixes_terms_with_their_kind(check):
    cases = [(None, []), (["x", None, "x"], ["a:x", "b:x"])]
    check(
        lambda values: columns.tagged_terms({"a": values, "b": values}),
        cases,
        "array<string>",
    )


def test_is_one_value(check):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]} ',
        "[1]",
        "3",
        '"x"',
        '{"a":1,"a":2}',
        '{"seal":1}',
    ]
    # Synthetic malformed inputs that a lenient JSON parser would accept.
    invalid = [
        None,
        "",
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        "{},{}",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
    ]
    check(
        json_text.is_one_value,
        (dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)).items(),
    )
