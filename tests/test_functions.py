from datetime import date, datetime

import pytest

from parcelyard.functions import dates, parsing, text, values
from tests.helpers import create_df, rows_of


def assert_function_results(spark, function, data_type, cases):
    input_df = create_df(spark, f"n int, x {data_type}", enumerate(cases))
    assert [value for _, value in rows_of(input_df.select("n", function("x")))] == list(
        cases.values()
    )


def test_parses_integers(spark):
    invalid_cases = dict.fromkeys(
        [None, "", "+3", "1.0", "1e3", "4 2", "5\n", "\t5", "٣", "9" * 19]
    )
    assert_function_results(
        spark,
        parsing.whole_number,
        "string",
        {" -42 ": -42, "007": 7, "9" * 18: int("9" * 18), **invalid_cases},
    )


def test_parses_numbers_with_decimal_point(spark):
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "abc",
            "NaN",
            "Infinity",
            "1,5",
            ".5",
            "1.",
            "1.2.3",
            "1d",
            "#DIV/0!",
        ]
    )
    assert_function_results(
        spark,
        parsing.dot_number,
        "string",
        {"$1234.50": 1234.5, "- $ 1 000": -1000.0, **invalid_cases},
    )


def test_parses_numbers_with_decimal_comma(spark):
    invalid_cases = dict.fromkeys([None, "$", "1,2,3", ",5", "s/d"])
    assert_function_results(
        spark,
        parsing.comma_number,
        "string",
        {"$ 1.234,50": 1234.5, "1.5": 15.0, "-$3,5": -3.5, **invalid_cases},
    )


def test_normalizes_percentages_to_fractions(spark):
    assert_function_results(
        spark,
        parsing.fraction,
        "string",
        {"92": 0.92, "0.92": 0.92, "1": 1.0, "100": 1.0, "92%": None},
    )


def test_parses_day_first_date_strings(spark):
    valid_cases = {
        "1/2/2026": date(2026, 2, 1),
        " 29/02/2024 23:59:59 ": date(2024, 2, 29),
    }
    invalid_inputs = [
        "31/02/2026",
        "1/13/2026",
        "1/2/26",
        "1/2/0000",
        "2026-02-01",
        "1/2/2026 24:00:00",
        "1/2/2026 8:00:00",
    ]
    assert_function_results(
        spark,
        parsing.day_text,
        "string",
        {**valid_cases, **dict.fromkeys([None, *invalid_inputs])},
    )


def test_extracts_text_in_parentheses(spark):
    cases = {
        " BRU ( PM ) ": "PM",
        "BRU (AM": "AM",
        "A (x) (y)": "x",
        "BRU ( )": None,
        "BRU": None,
        None: None,
    }
    assert_function_results(spark, text.bracketed, "string", cases)


def test_split_treats_separator_as_literal(spark):
    assert_function_results(
        spark,
        lambda x: text.piece(x, "| ", 1),
        "string",
        {"08:48| 4/4| x": "4/4", "08:48|4/4": None, "a| ": ""},
    )


def test_trim_removes_only_leading_and_trailing_whitespace(spark):
    assert_function_results(
        spark,
        text.trim_white_space,
        "string",
        {"\t a\tb \r\n": "a\tb", "\N{NO-BREAK SPACE}": ""},
    )


def test_rounds_half_to_even(spark):
    assert_function_results(
        spark,
        values.round_half_even,
        "double",
        {2.5: 2, 3.5: 4, -2.5: -2, 2.51: 3, 1e30: None, None: None},
    )


def test_bucket_bounds_are_inclusive(spark):
    assert_function_results(
        spark,
        lambda x: values.bucket_by_upper_bounds(x, [50, 100]),
        "double",
        {50: 1, 50.1: 2, 101: 3, None: None},
    )
    assert_function_results(
        spark,
        lambda x: values.bucket_by_lower_bounds(x, [50, 100]),
        "double",
        {49.9: 1, 50: 2, 100: 3, None: None},
    )


def test_is_in_codes_returns_false_for_null(spark):
    assert_function_results(
        spark,
        lambda x: values.is_in_codes(x, ["a"]),
        "string",
        {"a": True, "A": False, None: False},
    )
    assert_function_results(
        spark, lambda x: values.is_in_codes(x, []), "string", {"a": False, None: False}
    )


def test_week_one_contains_january_first(spark):
    cases = {
        date(2026, 1, 4): 1,
        date(2026, 1, 5): 2,
        date(2026, 12, 31): 53,
        date(2027, 1, 1): 1,
    }
    assert_function_results(spark, dates.week_of_year, "date", cases)


def test_period_keys(spark):
    assert_function_results(
        spark,
        dates.day_key,
        "date",
        {date(2026, 3, 5): "20260305", date(26, 3, 5): "00260305", None: None},
    )
    assert_function_results(
        spark,
        dates.half_month_label,
        "date",
        {date(2026, 3, 15): "2026-03 Q1", date(2026, 3, 16): "2026-03 Q2"},
    )
    assert_function_results(
        spark,
        dates.month_number,
        "string",
        {"Enero": 1, "Diciembre": 12, "enero": None, None: None},
    )


@pytest.mark.parametrize(
    "day", [date(2026, 3, 8), date(2026, 11, 1)], ids=["clocks forward", "clocks back"]
)
def test_timestamp_arithmetic_ignores_daylight_saving(spark, day):
    start = datetime(day.year, day.month, day.day, 0, 30)
    end = datetime(day.year, day.month, day.day, 2, 30, 0, 999)
    input_df = create_df(spark, "a timestamp_ntz, b timestamp_ntz", [(start, end)])
    result_df = input_df.select(dates.seconds_between("a", "b"), dates.hour_start("b"))
    assert rows_of(result_df) == [(7200, end.replace(minute=0, microsecond=0))]
