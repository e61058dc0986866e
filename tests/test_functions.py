"""Edge case tests for column expressions."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardledger.functions import dates, money, text
from wardledger.operators.frames import create_small_df


@pytest.fixture
def check(spark):
    """Check an expression over the columns in `schema` against a mapping of input values to expected results."""

    def assert_expression_results(expression, schema, expected):
        input_rows = [
            value if isinstance(value, tuple) else (value,) for value in expected
        ]
        results = [
            row[0]
            for row in create_small_df(spark, input_rows, schema)
            .select(expression)
            .collect()
        ]
        assert dict(zip(expected, results, strict=True)) == expected

    return assert_expression_results


def test_utc_day_rounds_down_before_and_after_epoch(check):
    expected = {
        0: date(1970, 1, 1),
        -1: date(1969, 12, 31),
        86_399_999: date(1970, 1, 1),
        2**63 - 1: None,
        None: None,
    }
    check(dates.utc_day("millis"), "millis bigint", expected)


def test_text_date_accepts_only_valid_iso_dates(check):
    invalid_inputs = [
        "0000-00-00",
        "0000-01-01",
        "2025-02-29",
        "11/03/2025",
        "2025-1-5",
        "2025-01-05\n",
        "",
        None,
    ]
    expected = {" 2024-02-29 ": date(2024, 2, 29), **dict.fromkeys(invalid_inputs)}
    check(dates.text_date("text"), "text string", expected)


def test_timestamp_string_is_parsed_as_utc(check):
    invalid_inputs = [
        "1970-01-01T24:00:00",
        "1970-01-01 00:00:01",
        "1970-01-01T00:00:01.1234567",
        "1970-01-01T00:00:01Z",
    ]
    expected = {
        "1970-01-01T00:00:01": 1_000_000,
        "1970-01-01T00:00:00.5": 500_000,
        **dict.fromkeys(invalid_inputs),
    }
    check(F.unix_micros(dates.parse_utc_timestamp("text")), "text string", expected)


def test_run_time_expression_matches_scalar_function(check):
    days = [date(1969, 12, 31), date(2025, 3, 9), date(2040, 1, 1)]
    expected = {day: dates.epoch_millis(dates.run_time_for_day(day)) for day in days}
    check(F.unix_millis(dates.run_time("day")), "day date", expected)


def test_leap_day_birthday_falls_on_1_march_in_non_leap_years(check):
    expected = {
        date(2025, 2, 28): 16,
        date(2025, 3, 1): 17,
        date(2024, 2, 29): 16,
        date(2008, 2, 28): -1,
    }
    check(dates.age_in_years(F.lit(date(2008, 2, 29)), "day"), "day date", expected)


def test_text_money_accepts_only_plain_decimals(check):
    valid_cases = {
        " 12.5 ": Decimal("12.50"),
        "+7": Decimal(7),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
    }
    invalid_inputs = [
        "$12.00",
        "1,250.00",
        "N/A",
        "1e3",
        ".5",
        "5.",
        "1234567890123",
        "",
        None,
    ]
    check(
        money.text_money("text"),
        "text string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_to_money_returns_null_for_non_finite_values(check):
    expected = {
        0.1: Decimal("0.10"),
        -1e21: -(10**21),
        float("nan"): None,
        float("-inf"): None,
    }
    check(money.to_money("amount"), "amount double", expected)


def test_to_money_raises_on_decimal_overflow(check):
    with pytest.raises(Exception, match="too large for exact money arithmetic"):
        check(money.to_money("amount"), "amount double", {1e22: None})


def test_divide_by_count_rounds_half_away_from_zero(check):
    expected = {
        (Decimal("2.01"), 2): 1.01,
        (Decimal("-2.01"), 2): -1.01,
        (Decimal("1.00"), 3): 0.33,
        (Decimal("1.00"), 0): None,
        (None, 2): None,
        (Decimal(10**21), 4): 2.5e20,
    }
    check(
        money.divide_by_count("value", "count"),
        "value decimal(24,2), count bigint",
        expected,
    )


def test_provider_code_extracts_second_id_segment(check):
    expected = {
        "H1-PROV1": "PROV1",
        "H1-PROV1-LOCUM": "PROV1",
        "H1-": "",
        "PROV1": None,
        None: None,
    }
    check(text.provider_code("id"), "id string", expected)


def test_cpt_code_is_zero_padded_but_not_truncated(check):
    check(
        text.cpt_code("code"), "code bigint", {7: "00007", 123456: "123456", None: None}
    )


def test_hospital_from_file_name_matches_markers_in_priority_order(check):
    expected = {
        "hospital2_x.csv": "hos_b",
        "hospital2_hospital1.csv": "hos_a",
        "Hospital1.csv": None,
    }
    check(text.hospital_from_file_name("name"), "name string", expected)
