"""Tests for money, date and duration parsers and casts, using synthetic inputs and hand-computed expected values."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import isnull

from reelsmith.functions import casts, dates, money, patterns
from reelsmith.plans.infoboxes import PARSERS, extract_id
from reelsmith.session import settings
from tests.support import evaluate


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Assert that a column function maps each key of ``cases`` to its value, with ANSI mode on and off."""

    def assert_cases(function, cases, dtype="string"):
        with settings(spark, {"spark.sql.ansi.enabled": request.param}):
            assert dict(zip(cases, evaluate(spark, function, cases, dtype))) == cases

    return assert_cases


def test_parses_dollar_amounts(check):
    cases = {
        "$21.5 million": 21.5e6,
        "$ 1.5 Billion": 1.5e9,
        "$3 millon": 3e6,
        "$3\xa0million": 3e6,
        "US$8,250,000": 8_250_000,
        "$6 million (US) $9 million": 6e6,
        "$10–12 million": 12e6,
        "$10-$12 million": 12e6,
        "$5 million (re-release)": 5e6,
        "$5 million (1990–91)": None,
        "$5 million\n(1990–91)": 5e6,
        "$5 million\r(1990–91)": None,
        "$4 [2] million": None,
        "$7.500": 7.5,
        "$7.500.000": None,
        "$1,200 million": None,
        "$750": None,
        "£3 million": None,
        "$٣ million": None,
        "": None,
        None: None,
    }
    check(money.find_dollars, cases)


def test_budget_parser_ignores_numeric_citations(check):
    check(
        PARSERS["budget"],
        {"$4 [2] million": 4e6, "$1,[3]000": 1000, "$4 [a] million": None},
    )


def test_finds_amount_at_end_of_long_text(spark):
    assert evaluate(spark, money.find_dollars, ["word " * 200_000 + "$2 million"]) == [
        2e6
    ]


def test_extract_money_and_parse_money(check):
    check(
        money.extract_money,
        {
            "about $1,000 or $2 million": "$1,000",
            "$1.200 MILLION": "$1.200 MILLION",
            "$5": None,
        },
    )
    check(
        money.parse_money,
        {"$1,000 (est.)": 1000, "$2 billion": 2e9, "about $1,000": None, None: None},
    )


def test_parses_release_dates(check):
    cases = {
        "March 14, 2001": date(2001, 3, 14),
        "May\xa021,\xa01999": date(1999, 5, 21),
        "2001-03-14": date(2001, 3, 14),
        "2001/03/14": date(2001, 3, 14),
        "March 4, 2001": date(2001, 1, 1),
        "2001-03-04": date(2001, 1, 1),
        "14 March 2001": date(2001, 3, 1),
        "march 14, 2001": date(2001, 1, 1),
        "1999 (festival) March 14, 2001": date(1999, 1, 1),
        "February 30, 2001": None,
        "2001-13-14": None,
        "1677-09-21": None,
        "1677-09-22": date(1677, 9, 22),
        "2262-04-11": date(2262, 4, 11),
        "2262-04-12": None,
        "TBA": None,
        None: None,
    }
    check(PARSERS["release_date"], cases)


def test_parses_running_times_as_minutes(check):
    cases = {
        "102 minutes": 102,
        "1 hour 42 minutes": 102,
        "1h 42m": 102,
        "2 hours": 120,
        "1 hour, 30 minutes": 60,
        "1.5 hours": 300,
        "90–95 minutes": 95,
        "102 Minutes": 0,
        "": 0,
        None: None,
    }
    check(dates.parse_minutes, cases)


def test_extracts_imdb_id_from_link(check):
    check(
        extract_id,
        {
            "/title/tt12345678/": "tt1234567",
            "/title/tt123/": None,
            "TT1234567": None,
            None: None,
        },
    )


def test_pattern_matching_ignores_case_and_can_be_anchored(check):
    check(
        partial(patterns.matches_pattern, pattern=r"\d\sM"),
        {"x 5 m": True, "5m": False, None: None},
    )
    check(
        partial(patterns.matches_pattern, pattern="a|b", anchored=True),
        {"bx": True, "xb": False, "x\nb": False},
    )
    check(partial(patterns.matches_pattern, pattern=r"\\s"), {"\\s": True, " ": False})


def test_text_shape_masks_ascii_letters_and_digits(check):
    check(patterns.text_shape, {"£12.5 million (é)": "£9.9 a (é)", "": ""})


def test_coerce_numeric_accepts_only_finite_decimals(check):
    invalid_values = [
        "12d",
        "1,500",
        "1e999",
        "Infinity",
        "NaN",
        "0x10",
        "\t5",
        "5\n",
        ".",
        "",
        None,
    ]
    check(
        casts.coerce_numeric,
        {
            " 1.5 ": 1.5,
            "+3.": 3,
            "-.5": -0.5,
            "3e-06": 3e-6,
            **dict.fromkeys(invalid_values),
        },
    )


def test_coerces_whole_numbers_to_bigint(check):
    cases = {
        "12.0": 12,
        "1.2e1": 12,
        "9007199254740993.0": 2**53 + 1,
        "-9223372036854775808.00": -(2**63),
        "9223372036854775808": None,
        "1." + "0" * 50 + "1": None,
        "0e999999999": 0,
        "1e-999999999": None,
    }
    check(casts.coerce_whole, cases)
    check(
        casts.coerce_integer,
        {" +12 ": 12, "12.0": None, "1e1": None, "9223372036854775808": None},
    )


@given(
    st.lists(
        st.from_regex(r"[+-]?[0159]{1,20}(\.[05]{0,4})?(e-?[0-9])?", fullmatch=True),
        min_size=40,
        max_size=40,
    )
)
def test_coerce_whole_matches_exact_arithmetic(spark, texts):
    fractions = [Decimal(text).as_integer_ratio() for text in texts]
    expected = [
        num if denom == 1 and -(2**63) <= num < 2**63 else None
        for num, denom in fractions
    ]
    assert evaluate(spark, casts.coerce_whole, texts) == expected


def test_parses_only_valid_iso_dates(check):
    invalid_values = [
        "2019-02-30",
        "2001-3-14",
        "2001",
        "2001-03-14 10:00",
        "0000-01-01",
        "",
        None,
    ]
    check(
        dates.parse_iso_date,
        {" 2020-02-29 ": date(2020, 2, 29), **dict.fromkeys(invalid_values)},
    )


def test_flag_to_boolean_requires_exact_match(check):
    check(
        casts.flag_to_boolean, {"True": True, "true": False, "yes": False, None: False}
    )


def test_strict_cast_allows_missing_values_and_raises_on_invalid_input(spark, check):
    check(
        partial(casts.cast_strict, dtype="bigint"),
        {"12": 12, "12.0": 12, "NA": None, None: None},
    )
    for dtype, invalid_value in (("bigint", "1.5"), ("double", "12d")):
        with pytest.raises(
            SparkRuntimeException, match=f"budget is no {dtype}: {invalid_value}"
        ):
            evaluate(
                spark,
                partial(casts.cast_strict, dtype=dtype, label="budget"),
                [invalid_value],
            )


def test_converts_epoch_seconds_to_timestamp_and_date(check):
    cases = {
        86_400: datetime(1970, 1, 2),
        -1: datetime(1969, 12, 31, 23, 59, 59),
        1_600_000_000_000: None,
        None: None,
    }
    check(dates.epoch_to_timestamp, cases, "long")
    check(
        dates.epoch_to_day,
        {86_399: date(1970, 1, 1), 86_400: date(1970, 1, 2), -1: date(1969, 12, 31)},
        "long",
    )
    check(lambda seconds: isnull(dates.epoch_to_day(seconds)), {-(2**63): True}, "long")
