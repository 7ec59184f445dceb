"""Unit tests for column functions. The malformed text and phone numbers are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import frame, rows, make_uuid
from tillstar.functions import dates, identifiers, numbers, retail, text


def make_phone_normalizer(country):
    return lambda col: identifiers.normalize_phone(col, F.lit(country).cast("string"))


RULES = {
    "null_sentinels": (
        text.null_sentinels,
        {"NULL": None, "null": "null", "NULLS": "NULLS"},
    ),
    "null_if_contains": (
        text.null_if_contains,
        {"N/A": None, "x N/A y": None, "<NA>": None, "NULLS": None, "NA": "NA"},
    ),
    "null_blank": (
        text.null_blank,
        {"": None, " \t\n": None, " \u3000": None, " a ": " a ", "\na": "\na"},
    ),
    "null_junk": (
        text.null_junk,
        {"AB12CD34EF": None, "in BIRMINGHAM": None, "AB12CD34E": "AB12CD34E", "": ""},
    ),
    "null_placeholders": (
        text.null_placeholders,
        {" ": None, "a<NA>": None, "0123456789": None, "Birmingham": "Birmingham"},
    ),
    "remap_values": (
        partial(text.remap_values, mapping={"GGB": "GB", "GB": "UK"}),
        {"GGB": "GB", "GB": "UK", "GGBX": "GGBX"},
    ),
    "fill_null": (text.fill_null, {None: "N/A", "": ""}),
    "digits_only": (
        text.digits_only,
        {
            "??4000123": "4000123",
            "J78": "78",
            "007": "007",
            "abc": None,
            "\u0663": None,
        },
    ),
    "strip_prefix": (
        partial(text.strip_prefix, prefix="ee"),
        {"eeEurope": "Europe", "eeee": "ee", "Green": "Green", "a\nee": "a\nee"},
    ),
    "flatten_address": (text.flatten_address, {"a\nb\nc": "a,b,c", "a\r\nb": "a\r,b"}),
    "drop_last_segment": (
        text.drop_last_segment,
        {"a,b,c": "a,b", "solo": "", "a\r,b": "a\r"},
    ),
    "strip_currency": (
        numbers.strip_currency,
        {"£9.99": "9.99", "££1£": "1", "$1": "$1"},
    ),
    "coerce_number": (
        numbers.coerce_number,
        {
            " -2.5 ": -2.5,
            ".5": 0.5,
            "7.": 7.0,
            "NaN": None,
            "1e3": None,
            "123456789F": None,
        },
    ),
    "as_money": (
        numbers.as_money,
        {
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "1,299.00": None,
            "9" * 11: None,
        },
    ),
    "digits_as_number": (
        numbers.digits_as_number,
        {
            "k78": 78,
            "3R0": 30,
            "-5": 5,
            "0" * 30 + "1": 1,
            "9" * 19: None,
            "many": None,
        },
    ),
    "canonical_uuid": (
        identifiers.canonical_uuid,
        {
            make_uuid(10).upper(): make_uuid(10),
            make_uuid(1)[:-1]: None,
            make_uuid(1)[:-1] + "g": None,
            make_uuid(1) + "\n": None,
        },
    ),
    "has_uuid_length": (
        identifiers.has_uuid_length,
        {"z" * 36: True, "𝄞" * 36: True, "z" * 35: False, None: False},
    ),
    "phone_us": (
        make_phone_normalizer("US"),
        {
            "+1-202-555-0143x77": "2025550143",
            "001-202-555-0143": "2025550143",
            "555-01": "55501",
        },
    ),
    "phone_gb": (
        make_phone_normalizer("GB"),
        {
            "+44 20 7946 0958": "02079460958",
            "+44(0)20 7946 0958": "02079460958",
            "none": None,
        },
    ),
    "phone_de": (
        make_phone_normalizer("DE"),
        {"+49(0)30 123456": "030123456", "+49 30 123456": "30123456"},
    ),
    "phone_without_country": (
        make_phone_normalizer(None),
        {"(020) 123": "020123", "+44": None},
    ),
    "normalize_email": (
        identifiers.normalize_email,
        {" A@B.example ": "a@b.example", "a": None},
    ),
    "parse_date": (
        dates.parse_date,
        {
            "2005-01-27": date(2005, 1, 27),
            "2005/01/27": date(2005, 1, 27),
            "1968 October 16": date(1968, 10, 16),
            "July 1961 4": date(1961, 7, 4),
            **dict.fromkeys(
                [
                    "2021-02-30",
                    "27.01.2005",
                    "2005-1-27",
                    "2005 Jan 27",
                    "2005-01-27 10:00:00",
                ]
            ),
        },
    ),
    "parse_date_of_dates": (dates.parse_date, {date(2005, 1, 27): date(2005, 1, 27)}),
    "parse_date_of_timestamps": (
        dates.parse_date,
        {datetime(2005, 1, 27, 23): date(2005, 1, 27)},
    ),
    "parse_time": (
        dates.parse_time,
        {
            "9:5:3": "09:05:03",
            "23:59:59": "23:59:59",
            **dict.fromkeys(["24:00:00", "1:60:0", "1:2"]),
        },
    ),
    "parse_date_part": (
        dates.parse_date_part,
        {
            **{"07": 7, "7.0": 7, "2.5": 2, "3.5": 4, "-2.5": -2, "13": 13, " 4 ": 4},
            "2.5" + "0" * 40 + "1": 3,
            "2147483647.4": 2147483647,
            **dict.fromkeys(
                ["0", "0.4", ".5", "NULL", "123456789F", "2147483647.5", "1e1"]
            ),
        },
    ),
    "expiry_month_number": (
        dates.expiry_month_number,
        {"02/25": 2025 * 12 + 2, "13/25": None, "2/25": None, "02/2025": None},
    ),
    "format_duration": (
        dates.format_duration,
        {5_400_500: ' "hours": 1 "minutes": 30 "seconds": 0 "milliseconds": 500'},
    ),
    "weight_to_kg": (
        lambda col: retail.weight_to_kg(col).cast("double"),
        {
            **{
                "1.6kg": 1.6,
                ".5kg": 0.5,
                "250g": 0.25,
                "500ml": 0.5,
                "16oz": 0.453592,
                "5": 5.0,
            },
            **{"77g .": 0.077, "177 g": 0.177, "1.5g": 0.0015, "1.5oz": 0.04252425},
            **{"12 x 100g": 1.2, "2x1kg": 2.0},
            **dict.fromkeys(
                ["3lb", "2 KG", "1,5kg", "", "AB12CD34EF", "1234567890", "2*3kg"]
            ),
        },
    ),
    "weight_without_packs": (
        lambda col: retail.weight_to_kg(col, multiply_packs=False).cast("double"),
        {"12 x 100g": None, "100g": 0.1},
    ),
    "weight_class": (
        retail.weight_class,
        {
            0.0: "Light",
            1.999: "Light",
            2.0: "Mid_sized",
            40.0: "Heavy",
            140.0: "Truck_Required",
        },
    ),
    "availability_flag": (
        retail.availability_flag,
        {"Removed": False, "removed": True, None: True},
    ),
    "sales_channel": (
        retail.sales_channel,
        {"Web Portal": "Web", "Mall": "Offline", None: "Offline"},
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", RULES)
def test_rule_returns_expected_values(spark, settings, name, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    rule, cases = RULES[name]
    expected = {None: None, **cases}
    df = frame(spark, cell=list(expected))
    assert rows(df.select(rule(F.col("cell")))) == [
        (value,) for value in expected.values()
    ]


def test_divide_and_round_rounds_once_half_away_from_zero(spark):
    cases = [
        ("0.05", "10", 0.01),
        ("-0.05", "10", -0.01),
        ("0.05", "-10", -0.01),
        ("49999999.99", "10000000000", 0.0),
        ("1", "0", None),
    ]
    dividends, divisors, expected = zip(*cases)
    df = frame(spark, a=dividends, b=divisors)
    quotient = numbers.divide_and_round(
        *(F.col(name).cast("decimal(38,2)") for name in "ab")
    )
    assert rows(df.select(quotient)) == [(value,) for value in expected]


def test_mean_milliseconds_rounds_to_microseconds_before_truncating(spark):
    df = frame(spark, seconds=[2, 1, 9_999_999, 5], n=[3, 3, 10_000_000, 0])
    result_df = df.select(dates.mean_milliseconds(F.col("seconds"), F.col("n")))
    assert rows(result_df) == [(666,), (333,), (1000,), (None,)]


def test_date_from_parts_returns_null_for_invalid_dates(spark):
    df = frame(
        spark, y=[2024, 2023, 7, 12345, -1, 2024], m=[2, 2, 1, 1, 1, None], d=[29] * 6
    )
    result_df = df.select(dates.date_from_parts(*map(F.col, "ymd")).cast("string"))
    assert rows(result_df) == [
        ("2024-02-29",),
        (None,),
        ("0007-01-29",),
        (None,),
        (None,),
        (None,),
    ]


def test_time_diff(spark):
    df = frame(spark, later=["10:00:01", None], earlier=["09:00:00", "09:00:00"])
    seconds = dates.time_diff(F.col("later"), F.col("earlier"))
    assert rows(df.select(seconds)) == [(3601,), (None,)]
