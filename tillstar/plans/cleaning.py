"""Cleaning transformations for the six source tables.

Each cleaner works row by row, with no shuffle. It never deduplicates, and columns it does not
reference pass through. Drop rules are named and defined separately so the quarantine can record
why each row was rejected.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import parse_date, parse_date_part, parse_time
from tillstar.functions.identifiers import has_uuid_length, normalize_phone
from tillstar.functions.numbers import as_double, digits_as_number, strip_currency
from tillstar.functions.retail import weight_to_kg
from tillstar.functions.text import (
    digits_only,
    drop_last_segment,
    flatten_address,
    null_junk,
    null_placeholders,
    null_sentinels,
    remap_values,
    strip_prefix,
)
from tillstar.operators.rows import all_null, apply_rules, drop_columns, drop_rows
from tillstar.schemas import get_string_columns

# Known data errors in the source systems.
COUNTRY_CORRECTIONS = {"GGB": "GB"}
STRAY_CONTINENT_PREFIX = "ee"

# Export artifacts that carry no useful data.
ORDER_COLUMNS_TO_DROP = ("level_0", "row_index", "first_name", "last_name", "col_1")
STORE_COLUMNS_TO_DROP = ("lat",)

EMPTY_OR_NULL = ("", "NULL")


def null_empty(cell: Column) -> Column:
    return null_sentinels(cell, EMPTY_OR_NULL)


def correct_country(country_code: Column) -> Column:
    return remap_values(country_code, COUNTRY_CORRECTIONS)


def correct_continent(continent: Column) -> Column:
    return strip_prefix(continent, STRAY_CONTINENT_PREFIX)


@cache
def user_drop_rules() -> Mapping[str, Column]:
    name_cols = (null_sentinels(F.col(name)) for name in ("first_name", "last_name"))
    return {
        "no_name": all_null(*name_cols),
        "bad_id": ~has_uuid_length(F.col("user_uuid")),
    }


def clean_users(raw: DataFrame) -> DataFrame:
    """Parse dates, correct country codes and normalize phone numbers to their national digits."""
    users_df = apply_rules(
        drop_rows(raw, user_drop_rules()).replace("NULL", None),
        date_of_birth=[parse_date],
        join_date=[parse_date],
        country_code=[correct_country, null_empty, null_junk],
    )
    phone = normalize_phone(F.col("phone_number"), F.col("country_code"))
    return users_df.withColumn("phone_number", phone)


@cache
def card_drop_rules() -> Mapping[str, Column]:
    return {"no_provider": F.isnull(null_junk(null_empty(F.col("card_provider"))))}


def clean_cards(raw: DataFrame) -> DataFrame:
    """Strip non-digit characters from card numbers and parse the payment confirmation date."""
    return apply_rules(
        drop_rows(raw, card_drop_rules()).replace(list(EMPTY_OR_NULL), None),
        card_number=[digits_only],
        date_payment_confirmed=[parse_date],
    )


@cache
def store_drop_rules() -> Mapping[str, Column]:
    identifying_cols = (
        F.col("store_code"),
        F.col("locality"),
        flatten_address(F.col("address")),
    )
    return {"no_identity": all_null(*map(null_placeholders, identifying_cols))}


def clean_store_values(raw: DataFrame) -> DataFrame:
    """Clean the store column values without dropping any rows."""
    flattened_df = apply_rules(
        drop_columns(raw, *STORE_COLUMNS_TO_DROP), address=[flatten_address]
    )
    normalized_df = apply_rules(
        flattened_df,
        **dict.fromkeys(get_string_columns(flattened_df.schema), [null_placeholders]),
    )
    return apply_rules(
        normalized_df,
        address=[drop_last_segment],
        continent=[correct_continent],
        opening_date=[parse_date],
        staff_numbers=[digits_as_number],
    )


def clean_stores(raw: DataFrame) -> DataFrame:
    """Nullify placeholders, strip the town from the address, and parse dates and staff counts."""
    return clean_store_values(drop_rows(raw, store_drop_rules()))


@cache
def product_drop_rules() -> Mapping[str, Column]:
    return {
        "no_identity": all_null("product_name", "category", "product_code"),
        "bad_id": ~has_uuid_length(F.col("product_uuid")),
    }


def clean_products(
    raw: DataFrame, drop_rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Convert weights to kilograms, strip the currency from prices, and nullify junk values."""
    return apply_rules(
        drop_rows(raw, product_drop_rules() if drop_rules is None else drop_rules),
        weight=[weight_to_kg, as_double],
        product_price=[strip_currency, null_junk],
        category=[null_junk],
        removed=[null_junk],
        date_added=[parse_date],
    )


@cache
def sale_time_drop_rules() -> Mapping[str, Column]:
    return {"bad_id": ~has_uuid_length(F.col("date_uuid"))}


def clean_sale_times(
    raw: DataFrame, drop_rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Parse the time of day and the year, month and day of each sale."""
    return apply_rules(
        drop_rows(raw, sale_time_drop_rules() if drop_rules is None else drop_rules),
        sale_time=[parse_time],
        sale_year=[parse_date_part],
        sale_month=[parse_date_part],
        sale_day=[parse_date_part],
        time_period=[null_sentinels, null_junk],
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """Drop the export artifact columns without filtering or modifying any orders."""
    return drop_columns(raw, *ORDER_COLUMNS_TO_DROP)
