"""Tests for cases where the order of cleaning steps matters. All dirty values are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.golden import build_golden_tables
from tests.support import (
    card,
    sorted_column_values,
    make_input_df,
    product,
    rows,
    store,
    user,
)
from tillstar.plans import cleaning
from tillstar.plans.dimensions import CARDS, DIMENSIONS, PRODUCTS, USERS

JUNK = "Q7KD02MXA4"


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.table)
def test_preserves_unknown_columns_and_duplicate_rows(spark, dimension):
    records = build_golden_tables()[dimension.extract][:1] * 2
    raw_df = make_input_df(spark, dimension.extract, records).withColumn(
        "a.b", F.lit(" kept ")
    )
    assert rows(dimension.clean(raw_df), "`a.b`") == [(" kept ",)] * 2


def test_phone_normalization_uses_corrected_country_code(spark):
    users = [
        user(1, country_code=code, phone_number="+44 20 1")
        for code in ("GGB", "gb", JUNK)
    ]
    cleaned_df = cleaning.clean_users(make_input_df(spark, "raw_users", users))
    assert rows(cleaned_df, "country_code", "phone_number") == [
        ("GB", "0201"),
        ("gb", "201"),
        (None, "201"),
    ]


def test_user_requires_at_least_one_non_null_name(spark):
    users = [
        user(1, first_name=name, last_name="NULL") for name in ("Ann", "", "NULL", None)
    ]
    cleaned_df = cleaning.clean_users(make_input_df(spark, "raw_users", users))
    assert rows(cleaned_df, "first_name", "last_name") == [("Ann", None), ("", None)]


def test_address_with_junk_town_is_nulled_before_town_is_stripped(spark):
    stores = [
        store("s1", address=f"1 Way\n{JUNK}"),
        store(None, address="Solo"),
        store("N/A"),
    ]
    cleaned_df = cleaning.clean_stores(make_input_df(spark, "raw_stores", stores))
    assert rows(cleaned_df, "store_code", "address") == [("s1", None), (None, "")]


def test_product_identified_only_by_junk_category_is_retained(spark):
    products = [product(None, "£12345£67890", product_name=None, category=JUNK)]
    cleaned_df = cleaning.clean_products(make_input_df(spark, "raw_products", products))
    assert rows(cleaned_df, "category", "product_price") == [(None, None)]


@pytest.mark.parametrize(
    ("dimension", "records"),
    [
        (USERS, [user(1), user(1, first_name=None)]),
        (CARDS, [card("?01"), card("01", card_provider=JUNK)]),
        (PRODUCTS, [product("p1"), product("p1", product_name="LB3D71C025")]),
    ],
)
def test_invalid_rows_are_dropped_before_deduplication(spark, dimension, records):
    dimension_df = dimension.build(make_input_df(spark, dimension.extract, records))
    assert sorted_column_values(dimension_df, "row_index") == [0]
