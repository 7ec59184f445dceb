"""Test the standard reports against manually calculated results."""

from __future__ import annotations

import pytest

from tests.golden import build_golden_tables, extend_golden_tables
from tests.support import (
    make_input_df,
    order,
    product,
    rows,
    sale_time,
    store,
    write_inputs,
)
from tillstar.plans.star import ExtractStarSchema
from tillstar.reports import channels, months, pace, products, stores


@pytest.fixture(scope="module")
def golden(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("golden"), **build_golden_tables())


def test_stores_by_country(spark, golden):
    actual = sorted(rows(stores.stores_by_country(spark, golden)))
    assert actual == [("DE", 2), ("GB", 1), ("US", 1)]


def test_top_localities_are_sorted_by_store_count_descending(spark, golden):
    assert rows(stores.top_localities(spark, golden, min_stores=2)) == [("Berlin", 2)]
    assert rows(stores.top_localities(spark, golden, min_stores=1)) == [
        ("Berlin", 2),
        ("Austin", 1),
        ("N/A", 1),
    ]


def test_sales_by_month_excludes_undated_sales(spark, golden):
    assert rows(months.sales_by_month(spark, golden)) == [
        (1, 50.0),
        (2, 50.0),
        (3, 5.0),
    ]


def test_online_vs_offline(spark, golden):
    actual = sorted(rows(channels.online_vs_offline(spark, golden)))
    assert actual == [("Offline", 18, 5), ("Web", 6, 2)]


def test_sales_share_by_store_type_includes_undated_sales(spark, golden):
    assert rows(channels.sales_share_by_store_type(spark, golden)) == [
        ("Local", 60.0, 54.55),
        ("Outlet", 35.0, 31.82),
        ("Web Portal", 15.0, 13.64),
    ]


def test_best_month_breaks_ties_by_earliest_month(spark, golden):
    assert rows(months.best_month_per_year(spark, golden)) == [
        (2021, 1, 50.0),
        (2022, 3, 5.0),
    ]


def test_staff_by_country(spark, golden):
    actual = sorted(rows(stores.staff_by_country(spark, golden)))
    assert actual == [("DE", 30), ("GB", 100), ("US", None)]


def test_country_sales_are_sorted_by_revenue_ascending(spark, golden):
    actual = rows(channels.country_sales_by_store_type(spark, golden))
    assert actual == [("DE", "Outlet", 35.0), ("DE", "Local", 60.0)]


def test_time_between_sales(spark, golden):
    assert sorted(rows(pace.time_between_sales(spark, golden))) == [
        (2021, ' "hours": 1 "minutes": 30 "seconds": 0 "milliseconds": 500'),
        (2022, None),
    ]


def test_price_list_is_sorted_by_price_descending(spark, golden):
    assert rows(products.price_list(spark, golden), "product_code") == [
        ("p2",),
        ("p1",),
        ("p3",),
    ]


def test_report_accepts_dataframe_source(spark):
    input_dfs = {
        name: make_input_df(spark, name, table)
        for name, table in build_golden_tables().items()
    }
    actual = rows(months.sales_by_month(spark, ExtractStarSchema(input_dfs.get)))
    assert actual == [(1, 50.0), (2, 50.0), (3, 5.0)]


def test_null_totals_sort_and_rank_last(spark, tmp_path):
    tables = extend_golden_tables(
        raw_stores=[store("s5", country_code="DE", store_type="Kiosk")],
        raw_sale_times=[sale_time(7, "2022-7-1")],
        raw_orders=[order(7, "s5", "p3")],
    )
    input_dir = write_inputs(tmp_path, **tables)
    assert rows(months.sales_by_month(spark, input_dir))[-1] == (7, None)
    assert rows(months.best_month_per_year(spark, input_dir))[-1] == (2022, 3, 5.0)
    assert rows(channels.sales_share_by_store_type(spark, input_dir))[-1] == (
        "Kiosk",
        None,
        None,
    )
    assert rows(channels.country_sales_by_store_type(spark, input_dir))[-1] == (
        "DE",
        "Kiosk",
        None,
    )


def test_country_sales_use_country_from_latest_store_record(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, **extend_golden_tables(raw_stores=[store("s2", country_code="GB")])
    )
    assert rows(channels.country_sales_by_store_type(spark, input_dir)) == [
        ("DE", "Outlet", 35.0)
    ]


def test_sales_shares_are_null_when_total_is_zero(spark, tmp_path):
    orders = [order(1, "s1", "p1", 2), order(1, "s2", "p1", -2)]
    input_dir = write_inputs(
        tmp_path, **{**build_golden_tables(), "raw_orders": orders}
    )
    assert (
        rows(channels.sales_share_by_store_type(spark, input_dir), "percent_total")
        == [(None,)] * 2
    )


def test_abc_classes_change_exactly_at_thresholds(spark, tmp_path):
    prices = {"a": "80", "b": "15", "c": "5", "d": "0"}
    input_dir = write_inputs(
        tmp_path,
        raw_products=[product(code, price) for code, price in prices.items()],
        raw_orders=[order(product_code=code) for code in prices],
    )
    assert sorted(rows(products.product_abc_classes(spark, input_dir))) == [
        ("a", 80.0, 1, 0.8, "A"),
        ("b", 15.0, 2, 0.95, "B"),
        ("c", 5.0, 3, 1.0, "C"),
    ]
