"""Test that approximate results stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from tests.golden import extend_golden_tables
from tests.support import (
    order,
    rows,
    sale_time,
    fetch_sql_rows,
    make_uuid,
    write_inputs,
)
from tillstar.estimates import customers, orders, sql


def test_approx_distinct_customers_within_tolerance(spark, any_inputs):
    exact = {
        row[:3]: row[3] for row in fetch_sql_rows(any_inputs, sql.EXACT_CUSTOMERS_SQL)
    }
    actual = rows(customers.approx_customers_by_country_year(spark, any_inputs))
    assert len(actual) == len(exact)
    for *group, estimate in actual:
        count = exact[tuple(group)]
        assert abs(estimate - count) <= max(2, 0.05 * count)


def test_persisted_sketches_support_year_range_queries(spark, warehouse, tmp_path):
    tables = extend_golden_tables(
        raw_sale_times=[sale_time(7, "2023-1-1")],
        raw_orders=[order(7, user_uuid=make_uuid(1)), order(7, user_uuid=make_uuid(2))],
    )
    root = warehouse.root.uri
    customers.approx_customers_by_country_year(
        spark, write_inputs(tmp_path / "in", **tables), root
    )
    assert rows(customers.customers_between(spark, root, 2022, 2023)) == [("GB", 3, 2)]


def test_approx_order_value_quantiles_within_rank_tolerance(spark, any_inputs):
    exact = dict(fetch_sql_rows(any_inputs, sql.SORTED_ORDER_VALUES_SQL))
    actual = rows(orders.approx_order_value_quantiles(spark, any_inputs))
    assert len(actual) == len(exact)
    for store_type, count, *estimates in actual:
        values = exact[store_type]
        assert count == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(orders.PERCENTILES.values(), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.002 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_approx_best_sellers_match_exact_counts(spark, any_inputs):
    exact = dict(fetch_sql_rows(any_inputs, sql.ROWS_PER_PRODUCT_CODE_SQL))
    total = sum(exact.values())
    expected = [
        (code, count, total) for code, count in exact.items() if count > total / 1000
    ]
    assert sorted(rows(orders.approx_best_sellers(spark, any_inputs))) == sorted(
        expected
    )


def test_approx_orphan_screen_returns_only_orphans_and_misses_few(spark, any_inputs):
    exact = set(fetch_sql_rows(any_inputs, sql.ORPHAN_SALE_KEYS_SQL))
    actual = set(rows(orders.approx_orphan_screen(spark, any_inputs)))
    assert actual <= exact
    assert len(exact - actual) <= max(3, 0.01 * len(exact))
