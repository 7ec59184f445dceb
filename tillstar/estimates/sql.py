"""Exact DuckDB reference queries used to test the accuracy of the estimates."""

from __future__ import annotations

from tillstar.plans.sql import LINE_REVENUE, with_star_ctes

EXACT_CUSTOMERS_SQL = with_star_ctes("""
SELECT country_code, sale_year, count(*) AS order_rows, count(DISTINCT user_uuid) AS customers
FROM sales JOIN stores USING (store_code) JOIN times USING (date_uuid)
WHERE sale_year IS NOT NULL GROUP BY GROUPING SETS ((country_code, sale_year), (country_code))
""")

SORTED_ORDER_VALUES_SQL = with_star_ctes(f"""
SELECT store_type, list_sort(list(({LINE_REVENUE})::DOUBLE)) AS order_values
FROM sales JOIN stores USING (store_code) JOIN products USING (product_code)
WHERE {LINE_REVENUE} IS NOT NULL GROUP BY ALL
""")

ROWS_PER_PRODUCT_CODE_SQL = """
SELECT product_code, count(*) AS order_rows FROM raw_orders
WHERE product_code IS NOT NULL GROUP BY ALL
"""

ORPHAN_SALE_KEYS_SQL = with_star_ctes("""
SELECT date_uuid, count(*) AS order_rows FROM sales ANTI JOIN times USING (date_uuid)
WHERE date_uuid IS NOT NULL GROUP BY ALL
""")
