"""DuckDB reference queries for testing the deterministic parts of each model's output."""

from __future__ import annotations

from tillstar.plans.sql import CHANNEL, with_star_ctes

BUYING_HABITS_SQL = with_star_ctes("""
SELECT user_uuid, count(*) AS order_rows, avg(if(store_type = 'Web Portal', 1, 0)) AS web_share,
    coalesce(avg(quantity) FILTER (quantity > 0), 1) AS mean_quantity
FROM sales JOIN users USING (user_uuid) JOIN stores USING (store_code) GROUP BY ALL
""")

KNOWN_CATEGORIES_SQL = with_star_ctes("""
SELECT product_code, category, row_index % 5 = 0 AS held_out FROM products
""")

KNOWN_WEIGHTS_SQL = with_star_ctes("""
SELECT product_code, weight AS weight_kg, row_index % 5 = 0 AS held_out FROM products
""")

ACTUAL_MONTHLY_ORDERS_SQL = with_star_ctes(f"""
WITH dated AS (
    SELECT {CHANNEL} AS channel, sale_year, sale_month
    FROM sales JOIN stores USING (store_code) JOIN times USING (date_uuid)
    WHERE sale_month BETWEEN 1 AND 12
), calendar AS (
    SELECT channel, unnest(range(1, 13))::INTEGER AS sale_month
    FROM (SELECT DISTINCT channel FROM dated WHERE sale_year < 2023)
)
SELECT channel, sale_month, count(*) FILTER (sale_year = 2023) AS actual_orders
FROM calendar LEFT JOIN dated USING (channel, sale_month) GROUP BY ALL
""")

EARLIER_CUSTOMERS_SQL = with_star_ctes("""
SELECT user_uuid, count(*) FILTER (sale_year < 2023) AS earlier_orders,
    bool_or(sale_year = 2023) AS bought_in_2023
FROM sales JOIN users USING (user_uuid) JOIN times USING (date_uuid)
GROUP BY ALL HAVING earlier_orders > 0
""")

PURCHASES_SQL = with_star_ctes("""
SELECT DISTINCT user_uuid, product_code, category, sale_year
FROM sales JOIN users USING (user_uuid) JOIN products USING (product_code)
    JOIN times USING (date_uuid)
WHERE sale_year IS NOT NULL
""")
