"""DuckDB reference queries that define each report's expected output for the tests."""

from __future__ import annotations

from tillstar.functions.sql import union_all
from tillstar.plans.sql import CHANNEL, LINE_REVENUE, REVENUE, with_star_ctes

_SALES_STORE_PRODUCT_JOIN = (
    "sales JOIN stores USING (store_code) JOIN products USING (product_code)"
)
_SALES_TIME_PRODUCT_JOIN = (
    "sales JOIN times USING (date_uuid) JOIN products USING (product_code)"
)
_SECOND_OF_DAY = "epoch(sale_time::TIME)::INTEGER"


def _rounded_quotient(dividend: str, divisor: str) -> str:
    num = f"({dividend} * 100)::HUGEINT"
    denom = f"nullif({divisor} * 100, 0)::HUGEINT"
    return f"sign({num}) * sign({denom}) * ((abs({num}) * 1000 // abs({denom}) + 5) // 10) / 100"


STORES_BY_COUNTRY_SQL = with_star_ctes("""
SELECT country_code, count(*) AS total_no_stores FROM stores GROUP BY ALL
""")

TOP_LOCALITIES_SQL = with_star_ctes("""
SELECT locality, count(*) AS total_no_stores FROM stores GROUP BY ALL HAVING total_no_stores >= 10
""")

STAFF_BY_COUNTRY_SQL = with_star_ctes("""
SELECT country_code, sum(staff_numbers)::BIGINT AS staff_headcount FROM stores GROUP BY ALL
""")

STORE_SALES_PER_EMPLOYEE_SQL = with_star_ctes(f"""
SELECT *, if(revenue_per_employee IS NULL, NULL,
    rank() OVER (PARTITION BY country_code ORDER BY revenue_per_employee DESC))::INTEGER AS place
FROM (
    SELECT store_code, country_code, staff_numbers::INTEGER AS staff,
        coalesce(earned, 0)::DOUBLE AS revenue,
        {_rounded_quotient("coalesce(earned, 0)", "staff")} AS revenue_per_employee
    FROM stores LEFT JOIN (
        SELECT store_code, {REVENUE} AS earned FROM {_SALES_STORE_PRODUCT_JOIN} GROUP BY ALL
    ) USING (store_code)
)
""")

ONLINE_VS_OFFLINE_SQL = with_star_ctes(f"""
SELECT {CHANNEL} AS store_types, sum(quantity)::BIGINT AS product_quantity_count,
    count(*) AS number_of_sales
FROM sales JOIN stores USING (store_code) GROUP BY ALL
""")

SALES_SHARE_BY_STORE_TYPE_SQL = with_star_ctes(f"""
SELECT store_type, earned::DOUBLE AS total_sales,
    {_rounded_quotient("earned * 100", "sum(earned) OVER ()")} AS percent_total
FROM (SELECT store_type, {REVENUE} AS earned FROM {_SALES_STORE_PRODUCT_JOIN} GROUP BY ALL)
""")

COUNTRY_SALES_BY_STORE_TYPE_SQL = with_star_ctes(f"""
SELECT country_code, store_type, {REVENUE}::DOUBLE AS total_sales
FROM {_SALES_STORE_PRODUCT_JOIN} WHERE country_code = 'DE' GROUP BY ALL
""")

SALES_ROLLUP_SQL = with_star_ctes(f"""
SELECT (3 - grouping(country_code) - grouping(store_type) - grouping(store_code))::INTEGER AS depth,
    country_code, store_type, store_code, count(*) AS order_rows, {REVENUE}::DOUBLE AS revenue
FROM {_SALES_STORE_PRODUCT_JOIN} GROUP BY ROLLUP (country_code, store_type, store_code)
""")

SALES_BY_TIME_PERIOD_SQL = with_star_ctes(f"""
SELECT *, 100 * order_rows / sum(order_rows) OVER (PARTITION BY channel) AS percent_of_channel
FROM (
    SELECT {CHANNEL} AS channel, time_period, count(*) AS order_rows,
        count(DISTINCT date_uuid) AS baskets, sum(quantity)::BIGINT AS units
    FROM sales JOIN stores USING (store_code) JOIN times USING (date_uuid) GROUP BY ALL
)
""")

CROSS_BORDER_SALES_SQL = with_star_ctes(f"""
SELECT users.country_code AS user_country, stores.country_code AS store_country,
    {CHANNEL} AS channel, count(*) AS order_rows, count(DISTINCT user_uuid) AS customers,
    sum(quantity)::BIGINT AS units
FROM sales JOIN users USING (user_uuid) JOIN stores USING (store_code) GROUP BY ALL
""")

SALES_BY_MONTH_SQL = with_star_ctes(f"""
SELECT sale_month, {REVENUE}::DOUBLE AS total_sales FROM {_SALES_TIME_PRODUCT_JOIN} GROUP BY ALL
""")

_MONTHLY_REVENUE = f"""
SELECT sale_year, sale_month, {REVENUE} AS earned FROM {_SALES_TIME_PRODUCT_JOIN} GROUP BY ALL
"""

BEST_MONTH_PER_YEAR_SQL = with_star_ctes(f"""
SELECT DISTINCT ON (sale_year) sale_year, sale_month, earned::DOUBLE AS total_sales
FROM ({_MONTHLY_REVENUE}) ORDER BY earned DESC NULLS LAST, sale_month NULLS LAST
""")

MONTHLY_SALES_GROWTH_SQL = with_star_ctes(f"""
WITH months AS (FROM ({_MONTHLY_REVENUE}) WHERE sale_year IS NOT NULL AND sale_month BETWEEN 1 AND 12)
SELECT now.sale_year, now.sale_month, now.earned::DOUBLE AS revenue,
    (SELECT sum(earned)::DOUBLE FROM months
        WHERE sale_year = now.sale_year AND sale_month <= now.sale_month) AS year_to_date,
    now.earned::DOUBLE / nullif(earlier.earned, 0)::DOUBLE AS growth_ratio
FROM months AS now LEFT JOIN months AS earlier
    ON earlier.sale_year::BIGINT + 1 = now.sale_year AND earlier.sale_month = now.sale_month
""")

_COMPANY_SALE_GAPS = f"""
SELECT *,
    lead(clock) OVER (PARTITION BY sale_year, sale_month, sale_day ORDER BY clock) - clock AS gap
FROM (SELECT DISTINCT sale_year, sale_month, sale_day, {_SECOND_OF_DAY} AS clock FROM times)
"""
_MEAN_GAP_MS = "((sum(gap) * 10000000 // nullif(count(gap), 0) + 5) // 10000)::BIGINT"

TIME_BETWEEN_SALES_SQL = with_star_ctes(f"""
SELECT sale_year, printf(' "hours": %d "minutes": %d "seconds": %d "milliseconds": %d',
    ms // 3600000, ms % 3600000 // 60000, ms % 60000 // 1000, ms % 1000) AS avg_time_between_sales
FROM (SELECT sale_year, {_MEAN_GAP_MS} AS ms FROM ({_COMPANY_SALE_GAPS}) GROUP BY ALL)
""")

TIME_BETWEEN_SALES_PER_STORE_SQL = with_star_ctes(f"""
SELECT store_code, sale_year, count(*) AS moments, count(gap) AS gaps,
    avg(gap) AS mean_gap_seconds, max(gap) AS longest_gap_seconds
FROM (
    SELECT *, clock - lag(clock) OVER (
        PARTITION BY store_code, sale_year, sale_month, sale_day ORDER BY clock) AS gap
    FROM (
        SELECT DISTINCT store_code, sale_year, sale_month, sale_day, {_SECOND_OF_DAY} AS clock
        FROM sales JOIN stores USING (store_code) JOIN times USING (date_uuid)
    ) WHERE COLUMNS(*) IS NOT NULL
) GROUP BY ALL
""")

TOP_PRODUCTS_PER_COUNTRY_SQL = with_star_ctes(f"""
SELECT country_code,
    (row_number() OVER (PARTITION BY country_code ORDER BY earned DESC, product_code))::INTEGER
        AS place,
    product_code, product_name, units, earned::DOUBLE AS revenue
FROM (
    SELECT country_code, product_code, product_name, sum(quantity)::BIGINT AS units,
        {REVENUE} AS earned
    FROM {_SALES_STORE_PRODUCT_JOIN} GROUP BY ALL
) WHERE earned IS NOT NULL QUALIFY place <= 10
""")

SALES_BY_WEIGHT_CLASS_SQL = with_star_ctes(f"""
SELECT weight_class, {CHANNEL} AS channel, count(*) AS order_rows, sum(quantity)::BIGINT AS units,
    sum(quantity * weight::VARCHAR::DECIMAL(32, 12))::VARCHAR::DOUBLE AS total_kg
FROM {_SALES_STORE_PRODUCT_JOIN} GROUP BY ALL
""")

PRODUCT_ABC_CLASSES_SQL = with_star_ctes(f"""
SELECT product_code, earned::DOUBLE AS revenue, place,
    so_far::DOUBLE / overall::DOUBLE AS running_share,
    CASE WHEN so_far - earned < overall * 0.8 THEN 'A'
        WHEN so_far - earned < overall * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER falling AS place, sum(earned) OVER falling AS so_far,
        sum(earned) OVER () AS overall
    FROM (
        SELECT product_code, {REVENUE} AS earned FROM sales JOIN products USING (product_code)
        GROUP BY ALL HAVING earned > 0
    ) WINDOW falling AS (ORDER BY earned DESC, product_code)
)
""")

UNSOLD_PRODUCTS_SQL = with_star_ctes("""
SELECT product_code, product_name, count(level_0) AS order_rows, max(sale_year) AS last_sale_year
FROM products LEFT JOIN sales USING (product_code) LEFT JOIN times USING (date_uuid)
WHERE still_available GROUP BY ALL HAVING count(*) FILTER (sale_year = 2023) = 0
""")

CUSTOMER_VALUE_SQL = with_star_ctes(f"""
SELECT user_uuid, count(level_0) AS order_rows, count(DISTINCT date_uuid) AS baskets,
    {REVENUE}::DOUBLE AS revenue,
    first(product_code ORDER BY repeats DESC, product_code) AS favourite_product
FROM users LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY user_uuid, product_code) AS repeats
    FROM sales JOIN products USING (product_code)
) USING (user_uuid) GROUP BY ALL
""")

CUSTOMER_COHORTS_SQL = with_star_ctes("""
WITH cohorts AS MATERIALIZED (
    SELECT join_year, sale_year, cohort_size, count(DISTINCT user_uuid) AS active_users
    FROM sales JOIN times USING (date_uuid) JOIN (
        SELECT user_uuid, year(join_date)::INTEGER AS join_year,
            count(*) OVER (PARTITION BY join_year) AS cohort_size
        FROM users
    ) USING (user_uuid)
    GROUP BY ALL HAVING max(sale_year) >= join_year
)
SELECT *, active_users / cohort_size AS active_share FROM cohorts
""")

SALES_BY_CARD_PROVIDER_SQL = with_star_ctes(f"""
SELECT card_provider, count(*) AS order_rows, count(DISTINCT card_number) AS cards_used,
    {REVENUE}::DOUBLE AS revenue
FROM sales JOIN cards USING (card_number) JOIN products USING (product_code) GROUP BY ALL
""")

UNITS_BY_LOCALITY_SQL = with_star_ctes("""
SELECT locality, count(DISTINCT store_code) AS selling_stores, sum(quantity)::BIGINT AS units
FROM sales JOIN stores USING (store_code) GROUP BY ALL
""")

AVERAGE_BASKET_VALUE_SQL = with_star_ctes(f"""
SELECT store_code, count(DISTINCT date_uuid) AS baskets, {REVENUE}::DOUBLE AS revenue,
    {_rounded_quotient(REVENUE, "baskets")} AS basket_value
FROM {_SALES_STORE_PRODUCT_JOIN} WHERE date_uuid IS NOT NULL GROUP BY store_code
""")

STORE_ASSORTMENTS_SQL = with_star_ctes(f"""
SELECT DISTINCT store_code, category FROM {_SALES_STORE_PRODUCT_JOIN} WHERE category IS NOT NULL
""")

SALES_SHARE_BY_COUNTRY_SQL = with_star_ctes(f"""
SELECT country_code, earned::DOUBLE AS total_sales,
    {_rounded_quotient("earned * 100", "sum(earned) OVER ()")} AS percent_total
FROM (SELECT country_code, {REVENUE} AS earned FROM {_SALES_STORE_PRODUCT_JOIN} GROUP BY ALL)
""")

RANK_MONTHS_BY_SALES_SQL = with_star_ctes(f"""
SELECT sale_year, sale_month, earned::DOUBLE AS total_sales, (row_number() OVER (
    PARTITION BY sale_year ORDER BY earned DESC NULLS LAST, sale_month NULLS LAST))::INT AS place
FROM ({_MONTHLY_REVENUE})
""")

SALES_BY_WEEKDAY_SQL = with_star_ctes(f"""
SELECT if(sale_year BETWEEN 1 AND 9999,
        isodow(try(make_date(sale_year, sale_month, sale_day))), NULL)::INTEGER AS weekday,
    count(DISTINCT date_uuid) AS baskets, {REVENUE}::DOUBLE AS revenue
FROM {_SALES_TIME_PRODUCT_JOIN} GROUP BY ALL
""")

SALES_BY_YEAR_AND_COUNTRY_SQL = with_star_ctes(f"""
SELECT sale_year, country_code, {REVENUE}::DOUBLE AS revenue
FROM {_SALES_TIME_PRODUCT_JOIN} JOIN stores USING (store_code) GROUP BY ALL
""")

TIME_BETWEEN_SALES_BY_MONTH_SQL = with_star_ctes(f"""
SELECT sale_year, sale_month, {_MEAN_GAP_MS} AS mean_gap_ms FROM ({_COMPANY_SALE_GAPS}) GROUP BY ALL
""")

GAPS_BETWEEN_SALES_SQL = with_star_ctes(f"""
SELECT sale_year, sale_month, sale_day, clock AS "second", gap
FROM ({_COMPANY_SALE_GAPS}) WHERE clock IS NOT NULL
""")

LONGEST_LULL_PER_YEAR_SQL = with_star_ctes(f"""
SELECT sale_year, printf(' "hours": %d "minutes": %d "seconds": %d "milliseconds": 0',
    max(gap) // 3600, max(gap) % 3600 // 60, max(gap) % 60) AS longest_lull
FROM ({_COMPANY_SALE_GAPS}) GROUP BY ALL
""")

TRADING_HOURS_SQL = with_star_ctes(f"""
SELECT sale_year, sale_month, sale_day, min(sale_time) AS first_sale, max(sale_time) AS last_sale,
    max({_SECOND_OF_DAY}) - min({_SECOND_OF_DAY}) AS trading_seconds
FROM times GROUP BY ALL
""")

MEAN_TRADING_DAY_SQL = f"""
SELECT sale_year, ms // 3600000 AS "hours", ms % 3600000 // 60000 AS "minutes",
    ms % 60000 // 1000 AS "seconds", ms % 1000 AS "milliseconds"
FROM (
    SELECT sale_year, {_MEAN_GAP_MS} AS ms
    FROM (SELECT sale_year, trading_seconds AS gap FROM ({TRADING_HOURS_SQL})) GROUP BY ALL
)
"""

ORDER_VALUES_SQL = with_star_ctes(f"""
SELECT level_0, product_code, quantity AS product_quantity, product_price,
    ({LINE_REVENUE})::DECIMAL(18, 2) AS revenue
FROM sales JOIN products USING (product_code)
""")

SALES_BY_CATEGORY_SQL = with_star_ctes(f"""
SELECT category, sum(quantity)::BIGINT AS units, {REVENUE}::DOUBLE AS revenue
FROM sales JOIN products USING (product_code) GROUP BY ALL
""")

BEST_PRODUCT_PER_CATEGORY_SQL = with_star_ctes("""
SELECT DISTINCT ON (category) category, product_code, product_name, sum(quantity)::BIGINT AS units
FROM sales JOIN products USING (product_code)
GROUP BY category, product_code, product_name ORDER BY units DESC NULLS LAST, product_code
""")

PRICE_LIST_SQL = with_star_ctes("""
SELECT category, product_price, product_code, product_name FROM products WHERE still_available
""")

PRICES_PER_KILOGRAM_SQL = with_star_ctes("""
SELECT product_code, product_price, weight, product_price / weight AS price_per_kg
FROM products WHERE weight > 0 AND product_price IS NOT NULL
""")

CUSTOMERS_BY_COUNTRY_SQL = with_star_ctes("""
SELECT country_code, count(*) AS customers, count(phone_number) AS with_phone
FROM users GROUP BY ALL
""")

CUSTOMERS_IN_COUNTRY_SQL = with_star_ctes("""
SELECT user_uuid, first_name, last_name, join_date FROM users WHERE country_code = 'DE'
""")

CARDS_IN_USE_SQL = with_star_ctes("""
SELECT card_number, card_provider, expiry_date FROM cards
WHERE card_number IN (SELECT card_number FROM sales)
""")

SHARED_CARDS_SQL = with_star_ctes("""
SELECT card_number, count(DISTINCT user_uuid) AS accounts, card_provider
FROM sales JOIN cards USING (card_number) GROUP BY ALL HAVING accounts >= 2
""")

REFRESH_WAREHOUSE_AND_REPORTS_SQL = union_all(
    f"""SELECT '{report_name}' AS report, count(*) AS row_count,
        sum({column}::DECIMAL(38, 2))::DOUBLE AS total FROM ({query})"""
    for report_name, query, column in (
        ("stores_by_country", STORES_BY_COUNTRY_SQL, "total_no_stores"),
        ("top_localities", TOP_LOCALITIES_SQL, "total_no_stores"),
        ("sales_by_month", SALES_BY_MONTH_SQL, "total_sales"),
        ("online_vs_offline", ONLINE_VS_OFFLINE_SQL, "number_of_sales"),
        ("sales_share_by_store_type", SALES_SHARE_BY_STORE_TYPE_SQL, "total_sales"),
        ("best_month_per_year", BEST_MONTH_PER_YEAR_SQL, "total_sales"),
        ("staff_by_country", STAFF_BY_COUNTRY_SQL, "staff_headcount"),
        ("country_sales_by_store_type", COUNTRY_SALES_BY_STORE_TYPE_SQL, "total_sales"),
        ("time_between_sales", TIME_BETWEEN_SALES_SQL, "NULL"),
    )
)
