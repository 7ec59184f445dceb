"""Batch DuckDB reference queries that compute each streaming job's expected output for tests."""

from __future__ import annotations

from tillstar.functions import sql as rule
from tillstar.incremental.sql import LIVE_FEED_ORDERS_SQL, QUANTITY_OR_ZERO_SQL
from tillstar.plans.sql import CHANNEL, with_star_ctes
from tillstar.sources.sql import SALE_TIME_FILE_ROWS_SQL

_PLACED = "(SELECT DISTINCT * FROM order_feed WHERE change_type = 'insert')"

STREAM_LOAD_ORDERS_SQL = f"""
SELECT change_id, level_0, coalesce({rule.uuid("date_uuid")}, date_uuid) AS date_uuid,
    coalesce({rule.uuid("user_uuid")}, user_uuid) AS user_uuid,
    card_number, store_code, product_code, product_quantity,
    CASE WHEN NOT {rule.is_uuid("date_uuid")} THEN 'bad_date_uuid'
        WHEN NOT {rule.is_uuid("user_uuid")} THEN 'bad_user_uuid'
        WHEN length(card_number) > 40 OR length(store_code) > 40 OR length(product_code) > 40
            THEN 'too_long'
        WHEN product_quantity NOT BETWEEN -32768 AND 32767 THEN 'bad_quantity' END AS problem
FROM {_PLACED}
"""

STREAM_ORPHAN_KEYS_SQL = with_star_ctes(
    rule.union_all(
        f"""SELECT change_id, '{key}' AS column_name, {key} AS key_value, changed_at
        FROM {_PLACED} WHERE {key} IS NOT NULL AND {key_expr} NOT IN (SELECT {key} FROM {table})"""
        for key, key_expr, table in (
            ("user_uuid", "lower(user_uuid)", "users"),
            ("card_number", "card_number", "cards"),
            ("store_code", "store_code", "stores"),
            ("product_code", "product_code", "products"),
        )
    )
)

STREAM_ONLINE_VS_OFFLINE_SQL = with_star_ctes(f"""
SELECT {CHANNEL} AS store_types, sum({QUANTITY_OR_ZERO_SQL})::BIGINT AS product_quantity_count,
    count(*) AS number_of_sales
FROM ({LIVE_FEED_ORDERS_SQL}) JOIN stores USING (store_code) GROUP BY ALL
""")

STREAM_HOURLY_SALES_SQL = with_star_ctes(f"""
SELECT date_trunc('hour', changed_at) AS hour_start, country_code, count(*) AS order_rows,
    sum(try_cast(product_quantity AS SMALLINT) * product_price)::DOUBLE AS revenue
FROM {_PLACED} JOIN stores USING (store_code) JOIN products USING (product_code) GROUP BY ALL
""")

STREAM_ORDERS_WITH_SALE_TIMES_SQL = f"""
SELECT change_id, file_id, level_0, max({rule.time("sale_time")}) AS sale_time
FROM {_PLACED} AS placed LEFT JOIN ({SALE_TIME_FILE_ROWS_SQL}) AS sent
    ON {rule.uuid("placed.date_uuid")} = lower(sent.date_uuid)
    AND abs(date_diff('microsecond', changed_at, delivered_at)) <= 86400000000
GROUP BY change_id, file_id, level_0
"""

STREAM_TIME_BETWEEN_SALES_SQL = f"""
SELECT store_code, moment::DATE AS sale_date, count(*) AS moments, avg(gap) AS mean_gap_seconds,
    max(gap)::INTEGER AS longest_gap_seconds
FROM (
    SELECT *, date_diff('second',
        lag(moment) OVER (PARTITION BY store_code, moment::DATE ORDER BY moment), moment) AS gap
    FROM (SELECT DISTINCT store_code, date_trunc('second', changed_at) AS moment FROM {_PLACED})
) WHERE store_code IS NOT NULL GROUP BY ALL
"""

STREAM_SHOPPING_VISITS_SQL = f"""
WITH flagged AS (
    SELECT lower(user_uuid) AS shopper, changed_at, {QUANTITY_OR_ZERO_SQL} AS amount, changed_at
        > lag(changed_at) OVER (PARTITION BY shopper ORDER BY changed_at) + INTERVAL 30 MINUTES
        AS opens
    FROM {_PLACED} WHERE {rule.is_uuid("user_uuid")}
)
SELECT shopper AS user_uuid, min(changed_at) AS first_at, max(changed_at) AS last_at,
    count(*) AS order_rows, sum(amount)::BIGINT AS units
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY shopper ORDER BY changed_at) AS visit
    FROM flagged
) GROUP BY shopper, visit
"""
