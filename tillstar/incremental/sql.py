"""DuckDB reference queries that fully recompute each merge's expected result for the tests."""

from __future__ import annotations

from tillstar.plans.sql import (
    DELIVERED_CARDS_SQL,
    DELIVERED_PRODUCTS_SQL,
    DELIVERED_SALE_TIMES_SQL,
    with_star_ctes,
    cleaned_store_values_sql,
    store_dimension_sql,
    updated,
)
from tillstar.schemas import ORDER_COLUMNS
from tillstar.sources.sql import STORE_ANSWERS_SQL, STORE_RESPONSE_ROWS_SQL

QUANTITY_OR_ZERO_SQL = "coalesce(try_cast(product_quantity AS SMALLINT), 0)::BIGINT"

LIVE_FEED_ORDERS_SQL = f"""
SELECT level_0, {", ".join(ORDER_COLUMNS)}, change_id AS last_change_id
FROM (SELECT DISTINCT ON (level_0) * FROM order_feed ORDER BY changed_at DESC, change_id DESC)
WHERE change_type <> 'delete'
"""

MERGE_ORDER_FEED_SQL = f"""
{LIVE_FEED_ORDERS_SQL}
UNION ALL
SELECT level_0, {", ".join(ORDER_COLUMNS)}, NULL
FROM raw_orders ANTI JOIN order_feed USING (level_0)
"""

REFRESH_STORE_TOTALS_SQL = f"""
SELECT store_code, count(*) FILTER (side = 1) AS order_rows,
    coalesce(sum(amount) FILTER (side = 1), 0)::BIGINT AS units,
    sum(side)::BIGINT AS rows_change, sum(side * amount)::BIGINT AS units_change
FROM (
    SELECT store_code, {QUANTITY_OR_ZERO_SQL} AS amount, 1 AS side FROM ({MERGE_ORDER_FEED_SQL})
    UNION ALL SELECT store_code, {QUANTITY_OR_ZERO_SQL}, -1 FROM raw_orders
) GROUP BY ALL
"""


def _build_upsert_sql(table: str, source_sql: str, key: str) -> str:
    return f"""
    SELECT * EXCLUDE (row_index), row_index AS place,
        if({key} IN (SELECT {key} FROM {table}), 'updated', 'inserted') AS outcome
    FROM ({source_sql})
    UNION ALL
    SELECT * EXCLUDE (row_index), NULL, 'kept' FROM {table} ANTI JOIN ({source_sql}) USING ({key})
    """


MERGE_PRODUCT_FILES_SQL = with_star_ctes(f"""
SELECT product_code, product_name, product_price, still_available, outcome, place.file_id
FROM ({_build_upsert_sql("products", DELIVERED_PRODUCTS_SQL, "product_code")})
""")

MERGE_CARD_PAGES_SQL = with_star_ctes(f"""
SELECT card_number, expiry_date, card_provider, outcome
FROM ({_build_upsert_sql("cards", DELIVERED_CARDS_SQL, "card_number")})
""")

STORE_HISTORY_SQL = f"""
WITH sightings AS (
    SELECT store_code, fetched_at, request_id, store_type,
        try_cast(staff_numbers AS SMALLINT) AS staff
    FROM ({cleaned_store_values_sql(STORE_ANSWERS_SQL, "fetched_at, request_id")}) WHERE store_code IS NOT NULL
), flagged AS (
    SELECT *, row_number() OVER seen = 1 OR store_type IS DISTINCT FROM lag(store_type) OVER seen
        OR staff IS DISTINCT FROM lag(staff) OVER seen AS opens
    FROM sightings WINDOW seen AS (PARTITION BY store_code ORDER BY fetched_at, request_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY store_code ORDER BY fetched_at, request_id)::INTEGER AS version
    FROM flagged
)
SELECT store_code, version, store_type, staff AS staff_numbers, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY store_code ORDER BY version) AS valid_to,
    count(*) AS sightings
FROM numbered GROUP BY store_code, version, store_type, staff
"""

RELINK_LATE_SALE_TIMES_SQL = with_star_ctes(f"""
SELECT level_0, date_uuid, row_index.file_id, sale_year, sale_month, sale_day
FROM sales ANTI JOIN times USING (date_uuid) JOIN ({DELIVERED_SALE_TIMES_SQL}) USING (date_uuid)
""")

_DELIVERED_STORES_SQL = store_dimension_sql(
    STORE_RESPONSE_ROWS_SQL, "request_id AS row_index"
)

UPDATE_STAR_FROM_DELIVERIES_SQL = with_star_ctes(f"""
SELECT level_0, t.date_uuid, u.user_uuid, card_number, store_code, product_code,
    try_cast(o.product_quantity AS SMALLINT) AS product_quantity, sale_year, sale_month, store_type,
    expiry_date,
    (try_cast(o.product_quantity AS SMALLINT) * product_price)::DECIMAL(18, 2) AS revenue
FROM ({MERGE_ORDER_FEED_SQL}) o
    LEFT JOIN ({updated("times", DELIVERED_SALE_TIMES_SQL, "date_uuid")}) t
        ON lower(o.date_uuid) = t.date_uuid
    LEFT JOIN users u ON lower(o.user_uuid) = u.user_uuid
    LEFT JOIN ({updated("cards", DELIVERED_CARDS_SQL, "card_number")}) USING (card_number)
    LEFT JOIN ({updated("stores", _DELIVERED_STORES_SQL, "store_code")}) USING (store_code)
    LEFT JOIN ({updated("products", DELIVERED_PRODUCTS_SQL, "product_code")}) USING (product_code)
""")
