"""DuckDB reference queries for testing the loads and the star schema."""

from __future__ import annotations

import re

from tillstar.functions import sql as rule
from tillstar.sources.sql import (
    CARD_PAGE_ROWS_SQL,
    PRODUCT_FILE_ROWS_SQL,
    SALE_TIME_FILE_ROWS_SQL,
    STORE_RESPONSE_ROWS_SQL,
)

IS_DELISTED = "coalesce(product_name IN ('LB3D71C025', 'VLPCU81M30'), false)"
HAS_NAME = "(first_name <> 'NULL' OR last_name <> 'NULL') IS TRUE"
HAS_PROVIDER = f"{rule.null_if_junk(rule.filled('card_provider'))} IS NOT NULL"

_COUNTRY = (
    f"if(country_code = 'GGB', 'GB', {rule.null_if_junk(rule.filled('country_code'))})"
)

LOAD_USERS_SQL = f"""
SELECT row_index, user_uuid,
    nullif(first_name, 'NULL') AS first_name, nullif(last_name, 'NULL') AS last_name,
    {rule.date("date_of_birth")} AS date_of_birth,
    nullif(email_address, 'NULL') AS email_address, nullif(address, 'NULL') AS address,
    {_COUNTRY} AS country_code, {rule.normalize_phone("phone_number", _COUNTRY)} AS phone_number,
    {rule.date("join_date")} AS join_date
FROM raw_users WHERE {HAS_NAME} AND length(user_uuid) = 36
"""

LOAD_ORDERS_SQL = """
SELECT date_uuid, user_uuid, card_number, store_code, product_code, product_quantity FROM raw_orders
"""


def cleaned_cards_sql(source_sql: str, position_columns: str) -> str:
    return f"""
    SELECT {position_columns}, {rule.digits("card_number")} AS card_number,
        {rule.filled("expiry_date")} AS expiry_date, card_provider,
        {rule.date("date_payment_confirmed")} AS date_payment_confirmed
    FROM ({source_sql}) WHERE {HAS_PROVIDER}
    """


def cleaned_store_values_sql(source_sql: str, position_columns: str) -> str:
    null_placeholders = rule.no_placeholder
    return f"""
    SELECT {position_columns}, {null_placeholders("store_code")} AS store_code,
        {rule.before_last_comma(null_placeholders("replace(address, chr(10), ',')"))} AS address,
        {null_placeholders("locality")} AS locality,
        {null_placeholders("longitude")} AS longitude, {null_placeholders("latitude")} AS latitude,
        try_cast({rule.digits(null_placeholders("staff_numbers"))} AS BIGINT) AS staff_numbers,
        {rule.date("opening_date")} AS opening_date,
        {null_placeholders("store_type")} AS store_type, {null_placeholders("country_code")} AS country_code,
        regexp_replace({null_placeholders("continent")}, '^ee', '') AS continent
    FROM ({source_sql})
    """


def cleaned_stores_sql(source_sql: str, position_columns: str) -> str:
    return f"""
    FROM ({cleaned_store_values_sql(source_sql, position_columns)}) WHERE coalesce(address, store_code, locality) IS NOT NULL
    """


def cleaned_products_sql(source_sql: str, position_columns: str) -> str:
    return f"""
    SELECT {position_columns}, product_code, product_name,
        {rule.clean_price_text("product_price")} AS product_price, {rule.parse_weight_kg("weight")} AS weight,
        {rule.null_if_junk("category")} AS category, ean, {rule.date("date_added")} AS date_added,
        product_uuid, {rule.null_if_junk("removed")} AS removed
    FROM ({source_sql}) AS raw
    WHERE length(product_uuid) = 36
        AND coalesce(product_name, raw.category, product_code) IS NOT NULL
    """


def cleaned_sale_times_sql(source_sql: str, position_columns: str) -> str:
    return f"""
    SELECT {position_columns}, date_uuid, {rule.time("sale_time")} AS sale_time,
        {rule.parse_date_part("sale_year")} AS sale_year, {rule.parse_date_part("sale_month")} AS sale_month,
        {rule.parse_date_part("sale_day")} AS sale_day,
        nullif({rule.null_if_junk("time_period")}, 'NULL') AS time_period
    FROM ({source_sql}) WHERE length(date_uuid) = 36
    """


LOAD_CARDS_FROM_PAGES_SQL = cleaned_cards_sql(
    CARD_PAGE_ROWS_SQL, "doc_id, page_no, line_no"
)
LOAD_STORES_FROM_API_SQL = cleaned_stores_sql(
    STORE_RESPONSE_ROWS_SQL, "crawl_id, store_number"
)
LOAD_PRODUCTS_FROM_CSV_SQL = cleaned_products_sql(
    PRODUCT_FILE_ROWS_SQL, "file_id, record_no"
)
LOAD_PRODUCTS_FROM_EXTRACT_SQL = cleaned_products_sql("FROM raw_products", "row_index")
LOAD_SALE_TIMES_FROM_JSON_SQL = cleaned_sale_times_sql(
    SALE_TIME_FILE_ROWS_SQL, "file_id, row_label"
)

LOAD_ALL_SOURCES_SQL = rule.union_all(
    f"SELECT '{table}' AS table_name, count(*) AS rows_written FROM ({query})"
    for table, query in {
        "dim_users": LOAD_USERS_SQL,
        "dim_card_details": LOAD_CARDS_FROM_PAGES_SQL,
        "dim_store_details": LOAD_STORES_FROM_API_SQL,
        "dim_products": LOAD_PRODUCTS_FROM_CSV_SQL,
        "dim_orders": LOAD_ORDERS_SQL,
        "dim_date_times": LOAD_SALE_TIMES_FROM_JSON_SQL,
    }.items()
)


def _latest_per_key_sql(source_sql: str, key: str) -> str:
    return f"""
    FROM ({source_sql}) WHERE {key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_index DESC) = 1
    """


def card_dimension_sql(source_sql: str, position_columns: str = "row_index") -> str:
    return _latest_per_key_sql(
        cleaned_cards_sql(source_sql, position_columns), "card_number"
    )


def store_dimension_sql(source_sql: str, position_columns: str = "row_index") -> str:
    typed_sql = f"""
    SELECT * REPLACE (coalesce(locality, 'N/A') AS locality,
        {rule.number("longitude")} AS longitude, {rule.number("latitude")} AS latitude,
        try_cast(staff_numbers AS SMALLINT) AS staff_numbers)
    FROM ({cleaned_stores_sql(source_sql, position_columns)})
    """
    return _latest_per_key_sql(typed_sql, "store_code")


def product_dimension_sql(source_sql: str, position_columns: str = "row_index") -> str:
    typed_sql = f"""
    SELECT row_index, product_code, product_name,
        {rule.number("product_price", "DECIMAL(12, 2)")} AS product_price,
        weight, {rule.weight_class("weight")} AS weight_class, category, ean, date_added,
        {rule.uuid("product_uuid")} AS product_uuid,
        removed IS DISTINCT FROM 'Removed' AS still_available
    FROM ({cleaned_products_sql(source_sql, position_columns)}) WHERE NOT {IS_DELISTED}
    """
    return _latest_per_key_sql(typed_sql, "product_code")


def sale_time_dimension_sql(
    source_sql: str, position_columns: str = "row_index"
) -> str:
    cleaned_sql = cleaned_sale_times_sql(source_sql, position_columns)
    typed_sql = (
        f"SELECT * REPLACE ({rule.uuid('date_uuid')} AS date_uuid) FROM ({cleaned_sql})"
    )
    return _latest_per_key_sql(typed_sql, "date_uuid")


_STAR_CTES = {
    "sales": f"""
        SELECT level_0, {rule.uuid("date_uuid")} AS date_uuid,
            {rule.uuid("user_uuid")} AS user_uuid, card_number, store_code, product_code,
            try_cast(product_quantity AS SMALLINT) AS quantity
        FROM raw_orders""",
    "users": _latest_per_key_sql(
        f"SELECT * REPLACE ({rule.uuid('user_uuid')} AS user_uuid) FROM ({LOAD_USERS_SQL})",
        "user_uuid",
    ),
    "cards": card_dimension_sql("FROM raw_cards"),
    "stores": store_dimension_sql("FROM raw_stores"),
    "products": product_dimension_sql("FROM raw_products"),
    "times": sale_time_dimension_sql("FROM raw_sale_times"),
}

CHANNEL = rule.channel("store_type")
LINE_REVENUE = "quantity * product_price"
REVENUE = f"sum({LINE_REVENUE})"


def with_star_ctes(query: str, **extra_ctes: str) -> str:
    """Wrap ``query`` with the CTEs it references: ``sales``, ``users``, ``cards``, ``stores``,
    ``products`` or ``times``. ``extra_ctes`` adds to or overrides these."""
    ctes = {**_STAR_CTES, **extra_ctes}
    tokens = set(re.findall(r"\w+", query))
    referenced_ctes = (
        f"{name} AS ({cte_sql})" for name, cte_sql in ctes.items() if name in tokens
    )
    return f"WITH {', '.join(referenced_ctes)} SELECT * FROM ({query})"


STAR_USERS_SQL = with_star_ctes("SELECT * EXCLUDE (row_index) FROM users")
STAR_CARDS_SQL = with_star_ctes("SELECT * EXCLUDE (row_index) FROM cards")
STAR_STORES_SQL = with_star_ctes("SELECT * EXCLUDE (row_index) FROM stores")
STAR_PRODUCTS_SQL = with_star_ctes("SELECT * EXCLUDE (row_index) FROM products")
STAR_SALE_TIMES_SQL = with_star_ctes("SELECT * EXCLUDE (row_index) FROM times")

STAR_ORDERS_SQL = with_star_ctes("""
SELECT level_0, times.date_uuid, users.user_uuid, card_number, store_code, product_code,
    quantity AS product_quantity
FROM sales LEFT JOIN times ON sales.date_uuid = times.date_uuid
    LEFT JOIN users ON sales.user_uuid = users.user_uuid
""")


def _star_summary_sql(sources: dict[str, str]) -> str:
    dimension_queries = (
        f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {sources[cte]}) AS source_rows,
            count(*) AS row_count,
            (SELECT count(*) FROM sales JOIN {cte} USING ({key})) AS linked_orders
        FROM {cte}"""
        for table, cte, key in (
            ("dim_users", "users", "user_uuid"),
            ("dim_date_times", "times", "date_uuid"),
            ("dim_card_details", "cards", "card_number"),
            ("dim_store_details", "stores", "store_code"),
            ("dim_products", "products", "product_code"),
        )
    )
    return rule.union_all(
        [*dimension_queries, "SELECT 'dim_orders', count(*), count(*), NULL FROM sales"]
    )


BUILD_STAR_SCHEMA_SQL = with_star_ctes(
    _star_summary_sql(
        {
            "users": "raw_users",
            "times": "raw_sale_times",
            "cards": "raw_cards",
            "stores": "raw_stores",
            "products": "raw_products",
        }
    )
)

DELIVERED_CARDS_SQL = card_dimension_sql(
    CARD_PAGE_ROWS_SQL, "(doc_id, page_no, line_no) AS row_index"
)
DELIVERED_PRODUCTS_SQL = product_dimension_sql(
    PRODUCT_FILE_ROWS_SQL, "struct_pack(delivered_at, file_id, record_no) AS row_index"
)
DELIVERED_SALE_TIMES_SQL = sale_time_dimension_sql(
    SALE_TIME_FILE_ROWS_SQL, "struct_pack(delivered_at, file_id, row_no) AS row_index"
)

BUILD_STAR_FROM_SOURCES_SQL = with_star_ctes(
    _star_summary_sql(
        {
            "users": "raw_users",
            "times": f"({SALE_TIME_FILE_ROWS_SQL})",
            "cards": f"({CARD_PAGE_ROWS_SQL})",
            "stores": f"({STORE_RESPONSE_ROWS_SQL})",
            "products": f"({PRODUCT_FILE_ROWS_SQL})",
        }
    ),
    times=DELIVERED_SALE_TIMES_SQL,
    cards=DELIVERED_CARDS_SQL,
    stores=store_dimension_sql(STORE_RESPONSE_ROWS_SQL, "request_id AS row_index"),
    products=DELIVERED_PRODUCTS_SQL,
)

BUILD_STAR_FROM_LOADS_SQL = f"""
SELECT table_name, rows_written AS source_rows, row_count, linked_orders
FROM ({BUILD_STAR_FROM_SOURCES_SQL}) JOIN ({LOAD_ALL_SOURCES_SQL}) USING (table_name)
"""


def updated(table: str, updates_sql: str, key: str) -> str:
    """Return a query for a dimension table with the rows of ``updates_sql`` upserted by ``key``."""
    return f"""
    SELECT * EXCLUDE (row_index) FROM ({updates_sql})
    UNION ALL SELECT * EXCLUDE (row_index) FROM {table} ANTI JOIN ({updates_sql}) USING ({key})
    """


def _mart_sql(products_table: str = "products", sale_times_table: str = "times") -> str:
    return f"""
    SELECT level_0, sale_year, sale_month, store_code, country_code, store_type, product_code,
        quantity AS product_quantity, product_price AS price,
        ({LINE_REVENUE})::DECIMAL(18, 2) AS revenue
    FROM sales LEFT JOIN stores USING (store_code) LEFT JOIN {products_table} USING (product_code)
        LEFT JOIN {sale_times_table} USING (date_uuid)
    """


PUBLISH_SALES_MART_SQL = with_star_ctes(_mart_sql())

_REFRESHED_MART_SQL = _mart_sql(
    f"({updated('products', DELIVERED_PRODUCTS_SQL, 'product_code')})",
    f"({updated('times', DELIVERED_SALE_TIMES_SQL, 'date_uuid')})",
)
_IN_MONTH = "coalesce(sale_year = 2022 AND sale_month = 7, false)"

REPUBLISH_MART_MONTH_SQL = with_star_ctes(f"""
SELECT unnest(if(was_in OR is_in, fresh_row, old_row)),
    CASE WHEN was_in AND is_in THEN 'refreshed' WHEN is_in THEN 'moved_in'
        WHEN was_in THEN 'moved_out' ELSE 'kept' END AS outcome
FROM (SELECT level_0, old_row, {_IN_MONTH} AS was_in FROM ({_mart_sql()}) old_row)
    JOIN (SELECT level_0, fresh_row, {_IN_MONTH} AS is_in FROM ({_REFRESHED_MART_SQL}) fresh_row)
    USING (level_0)
""")
