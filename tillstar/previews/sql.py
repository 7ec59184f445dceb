"""DuckDB reference queries for testing the previews."""

from __future__ import annotations

from tillstar.functions import sql as rule
from tillstar.plans import sql as plans
from tillstar.schemas import EXTRACT_SCHEMAS, STORE_COLUMNS
from tillstar.sources import sql as sources

_STORES = """(
    SELECT unnest(json_transform(body, '{"address": "VARCHAR", "locality": "VARCHAR",
        "longitude": "VARCHAR", "store_type": "VARCHAR", "continent": "VARCHAR"}'))
    FROM (SELECT *, try_cast(response_body AS JSON) AS body FROM store_responses)
    WHERE http_status = 200 AND json_type(body) = 'OBJECT' AND store_number IS NOT NULL
)"""
_ONE_LINE = "replace(cell, chr(10), ',')"


def _preview_sql(table: str, column: str, result_expr: str) -> str:
    return f"""
    SELECT *, {result_expr} AS result
    FROM (SELECT {column} AS cell, count(*) AS cells FROM {table} GROUP BY ALL)
    """


def _select_extract_columns_sql(extract: str, source_sql: str) -> str:
    return f"SELECT {', '.join(EXTRACT_SCHEMAS[extract].names)} FROM ({source_sql})"


PREVIEW_MISSING_NAMES_SQL = _preview_sql(
    "raw_users", "first_name", "nullif(cell, 'NULL')"
)
PREVIEW_COUNTRIES_SQL = _preview_sql(
    "raw_users", "country_code", "if(cell = 'GGB', 'GB', cell)"
)
PREVIEW_JOIN_DATES_SQL = _preview_sql("raw_users", "join_date", rule.date("cell"))
PREVIEW_PHONE_NUMBERS_SQL = _preview_sql(
    "raw_users",
    "if(country_code = 'GGB', 'GB', country_code) AS country_code, phone_number",
    rule.normalize_phone("cell", "country_code"),
)
PREVIEW_CARD_NUMBERS_SQL = _preview_sql("raw_cards", "card_number", rule.digits("cell"))
PREVIEW_MARKED_LOCALITIES_SQL = _preview_sql(
    _STORES, "locality", rule.null_when(rule.has_missing_marker("cell"), "cell")
)
PREVIEW_FILLED_LOCALITIES_SQL = _preview_sql(
    _STORES, "locality", f"coalesce({rule.no_placeholder('cell')}, 'N/A')"
)
PREVIEW_BLANK_ADDRESSES_SQL = _preview_sql(
    _STORES, "address", rule.null_when(rule.is_blank("cell"), "cell")
)
PREVIEW_ONE_LINE_ADDRESSES_SQL = _preview_sql(_STORES, "address", _ONE_LINE)
PREVIEW_STREET_ADDRESSES_SQL = _preview_sql(
    _STORES, "address", rule.before_last_comma(_ONE_LINE)
)
PREVIEW_CONTINENTS_SQL = _preview_sql(
    _STORES, "continent", "if(cell LIKE 'ee%', cell[3:], cell)"
)
PREVIEW_LONGITUDES_SQL = _preview_sql(_STORES, "longitude", rule.number("cell"))
PREVIEW_CHANNELS_SQL = _preview_sql(_STORES, "store_type", rule.channel("cell"))
PREVIEW_CATEGORIES_SQL = _preview_sql(
    "raw_products", "category", rule.null_if_junk("cell")
)
PREVIEW_PRICES_SQL = _preview_sql(
    "raw_products", "product_price", "replace(cell, '£', '')"
)
PREVIEW_WEIGHTS_SQL = _preview_sql(
    "raw_products", "weight", rule.parse_weight_kg("cell")
)
PREVIEW_WEIGHT_CLASSES_SQL = f"""
SELECT * REPLACE ({rule.weight_class("result")} AS result) FROM ({PREVIEW_WEIGHTS_SQL})
"""
PREVIEW_AVAILABILITY_SQL = _preview_sql(
    "raw_products", "removed", "cell IS DISTINCT FROM 'Removed'"
)
PREVIEW_SALE_TIMES_SQL = _preview_sql("raw_sale_times", "sale_time", rule.time("cell"))
PREVIEW_SALE_MONTHS_SQL = _preview_sql(
    "raw_sale_times", "sale_month", rule.parse_date_part("cell")
)
PREVIEW_USER_KEYS_SQL = _preview_sql("raw_orders", "user_uuid", rule.uuid("cell"))

UNPACKED_CARDS_SQL = sources.CARD_PAGE_ROWS_SQL
UNPACKED_STORES_SQL = sources.STORE_RESPONSE_ROWS_SQL
UNPACKED_PRODUCTS_SQL = sources.PRODUCT_FILE_ROWS_SQL
UNPACKED_SALE_TIMES_SQL = sources.SALE_TIME_FILE_ROWS_SQL

STORES_WITHOUT_LEFTOVERS_SQL = f"SELECT * EXCLUDE (lat) FROM ({UNPACKED_STORES_SQL})"
USERS_WITH_A_NAME_SQL = f"FROM raw_users WHERE {plans.HAS_NAME}"
USERS_WITH_A_FULL_ID_SQL = "FROM raw_users WHERE length(user_uuid) = 36"
PRODUCTS_NOT_DELISTED_SQL = f"FROM raw_products WHERE NOT {plans.IS_DELISTED}"

CLEANED_USERS_SQL = _select_extract_columns_sql("raw_users", plans.LOAD_USERS_SQL)
CLEANED_CARDS_SQL = plans.cleaned_cards_sql("FROM raw_cards", "row_index")
_REQUEST_COLUMNS = "request_id, crawl_id, store_number, fetched_at"
CLEANED_STORES_SQL = f"""
SELECT {_REQUEST_COLUMNS}, {", ".join(column for column in STORE_COLUMNS if column != "lat")}
FROM ({plans.cleaned_stores_sql(sources.STORE_ANSWERS_SQL, _REQUEST_COLUMNS)})
"""
CLEANED_PRODUCTS_SQL = _select_extract_columns_sql(
    "raw_products", plans.cleaned_products_sql("FROM raw_products", "row_index")
)
CLEANED_ORDERS_SQL = plans.LOAD_ORDERS_SQL
CLEANED_SALE_TIMES_SQL = _select_extract_columns_sql(
    "raw_sale_times", plans.cleaned_sale_times_sql("FROM raw_sale_times", "row_index")
)

PRODUCTS_WITH_AVAILABILITY_SQL = f"""
SELECT * EXCLUDE (removed, product_code),
    removed IS DISTINCT FROM 'Removed' AS still_available, product_code
FROM ({CLEANED_PRODUCTS_SQL})
"""
PRODUCTS_WITH_WEIGHT_CLASS_SQL = f"""
SELECT *, {rule.weight_class("weight")} AS weight_class FROM ({CLEANED_PRODUCTS_SQL})
"""
SALE_TIMES_WITH_A_KEY_SQL = f"""
SELECT * REPLACE (lower(date_uuid) AS date_uuid)
FROM ({CLEANED_SALE_TIMES_SQL}) WHERE {rule.is_uuid("date_uuid")}
"""
ORDERS_WITH_FINAL_TYPES_SQL = plans.with_star_ctes(
    "SELECT * EXCLUDE (quantity), quantity AS product_quantity FROM sales"
)
ORDERS_WITH_REPAIRED_DATES_SQL = plans.with_star_ctes("""
SELECT level_0, times.date_uuid,
    if(times.date_uuid IS NULL, sales.date_uuid, NULL) AS unmatched_date_uuid
FROM sales LEFT JOIN times ON sales.date_uuid = times.date_uuid
""")
