"""DuckDB reference queries that give the tests the expected result of each audit."""

from __future__ import annotations

from tillstar.functions import sql as rule
from tillstar.plans.constraints import MAX_LENGTHS
from tillstar.plans.sql import (
    HAS_NAME,
    HAS_PROVIDER,
    IS_DELISTED,
    REVENUE,
    cleaned_cards_sql,
    with_star_ctes,
    cleaned_store_values_sql,
)
from tillstar.schemas import EXTRACT_SCHEMAS, get_string_columns
from tillstar.sources.sql import (
    CARD_PAGE_ROWS_SQL,
    CRAWL_COUNTS_SQL,
    GOOD_RESPONSES_SQL,
)

_CLEANED_STORE_VALUES_SQL = cleaned_store_values_sql("FROM raw_stores", "row_index")

CHECK_COLUMN_TYPES_SQL = rule.union_all(
    f"""SELECT '{table}' AS table_name, {EXTRACT_SCHEMAS[table].names[0]} AS row_id,
        '{column}' AS column_name, '{expected}' AS expected, {column}::VARCHAR AS cell
    FROM {table} WHERE cell NOT IN ('', 'NULL') AND {cast(column)} IS NULL"""
    for table, column, expected, cast in (
        ("raw_orders", "date_uuid", "uuid", rule.uuid),
        ("raw_orders", "user_uuid", "uuid", rule.uuid),
        ("raw_users", "user_uuid", "uuid", rule.uuid),
        ("raw_products", "product_uuid", "uuid", rule.uuid),
        ("raw_sale_times", "date_uuid", "uuid", rule.uuid),
        ("raw_users", "date_of_birth", "date", rule.date),
        ("raw_users", "join_date", "date", rule.date),
        ("raw_cards", "date_payment_confirmed", "date", rule.date),
        ("raw_stores", "opening_date", "date", rule.date),
        ("raw_products", "date_added", "date", rule.date),
        ("raw_stores", "longitude", "number", rule.number),
        ("raw_stores", "latitude", "number", rule.number),
        (
            "raw_products",
            "product_price",
            "number",
            lambda c: rule.number(rule.strip_pound_signs(c)),
        ),
        ("raw_orders", "product_quantity", "smallint", lambda c: f"try({c}::SMALLINT)"),
        (
            "raw_stores",
            "staff_numbers",
            "smallint",
            lambda c: f"try({rule.digits(c)}::SMALLINT)",
        ),
    )
)

CHECK_VALUE_LENGTHS_SQL = rule.union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {limit} AS max_allowed,
        count({column}) AS checked, count(*) FILTER (length({column}) > {limit}) AS too_long,
        max(length({column}))::INTEGER AS longest
    FROM {table}"""
    for table, limits in MAX_LENGTHS.items()
    for column, limit in limits.items()
)

OVERLONG_VALUES_SQL = rule.union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value,
        count(*) AS row_count
    FROM {table} WHERE length({column}) > {limit} GROUP BY {column}"""
    for table, limits in MAX_LENGTHS.items()
    for column, limit in limits.items()
)

_PRIMARY_KEYS = (
    ("raw_users", "user_uuid", rule.uuid),
    ("raw_sale_times", "date_uuid", rule.uuid),
    ("raw_cards", "card_number", rule.digits),
    ("raw_stores", "store_code", rule.no_placeholder),
    ("raw_products", "product_code", str),
)

COUNT_MISSING_KEYS_SQL = rule.union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count({key}) AS null_keys,
        count(*) - count({parse_key(key)}) AS unusable_keys
    FROM {table}"""
    for table, key, parse_key in _PRIMARY_KEYS
)

CHECK_PRIMARY_KEYS_SQL = rule.union_all(
    f"""SELECT '{table}' AS table_name, key_value,
        if(key_value IS NULL, 'missing', 'repeated') AS problem, count(*) AS row_count,
        min(row_index) AS first_row, max(row_index) AS last_row
    FROM (SELECT row_index, {parse_key(key)} AS key_value FROM {table})
    GROUP BY key_value HAVING key_value IS NULL OR row_count > 1"""
    for table, key, parse_key in _PRIMARY_KEYS
)

CHECK_FOREIGN_KEYS_SQL = with_star_ctes(
    rule.union_all(
        f"""SELECT '{key}' AS column_name, {value} AS key_value, count(*) AS order_rows
        FROM raw_orders WHERE {key} IS NOT NULL AND {value} NOT IN (SELECT {key} FROM {table})
        GROUP BY key_value"""
        for key, value, table in (
            ("date_uuid", "lower(date_uuid)", "times"),
            ("user_uuid", "lower(user_uuid)", "users"),
            ("card_number", "card_number", "cards"),
            ("store_code", "store_code", "stores"),
            ("product_code", "product_code", "products"),
        )
    )
)

ORDERS_WITHOUT_SALE_TIME_SQL = with_star_ctes(f"""
SELECT level_0, date_uuid, store_code, product_code, product_quantity,
    CASE WHEN date_uuid IS NULL THEN 'missing' WHEN {rule.is_uuid("date_uuid")} THEN 'unknown'
        ELSE 'malformed' END AS reason
FROM raw_orders WHERE level_0 NOT IN (SELECT level_0 FROM sales JOIN times USING (date_uuid))
""")

_DUPLICATE_FLAG_COLUMNS = (
    "count(*) OVER twins > 1 AS is_duplicate, count(*) OVER twins AS group_size"
)

FLAG_DUPLICATE_ORDERS_SQL = f"""
SELECT level_0, {_DUPLICATE_FLAG_COLUMNS}, min(level_0) OVER twins AS first_row
FROM raw_orders WINDOW twins AS (PARTITION BY date_uuid, user_uuid, card_number, product_code)
"""

FLAG_DUPLICATE_PRODUCTS_SQL = f"""
SELECT row_index, {_DUPLICATE_FLAG_COLUMNS} FROM raw_products
WINDOW twins AS (PARTITION BY product_name, category, product_code, {rule.parse_weight_kg("weight")})
"""

FLAG_DUPLICATE_STORES_SQL = f"""
SELECT row_index, {_DUPLICATE_FLAG_COLUMNS} FROM ({_CLEANED_STORE_VALUES_SQL})
WINDOW twins AS (PARTITION BY address, locality, opening_date)
"""

FLAG_DUPLICATE_CARDS_SQL = f"""
SELECT row_index, {_DUPLICATE_FLAG_COLUMNS} FROM ({cleaned_cards_sql("FROM raw_cards", "row_index")})
WINDOW twins AS (PARTITION BY card_number, expiry_date, card_provider)
"""

ALL_CARD_LISTINGS_SQL = f"""
FROM ({cleaned_cards_sql("FROM raw_cards", "row_index")})
UNION ALL BY NAME FROM ({cleaned_cards_sql(CARD_PAGE_ROWS_SQL, "doc_id, page_no, line_no")})
"""

REPEATED_CARD_LISTINGS_SQL = f"""
SELECT card_number AS key_value, count(*) AS row_count,
    if(card_number IS NULL, 'missing', 'repeated') AS problem
FROM ({ALL_CARD_LISTINGS_SQL}) GROUP BY card_number HAVING card_number IS NULL OR row_count > 1
"""


def _invalid_id_case(column: str) -> str:
    return f"WHEN length({column}) IS DISTINCT FROM 36 THEN 'bad_id'"


QUARANTINE_DROPPED_ROWS_SQL = rule.union_all(
    f"""SELECT '{table}' AS table_name, row_index, CASE {cases} END AS reason
    FROM {f"({_CLEANED_STORE_VALUES_SQL})" if table == "raw_stores" else table} WHERE reason IS NOT NULL"""
    for table, cases in {
        "raw_users": f"WHEN NOT ({HAS_NAME}) THEN 'no_name' {_invalid_id_case('user_uuid')}",
        "raw_cards": f"WHEN NOT ({HAS_PROVIDER}) THEN 'no_provider'",
        "raw_stores": "WHEN coalesce(address, store_code, locality) IS NULL THEN 'no_identity'",
        "raw_products": (
            "WHEN coalesce(product_name, category, product_code) IS NULL THEN 'no_identity' "
            f"{_invalid_id_case('product_uuid')} WHEN {IS_DELISTED} THEN 'listed'"
        ),
        "raw_sale_times": _invalid_id_case("date_uuid"),
    }.items()
)

PROFILE_RAW_COLUMNS_SQL = rule.union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_cells,
        count(*) FILTER ({rule.is_blank(column)}) AS blank_cells,
        count(*) FILTER ({column} IN ('NULL', 'N/A', '<NA>')) AS marker_cells,
        count(*) FILTER ({rule.is_junk(column)}) AS junk_cells,
        count(DISTINCT {column}) AS distinct_values
    FROM {table}"""
    for table, schema in EXTRACT_SCHEMAS.items()
    for column in get_string_columns(schema)
)

STORES_TO_REFETCH_SQL = f"""
WITH counts AS ({CRAWL_COUNTS_SQL}), owed AS (
    (SELECT crawl_id, unnest(range(number_stores))::INTEGER AS store_number FROM counts
        EXCEPT SELECT crawl_id, store_number FROM ({GOOD_RESPONSES_SQL}))
    UNION SELECT crawl_id, NULL FROM store_responses ANTI JOIN counts USING (crawl_id)
)
SELECT owed.*, count(DISTINCT request_id) AS attempts,
    last(http_status ORDER BY request_id) AS last_status
FROM owed LEFT JOIN store_responses AS asked
    ON owed.crawl_id = asked.crawl_id AND owed.store_number IS NOT DISTINCT FROM asked.store_number
GROUP BY ALL
"""

RECONCILE_REPORT_TOTALS_SQL = with_star_ctes(f"""
SELECT stores.row_index IS NOT NULL AS has_store, products.row_index IS NOT NULL AS has_product,
    times.row_index IS NOT NULL AS has_time, count(*) AS order_rows,
    sum(quantity)::BIGINT AS units, {REVENUE}::DOUBLE AS revenue
FROM sales LEFT JOIN stores USING (store_code) LEFT JOIN products USING (product_code)
    LEFT JOIN times USING (date_uuid)
GROUP BY ALL
""")

ORDERS_ON_EXPIRED_CARDS_SQL = with_star_ctes(r"""
SELECT level_0, card_number, card_provider, expiry_date, sale_year, sale_month,
    try(date_diff('month', make_date(2000 + expiry_date[4:5]::INT, expiry_date[1:2]::INT, 1),
        make_date(sale_year, sale_month, 1)))::INTEGER AS months_overdue
FROM sales JOIN cards USING (card_number) JOIN times USING (date_uuid)
WHERE regexp_full_match(expiry_date, '\d\d/\d\d') AND sale_year BETWEEN 1 AND 9999
    AND months_overdue > 0
""")

ORDERS_BEFORE_START_DATES_SQL = with_star_ctes(
    rule.union_all(
        f"""SELECT level_0, '{column}' AS start_column,
            try(make_date(sale_year, sale_month, sale_day)) AS sale_date, {column} AS start_date
        FROM sales JOIN times USING (date_uuid) JOIN {table} USING ({key})
        WHERE sale_year BETWEEN 1 AND 9999 AND date_diff('day', sale_date, start_date) > 0"""
        for column, table, key in (
            ("join_date", "users", "user_uuid"),
            ("opening_date", "stores", "store_code"),
            ("date_added", "products", "product_code"),
        )
    )
)

ORDERS_OF_UNKNOWN_USERS_SQL = with_star_ctes("""
SELECT level_0, user_uuid FROM sales
WHERE user_uuid IS NOT NULL AND user_uuid NOT IN (SELECT user_uuid FROM users)
""")

ORDERS_OF_UNKNOWN_PRODUCTS_SQL = with_star_ctes("""
SELECT level_0, store_code, product_code, quantity AS product_quantity FROM sales
WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM products)
""")

SALE_TIMES_WITHOUT_ORDERS_SQL = with_star_ctes("""
SELECT * EXCLUDE (row_index) FROM times ANTI JOIN sales USING (date_uuid)
""")

FEED_PUNCTUALITY_SQL = """
SELECT changed_at::DATE AS change_date, count(DISTINCT change_id) AS changes,
    count(*) - changes AS redeliveries,
    count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 5 MINUTES)
        AS late_changes,
    max(date_sub('second', changed_at, received_at)) AS longest_delay_seconds
FROM order_feed GROUP BY change_date
"""
