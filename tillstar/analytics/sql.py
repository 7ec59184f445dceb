"""Brute-force DuckDB reference queries used to test the analytics jobs."""

from __future__ import annotations

from tillstar.functions.sql import number
from tillstar.plans.sql import IS_DELISTED, cleaned_products_sql, with_star_ctes
from tillstar.sources.sql import PRODUCT_FILE_ROWS_SQL

PRODUCTS_BOUGHT_TOGETHER_SQL = with_star_ctes("""
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY product_code) AS holding
    FROM (
        SELECT DISTINCT date_uuid, product_code FROM sales JOIN products USING (product_code)
        WHERE date_uuid IS NOT NULL
    )
)
SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS baskets,
    count(*) * (SELECT count(DISTINCT date_uuid) FROM lines) / (a.holding * b.holding) AS lift
FROM lines AS a JOIN lines AS b ON a.date_uuid = b.date_uuid AND a.product_code < b.product_code
GROUP BY a.product_code, b.product_code, a.holding, b.holding HAVING count(*) >= 3
""")


def _with_components_cte(edges_sql: str, query: str) -> str:
    """Prepend the ``links`` (edges) and ``grouped`` (connected components) CTEs to ``query``.

    ``grouped`` maps each linked user to ``lowest``, the minimum ``user_uuid`` in its component.
    """
    return with_star_ctes(f"""
    WITH RECURSIVE links AS ({edges_sql}), reached(user_uuid, origin) AS (
        SELECT user_uuid, user_uuid FROM links
        UNION
        SELECT other.user_uuid, origin
        FROM reached JOIN links USING (user_uuid) JOIN links AS other USING (token)
        WHERE origin < other.user_uuid
    ), grouped AS (SELECT user_uuid, min(origin) AS lowest FROM reached GROUP BY ALL)
    {query}
    """)


ACCOUNTS_LINKED_BY_CARDS_SQL = _with_components_cte(
    """SELECT DISTINCT user_uuid, card_number AS token
    FROM sales JOIN users USING (user_uuid) JOIN cards USING (card_number)""",
    """SELECT user_uuid, lowest AS group_id, group_users, group_cards
    FROM grouped JOIN (
        SELECT lowest, count(DISTINCT user_uuid) AS group_users,
            count(DISTINCT token) AS group_cards
        FROM grouped JOIN links USING (user_uuid) GROUP BY ALL
    ) USING (lowest)""",
)

RESOLVE_DUPLICATE_USERS_SQL = _with_components_cte(
    """SELECT user_uuid, 'phone ' || phone_number AS token FROM users
    UNION ALL
    SELECT user_uuid, 'mail ' || lower(trim(email_address, ' ')) FROM users
    WHERE email_address LIKE '%@%'""",
    "SELECT user_uuid, lowest AS person_id, count(*) OVER (PARTITION BY lowest) AS accounts "
    "FROM grouped",
)

_LISTED_PRICES = f"""
SELECT DISTINCT ON (product_code, delivered_at) product_code, delivered_at,
    {number("product_price", "DECIMAL(12, 2)")} AS price
FROM ({cleaned_products_sql(PRODUCT_FILE_ROWS_SQL, "delivered_at, file_id, record_no")})
WHERE product_code IS NOT NULL AND price IS NOT NULL AND NOT {IS_DELISTED}
ORDER BY file_id DESC, record_no DESC
"""

PRICE_CHANGES_SQL = with_star_ctes(f"""
SELECT product_code, delivered_at AS changed_at,
    coalesce(lag(price) OVER (PARTITION BY product_code ORDER BY delivered_at), product_price)
        AS old_price,
    price AS new_price
FROM ({_LISTED_PRICES}) LEFT JOIN products USING (product_code)
QUALIFY old_price IS DISTINCT FROM new_price
""")

REVENUE_AT_HISTORIC_PRICES_SQL = with_star_ctes(f"""
WITH listed AS ({_LISTED_PRICES}), placed AS (
    SELECT DISTINCT change_id, changed_at, product_code,
        try_cast(product_quantity AS SMALLINT) AS quantity
    FROM order_feed WHERE change_type = 'insert'
), priced AS (
    SELECT placed.*, price FROM placed ASOF LEFT JOIN listed
        ON placed.product_code = listed.product_code AND changed_at >= delivered_at
)
SELECT changed_at::DATE AS sale_date, count(*) AS order_rows,
    sum(quantity * coalesce(price, product_price))::DOUBLE AS revenue,
    sum(quantity * coalesce(latest, product_price))::DOUBLE AS revenue_at_latest_prices
FROM priced LEFT JOIN products USING (product_code) LEFT JOIN (
    SELECT product_code, arg_max(price, delivered_at) AS latest FROM listed GROUP BY ALL
) USING (product_code) GROUP BY ALL
""")
