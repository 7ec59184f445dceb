"""DuckDB reference queries that parse source deliveries into rows, for use in tests."""

from __future__ import annotations

from tillstar.schemas import (
    CARD_COLUMNS,
    PRODUCT_FILE_COLUMNS,
    SALE_TIME_FILE_COLUMNS,
    STORE_COLUMNS,
)

_CARD_CELLS = ", ".join(
    f"cells[list_position(names, '{name}')] AS {name}" for name in CARD_COLUMNS
)

CARD_PAGE_ROWS_SQL = f"""
SELECT doc_id, page_no, line_no::INTEGER AS line_no, {_CARD_CELLS}
FROM (
    SELECT *, first(cells) OVER (PARTITION BY doc_id, page_no ORDER BY line_no) AS names
    FROM (
        SELECT doc_id, page_no, line_no, [trim(cell, ' ') FOR cell IN split(line, '|')] AS cells
        FROM (SELECT DISTINCT * FROM card_pages),
            unnest(split(page_text, chr(10))) WITH ORDINALITY AS lines(line, line_no)
    )
)
WHERE line_no > 1 AND len(cells) = len(names)
"""

_PRODUCT_CELLS = ", ".join(
    f"cells[list_position(names, '{header}')] AS {name}"
    for name, header in PRODUCT_FILE_COLUMNS.items()
)

# Each token is a field plus its trailing delimiter (a comma or line break).
PRODUCT_FILE_ROWS_SQL = rf"""
WITH tokens AS (
    SELECT file_id, delivered_at, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
    FROM (
        SELECT *, regexp_extract_all(
            regexp_replace(file_text, '\r?\n$', '') || chr(10),
            '("([^"]|"")*"|[^,\r\n]*)(,|\r?\n)') AS found
        FROM product_files
    )
), fields AS (
    SELECT file_id, delivered_at, token_no, regexp_replace(token, '(,|\r?\n)$', '') AS bare,
        if(bare LIKE '"%', replace(bare[2:-2], '""', '"'), bare) AS field,
        count(*) FILTER (suffix(token, chr(10))) OVER (PARTITION BY file_id ORDER BY token_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record_no
    FROM tokens
), records AS (
    SELECT file_id, delivered_at, record_no, list(
        if(field IN ('', 'NULL', 'N/A', 'NA', 'NaN'), NULL, field) ORDER BY token_no) AS cells
    FROM fields GROUP BY ALL
)
SELECT file_id, delivered_at, record_no::INTEGER AS record_no, {_PRODUCT_CELLS}
FROM records JOIN (SELECT file_id, cells AS names FROM records WHERE record_no = 0) USING (file_id)
WHERE record_no > 0 AND len(cells) = len(names)
"""

_SALE_TIME_CELLS = ", ".join(
    f"max(cell) FILTER (field = '{field}') AS {name}"
    for name, field in SALE_TIME_FILE_COLUMNS.items()
)

SALE_TIME_FILE_ROWS_SQL = f"""
SELECT file_id, delivered_at, row_label, {_SALE_TIME_CELLS}, try_cast(row_label AS BIGINT) AS row_no
FROM (
    SELECT file_id, delivered_at, cells.value ->> '$' AS cell,
        if(layout = 'ARRAY', parts.key, cells.key) AS row_label,
        if(layout = 'ARRAY', cells.key, parts.key) AS field
    FROM (
        SELECT file_id, delivered_at, try_cast(file_text AS JSON) AS body, json_type(body) AS layout
        FROM sale_time_files
    ), json_each(body) AS parts, json_each(parts.value) AS cells
)
GROUP BY ALL
"""

GOOD_RESPONSES_SQL = """
SELECT DISTINCT * EXCLUDE (response_body), try_cast(response_body AS JSON) AS body
FROM store_responses
WHERE http_status = 200 AND json_type(try_cast(response_body AS JSON)) = 'OBJECT'
"""

CRAWL_COUNTS_SQL = f"""
SELECT crawl_id, try_cast(arg_max(body, request_id) ->> 'number_stores' AS INTEGER) AS number_stores
FROM ({GOOD_RESPONSES_SQL}) WHERE store_number IS NULL
GROUP BY crawl_id HAVING number_stores >= 0
"""

_STORE_FIELDS = ", ".join(f"body ->> '{name}' AS {name}" for name in STORE_COLUMNS)

STORE_ANSWERS_SQL = f"""
SELECT crawl_id, store_number, request_id, fetched_at, {_STORE_FIELDS}
FROM ({GOOD_RESPONSES_SQL}) WHERE store_number IS NOT NULL
"""

STORE_RESPONSE_ROWS_SQL = f"""
SELECT * EXCLUDE (fetched_at, number_stores)
FROM ({STORE_ANSWERS_SQL}) JOIN ({CRAWL_COUNTS_SQL}) USING (crawl_id)
WHERE store_number >= 0 AND store_number < number_stores
QUALIFY request_id = max(request_id) OVER (PARTITION BY crawl_id, store_number)
"""
