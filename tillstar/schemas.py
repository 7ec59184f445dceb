"""Explicit schemas for all inputs. Schemas are never inferred from the data."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(*columns: str | tuple[str, DataType]) -> StructType:
    """Build a schema from names or ``(name, type)`` pairs. The default type is string."""
    fields = [
        (column, StringType()) if isinstance(column, str) else column
        for column in columns
    ]
    return StructType([StructField(name, data_type) for name, data_type in fields])


def get_string_columns(schema: StructType) -> list[str]:
    """Return the names of the string columns in ``schema``."""
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


ORDER_KEYS = ("date_uuid", "user_uuid", "card_number", "store_code", "product_code")
ORDER_COLUMNS = (*ORDER_KEYS, "product_quantity")
CARD_COLUMNS = ("card_number", "expiry_date", "card_provider", "date_payment_confirmed")
STORE_COLUMNS = (
    "address",
    "longitude",
    "lat",
    "locality",
    "store_code",
    "staff_numbers",
    "opening_date",
    "store_type",
    "latitude",
    "country_code",
    "continent",
)

# Maps internal column names to their names in the source files.
PRODUCT_FILE_COLUMNS = {
    "product_name": "product_name",
    "product_price": "product_price",
    "weight": "weight",
    "category": "category",
    "ean": "EAN",
    "date_added": "date_added",
    "product_uuid": "uuid",
    "removed": "removed",
    "product_code": "product_code",
}
SALE_TIME_FILE_COLUMNS = {
    "sale_time": "timestamp",
    "sale_month": "month",
    "sale_year": "year",
    "sale_day": "day",
    "time_period": "time_period",
    "date_uuid": "date_uuid",
}

_ROW_INDEX = ("row_index", LongType())
_QUANTITY = ("product_quantity", LongType())
_DELIVERED_FILE_SCHEMA = _build_schema(
    ("file_id", LongType()), ("delivered_at", TimestampNTZType()), "file_text"
)

# Full extracts of the six source systems, before any cleaning.
EXTRACT_SCHEMAS = {
    "raw_orders": _build_schema(
        ("level_0", LongType()),
        _ROW_INDEX,
        "date_uuid",
        "first_name",
        "last_name",
        "user_uuid",
        "card_number",
        "store_code",
        "product_code",
        ("col_1", DoubleType()),
        _QUANTITY,
    ),
    "raw_users": _build_schema(
        _ROW_INDEX,
        "first_name",
        "last_name",
        "date_of_birth",
        "email_address",
        "address",
        "country_code",
        "phone_number",
        "join_date",
        "user_uuid",
    ),
    "raw_cards": _build_schema(_ROW_INDEX, *CARD_COLUMNS),
    "raw_stores": _build_schema(_ROW_INDEX, *STORE_COLUMNS),
    "raw_products": _build_schema(_ROW_INDEX, *PRODUCT_FILE_COLUMNS),
    "raw_sale_times": _build_schema(_ROW_INDEX, *SALE_TIME_FILE_COLUMNS),
}

# Incremental deliveries, still in their raw source format.
DELIVERY_SCHEMAS = {
    "order_feed": _build_schema(
        ("change_id", LongType()),
        ("level_0", LongType()),
        "change_type",
        ("changed_at", TimestampNTZType()),
        ("received_at", TimestampNTZType()),
        *ORDER_KEYS,
        _QUANTITY,
    ),
    "card_pages": _build_schema(
        ("doc_id", LongType()), ("page_no", IntegerType()), "page_text"
    ),
    "store_responses": _build_schema(
        ("request_id", LongType()),
        ("crawl_id", LongType()),
        ("store_number", IntegerType()),
        ("fetched_at", TimestampNTZType()),
        ("http_status", IntegerType()),
        "response_body",
    ),
    "product_files": _DELIVERED_FILE_SCHEMA,
    "sale_time_files": _DELIVERED_FILE_SCHEMA,
}

INPUT_SCHEMAS = {**EXTRACT_SCHEMAS, **DELIVERY_SCHEMAS}
