"""Parsers that split source system deliveries into raw rows and malformed records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.duplicates import get_latest_per_key
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import expand_range
from tillstar.schemas import (
    CARD_COLUMNS,
    PRODUCT_FILE_COLUMNS,
    SALE_TIME_FILE_COLUMNS,
    STORE_COLUMNS,
)
from tillstar.sources.json_tables import (
    parse_json_tables,
    build_string_schema,
    with_parsed_json,
)
from tillstar.sources.storage import Materializer, as_planned
from tillstar.sources.text_tables import parse_csv_records, parse_page_tables

HTTP_OK = 200
STORE_COUNT_FIELD = "number_stores"


class ParseResult(NamedTuple):
    """Raw rows with their position in the delivery, and the records that failed to parse."""

    rows: DataFrame
    unreadable: DataFrame


@dataclass(frozen=True)
class DeliverySpec:
    """Parsing configuration for one input table of deliveries."""

    source: str
    unpack: Callable[..., ParseResult]
    """Parses deliveries. An optional ``Materializer`` lets both outputs share one parsing pass."""
    place: tuple[str, ...]
    """Key columns that identify a parsed row."""
    precedence: tuple[str, ...]
    """Columns that sort parsed rows in delivery order."""


def unpack_card_pages(pages: DataFrame, hold: Materializer = as_planned) -> ParseResult:
    """Deduplicate the pages and parse their card tables into rows."""
    distinct_pages = pages.select("doc_id", "page_no", "page_text").distinct()
    lines = parse_page_tables(distinct_pages, "page_text", CARD_COLUMNS)
    cards, malformed = split_complete_rows(lines, CARD_PAGES.place, hold)
    return ParseResult(cards, malformed.where(F.trim("raw_text") != ""))


def unpack_product_files(
    files: DataFrame, hold: Materializer = as_planned
) -> ParseResult:
    """Parse the product catalogue CSV files."""
    records = parse_csv_records(files, "file_text", PRODUCT_FILE_COLUMNS)
    return split_complete_rows(records, PRODUCT_FILES.place, hold)


def unpack_sale_time_files(
    files: DataFrame, hold: Materializer = as_planned
) -> ParseResult:
    """Parse the sale time JSON files, adding the numeric value of ``row_label`` as ``row_no``."""
    rows, malformed = parse_json_tables(
        files, "file_text", SALE_TIME_FILE_COLUMNS, hold
    )
    return ParseResult(
        rows.withColumn("row_no", F.col("row_label").try_cast("bigint")), malformed
    )


def unpack_store_responses(
    responses: DataFrame, hold: Materializer = as_planned
) -> ParseResult:
    """Return each crawl's latest valid response for every store number below its store count."""
    parsed = hold(_with_parsed_body(responses, [STORE_COUNT_FIELD, *STORE_COLUMNS]))
    latest = get_latest_per_key(
        _select_store_records(parsed), ["crawl_id", "store_number"], ["request_id"]
    )
    stores = (
        lookup_join(
            latest.drop(STORE_COUNT_FIELD), _select_crawl_counts(parsed), "crawl_id"
        )
        .where(F.col("store_number").between(0, F.col(STORE_COUNT_FIELD) - 1))
        .select("crawl_id", "store_number", "request_id", *STORE_COLUMNS)
    )
    failed = parsed.where(F.isnull("body")).drop("body")
    return ParseResult(stores, failed.distinct())


CARD_PAGES = DeliverySpec(
    "card_pages",
    unpack_card_pages,
    place=("doc_id", "page_no", "line_no"),
    precedence=("doc_id", "page_no", "line_no"),
)
PRODUCT_FILES = DeliverySpec(
    "product_files",
    unpack_product_files,
    place=("file_id", "record_no"),
    precedence=("delivered_at", "file_id", "record_no"),
)
SALE_TIME_FILES = DeliverySpec(
    "sale_time_files",
    unpack_sale_time_files,
    place=("file_id", "row_label"),
    precedence=("delivered_at", "file_id", "row_no", "row_label"),
)
STORE_RESPONSES = DeliverySpec(
    "store_responses",
    unpack_store_responses,
    place=("crawl_id", "store_number"),
    precedence=("request_id",),
)


def filter_new_orders(changes: DataFrame) -> DataFrame:
    """Return the insert events from the order change feed."""
    return changes.where(F.col("change_type") == "insert")


def parse_store_responses(responses: DataFrame) -> DataFrame:
    """Return valid store detail responses with their body fields flattened into columns.

    A response is valid if its status is 200 and its body is a JSON object.
    """
    return _select_store_records(_with_parsed_body(responses, STORE_COLUMNS))


def _select_store_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.isnotnull("store_number") & F.isnotnull("body")).select(
        "request_id", "crawl_id", "store_number", "fetched_at", "body.*"
    )


def parse_crawl_counts(responses: DataFrame) -> DataFrame:
    """Return ``number_stores`` from each crawl's latest valid store count response, if present."""
    return _select_crawl_counts(_with_parsed_body(responses, [STORE_COUNT_FIELD]))


def _select_crawl_counts(parsed: DataFrame) -> DataFrame:
    count_responses = parsed.where(F.isnull("store_number"))
    valid = count_responses.where(F.isnotnull("body")).select(
        "crawl_id", "request_id", "body.*"
    )
    store_count = F.regexp_extract(
        STORE_COUNT_FIELD, r"\A([0-9]+)(?:\.0*)?\z", 1
    ).try_cast("int")
    return (
        get_latest_per_key(valid, ["crawl_id"], ["request_id"])
        .select("crawl_id", store_count.alias(STORE_COUNT_FIELD))
        .where(F.isnotnull(STORE_COUNT_FIELD))
    )


def find_missing_stores(responses: DataFrame) -> DataFrame:
    """Return ``crawl_id`` and ``store_number`` for expected stores that have no valid response."""
    join_keys = ["crawl_id", "store_number"]
    expected = expand_range(
        parse_crawl_counts(responses), STORE_COUNT_FIELD, "store_number"
    )
    received = _with_parsed_body(responses, [STORE_COUNT_FIELD]).where(
        F.isnotnull("body")
    )
    return expected.select("crawl_id", F.col("store_number").cast("int")).join(
        received.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def _with_parsed_body(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    body_text = F.when(F.col("http_status") == HTTP_OK, F.col("response_body"))
    return with_parsed_json(responses, "body", body_text, build_string_schema(fields))


def split_complete_rows(
    df: DataFrame, key_columns: Sequence[str], hold: Materializer = as_planned
) -> ParseResult:
    """Split ``complete`` rows from malformed ones, which keep only their keys and ``raw_text``."""
    df = hold(df.withColumn("raw_text", F.when(~F.col("complete"), F.col("raw_text"))))
    return ParseResult(
        df.where("complete").drop("complete", "raw_text"),
        df.where(~F.col("complete")).select(*key_columns, "raw_text"),
    )
