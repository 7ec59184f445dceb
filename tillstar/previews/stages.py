"""Previews of the data after each pipeline stage: parsing, filtering, cleaning, casting, repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.retail import availability_flag, weight_class
from tillstar.operators.joins import nullify_orphan_keys
from tillstar.operators.rows import apply_rules, drop_columns, drop_rows
from tillstar.plans import cleaning
from tillstar.plans.dimensions import (
    PRODUCTS,
    SALE_TIMES,
    cast_orders,
    unmatched_column_name,
)
from tillstar.sources import deliveries
from tillstar.sources.inputs import read_input


def parsed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows parsed from all card pages, aligned by header name, before cleaning."""
    return deliveries.unpack_card_pages(read_input(spark, data_dir, "card_pages")).rows


def parsed_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed store service responses for each crawl, before cleaning."""
    return deliveries.unpack_store_responses(
        read_input(spark, data_dir, "store_responses")
    ).rows


def parsed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows parsed from all product catalogue files, before cleaning."""
    return deliveries.unpack_product_files(
        read_input(spark, data_dir, "product_files")
    ).rows


def parsed_sale_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows parsed from all sale time files, before cleaning."""
    return deliveries.unpack_sale_time_files(
        read_input(spark, data_dir, "sale_time_files")
    ).rows


def stores_without_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed stores with unused columns dropped."""
    return drop_columns(parsed_stores(spark, data_dir), *cleaning.STORE_COLUMNS_TO_DROP)


def users_with_a_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw users, excluding those missing both first and last name."""
    return read_input(spark, data_dir, "raw_users").where(
        ~cleaning.user_drop_rules()["no_name"]
    )


def users_with_a_full_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw users whose ID is 36 characters long."""
    return read_input(spark, data_dir, "raw_users").where(
        ~cleaning.user_drop_rules()["bad_id"]
    )


def products_not_delisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw products, excluding known non-product entries."""
    return drop_rows(
        read_input(spark, data_dir, PRODUCTS.extract), PRODUCTS.exclusions()
    )


def cleaned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned user extract."""
    return cleaning.clean_users(read_input(spark, data_dir, "raw_users"))


def cleaned_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned card extract."""
    return cleaning.clean_cards(read_input(spark, data_dir, "raw_cards"))


def cleaned_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid store responses after cleaning, including retries and unexpected stores."""
    responses = deliveries.parse_store_responses(
        read_input(spark, data_dir, "store_responses")
    )
    return cleaning.clean_stores(responses.distinct())


def cleaned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned product extract."""
    return cleaning.clean_products(read_input(spark, data_dir, "raw_products"))


def cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned order extract."""
    return cleaning.clean_orders(read_input(spark, data_dir, "raw_orders"))


def cleaned_sale_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sale time extract."""
    return cleaning.clean_sale_times(read_input(spark, data_dir, "raw_sale_times"))


def products_with_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned products with their status converted to a ``still_available`` flag."""
    renamed = cleaned_products(spark, data_dir).withColumnRenamed(
        "removed", "still_available"
    )
    return apply_rules(renamed, still_available=[availability_flag])


def products_with_weight_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned products with their shipping ``weight_class`` added."""
    products = cleaned_products(spark, data_dir)
    return products.withColumn("weight_class", weight_class(F.col("weight")))


def sale_times_with_a_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed sale times with a non-null key, before deduplication."""
    return SALE_TIMES.typed_rows(read_input(spark, data_dir, SALE_TIMES.extract))


def orders_with_final_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders cast to their warehouse types; uncastable values become null."""
    return cast_orders(read_input(spark, data_dir, "raw_orders"))


def orders_with_repaired_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's date key, with orphan keys nulled and kept in a separate column."""
    valid_keys = SALE_TIMES.keys(read_input(spark, data_dir, SALE_TIMES.extract))
    orders = cast_orders(read_input(spark, data_dir, "raw_orders"))
    repaired = nullify_orphan_keys(
        orders, valid_keys, SALE_TIMES.key, unmatched_column_name(SALE_TIMES)
    )
    return repaired.select("level_0", SALE_TIMES.key, unmatched_column_name(SALE_TIMES))
