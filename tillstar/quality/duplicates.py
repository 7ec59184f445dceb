"""Detect suspected duplicate rows. They are flagged for manual review, never removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.retail import weight_to_kg
from tillstar.operators.duplicates import flag_duplicates
from tillstar.operators.rows import union_by_name
from tillstar.plans.cleaning import clean_cards, clean_store_values
from tillstar.plans.constraints import find_null_or_duplicate_keys
from tillstar.sources.deliveries import unpack_card_pages
from tillstar.sources.inputs import read_input


def flag_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders with the same sale, user, card and product."""
    keys = ["date_uuid", "user_uuid", "card_number", "product_code"]
    flagged = flag_duplicates(
        read_input(spark, data_dir, "raw_orders"), keys, "level_0"
    )
    return flagged.select("level_0", "is_duplicate", "group_size", "first_row")


def flag_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products with the same name, category, code and normalised weight (500g = 0.5kg)."""
    products = read_input(spark, data_dir, "raw_products")
    normalised = products.withColumn("weight", weight_to_kg(F.col("weight")))
    keys = ["product_name", "category", "product_code", "weight"]
    flagged = flag_duplicates(normalised, keys, "row_index")
    return flagged.select("row_index", "is_duplicate", "group_size")


def flag_duplicate_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stores with the same cleaned address, locality and opening date."""
    stores = clean_store_values(read_input(spark, data_dir, "raw_stores"))
    flagged = flag_duplicates(
        stores, ["address", "locality", "opening_date"], "row_index"
    )
    return flagged.select("row_index", "is_duplicate", "group_size")


def flag_duplicate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cleaned card rows with the same number, expiry date and provider."""
    cards = clean_cards(read_input(spark, data_dir, "raw_cards"))
    flagged = flag_duplicates(
        cards, ["card_number", "expiry_date", "card_provider"], "row_index"
    )
    return flagged.select("row_index", "is_duplicate", "group_size")


def get_all_card_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records from the card extract and card pages, with source positions."""
    extract_cards = read_input(spark, data_dir, "raw_cards")
    page_cards = unpack_card_pages(read_input(spark, data_dir, "card_pages")).rows
    return clean_cards(union_by_name([extract_cards, page_cards]))


def find_duplicate_card_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card numbers that would violate the primary key in a union of all card records."""
    return find_null_or_duplicate_keys(
        get_all_card_records(spark, data_dir), F.col("card_number")
    )
