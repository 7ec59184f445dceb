"""Previews of each cleaning rule applied to a column it targets.

A preview returns each distinct raw value (``cell``), its row count (``cells``) and the rule's
output (``result``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import dates, identifiers, numbers, retail, text
from tillstar.operators.rows import Rule, ruled_column
from tillstar.plans import cleaning
from tillstar.sources.deliveries import parse_store_responses
from tillstar.sources.inputs import read_input


def preview_rules(df: DataFrame, column: str, *rules: Rule) -> DataFrame:
    """Apply ``rules`` in order to each distinct value of ``column``."""
    value_counts_df = df.groupBy(F.col(column).alias("cell")).agg(
        F.count("*").alias("cells")
    )
    return value_counts_df.withColumn("result", ruled_column("cell", *rules))


def preview_missing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview first names with the sentinel string NULL converted to null."""
    return preview_rules(
        read_input(spark, data_dir, "raw_users"), "first_name", text.null_sentinels
    )


def preview_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview customer country codes with known typos corrected."""
    users_df = read_input(spark, data_dir, "raw_users")
    return preview_rules(users_df, "country_code", cleaning.correct_country)


def preview_join_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview customer join dates parsed from any supported format."""
    return preview_rules(
        read_input(spark, data_dir, "raw_users"), "join_date", dates.parse_date
    )


def preview_phone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview phone numbers normalized to national digits, per country since the rule varies."""
    country = cleaning.correct_country(F.col("country_code")).alias("country_code")
    return (
        read_input(spark, data_dir, "raw_users")
        .groupBy(country, F.col("phone_number").alias("cell"))
        .agg(F.count("*").alias("cells"))
        .withColumn(
            "result", identifiers.normalize_phone(F.col("cell"), F.col("country_code"))
        )
    )


def preview_card_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview card numbers with non-digit characters removed."""
    return preview_rules(
        read_input(spark, data_dir, "raw_cards"), "card_number", text.digits_only
    )


def preview_placeholder_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview store localities with values containing a placeholder such as N/A set to null."""
    return preview_rules(
        _read_stores(spark, data_dir), "locality", text.null_if_contains
    )


def preview_filled_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview store localities as shown in reports, with all missing values filled with N/A."""
    return preview_rules(
        _read_stores(spark, data_dir),
        "locality",
        text.null_placeholders,
        text.fill_null,
    )


def preview_blank_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview store addresses with blank values set to null."""
    return preview_rules(_read_stores(spark, data_dir), "address", text.null_blank)


def preview_one_line_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview store addresses flattened to a single line."""
    return preview_rules(_read_stores(spark, data_dir), "address", text.flatten_address)


def preview_street_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview store addresses flattened to a single line with the town removed."""
    stores_df = _read_stores(spark, data_dir)
    return preview_rules(
        stores_df, "address", text.flatten_address, text.drop_last_segment
    )


def preview_continents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview store continents with the erroneous prefix removed."""
    return preview_rules(
        _read_stores(spark, data_dir), "continent", cleaning.correct_continent
    )


def preview_longitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview store longitudes cast to numbers."""
    return preview_rules(
        _read_stores(spark, data_dir), "longitude", numbers.coerce_number
    )


def preview_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the sales channel derived from each store type."""
    return preview_rules(
        _read_stores(spark, data_dir), "store_type", retail.sales_channel
    )


def preview_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview product categories with junk values set to null."""
    return preview_rules(
        read_input(spark, data_dir, "raw_products"), "category", text.null_junk
    )


def preview_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview prices with the currency symbol removed."""
    products_df = read_input(spark, data_dir, "raw_products")
    return preview_rules(products_df, "product_price", numbers.strip_currency)


def preview_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview weights converted to kilograms."""
    products_df = read_input(spark, data_dir, "raw_products")
    return preview_rules(products_df, "weight", retail.weight_to_kg, numbers.as_double)


def preview_weight_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the shipping weight class derived from each weight."""
    products_df = read_input(spark, data_dir, "raw_products")
    return preview_rules(
        products_df, "weight", retail.weight_to_kg, retail.weight_class
    )


def preview_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the availability flag derived from each product status."""
    return preview_rules(
        read_input(spark, data_dir, "raw_products"), "removed", retail.availability_flag
    )


def preview_sale_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview times of day after validation and zero-padding."""
    return preview_rules(
        read_input(spark, data_dir, "raw_sale_times"), "sale_time", dates.parse_time
    )


def preview_sale_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview sale months parsed as integers."""
    sale_times_df = read_input(spark, data_dir, "raw_sale_times")
    return preview_rules(sale_times_df, "sale_month", dates.parse_date_part)


def preview_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the orders' user UUIDs normalized for use as join keys."""
    orders_df = read_input(spark, data_dir, "raw_orders")
    return preview_rules(orders_df, "user_uuid", identifiers.canonical_uuid)


def _read_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_store_responses(read_input(spark, data_dir, "store_responses"))
