"""Audits for orders that are excluded from reports or inconsistent with their dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import (
    date_from_parts,
    expiry_month_number,
    absolute_month_index,
)
from tillstar.functions.identifiers import is_uuid
from tillstar.functions.numbers import round_money
from tillstar.functions.retail import line_revenue
from tillstar.operators.joins import lookup_join, find_orphan_rows
from tillstar.operators.rows import with_column_computed_once
from tillstar.plans.dimensions import ORDERS_EXTRACT, SALE_TIMES
from tillstar.plans.star import StarSource, open_star
from tillstar.sources.inputs import read_input


def orders_without_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders with no matching sale time, which monthly and yearly reports exclude.

    ``reason`` indicates whether the ``date_uuid`` is missing, malformed or unknown.
    """
    valid_keys = SALE_TIMES.keys(read_input(spark, data_dir, SALE_TIMES.extract)).toDF(
        "sale"
    )
    orders = read_input(spark, data_dir, ORDERS_EXTRACT).withColumn(
        "sale", F.lower("date_uuid")
    )
    well_formed = is_uuid(F.col("date_uuid"))
    reason = (
        F.when(well_formed, "unknown")
        .when(~well_formed, "malformed")
        .otherwise("missing")
    )
    return lookup_join(orders, valid_keys, "sale", "left_anti").select(
        "level_0",
        "date_uuid",
        "store_code",
        "product_code",
        "product_quantity",
        reason.alias("reason"),
    )


def reconcile_report_totals(spark: SparkSession, source: StarSource) -> DataFrame:
    """Aggregate all orders by which dimensions they match, to explain why report totals differ."""
    star = open_star(spark, source)
    flags = ["has_store", "has_product", "has_time"]
    has_store, has_product, has_time = (F.lit(True).alias(flag) for flag in flags)
    orders = lookup_join(
        star.orders, star.stores.select("store_code", has_store), "store_code", "left"
    )
    products = star.products.select("product_code", "product_price", has_product)
    amount = line_revenue(F.col("product_quantity"), F.col("product_price"))
    baskets = (
        lookup_join(orders, products, "product_code", "left")
        .groupBy("date_uuid", "has_store", "has_product")
        .agg(
            F.count("*").alias("order_rows"),
            F.sum("product_quantity").alias("units"),
            F.sum(amount).alias("revenue"),
        )
    )
    return (
        baskets.join(star.sale_times.select("date_uuid", has_time), "date_uuid", "left")
        .fillna(False, flags)
        .groupBy(*flags)
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.sum("units").alias("units"),
            round_money(F.sum("revenue")).alias("revenue"),
        )
    )


def orders_on_expired_cards(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the orders paid after the card's expiry month, ignoring unparseable expiry dates."""
    star = open_star(spark, source)
    orders_with_card = star.with_card(star.orders, "card_provider", "expiry_date")
    orders_with_time = star.with_sale_time(orders_with_card, "sale_year", "sale_month")
    sale_month_index = absolute_month_index(F.col("sale_year"), F.col("sale_month"))
    months_overdue = sale_month_index - expiry_month_number(F.col("expiry_date"))
    return (
        with_column_computed_once(orders_with_time, "months_overdue", months_overdue)
        .where(F.col("months_overdue") > 0)
        .select(
            "level_0",
            "card_number",
            "card_provider",
            "expiry_date",
            "sale_year",
            "sale_month",
            "months_overdue",
        )
    )


def orders_before_start_dates(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the orders dated before the user joined, the store opened or the product was added."""
    star = open_star(spark, source)
    sale_date = date_from_parts(
        F.col("sale_year"), F.col("sale_month"), F.col("sale_day")
    )
    sale_dates = star.sale_times.select("date_uuid", sale_date.alias("sale_date"))
    orders = star.with_store(star.orders, "opening_date", how="left")
    orders = star.with_product(orders, "date_added", how="left")
    orders = star.with_user(orders, "join_date", how="left")
    start_columns = ["join_date", "opening_date", "date_added"]
    return (
        lookup_join(orders, sale_dates, "date_uuid")
        .unpivot(["level_0", "sale_date"], start_columns, "start_column", "start_date")
        .where(F.col("start_date") > F.col("sale_date"))
        .select("level_0", "start_column", "sale_date", "start_date")
    )


def find_orders_with_unknown_users(
    spark: SparkSession, source: StarSource
) -> DataFrame:
    """Return the orders with a well-formed but unmatched user key, which repair sets to null."""
    star = open_star(spark, source)
    return find_orphan_rows(star.orders, star.users, "user_uuid").select(
        "level_0", "user_uuid"
    )


def find_orders_with_unknown_products(
    spark: SparkSession, source: StarSource
) -> DataFrame:
    """Return the orders with no matching product, which therefore contribute no revenue."""
    star = open_star(spark, source)
    orphan_orders = find_orphan_rows(star.orders, star.products, "product_code")
    return orphan_orders.select(
        "level_0", "store_code", "product_code", "product_quantity"
    )


def find_sale_times_without_orders(
    spark: SparkSession, source: StarSource
) -> DataFrame:
    """Return the sale times that no order references."""
    star = open_star(spark, source)
    referenced_keys = star.orders.select("date_uuid").distinct()
    return star.sale_times.join(referenced_keys, "date_uuid", "left_anti").select(
        *SALE_TIMES.columns
    )
