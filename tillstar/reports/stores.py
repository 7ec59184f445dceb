"""Store location, staffing and performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.numbers import round_money, divide_and_round
from tillstar.plans.star import StarSource, open_star


def stores_by_country(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count the stores in each country, including the web store."""
    stores = open_star(spark, source).stores
    return stores.groupBy("country_code").agg(F.count("*").alias("total_no_stores"))


def top_localities(
    spark: SparkSession, source: StarSource, min_stores: int = 10
) -> DataFrame:
    """Return localities with at least ``min_stores`` stores, sorted by descending store count."""
    return (
        open_star(spark, source)
        .stores.groupBy("locality")
        .agg(F.count("*").alias("total_no_stores"))
        .where(F.col("total_no_stores") >= min_stores)
        .orderBy(F.desc("total_no_stores"), "locality")
    )


def staff_by_country(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the staff headcount in each country."""
    stores = open_star(spark, source).stores
    return stores.groupBy("country_code").agg(
        F.sum("staff_numbers").alias("staff_headcount")
    )


def store_sales_per_employee(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each store's revenue per employee and its rank (``place``) within its country.

    Ties share a rank. Both values are null for stores with a null or zero headcount.
    """
    star = open_star(spark, source)
    sales = (
        star.product_sales(star.orders, "store_code")
        .groupBy("store_code")
        .agg(F.sum("revenue").alias("revenue"))
    )
    revenue = F.coalesce("revenue", F.lit(0))
    headcount = F.col("staff_numbers").cast("int")
    store_metrics = star.stores.join(sales, "store_code", "left").select(
        "store_code",
        "country_code",
        headcount.alias("staff"),
        round_money(revenue).alias("revenue"),
        divide_and_round(revenue, headcount).alias("revenue_per_employee"),
    )
    # This window has one row per store, so its partitions do not grow with sales volume.
    country_window = Window.partitionBy("country_code").orderBy(
        F.desc("revenue_per_employee")
    )
    return store_metrics.withColumn(
        "place",
        F.when(F.isnotnull("revenue_per_employee"), F.rank().over(country_window)),
    )


def units_by_locality(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return units sold and the number of stores with sales in each locality."""
    star = open_star(spark, source)
    store_units = star.orders.groupBy("store_code").agg(
        F.sum("product_quantity").alias("units")
    )
    return (
        store_units.join(star.stores, "store_code")
        .groupBy("locality")
        .agg(F.count("*").alias("selling_stores"), F.sum("units").alias("units"))
    )


def average_basket_value(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each store's basket count, revenue and average basket value."""
    star = open_star(spark, source)
    order_lines = star.with_revenue(star.orders.dropna(subset="date_uuid"))
    revenue = F.sum("revenue")
    basket_count = F.count_distinct("date_uuid")
    store_metrics = order_lines.groupBy("store_code").agg(
        basket_count.alias("baskets"),
        round_money(revenue).alias("revenue"),
        divide_and_round(revenue, basket_count).alias("basket_value"),
    )
    return star.with_store(store_metrics)


def store_assortments(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the distinct product categories sold by each store."""
    star = open_star(spark, source)
    sales = (
        star.with_product(star.orders, "category")
        .select("store_code", "category")
        .dropna()
    )
    return star.with_store(sales.distinct())
