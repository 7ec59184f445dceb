"""Product sales, ranking and pricing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.numbers import ratio, round_money
from tillstar.operators.ordering import SortedSlices, grand_total, top_n_per_group
from tillstar.plans.star import StarSource, open_star

# ABC class thresholds: exclusive upper bounds on the revenue share of all higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def top_products_per_country(
    spark: SparkSession, source: StarSource, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue for each store country."""
    star = open_star(spark, source)
    sales = star.product_sales(
        star.with_store(star.orders, "country_code"), "country_code"
    )
    order_by = [F.desc("revenue"), "product_code"]
    ranked = top_n_per_group(
        sales.where(F.isnotnull("revenue")), ["country_code"], order_by, count
    )
    return ranked.select(
        "country_code",
        "place",
        "product_code",
        "product_name",
        "units",
        round_money(F.col("revenue")).alias("revenue"),
    )


def sales_by_weight_class(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return order rows, units and kilograms sold by weight class and sales channel."""
    star = open_star(spark, source)
    # Sum as a decimal so the total does not depend on the order of the additions.
    kilograms = (F.col("units") * F.col("weight")).cast("decimal(38,9)")
    return (
        star.product_sales(star.with_store(star.orders, "channel"), "channel")
        .groupBy("weight_class", "channel")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.sum("units").alias("units"),
            F.sum(kilograms).cast("double").alias("total_kg"),
        )
    )


def product_abc_classes(spark: SparkSession, source: StarSource) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    star = open_star(spark, source)
    revenue = F.col("revenue")
    sales = (
        star.product_sales(star.orders)
        .where(revenue > 0)
        .select("product_code", "revenue")
    )
    ranked = SortedSlices.cut(sales, [], [revenue.desc(), "product_code"])
    running_totals = ranked.with_running_totals(
        {"place": F.lit(1), "running": revenue}
    ).rows()
    total = F.col("total")
    preceding_revenue_x100 = (F.col("running") - revenue) * 100
    return running_totals.withColumn(
        "total", grand_total(ranked.rows(), "revenue")
    ).select(
        "product_code",
        round_money(revenue).alias("revenue"),
        "place",
        ratio(F.col("running"), total).alias("running_share"),
        F.when(preceding_revenue_x100 < total * CLASS_A_PERCENT, "A")
        .when(preceding_revenue_x100 < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def unsold_products(
    spark: SparkSession, source: StarSource, year: int = 2023
) -> DataFrame:
    """Return available products with no sales in ``year``, with the year they last sold."""
    star = open_star(spark, source)
    sales_history = (
        star.with_sale_time(star.orders, "sale_year", how="left")
        .groupBy("product_code")
        .agg(
            F.count("*").alias("order_rows"),
            F.max("sale_year").alias("last_sale_year"),
            F.bool_or(F.col("sale_year") == year).alias("sold"),
        )
    )
    return (
        star.products.where("still_available")
        .join(sales_history, "product_code", "left")
        .where(~F.col("sold").eqNullSafe(True))
        .select("product_code", "product_name", "order_rows", "last_sale_year")
        .fillna({"order_rows": 0})
    )


def order_values(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each order of a known product with its exact revenue, for reconciling totals."""
    star = open_star(spark, source)
    return star.with_revenue(star.orders).select(
        "level_0", "product_code", "product_quantity", "product_price", "revenue"
    )


def sales_by_category(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return units sold and revenue per product category."""
    star = open_star(spark, source)
    return (
        star.product_sales(star.orders)
        .groupBy("category")
        .agg(
            F.sum("units").alias("units"),
            round_money(F.sum("revenue")).alias("revenue"),
        )
    )


def best_product_per_category(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the top product by units sold in each category."""
    star = open_star(spark, source)
    order_by = [F.desc("units"), "product_code"]
    ranked = top_n_per_group(star.product_sales(star.orders), ["category"], order_by, 1)
    return ranked.select("category", "product_code", "product_name", "units")


def price_list(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return available products sorted by category, then by descending price, with nulls last."""
    return (
        open_star(spark, source)
        .products.where("still_available")
        .select("category", "product_price", "product_code", "product_name")
        .orderBy(
            F.asc_nulls_last("category"),
            F.desc_nulls_last("product_price"),
            "product_code",
        )
    )


def prices_per_kilogram(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the shelf-label price per kilogram for products with a price and a positive weight."""
    products = open_star(spark, source).products.where(F.col("weight") > 0)
    unit_price = ratio(F.col("product_price"), F.col("weight")).alias("price_per_kg")
    return products.select(
        "product_code", "product_price", "weight", unit_price
    ).dropna()
