"""Revenue reports by weekday, month and year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import date_from_parts
from tillstar.functions.numbers import ratio, round_money
from tillstar.operators.ordering import top_n_per_group
from tillstar.plans.star import StarSchema, StarSource, open_star


def basket_revenue_with_sale_times(star: StarSchema, *store_columns: str) -> DataFrame:
    """Return the sale time and exact known-product ``revenue`` per basket and ``store_columns``.

    The sale time dimension is nearly as large as the orders table. Pre-aggregating by basket
    leaves about one row per key on both sides of the join, which avoids skew.
    """
    orders = (
        star.with_store(star.orders, *store_columns) if store_columns else star.orders
    )
    return (
        star.with_revenue(orders)
        .groupBy("date_uuid", *store_columns)
        .agg(F.sum("revenue").alias("revenue"))
        .join(star.sale_times, "date_uuid")
    )


def monthly_revenue(star: StarSchema) -> DataFrame:
    """Return exact ``revenue`` per year and month for orders with a known product and sale time."""
    by_month = basket_revenue_with_sale_times(star).groupBy("sale_year", "sale_month")
    return by_month.agg(F.sum("revenue").alias("revenue"))


def sales_by_month(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return revenue per calendar month across all years, highest first."""
    return (
        monthly_revenue(open_star(spark, source))
        .groupBy("sale_month")
        .agg(round_money(F.sum("revenue")).alias("total_sales"))
        .orderBy(F.desc("total_sales"), F.asc_nulls_last("sale_month"))
    )


def best_month_per_year(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each year's top month by revenue, highest first. Ties go to the earlier month."""
    monthly_totals = monthly_revenue(open_star(spark, source))
    return (
        top_n_per_group(monthly_totals, ["sale_year"], _month_ranking_order(), 1)
        .select(
            "sale_year",
            "sale_month",
            round_money(F.col("revenue")).alias("total_sales"),
        )
        .orderBy(F.desc("total_sales"), F.asc_nulls_last("sale_year"))
    )


def monthly_sales_growth(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return monthly revenue with its year-to-date total and year-over-year ratio."""
    monthly_totals = monthly_revenue(open_star(spark, source)).where(
        F.isnotnull("sale_year") & F.col("sale_month").between(1, 12)
    )
    ytd_window = Window.partitionBy("sale_year").orderBy("sale_month")
    prior_year_window = (
        Window.partitionBy("sale_month")
        .orderBy(F.col("sale_year").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    return monthly_totals.select(
        "sale_year",
        "sale_month",
        round_money(F.col("revenue")).alias("revenue"),
        round_money(F.sum("revenue").over(ytd_window)).alias("year_to_date"),
        ratio(F.col("revenue"), F.max("revenue").over(prior_year_window)).alias(
            "growth_ratio"
        ),
    )


def rank_months_by_sales(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each month's revenue and its revenue rank (``place``) within the year."""
    monthly_totals = monthly_revenue(open_star(spark, source))
    rank_window = Window.partitionBy("sale_year").orderBy(*_month_ranking_order())
    return monthly_totals.select(
        "sale_year",
        "sale_month",
        round_money(F.col("revenue")).alias("total_sales"),
        F.row_number().over(rank_window).alias("place"),
    )


def sales_by_weekday(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return basket count and revenue per weekday (1 for Monday, null for an invalid date)."""
    sale_date = date_from_parts(
        F.col("sale_year"), F.col("sale_month"), F.col("sale_day")
    )
    return (
        basket_revenue_with_sale_times(open_star(spark, source))
        .groupBy((F.weekday(sale_date) + 1).alias("weekday"))
        .agg(
            F.count("*").alias("baskets"),
            round_money(F.sum("revenue")).alias("revenue"),
        )
    )


def sales_by_year_and_country(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return revenue per year and store country."""
    return (
        basket_revenue_with_sale_times(open_star(spark, source), "country_code")
        .groupBy("sale_year", "country_code")
        .agg(round_money(F.sum("revenue")).alias("revenue"))
    )


def _month_ranking_order() -> list[Column]:
    return [F.desc("revenue"), F.asc_nulls_last("sale_month")]
