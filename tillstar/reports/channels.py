"""Sales reports by channel, store type and country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.numbers import ratio, round_money, divide_and_round
from tillstar.operators.ordering import grand_total
from tillstar.plans.star import StarSchema, StarSource, open_star

DEFAULT_COUNTRY = "DE"


def online_vs_offline(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return order row counts and units sold for the web and for physical stores."""
    star = open_star(spark, source)
    store_totals = star.orders.groupBy("store_code").agg(
        F.sum("product_quantity").alias("units"), F.count("*").alias("order_rows")
    )
    return channel_totals(store_totals, star.stores)


def channel_totals(store_totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Sum ``units`` and ``order_rows`` by channel, excluding unknown stores."""
    return (
        store_totals.join(stores.select("store_code", "channel"), "store_code")
        .groupBy(F.col("channel").alias("store_types"))
        .agg(
            F.sum("units").alias("product_quantity_count"),
            F.sum("order_rows").alias("number_of_sales"),
        )
    )


def sales_share_by_store_type(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return revenue per store type and its percentage of the total, highest first."""
    return _sales_share(open_star(spark, source), "store_type")


def sales_share_by_country(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return revenue per store country and its percentage of the total, highest first."""
    return _sales_share(open_star(spark, source), "country_code")


def _sales_share(star: StarSchema, store_column: str) -> DataFrame:
    totals = star.revenue_by(store_column)
    revenue = F.col("revenue")
    return (
        totals.withColumn("overall", grand_total(totals, "revenue"))
        .select(
            store_column,
            round_money(revenue).alias("total_sales"),
            divide_and_round(revenue * 100, F.col("overall")).alias("percent_total"),
        )
        .orderBy(
            F.desc("percent_total"),
            F.desc("total_sales"),
            F.asc_nulls_last(store_column),
        )
    )


def country_sales_by_store_type(
    spark: SparkSession, source: StarSource, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return revenue per store type in the given country, lowest first."""
    return (
        open_star(spark, source)
        .revenue_in(country)
        .select(
            "country_code",
            "store_type",
            round_money(F.col("revenue")).alias("total_sales"),
        )
        .orderBy(F.asc_nulls_last("total_sales"), F.asc_nulls_last("store_type"))
    )


def sales_rollup(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return revenue per store, with subtotals by store type and country and a grand total.

    ``depth`` is the number of grouping columns for a row, which distinguishes a subtotal from a
    store whose own country or type is null.
    """
    star = open_star(spark, source)
    sums = [F.sum(name).alias(name) for name in ("order_rows", "revenue")]
    levels = ("country_code", "store_type", "store_code")
    store_totals = (
        star.product_sales(star.orders, "store_code").groupBy("store_code").agg(*sums)
    )
    # Spark's rollup returns no rows for empty input, so add a row to guarantee a grand total.
    placeholder_row = store_totals.limit(0).agg(F.count("*").alias("order_rows"))
    return (
        store_totals.join(star.stores.select(*levels), "store_code")
        .unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*levels)
        .agg((len(levels) - F.bit_count(F.grouping_id())).alias("depth"), *sums)
        .where((F.col("order_rows") > 0) | (F.col("depth") == 0))
        .select(
            "depth",
            *levels,
            "order_rows",
            round_money(F.col("revenue")).alias("revenue"),
        )
    )


def sales_by_time_period(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return sales volume by channel and time of day, with its share of the channel's orders."""
    star = open_star(spark, source)
    sums = [F.sum(name).alias(name) for name in ("order_rows", "baskets", "units")]
    baskets = (
        star.with_store(star.orders, "channel")
        .groupBy("date_uuid", "channel")
        .agg(
            F.count("*").alias("order_rows"),
            F.lit(1).alias("baskets"),
            F.sum("product_quantity").alias("units"),
        )
    )
    totals = (
        baskets.join(star.sale_times.select("date_uuid", "time_period"), "date_uuid")
        .groupBy("channel", "time_period")
        .agg(*sums)
    )
    # Each window partition is small: one row per time period.
    channel_total = F.sum("order_rows").over(Window.partitionBy("channel"))
    return totals.withColumn(
        "percent_of_channel", ratio(F.col("order_rows") * 100, channel_total)
    )


def cross_border_sales(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return order, customer and unit counts by customer country, store country and channel."""
    star = open_star(spark, source)
    customer_totals = (
        star.with_store(star.orders, "country_code", "channel")
        .groupBy("user_uuid", F.col("country_code").alias("store_country"), "channel")
        .agg(F.count("*").alias("order_rows"), F.sum("product_quantity").alias("units"))
    )
    user_countries = star.users.select(
        "user_uuid", F.col("country_code").alias("user_country")
    )
    return (
        customer_totals.join(user_countries, "user_uuid")
        .groupBy("user_country", "store_country", "channel")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.count("*").alias("customers"),
            F.sum("units").alias("units"),
        )
    )
