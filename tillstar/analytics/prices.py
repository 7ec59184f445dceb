"""Price history derived from the dated catalogue files.

The star schema stores only each product's current price, so repricing a product changes historical
revenue. These jobs report price changes and their revenue impact. A price is effective from its
file's delivery time until the next valid price; before the first one, the extract's price applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.numbers import as_smallint, round_money
from tillstar.functions.retail import line_revenue
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import SortedSlices, as_of_join
from tillstar.plans.dimensions import PRODUCTS
from tillstar.plans.star import open_star
from tillstar.sources.deliveries import PRODUCT_FILES, filter_new_orders
from tillstar.sources.inputs import read_input
from tillstar.sources.storage import materialize


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product price change. ``old_price`` is null if there was no previous price."""
    prices = SortedSlices.cut(
        _read_listed_prices(spark, data_dir), ["product_code"], ["changed_at"]
    )
    with_previous_price = prices.with_previous("previous", F.col("new_price")).rows()
    return (
        open_star(spark, data_dir)
        .with_product(with_previous_price, "product_price", how="left")
        .withColumn("old_price", F.coalesce("previous", "product_price"))
        .where(~F.col("new_price").eqNullSafe(F.col("old_price")))
        .select("product_code", "changed_at", "old_price", "new_price")
    )


def revenue_at_historic_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue from new orders at both point-in-time and latest prices."""
    quantity = as_smallint(F.col("product_quantity")).alias("quantity")
    orders = (
        filter_new_orders(read_input(spark, data_dir, "order_feed"))
        .select("change_id", "changed_at", "product_code", quantity)
        .distinct()
    )
    prices = materialize(_read_listed_prices(spark, data_dir))
    totals_by_price = (
        as_of_join(orders, prices, "product_code", "changed_at")
        .groupBy(
            F.col("changed_at").cast("date").alias("sale_date"),
            "product_code",
            "new_price",
        )
        .agg(F.count("*").alias("order_rows"), F.sum("quantity").alias("units"))
    )
    latest = prices.groupBy("product_code").agg(
        F.max_by("new_price", "changed_at").alias("latest")
    )
    with_latest_price = lookup_join(totals_by_price, latest, "product_code", "left")

    def sum_revenue(price_col: str) -> Column:
        return round_money(
            F.sum(line_revenue(F.col("units"), F.coalesce(price_col, "product_price")))
        )

    return (
        open_star(spark, data_dir)
        .with_product(with_latest_price, "product_price", how="left")
        .groupBy("sale_date")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            sum_revenue("new_price").alias("revenue"),
            sum_revenue("latest").alias("revenue_at_latest_prices"),
        )
    )


def _read_listed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    records = PRODUCT_FILES.unpack(
        read_input(spark, data_dir, PRODUCT_FILES.source)
    ).rows
    priced_products = PRODUCTS.typed_rows(records).where(F.isnotnull("product_price"))
    return priced_products.groupBy(
        "product_code", F.col("delivered_at").alias("changed_at")
    ).agg(F.max_by("product_price", F.struct(*PRODUCT_FILES.place)).alias("new_price"))
