"""Approximate fact table queries: order value quantiles, best sellers and orphan sale keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.identifiers import canonical_uuid
from tillstar.operators.ordering import grand_total
from tillstar.operators.rows import with_column_computed_once
from tillstar.plans.dimensions import ORDERS_EXTRACT, SALE_TIMES
from tillstar.plans.star import StarSource, open_star
from tillstar.sources.inputs import read_input
from tillstar.sources.storage import materialize

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most about 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approx_order_value_quantiles(spark: SparkSession, source: StarSource) -> DataFrame:
    """Estimate the median and upper percentiles of order value per store type."""
    star = open_star(spark, source)
    orders = star.with_revenue(star.with_store(star.orders, "store_type"))
    order_value = F.col("revenue").cast("double")
    quantiles = F.percentile_approx(
        order_value, list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        orders.where(order_value.isNotNull())
        .groupBy("store_type")
        .agg(F.count("*").alias("value_count"), quantiles.alias("found"))
        .withColumns(
            {name: F.get("found", index) for index, name in enumerate(PERCENTILES)}
        )
        .drop("found")
    )


def approx_best_sellers(
    spark: SparkSession, source: StarSource, min_share: float = 0.002
) -> DataFrame:
    """Find frequently ordered product codes, including those missing from the product dimension.

    Returns every code in at least ``min_share`` of the order rows, and none below half that share.
    The first pass finds heavy-hitter candidates with a fixed number of counters; the second counts
    only those candidates.
    """
    codes = open_star(spark, source).orders.select("product_code").dropna()
    min_support = min_share / 2
    # freqItems returns at most 1 / min_support codes, regardless of catalogue size.
    (candidates,) = codes.stat.freqItems(["product_code"], min_support).first()
    code = F.col("product_code")
    candidate = F.when(code.isin(candidates), code).alias("product_code")
    counts = materialize(
        codes.groupBy(candidate).agg(F.count("*").alias("estimated_rows"))
    )
    return counts.withColumn("total_rows", grand_total(counts, "estimated_rows")).where(
        code.isNotNull() & (F.col("estimated_rows") > F.col("total_rows") * min_support)
    )


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find well-formed sale keys in the orders that have no matching sale time.

    Both tables are reduced to one row per 64-bit key hash before the anti join, and the sale times
    side shuffles only the hash. Every returned key is an orphan with an exact row count; false
    negatives occur only on hash collisions.
    """
    key = canonical_uuid(F.col("date_uuid"))
    sale_times = read_input(spark, data_dir, SALE_TIMES.extract)
    known_hashes = sale_times.select(
        F.xxhash64(F.lower("date_uuid")).alias("hash")
    ).distinct()
    orders = with_column_computed_once(
        read_input(spark, data_dir, ORDERS_EXTRACT), "key", key
    )
    sales_by_hash = (
        orders.where(F.isnotnull("key"))
        .groupBy(F.xxhash64("key").alias("hash"))
        .agg(
            F.min("key").alias("date_uuid"),
            F.count("*").alias("order_rows"),
            (F.min(F.hash("key")) == F.max(F.hash("key"))).alias("is_one_key"),
        )
    )
    orphans = sales_by_hash.where("is_one_key").join(known_hashes, "hash", "left_anti")
    return orphans.select("date_uuid", "order_rows")
