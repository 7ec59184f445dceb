"""Market basket analysis: products frequently bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.cooccurrence import find_frequent_pairs
from tillstar.operators.joins import lookup_join
from tillstar.plans.star import StarSource, open_star
from tillstar.sources.storage import materialize


def products_bought_together(
    spark: SparkSession, source: StarSource, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` sales.

    ``lift`` is the ratio of observed co-occurrences to the number expected under independence.
    """
    star = open_star(spark, source)
    basket_items = materialize(
        star.with_product(star.orders)
        .select(F.col("date_uuid").alias("basket"), F.col("product_code").alias("item"))
        .dropna()
        .distinct()
    )
    frequent_items = (
        basket_items.groupBy("item").count().where(F.col("count") >= min_baskets)
    )
    pairs = find_frequent_pairs(basket_items, min_baskets)
    pairs = lookup_join(pairs, frequent_items.toDF("item_a", "with_a"), "item_a")
    pairs = lookup_join(pairs, frequent_items.toDF("item_b", "with_b"), "item_b")

    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    pair_count = F.col("baskets").cast("double")
    item_a_count = F.col("with_a").cast("double")
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        "baskets",
        (pair_count * total_baskets / (item_a_count * F.col("with_b"))).alias("lift"),
    )
