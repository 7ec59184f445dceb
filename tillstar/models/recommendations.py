"""Top-k product recommendations per customer.

The model assumes a customer picks a category by affinity, then a product by its popularity within
that category. Affinity is the customer's share of purchases per category, smoothed towards the
global share when the customer has few purchases.

Customers are not scored against the whole catalogue. If a customer bought n products in a category,
their top k unpurchased products are among its n + k most popular, and the same holds for the whole
catalogue. The candidate set therefore grows linearly with purchases, and the top k is still exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import SortedSlices, grand_total, top_n_per_group
from tillstar.operators.rows import expand_range
from tillstar.plans.star import StarSource, open_star
from tillstar.sources.storage import ScratchFolder
from tillstar.sources.warehouse import Warehouse

RECOMMENDATIONS_TABLE = "recommendations"

# The global category prior has the same weight as this many of the customer's own purchases.
PRIOR_PURCHASES = 6

_GLOBAL_SCOPE = "all"


def recommend_products(
    spark: SparkSession,
    source: StarSource,
    warehouse_dir: str | None = None,
    before_year: int = 2023,
    count: int = 5,
) -> DataFrame:
    """Write and return each customer's top ``count`` products among those only others bought.

    Only purchases from before ``before_year`` are used.
    """
    star = open_star(spark, source)
    history = star.with_sale_time(star.orders, "sale_year").where(
        F.col("sale_year") < before_year
    )
    user_products = history.select("user_uuid", "product_code").distinct()
    with ScratchFolder(spark) as scratch:
        purchases = scratch.hold(
            star.with_product(star.with_user(user_products), "category")
        )
        candidates = _generate_candidates(purchases, count, scratch)
        unseen = candidates.join(purchases, ["user_uuid", "product_code"], "left_anti")
        top_k = top_n_per_group(
            unseen, ["user_uuid"], [F.desc("score"), "product_code"], count
        )
        recommendations = top_k.select("user_uuid", "place", "product_code")
        return Warehouse(spark, warehouse_dir).replace(
            RECOMMENDATIONS_TABLE, recommendations
        )


def _explode_product_scopes() -> Column:
    """Explode a product into its ranking scopes: global, and its category if not null."""
    scopes = F.array(F.lit(_GLOBAL_SCOPE), F.concat(F.lit("category:"), "category"))
    return F.explode(F.array_compact(scopes)).alias("shelf")


def _generate_candidates(
    purchases: DataFrame, count: int, scratch: ScratchFolder
) -> DataFrame:
    """Return ``user_uuid``, ``product_code`` and ``score`` for each user's top-k candidates."""
    popularity = purchases.groupBy("product_code", "category").agg(
        F.count("*").alias("buyers")
    )
    scoped = popularity.select("product_code", "buyers", _explode_product_scopes())
    by_popularity = SortedSlices.cut(
        scoped, ["shelf"], [F.desc("buyers"), "product_code"], scratch
    )
    ranked = by_popularity.with_running_totals({"rank": F.lit(1)}).rows()
    scope_sales = (
        by_popularity.rows().groupBy("shelf").agg(F.sum("buyers").alias("sold"))
    )
    is_category = F.col("shelf") != _GLOBAL_SCOPE

    user_counts = (
        purchases.select("user_uuid", _explode_product_scopes())
        .groupBy("user_uuid", "shelf")
        .count()
    )
    global_share = F.col("sold") / grand_total(scope_sales.where(~is_category), "sold")
    affinity = 1 + F.col("count") / (PRIOR_PURCHASES * global_share)
    affinities = lookup_join(user_counts, scope_sales, "shelf").select(
        "user_uuid",
        "shelf",
        F.when(is_category, affinity).otherwise(1.0).alias("liking"),
        (F.col("count") + count).alias("depth"),
    )
    target_ranks = expand_range(affinities, "depth", "rank").withColumn(
        "rank", F.col("rank") + 1
    )
    return (
        lookup_join(target_ranks, ranked, ["shelf", "rank"])
        .groupBy("user_uuid", "product_code")
        .agg(F.max(F.col("liking") * F.col("buyers")).alias("score"))
    )
