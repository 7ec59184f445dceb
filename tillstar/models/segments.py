"""Customer segmentation by purchase frequency, quantity and channel."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans.star import StarSchema, StarSource, open_star
from tillstar.sources.storage import materialize

SEED = 17
# Floating-point error can give a constant feature a standard deviation up to this value.
ZERO_VARIANCE_TOLERANCE = 1e-12


def customer_segments(
    spark: SparkSession, source: StarSource, num_segments: int = 5
) -> DataFrame:
    """Cluster customers with purchases in a known store using k-means.

    The features are log order row count, the web share of order rows, and log mean quantity, each
    scaled to unit variance.
    """
    profiles = materialize(_build_purchase_features(open_star(spark, source)))
    features = [F.log("order_rows"), F.col("web_share"), F.log("mean_quantity")]
    stddevs = [
        stddev or 0.0 for stddev in profiles.agg(*map(F.stddev_pop, features)).first()
    ]
    if max(stddevs) <= ZERO_VARIANCE_TOLERANCE:
        return profiles.withColumn("segment", F.lit(0))
    scaled = (
        feature / stddev
        for feature, stddev in zip(features, stddevs)
        if stddev > ZERO_VARIANCE_TOLERANCE
    )
    features_df = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    k_means = KMeans(
        k=num_segments, seed=SEED, maxIter=50, tol=0.005, predictionCol="segment"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def _build_purchase_features(star: StarSchema) -> DataFrame:
    quantity = F.col("product_quantity")
    profiles = (
        star.with_store(star.orders, "channel")
        .groupBy("user_uuid")
        .agg(
            F.count("*").alias("order_rows"),
            (F.count_if(F.col("channel") == "Web") / F.count("*")).alias("web_share"),
            F.coalesce(F.avg(F.when(quantity > 0, quantity)), F.lit(1.0)).alias(
                "mean_quantity"
            ),
        )
    )
    return profiles.join(star.users.select("user_uuid"), "user_uuid")
