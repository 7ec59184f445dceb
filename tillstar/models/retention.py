"""Predict the probability that an existing customer makes a repeat purchase in a given year."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.models.saving import save_model
from tillstar.plans.star import StarSchema, StarSource, open_star
from tillstar.sources.storage import materialize

_FEATURE_COUNT = 6


def count_yearly_orders(star: StarSchema) -> DataFrame:
    """Count ``order_rows`` per known customer and ``sale_year``."""
    yearly_counts = (
        star.with_sale_time(star.orders, "sale_year")
        .where(F.isnotnull("sale_year"))
        .groupBy("user_uuid", "sale_year")
        .agg(F.count("*").alias("order_rows"))
    )
    return yearly_counts.join(star.users.select("user_uuid"), "user_uuid")


def score_repeat_purchase(
    activity: DataFrame, year: int, model: LogisticRegressionModel | str
) -> DataFrame:
    """Score repeat-purchase ``probability`` in ``year`` from ``count_yearly_orders`` output."""
    model = LogisticRegressionModel.load(model) if isinstance(model, str) else model
    return model.transform(_build_customer_features(activity, year)).select(
        "user_uuid",
        "earlier_orders",
        F.col("bought").alias(f"bought_in_{year}"),
        F.get(vector_to_array(F.col("probability")), 1).alias("probability"),
    )


def predict_repeat_purchase(
    spark: SparkSession,
    source: StarSource,
    year: int = 2023,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the prediction and actual outcome in ``year`` for each customer with prior orders.

    A logistic regression is trained on the previous year's repeat purchases, with features as of
    that year's start. No data from ``year`` or later leaks into the model or its features.
    """
    activity = materialize(count_yearly_orders(open_star(spark, source)))
    examples = _build_customer_features(
        activity.where(F.col("sale_year") < year), year - 1
    ).select("features", F.col("bought").cast("double").alias("label"))
    # One all-zero example per class acts as a prior, so a short history gives a probability of 0.5.
    prior = spark.range(2, numPartitions=1).select(
        array_to_vector(F.lit([0.0] * _FEATURE_COUNT)), F.col("id").cast("double")
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(
        examples.union(prior)
    )
    save_model(spark, model, model_dir)
    return score_repeat_purchase(activity, year, model)


def _build_customer_features(activity: DataFrame, year: int) -> DataFrame:
    """Build customer features as of the start of ``year``, and that year's ``bought`` label."""
    years_ago = year - F.col("sale_year").cast("bigint")
    is_prior_year = years_ago > 0

    def count_orders(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("order_rows")).otherwise(0))

    order_age = F.when(is_prior_year, years_ago)
    features = F.array(
        F.log1p(count_orders(is_prior_year)),
        F.log1p(count_orders(years_ago == 1)),
        F.log1p(count_orders(years_ago == 2)),
        F.log(F.min(order_age)),
        F.log(F.max(order_age)),
        F.count_if(is_prior_year) / F.max(order_age),
    )
    return (
        activity.groupBy("user_uuid")
        .agg(
            count_orders(is_prior_year).alias("earlier_orders"),
            F.bool_or(years_ago == 0).alias("bought"),
            features.alias("features"),
        )
        .where(F.col("earlier_orders") > 0)
        .withColumn("features", array_to_vector(F.col("features")))
    )
