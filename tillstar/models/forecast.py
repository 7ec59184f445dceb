"""Forecast a year's monthly order counts per channel from prior years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.plans.star import StarSource, open_star
from tillstar.sources.storage import materialize

# Weight of each year relative to the following year. There is no lookback cutoff.
YEARLY_DECAY = 0.7
# Fraction of the historical yearly growth that is expected to continue.
TREND_DAMPING = 0.5


def forecast_monthly_sales(
    spark: SparkSession, source: StarSource, year: int = 2023
) -> DataFrame:
    """Return forecast and actual monthly orders in ``year`` for each channel with prior sales.

    The forecast is the latest year's volume plus a damped linear trend, allocated to months by
    the channel's seasonality. Trend and seasonality use all prior years with exponentially
    decaying weights, so an outlier date far in the past has little effect.
    """
    star = open_star(spark, source)
    baskets = (
        star.with_store(star.orders, "channel").groupBy("date_uuid", "channel").count()
    )
    monthly = materialize(
        baskets.join(star.sale_times, "date_uuid")
        .where(F.col("sale_month").between(1, 12) & (F.col("sale_year") <= year))
        .groupBy("channel", "sale_year", "sale_month")
        .agg(F.sum("count").alias("orders"))
    )
    last_year = F.max("sale_year").over(Window.partitionBy("channel")).cast("double")
    history = monthly.where(F.col("sale_year") < year).withColumn(
        "age", last_year - F.col("sale_year")
    )
    age, orders = F.col("age"), F.col("orders")

    covariance = _decay_weighted_mean(age * orders) - _decay_weighted_mean(
        age
    ) * _decay_weighted_mean(orders)
    variance = _decay_weighted_mean(age * age) - _decay_weighted_mean(age) ** 2
    growth = -F.zeroifnull(F.try_divide(covariance, variance))
    next_volume = F.greatest(F.min_by(orders, age) + growth * TREND_DAMPING, F.lit(0.0))
    yearly = history.groupBy("channel", "age").agg(F.sum(orders).alias("orders"))
    channels = yearly.groupBy("channel").agg(
        (next_volume / _decay_weighted_sum(orders)).alias("scale")
    )

    keys = ["channel", "sale_month"]
    seasonality = history.groupBy(*keys).agg(
        _decay_weighted_sum(orders).alias("faded_orders")
    )
    actuals = monthly.where(F.col("sale_year") == year)
    return (
        channels.withColumn("sale_month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .join(seasonality, keys, "left")
        .join(actuals, keys, "left")
        .select(
            *keys,
            F.zeroifnull(orders).alias("actual_orders"),
            (F.col("scale") * F.zeroifnull("faded_orders")).alias("forecast_orders"),
        )
    )


def _decay_weighted_sum(value: Column) -> Column:
    return F.sum(F.pow(YEARLY_DECAY, "age") * value)


def _decay_weighted_mean(value: Column) -> Column:
    return _decay_weighted_sum(value) / _decay_weighted_sum(F.lit(1))
