"""Reports on the time between consecutive sales.

Sales in the same second are deduplicated, and gaps never span midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import (
    duration_parts,
    format_duration,
    mean_milliseconds,
    second_of_day,
    time_diff,
)
from tillstar.operators.gaps import gap_statistics, gaps_within_day
from tillstar.plans.star import StarSchema, StarSource, open_star

SALE_DATE_COLUMNS = ("sale_year", "sale_month", "sale_day")


def mean_sale_gap_by_period(star: StarSchema, *period_columns: str) -> DataFrame:
    """Return ``mean_gap_ms`` between consecutive sales, by year or by year and month.

    A day's gaps sum to the time between its first and last sale, so no sort is needed.
    """
    daily_gaps = (
        _select_sale_seconds(star)
        .distinct()
        .groupBy(*SALE_DATE_COLUMNS)
        .agg(
            (F.max("second") - F.min("second")).alias("seconds"),
            F.greatest(F.count("second") - 1, F.lit(0)).alias("gaps"),
        )
    )
    mean_gap_ms = mean_milliseconds(F.sum("seconds"), F.sum("gaps"))
    return daily_gaps.groupBy(*period_columns).agg(mean_gap_ms.alias("mean_gap_ms"))


def time_between_sales(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the company-wide mean time between sales per year, as a formatted duration."""
    return mean_sale_gap_by_period(open_star(spark, source), "sale_year").select(
        "sale_year",
        format_duration(F.col("mean_gap_ms")).alias("avg_time_between_sales"),
    )


def time_between_sales_per_store(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the mean and longest intraday gap between sales per store and year."""
    star = open_star(spark, source)
    store_sales = (
        star.with_store(star.orders).select("store_code", "date_uuid").distinct()
    )
    sale_times = _select_sale_seconds(star, "date_uuid").dropna()
    return (
        gaps_within_day(
            store_sales.join(sale_times, "date_uuid"),
            ["store_code", *SALE_DATE_COLUMNS],
            "second",
        )
        .groupBy("store_code", "sale_year")
        .agg(*gap_statistics())
    )


def time_between_sales_by_month(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the company-wide mean time between sales per month, in milliseconds."""
    return mean_sale_gap_by_period(open_star(spark, source), "sale_year", "sale_month")


def gaps_between_sales(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each ``second`` of a day with a sale, and the company-wide ``gap`` to the next."""
    sale_times = _select_sale_seconds(open_star(spark, source)).dropna(subset="second")
    return gaps_within_day(sale_times, SALE_DATE_COLUMNS, "second")


def longest_sale_gap_per_year(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each year's longest company-wide intraday sale gap, as a formatted duration."""
    max_gaps = (
        gaps_between_sales(spark, source)
        .groupBy("sale_year")
        .agg(F.max("gap").alias("gap"))
    )
    return max_gaps.select(
        "sale_year", format_duration(F.col("gap") * 1000).alias("longest_lull")
    )


def trading_hours(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each day's first and last sale time, and the seconds between them."""
    return (
        open_star(spark, source)
        .sale_times.groupBy(*SALE_DATE_COLUMNS)
        .agg(
            F.min("sale_time").alias("first_sale"),
            F.max("sale_time").alias("last_sale"),
        )
        .withColumn(
            "trading_seconds", time_diff(F.col("last_sale"), F.col("first_sale"))
        )
    )


def mean_trading_day_duration(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the mean time from a day's first sale to its last per year, split into time units."""
    mean_ms = mean_milliseconds(F.sum("trading_seconds"), F.count("trading_seconds"))
    yearly_means = (
        trading_hours(spark, source).groupBy("sale_year").agg(mean_ms.alias("mean"))
    )
    return yearly_means.withColumns(duration_parts(F.col("mean"))).drop("mean")


def _select_sale_seconds(star: StarSchema, *columns: str) -> DataFrame:
    second = second_of_day(F.col("sale_time")).alias("second")
    return star.sale_times.select(*columns, *SALE_DATE_COLUMNS, second)
