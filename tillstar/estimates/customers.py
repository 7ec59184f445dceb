"""Approximate distinct customer counts from mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans.star import StarSource, open_star
from tillstar.sources.warehouse import Warehouse

SKETCH_TABLE = "customer_sketches"

# 2^14 registers: a standard error of 0.8% in at most 16 kB.
SKETCH_PRECISION = 14


def approx_customers_by_country_year(
    spark: SparkSession, source: StarSource, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers per country and year; a null year marks the all-years rollup.

    The yearly sketches are saved for use by ``customers_between``.
    """
    star = open_star(spark, source)
    orders = star.with_sale_time(
        star.with_store(star.orders, "country_code"), "sale_year"
    )
    yearly_sketches = (
        orders.where(F.isnotnull("sale_year"))
        .groupBy("country_code", "sale_year")
        .agg(
            F.count("*").alias("order_rows"),
            F.hll_sketch_agg("user_uuid", SKETCH_PRECISION).alias("sketch"),
        )
    )
    stored = Warehouse(spark, warehouse_dir).replace(SKETCH_TABLE, yearly_sketches)
    levels = [["country_code", "sale_year"], ["country_code"]]
    return stored.groupingSets(levels, "country_code", "sale_year").agg(
        *_sketch_merge_aggregates()
    )


def customers_between(
    spark: SparkSession, warehouse_dir: str, first_year: int, last_year: int
) -> DataFrame:
    """Estimate distinct customers per country over a range of years using only stored sketches."""
    sketches = Warehouse(spark, warehouse_dir).read(SKETCH_TABLE)
    in_range = sketches.where(F.col("sale_year").between(first_year, last_year))
    return in_range.groupBy("country_code").agg(*_sketch_merge_aggregates())


def _sketch_merge_aggregates() -> tuple[Column, Column]:
    return (
        F.sum("order_rows").alias("order_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
    )
