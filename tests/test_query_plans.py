"""Test the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_final_plan, get_physical_plan
from tillstar.jobs import discover_jobs
from tillstar.operators.duplicates import flag_duplicates, get_latest_per_key
from tillstar.operators.joins import lookup_join
from tillstar.plans import cleaning
from tillstar.plans.build import build_star_schema
from tillstar.plans.dimensions import DIMENSIONS
from tillstar.plans.star import PublishedStar
from tillstar.reports import channels, months, products
from tillstar.sources.deliveries import unpack_product_files
from tillstar.sources.inputs import read_input

REPORT_JOBS = [
    job
    for job in discover_jobs().values()
    if job.__module__.startswith("tillstar.reports") and "source" in job.__annotations__
]

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    return spark.range(90_000, numPartitions=8).select(
        "id", key, F.xxhash64("id").alias("load")
    )


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.table)
def test_cleaning_has_no_shuffle_or_python_udf(spark, sample, dimension):
    plan = get_physical_plan(
        dimension.clean(read_input(spark, sample, dimension.extract))
    )
    assert not re.search("Exchange|Python", plan)


@pytest.mark.parametrize("report", REPORT_JOBS, ids=lambda report: report.__name__)
def test_report_has_no_forced_broadcast_cross_join_or_python_udf(
    spark, settings, sample, report
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Broadcast|Cartesian|Python", get_physical_plan(report(spark, sample))
    )


def test_report_prunes_unused_columns(spark, sample):
    plan = get_physical_plan(channels.online_vs_offline(spark, sample))
    assert "ReadSchema: struct<store_code:string,product_quantity:bigint>" in plan
    assert "opening_date" not in plan


def test_monthly_report_shuffles_sale_times_once(spark, settings, sample):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(months.sales_by_month(spark, sample))
    assert (
        len(re.findall(r"Exchange hashpartitioning\((?:coalesce\()?date_uuid", plan))
        == 2
    )


def test_both_monthly_reports_reuse_cached_monthly_revenue(spark, warehouse, sample):
    build_star_schema(spark, sample, warehouse.root.uri)
    star = PublishedStar(warehouse)
    cached_df = months.monthly_revenue(star).persist()
    try:
        for report in (months.sales_by_month, months.best_month_per_year):
            assert "InMemoryTableScan" in get_physical_plan(report(spark, star))
    finally:
        cached_df.unpersist()


def test_top_n_applies_partial_limit_before_shuffle(spark, sample):
    plan = get_physical_plan(products.top_products_per_country(spark, sample))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_filters_do_not_duplicate_csv_parsing(spark, sample):
    records_df = unpack_product_files(read_input(spark, sample, "product_files")).rows
    plan = get_physical_plan(cleaning.clean_products(records_df))
    assert plan.count("regexp_extract_all(file_text") == 1
    assert plan.count("split(raw_text") == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition_between_aggregations(
    spark, settings, skewed, how
):
    settings(LARGE_DATA_CONF)
    dimension_df = get_latest_per_key(
        spark.range(50).selectExpr("id AS key", "id AS n"), ["key"], ["n"]
    )
    joined_df = lookup_join(skewed, dimension_df, "key", how)
    aggregated_df = joined_df.groupBy("key").agg(
        F.max(F.xxhash64(*joined_df.columns)).alias("digest")
    )
    assert "skew=true" in get_final_plan(aggregated_df.where("digest = 0"))


def test_flag_duplicates_splits_skewed_partition(settings, skewed):
    settings(LARGE_DATA_CONF)
    flagged_df = flag_duplicates(skewed, ["key"], "id")
    assert "skew=true" in get_final_plan(
        flagged_df.agg(F.max("load"), F.max("group_size"))
    )
