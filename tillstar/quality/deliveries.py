"""Completeness and timeliness audits for the source systems."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import union_by_name
from tillstar.sources.deliveries import parse_crawl_counts, find_missing_stores
from tillstar.sources.inputs import read_input


def stores_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending store requests, each with its attempt count and latest HTTP status.

    A crawl with no store count yields only the count request, which has a null store number.
    """
    request_keys = ["crawl_id", "store_number"]
    responses = read_input(spark, data_dir, "store_responses")
    crawls = responses.select("crawl_id").distinct()
    crawls_without_count = crawls.join(
        parse_crawl_counts(responses), "crawl_id", "left_anti"
    )
    attempts = (
        responses.select("request_id", *request_keys, "http_status")
        .distinct()
        .groupBy(*request_keys)
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("http_status", "request_id").alias("last_status"),
        )
    )
    pending_requests = union_by_name(
        [find_missing_stores(responses), crawls_without_count]
    )
    return lookup_join(pending_requests, attempts, request_keys, "left").fillna(
        {"attempts": 0}
    )


def measure_feed_timeliness(
    spark: SparkSession, data_dir: str, late_after: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return daily counts of order changes, redeliveries and late arrivals, and the max delay."""
    changes = (
        read_input(spark, data_dir, "order_feed")
        .groupBy("change_id", "changed_at", "received_at")
        .agg((F.count("*") - 1).alias("redeliveries"))
    )
    changed_at = F.col("changed_at")
    received_at = F.col("received_at")
    due_at = changed_at + F.make_dt_interval(
        secs=F.lit(int(late_after.total_seconds()))
    )
    return changes.groupBy(changed_at.cast("date").alias("change_date")).agg(
        F.count("*").alias("changes"),
        F.sum("redeliveries").alias("redeliveries"),
        F.count_if(received_at > due_at).alias("late_changes"),
        F.max(F.timestamp_diff("SECOND", changed_at, received_at)).alias(
            "longest_delay_seconds"
        ),
    )
