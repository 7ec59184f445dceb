"""Streaming order activity metrics: time between sales per store, and customer sessionization."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import timestamp_second_of_day
from tillstar.functions.identifiers import canonical_uuid
from tillstar.functions.numbers import integer_divide
from tillstar.incremental.orders import quantity_or_zero
from tillstar.operators.gaps import gaps_within_day, merge_sessions
from tillstar.sources.deliveries import filter_new_orders
from tillstar.sources.ledger import DAY_COLUMN, LedgerTable, day_of, stage_unseen
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.runner import CATCH_UP, Pace, consume, open_stream

PACE_TABLE = "store_pace"
MOMENTS_TABLE = "store_pace_moments"
HOURS_TABLE = "store_pace_hours"
VISITS_TABLE = "shopping_visits"
VISITS_LEDGER = "shopping_visits_orders"

SECONDS_PER_HOUR = 3600
VISIT_QUIET = timedelta(minutes=30)


def update_store_pace(warehouse: Warehouse, changes: DataFrame) -> None:
    """Update each store's daily time-between-sales metrics from a micro-batch.

    Sale times are deduplicated per store and second. Only the affected (store, hour) aggregates
    are recomputed before the daily rollup.
    """
    placed_at = F.col("changed_at")
    sale_times = (
        filter_new_orders(changes)
        .where(F.isnotnull("store_code"))
        .select(
            "store_code",
            placed_at.cast("date").alias(DAY_COLUMN),
            timestamp_second_of_day(placed_at).alias("second"),
        )
    )
    staged_times = stage_unseen(
        warehouse, MOMENTS_TABLE, sale_times, sale_times.columns, DAY_COLUMN
    )
    days = staged_times.partitions
    all_times = warehouse.read(MOMENTS_TABLE, days, like=sale_times.schema).unionByName(
        staged_times.rows
    )
    daily_keys = ["store_code", DAY_COLUMN]
    hourly_keys = [*daily_keys, "hour"]
    hour = integer_divide(F.col("second"), SECONDS_PER_HOUR)
    affected_hours = (
        staged_times.rows.withColumn("hour", hour).select(*hourly_keys).distinct()
    )

    affected_times = all_times.withColumn("hour", hour).join(
        affected_hours, hourly_keys, "left_semi"
    )
    hourly_stats = (
        gaps_within_day(affected_times, hourly_keys, "second")
        .groupBy(*hourly_keys)
        .agg(
            F.count("*").alias("moments"),
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            F.max("gap").alias("longest"),
        )
    )
    unchanged_stats = warehouse.read(HOURS_TABLE, days, like=hourly_stats.schema).join(
        affected_hours, hourly_keys, "left_anti"
    )
    hourly_stats = warehouse.stage_partitions(
        HOURS_TABLE, hourly_stats.unionByName(unchanged_stats), [DAY_COLUMN], days
    )

    daily_window = Window.partitionBy(*daily_keys).orderBy("hour")
    cross_hour_gap = F.lead("first").over(daily_window) - F.col("last")
    mean_gap = F.try_divide(F.max("last") - F.min("first"), F.sum("moments") - 1)
    daily_stats = (
        hourly_stats.rows.withColumn("gap", cross_hour_gap)
        .groupBy(*daily_keys)
        .agg(
            F.sum("moments").alias("moments"),
            mean_gap.alias("mean_gap_seconds"),
            F.max(F.greatest("longest", "gap")).alias("longest_gap_seconds"),
        )
    )
    warehouse.commit(
        staged_times,
        hourly_stats,
        warehouse.stage_partitions(PACE_TABLE, daily_stats, [DAY_COLUMN], days),
    )


def stream_time_between_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the mean and longest gap between sales per store and day.

    A late-arriving order splits the gap it falls into.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    order_stream = open_stream(warehouse, data_dir, "order_feed", pace)
    consume(
        warehouse, PACE_TABLE, order_stream, partial(update_store_pace, warehouse), pace
    )
    return warehouse.read(PACE_TABLE).withColumnRenamed(DAY_COLUMN, "sale_date")


def update_visits(warehouse: Warehouse, quiet: timedelta, changes: DataFrame) -> None:
    """Merge a micro-batch's unprocessed orders into user sessions, partitioned by end date."""
    orders = (
        filter_new_orders(changes)
        .select(
            "change_id",
            "changed_at",
            canonical_uuid(F.col("user_uuid")).alias("user_uuid"),
            quantity_or_zero(F.col("product_quantity")).alias("units"),
        )
        .where(F.isnotnull("user_uuid"))
    )
    staged_orders = stage_unseen(
        warehouse, VISITS_LEDGER, orders, ["change_id"], "changed_at"
    )
    new_sessions = staged_orders.rows.select(
        "user_uuid",
        F.col("changed_at").alias("first_at"),
        F.col("changed_at").alias("last_at"),
        F.lit(1).cast("bigint").alias("order_rows"),
        "units",
        DAY_COLUMN,
    )
    table = LedgerTable(warehouse, VISITS_TABLE)
    # A session that ended more than the inactivity gap before the earliest new order cannot change.
    earliest_day = min(map(day_of, staged_orders.partitions), default=None)
    candidate_days = [
        day
        for day in warehouse.partitions(table.entries_table)
        if earliest_day and earliest_day - day_of(day) <= quiet + timedelta(days=1)
    ]
    existing_sessions = table.rows_of(
        new_sessions.select("user_uuid"), candidate_days, new_sessions.schema
    )
    sessions = merge_sessions(
        existing_sessions.unionByName(new_sessions),
        "user_uuid",
        quiet,
        ["order_rows", "units"],
    )
    updated_sessions = sessions.withColumn(DAY_COLUMN, F.col("last_at").cast("date"))
    warehouse.commit(
        staged_orders, *table.stage_revision(existing_sessions, updated_sessions)
    )


def stream_shopping_visits(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
    quiet: timedelta = VISIT_QUIET,
) -> DataFrame:
    """Sessionize each customer's orders, splitting on inactivity gaps longer than ``quiet``.

    Open sessions are included, and a late-arriving order can merge two sessions into one.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    order_stream = open_stream(warehouse, data_dir, "order_feed", pace)
    consume(
        warehouse,
        VISITS_TABLE,
        order_stream,
        partial(update_visits, warehouse, quiet),
        pace,
    )
    return warehouse.read(VISITS_TABLE).drop(DAY_COLUMN)
