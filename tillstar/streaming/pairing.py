"""Streaming join of new orders to their sale times, which arrive separately as JSON files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.identifiers import canonical_uuid
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import union_by_name
from tillstar.plans.dimensions import SALE_TIMES
from tillstar.schemas import DELIVERY_SCHEMAS
from tillstar.session import run_in_parallel
from tillstar.sources.deliveries import filter_new_orders, unpack_sale_time_files
from tillstar.sources.ledger import (
    DAY_COLUMN,
    LedgerTable,
    stage_unseen,
    include_adjacent_days,
)
from tillstar.sources.warehouse import StagedWrite, Warehouse
from tillstar.streaming.runner import CATCH_UP, Pace, consume, open_stream

JOINED_TABLE = "orders_with_sale_times"
ORDERS_LEDGER = "orders_with_sale_times_orders"
TIMES_LEDGER = "orders_with_sale_times_times"
UNREADABLE_TABLE = "orders_with_sale_times_unreadable"


def pair_batch(warehouse: Warehouse, arrivals: DataFrame) -> None:
    """Store a micro-batch's orders and sale times, and recompute the join for affected keys only.

    ``arrivals`` is the union of order feed rows and sale time files. The output is partitioned
    by order date.
    """
    staged_orders, staged_times, staged_unreadable = _stage_new_records(
        warehouse, arrivals
    )
    affected_keys = staged_orders.rows.select("date_uuid").union(
        staged_times.rows.select("date_uuid")
    )
    days = staged_orders.partitions | include_adjacent_days(staged_times.partitions)

    def get_affected_rows(staged: StagedWrite, partitions: frozenset[str]) -> DataFrame:
        history_df = warehouse.read(staged.table, partitions, like=staged.rows.schema)
        return staged.rows.unionByName(
            history_df.join(affected_keys, "date_uuid", "left_semi")
        )

    affected_orders = get_affected_rows(staged_orders, days)
    joined_df = _join_orders_to_sale_times(
        affected_orders, get_affected_rows(staged_times, include_adjacent_days(days))
    )
    table = LedgerTable(warehouse, JOINED_TABLE)
    existing_df = table.rows_of(
        affected_orders.select("change_id"), days, joined_df.schema
    )
    warehouse.commit(
        staged_orders,
        staged_times,
        staged_unreadable,
        *table.stage_revision(existing_df, joined_df),
    )


def stream_orders_with_sale_times(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Left join each new order to every matching sale time file delivered within 24 hours of it.

    An unmatched order has one row with a null ``file_id``, which is replaced when a match arrives.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources = ("order_feed", "sale_time_files")
    streams = run_in_parallel(
        spark,
        [partial(open_stream, warehouse, data_dir, name, pace) for name in sources],
    )
    consume(
        warehouse,
        JOINED_TABLE,
        union_by_name(streams),
        partial(pair_batch, warehouse),
        pace,
    )
    return warehouse.read(JOINED_TABLE).drop(DAY_COLUMN)


def _stage_new_records(warehouse: Warehouse, arrivals: DataFrame) -> list[StagedWrite]:
    orders = filter_new_orders(arrivals).select(
        "change_id",
        "level_0",
        "changed_at",
        canonical_uuid(F.col("date_uuid")).alias("date_uuid"),
    )
    files = arrivals.where(F.isnotnull("file_id")).select(
        *DELIVERY_SCHEMAS["sale_time_files"].names
    )
    parsed_rows, unreadable_files = unpack_sale_time_files(files)
    sale_times = (
        SALE_TIMES.typed_rows(parsed_rows)
        .groupBy("file_id", "delivered_at", "date_uuid")
        .agg(F.max("sale_time").alias("sale_time"))
    )
    staging_args = [
        (ORDERS_LEDGER, orders, ["change_id"], "changed_at"),
        (TIMES_LEDGER, sale_times, ["file_id", "date_uuid"], "delivered_at", files),
        (UNREADABLE_TABLE, unreadable_files, ["file_id"], "delivered_at", files),
    ]
    return run_in_parallel(
        warehouse.spark,
        [partial(stage_unseen, warehouse, *args) for args in staging_args],
    )


def _join_orders_to_sale_times(orders: DataFrame, sale_times: DataFrame) -> DataFrame:
    """Left join orders on ``date_uuid`` to sale times delivered within 24 hours of the order.

    Each sale time is exploded to its own and both adjacent days so the day can be a join key.
    """
    exploded_times = sale_times.withColumn(
        DAY_COLUMN, F.explode(F.array(*(F.date_add(DAY_COLUMN, n) for n in (-1, 0, 1))))
    )
    within_24_hours = F.abs(F.col("delivered_at") - F.col("changed_at")) <= F.expr(
        "INTERVAL 24 HOURS"
    )
    joined_df = lookup_join(
        orders,
        exploded_times,
        ["date_uuid", DAY_COLUMN],
        "left",
        only_if=within_24_hours,
    )
    return joined_df.select("change_id", "file_id", "level_0", "sale_time", DAY_COLUMN)
