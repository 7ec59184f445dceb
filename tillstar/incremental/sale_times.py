"""Backfill the date keys of orphaned orders from late-arriving sale times."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.incremental.orders import OrderBook
from tillstar.operators.duplicates import get_latest_per_key
from tillstar.operators.joins import lookup_join, anti_join_history
from tillstar.plans.dimensions import (
    ORDER_BLOCK,
    ORDERS_EXTRACT,
    SALE_TIMES,
    unmatched_column_name,
)
from tillstar.plans.facts import LIVE, BASE_PARTITION_COLUMNS, STATE, WAITING, FactTable
from tillstar.session import run_in_parallel
from tillstar.sources.deliveries import SALE_TIME_FILES
from tillstar.sources.inputs import read_input
from tillstar.sources.storage import ScratchFolder
from tillstar.sources.warehouse import StagedWrite, Warehouse

_UNMATCHED_COLUMN = unmatched_column_name(SALE_TIMES)
_REPORT_COLUMNS = (
    "level_0",
    "date_uuid",
    "file_id",
    "sale_year",
    "sale_month",
    "sale_day",
)


def apply_sale_time_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Insert new sale times into the time dimension and relink the matching orphaned orders.

    Existing sale times are never overwritten. New ones are deduplicated by key, keeping the last
    row delivered. Relinked orders are logged to ``dim_orders_relinked``.
    """
    existing = SALE_TIMES.read(warehouse)
    incoming = SALE_TIMES.typed_rows(SALE_TIME_FILES.unpack(files).rows)
    with ScratchFolder(warehouse.spark) as scratch:
        latest_rows = scratch.hold(
            get_latest_per_key(incoming, ["date_uuid"], SALE_TIME_FILES.precedence)
        )
        new_rows = scratch.hold(anti_join_history(latest_rows, existing, ["date_uuid"]))
        times = SALE_TIMES.declare_key(new_rows.to(existing.schema))
        staged_times, staged_relinks = run_in_parallel(
            warehouse.spark,
            [
                partial(warehouse.stage_append, SALE_TIMES.table, times),
                partial(stage_relinked_orders, FactTable(warehouse), new_rows),
            ],
        )
        warehouse.commit(staged_times, *staged_relinks)


def relink_late_sale_times(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the sale time files and return the orders relinked since the star schema was built."""
    warehouse = Warehouse(spark, warehouse_dir)
    if SALE_TIMES.table not in warehouse.tables():
        raw_times = read_input(spark, data_dir, SALE_TIMES.extract)
        warehouse.replace(SALE_TIMES.table, SALE_TIMES.build(raw_times))
    order_table = OrderBook(warehouse)
    order_table.open_with(read_input(spark, data_dir, ORDERS_EXTRACT))
    apply_sale_time_files(warehouse, read_input(spark, data_dir, "sale_time_files"))
    relink_log = warehouse.read(order_table.relinked_table)
    return get_latest_per_key(relink_log, ["level_0"], ["warehouse_version"]).select(
        *_REPORT_COLUMNS
    )


def stage_relinked_orders(facts: FactTable, times: DataFrame) -> list[StagedWrite]:
    """Stage writes that move orders matching ``times`` from ``WAITING`` to ``LIVE`` and log them.

    Only ``WAITING`` partitions are read, and only those with a match are rewritten. Recent changes
    need no backfill because their keys are resolved at read time.
    """
    warehouse = facts.warehouse
    table = facts.settled_table
    waiting_partitions = [
        name for name in warehouse.partitions(table) if name.endswith(WAITING)
    ]
    orphaned_orders = warehouse.read(table, waiting_partitions).withColumn(
        "date_uuid", F.col(_UNMATCHED_COLUMN)
    )
    version = F.lit(warehouse.version()).alias("warehouse_version")
    matched_orders = lookup_join(orphaned_orders, times, "date_uuid").select(
        *_REPORT_COLUMNS, version, ORDER_BLOCK
    )
    staged_log = warehouse.stage_append(
        facts.relinked_table, matched_orders, [ORDER_BLOCK]
    )

    affected_partitions = [
        f"{partition}/{STATE}={WAITING}" for partition in staged_log.partitions
    ]
    restored_keys = staged_log.rows.select(
        "level_0", F.col("date_uuid").alias("restored")
    )
    orders = warehouse.read(table, affected_partitions).join(
        restored_keys, "level_0", "left"
    )
    is_unmatched = F.isnull("restored")
    relinked = orders.withColumns(
        {
            "date_uuid": F.col("restored"),
            _UNMATCHED_COLUMN: F.when(is_unmatched, F.col(_UNMATCHED_COLUMN)),
            STATE: F.when(is_unmatched, WAITING).otherwise(LIVE),
        }
    )
    return [
        staged_log,
        warehouse.stage_partitions(
            table,
            relinked.drop("restored"),
            BASE_PARTITION_COLUMNS,
            affected_partitions,
        ),
    ]
