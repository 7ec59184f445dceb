"""Streaming order ingestion: validation, loading and orphan foreign key alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.identifiers import canonical_uuid, is_uuid
from tillstar.functions.numbers import as_smallint
from tillstar.incremental.orders import OrderBook
from tillstar.operators.joins import anti_join_history
from tillstar.operators.rows import first_matching_rule, union_by_name
from tillstar.plans.constraints import MAX_LENGTHS
from tillstar.plans.dimensions import ORDERS_EXTRACT
from tillstar.plans.star import StarSource, open_star
from tillstar.schemas import ORDER_COLUMNS
from tillstar.session import run_in_parallel
from tillstar.sources.deliveries import filter_new_orders
from tillstar.sources.ledger import stage_unseen
from tillstar.sources.storage import materialize
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.runner import CATCH_UP, Pace, consume, open_stream

LOADED_TABLE = "streamed_orders"
QUARANTINE_TABLE = "streamed_orders_quarantine"
ALERTS_TABLE = "orphan_key_alerts"


def order_rejection_reason() -> Column:
    """Return the first fact table validation rule that an order fails, or null if it is valid."""
    max_lengths = MAX_LENGTHS[ORDERS_EXTRACT]
    quantity = F.col("product_quantity")
    return first_matching_rule(
        {
            "bad_date_uuid": ~is_uuid(F.col("date_uuid")),
            "bad_user_uuid": ~is_uuid(F.col("user_uuid")),
            "too_long": F.greatest(
                *(F.length(name) > limit for name, limit in max_lengths.items())
            ),
            "bad_quantity": quantity.isNotNull() & as_smallint(quantity).isNull(),
        }
    )


def load_order_batch(warehouse: Warehouse, changes: DataFrame) -> None:
    """Append valid new orders to the fact table and quarantine the rest with a rejection reason.

    ``streamed_orders`` records which changes were loaded. An order already inserted, updated or
    cancelled by a feed merge is recorded there but leaves the fact table unchanged.
    """
    normalized_uuids = {
        key: F.coalesce(canonical_uuid(F.col(key)), key)
        for key in ("date_uuid", "user_uuid")
    }
    orders = (
        filter_new_orders(changes)
        .select("change_id", "level_0", *ORDER_COLUMNS, "changed_at")
        .withColumns({**normalized_uuids, "problem": order_rejection_reason()})
    )
    orders_by_table = {
        LOADED_TABLE: orders.where(F.isnull("problem")).drop("problem"),
        QUARANTINE_TABLE: orders.where(F.isnotnull("problem")),
    }
    staging_tasks = [
        partial(stage_unseen, warehouse, table, df, ["change_id"], "changed_at")
        for table, df in orders_by_table.items()
    ]
    order_table = OrderBook(warehouse)
    valid_orders = filter_new_orders(changes).where(order_rejection_reason().isNull())
    *ledger_writes, fact_writes = run_in_parallel(
        warehouse.spark, [*staging_tasks, partial(order_table.stage, valid_orders)]
    )
    warehouse.commit(*ledger_writes, *fact_writes)
    order_table.settle_if_due()


def stream_load_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Load new orders from the feed and return all loaded and quarantined orders."""
    warehouse = Warehouse(spark, warehouse_dir)
    order_stream = open_stream(warehouse, data_dir, "order_feed", pace)
    consume(
        warehouse,
        LOADED_TABLE,
        order_stream,
        partial(load_order_batch, warehouse),
        pace,
    )
    return union_by_name(map(warehouse.read, (LOADED_TABLE, QUARANTINE_TABLE))).select(
        "change_id", "level_0", *ORDER_COLUMNS, "problem"
    )


def alert_on_batch(warehouse: Warehouse, known: DataFrame, changes: DataFrame) -> None:
    """Append an alert for each orphan foreign key in a micro-batch's new orders.

    ``known`` holds the valid dimension keys as ``(column_name, key)`` rows. Null keys are ignored.
    """
    unpivoted_keys = filter_new_orders(changes).unpivot(
        ["change_id", "changed_at"],
        ["user_uuid", "card_number", "store_code", "product_code"],
        "column_name",
        "key_value",
    )
    value = F.col("key_value")
    normalized_key = F.when(
        F.col("column_name") == "user_uuid", F.lower(value)
    ).otherwise(value)
    foreign_keys = unpivoted_keys.where(value.isNotNull()).withColumn(
        "key", normalized_key
    )
    alerts = anti_join_history(foreign_keys, known, ["column_name", "key"]).drop("key")
    dedup_keys = ["change_id", "column_name"]
    warehouse.commit(
        stage_unseen(
            warehouse,
            ALERTS_TABLE,
            alerts,
            dedup_keys,
            "changed_at",
            derived_from=changes,
        )
    )


def stream_orphan_keys(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
    dimensions: StarSource | None = None,
) -> DataFrame:
    """Alert on new orders referencing an unknown user, card, store or product; return all alerts.

    Dimension keys are snapshotted at job start from ``dimensions`` (default: the raw extracts).
    """
    star = open_star(spark, dimensions or data_dir)
    dim_tables = {
        "user_uuid": star.users,
        "card_number": star.cards,
        "store_code": star.stores,
        "product_code": star.products,
    }
    dim_keys = union_by_name(
        df.select(F.lit(key), key).toDF("column_name", "key")
        for key, df in dim_tables.items()
    )
    warehouse = Warehouse(spark, warehouse_dir)
    known_keys, order_stream = run_in_parallel(
        spark,
        [
            partial(materialize, dim_keys),
            partial(open_stream, warehouse, data_dir, "order_feed", pace),
        ],
    )
    consume(
        warehouse,
        ALERTS_TABLE,
        order_stream,
        partial(alert_on_batch, warehouse, known_keys),
        pace,
    )
    alerts = warehouse.read(ALERTS_TABLE)
    return alerts.select("change_id", "column_name", "key_value", "changed_at")
