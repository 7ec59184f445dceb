"""Sales aggregates updated incrementally from the order feed.

Stores and prices are snapshotted at job start from ``dimensions`` (default: the raw extracts).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import hour_start
from tillstar.functions.numbers import as_smallint, round_money
from tillstar.functions.retail import line_revenue
from tillstar.incremental.orders import OrderBook
from tillstar.operators.joins import lookup_join
from tillstar.plans.star import StarSource, open_star
from tillstar.reports.channels import channel_totals
from tillstar.session import run_in_parallel
from tillstar.sources.deliveries import filter_new_orders
from tillstar.sources.ledger import DAY_COLUMN, stage_unseen
from tillstar.sources.storage import materialize
from tillstar.sources.warehouse import StagedWrite, Warehouse
from tillstar.streaming.runner import CATCH_UP, Pace, consume, open_stream

FEED_ORDERS = "feed_orders"
CHANNEL_TABLE = "channel_totals"
HOURLY_TABLE = "hourly_sales"
HOURLY_LEDGER = "hourly_sales_orders"


def stream_online_vs_offline(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
    dimensions: StarSource | None = None,
) -> DataFrame:
    """Maintain order and unit counts per channel as orders are inserted, updated and cancelled.

    Only orders from the feed are counted. Each micro-batch retracts the previous values of the
    affected orders and adds their new values.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    order_table = OrderBook(warehouse, FEED_ORDERS)
    star = open_star(spark, dimensions or data_dir)
    stores, order_stream, _ = run_in_parallel(
        spark,
        [
            partial(materialize, star.stores.select("store_code", "channel")),
            partial(open_stream, warehouse, data_dir, "order_feed", pace),
            order_table.keep_store_totals,
        ],
    )

    def stage_channel_totals(store_totals: DataFrame) -> StagedWrite:
        nonzero_totals = store_totals.where(F.col("order_rows") > 0)
        return warehouse.stage(CHANNEL_TABLE, channel_totals(nonzero_totals, stores))

    warehouse.commit(stage_channel_totals(order_table.store_totals()))
    consume(
        warehouse,
        CHANNEL_TABLE,
        order_stream,
        partial(order_table.apply, from_totals=stage_channel_totals),
        pace,
    )
    return warehouse.read(CHANNEL_TABLE)


def add_to_hourly_sales(
    warehouse: Warehouse, countries: DataFrame, prices: DataFrame, changes: DataFrame
) -> None:
    """Add unprocessed orders to the hourly totals by event time, with no cutoff for late data."""
    orders = filter_new_orders(changes).select(
        "change_id", "changed_at", "store_code", "product_code", "product_quantity"
    )
    staged_orders = stage_unseen(
        warehouse, HOURLY_LEDGER, orders, ["change_id"], "changed_at"
    )
    revenue = line_revenue(
        as_smallint(F.col("product_quantity")), F.col("product_price")
    )
    new_sales = lookup_join(
        lookup_join(staged_orders.rows, countries, "store_code"), prices, "product_code"
    ).select(
        DAY_COLUMN,
        hour_start(F.col("changed_at")).alias("hour_start"),
        "country_code",
        F.lit(1).alias("order_rows"),
        revenue.cast("decimal(38,2)").alias("revenue"),
    )
    hourly_totals = (
        warehouse.read(HOURLY_TABLE, staged_orders.partitions, like=new_sales.schema)
        .unionByName(new_sales)
        .groupBy(DAY_COLUMN, "hour_start", "country_code")
        .agg(F.sum("order_rows").alias("order_rows"), F.sum("revenue").alias("revenue"))
    )
    warehouse.commit(
        staged_orders,
        warehouse.stage_partitions(
            HOURLY_TABLE, hourly_totals, [DAY_COLUMN], staged_orders.partitions
        ),
    )


def stream_hourly_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP,
    dimensions: StarSource | None = None,
) -> DataFrame:
    """Maintain the count and revenue of new orders per clock hour and country."""
    warehouse = Warehouse(spark, warehouse_dir)
    star = open_star(spark, dimensions or data_dir)
    countries, prices, order_stream = run_in_parallel(
        spark,
        [
            partial(materialize, star.stores.select("store_code", "country_code")),
            partial(materialize, star.products.select("product_code", "product_price")),
            partial(open_stream, warehouse, data_dir, "order_feed", pace),
        ],
    )
    process_batch = partial(add_to_hourly_sales, warehouse, countries, prices)
    consume(warehouse, HOURLY_TABLE, order_stream, process_batch, pace)
    return warehouse.read(HOURLY_TABLE).select(
        "hour_start",
        "country_code",
        "order_rows",
        round_money(F.col("revenue")).alias("revenue"),
    )
