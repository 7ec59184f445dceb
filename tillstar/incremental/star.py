"""Incrementally update the published star schema from all delivery sources."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.identifiers import pack_uuid, unpack_uuid
from tillstar.incremental.orders import OrderBook
from tillstar.incremental.sale_times import stage_relinked_orders
from tillstar.incremental.upserts import Upsert
from tillstar.operators.rows import apply_rules
from tillstar.plans.build import (
    DELIVERY_KIND_BY_DIMENSION,
    STAR_TABLES,
    publish_star,
    read_extracts,
)
from tillstar.plans.dimensions import (
    ORDERS_TABLE,
    REPAIRED_KEY_DIMENSIONS,
    SALE_TIMES,
    Dimension,
)
from tillstar.plans.star import PublishedStar
from tillstar.schemas import ORDER_COLUMNS
from tillstar.session import run_in_parallel
from tillstar.sources.inputs import read_input
from tillstar.sources.storage import ScratchFolder
from tillstar.sources.warehouse import TableChange, Warehouse

# Column used to split each source into batches. Rows that share a value must stay in one batch.
_BATCH_KEY_BY_SOURCE = {
    "order_feed": "change_id",
    "card_pages": "doc_id",
    "store_responses": "crawl_id",
    "product_files": "file_id",
    "sale_time_files": "file_id",
}


class _PackedKeyStar(PublishedStar):
    """The published star schema, adapted for joins on packed date and user UUID keys."""

    def _dimension(self, dimension: Dimension) -> DataFrame:
        df = super()._dimension(dimension)
        if dimension in REPAIRED_KEY_DIMENSIONS:
            return df.withColumn(dimension.key, pack_uuid(F.col(dimension.key)))
        return df


def apply_deliveries(warehouse: Warehouse, deliveries: Mapping[str, DataFrame]) -> None:
    """Apply deliveries, keyed by source name, to the star schema in a single commit.

    Orphaned orders that match a delivered sale time have their date key backfilled.
    """
    order_table = OrderBook(warehouse)
    with ScratchFolder(warehouse.spark) as scratch:

        def stage_dimension(upsert: Upsert) -> list[TableChange]:
            latest_rows, changes = upsert.stage(
                warehouse, deliveries[upsert.kind.source], scratch
            )
            if upsert.dimension is SALE_TIMES:
                changes += stage_relinked_orders(order_table, latest_rows)
            return changes

        steps = [
            partial(stage_dimension, Upsert(dimension, spec))
            for dimension, spec in DELIVERY_KIND_BY_DIMENSION.items()
            if spec.source in deliveries
        ]
        if "order_feed" in deliveries:
            steps.append(partial(order_table.stage, deliveries["order_feed"]))
        warehouse.commit(*chain.from_iterable(run_in_parallel(warehouse.spark, steps)))
    order_table.settle_if_due()


def update_star_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    updates: int = 2,
) -> DataFrame:
    """Apply order changes and delivered cards, stores, products and sale times to the star schema.

    If the star schema does not exist, it is first built from the extracts. Deliveries are then
    applied in ``updates`` batches, whose number and order do not affect the result. Returns every
    published order with its sale month, store type, card expiry date and revenue.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not set(STAR_TABLES) <= set(warehouse.tables()):
        publish_star(warehouse, read_extracts(spark, data_dir))
    for batch_index in range(updates):
        deliveries = {
            source: read_input(spark, data_dir, source).where(
                F.pmod(batch_key, updates) == batch_index
            )
            for source, batch_key in _BATCH_KEY_BY_SOURCE.items()
        }
        apply_deliveries(warehouse, deliveries)

    # Each join to a large dimension shuffles all orders, so pack the UUIDs to reduce shuffle size.
    star = _PackedKeyStar(warehouse)
    orders = apply_rules(
        warehouse.read(ORDERS_TABLE), date_uuid=[pack_uuid], user_uuid=[pack_uuid]
    )
    orders = star.with_revenue(orders, how="left")
    orders = star.with_sale_time(orders, "sale_year", "sale_month", how="left")
    # Join cards last among the large dimensions: this co-locates each customer's orders, which
    # improves compression.
    orders = star.with_card(orders, "expiry_date", how="left")
    orders = star.with_store(orders, "store_type", how="left")
    return apply_rules(orders, date_uuid=[unpack_uuid], user_uuid=[unpack_uuid]).select(
        "level_0",
        *ORDER_COLUMNS,
        "sale_year",
        "sale_month",
        "store_type",
        "expiry_date",
        "revenue",
    )
