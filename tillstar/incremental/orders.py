"""Apply the change data capture (CDC) feed of inserted, updated and cancelled orders.

The fact table is merge-on-read: a delivery only appends to its recent changes, which are
immediately visible to reports. These are compacted into the base table (see ``settle``) once they
exceed 20% of its size.

Each stored order records its latest change, and cancelled orders are retained as tombstones. A
late-arriving older change is therefore ignored, so deliveries can be applied in any order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.numbers import as_smallint
from tillstar.operators.duplicates import get_latest_per_key
from tillstar.operators.screens import semi_join_keys
from tillstar.plans.dimensions import ORDER_BLOCK, ORDERS_EXTRACT, with_order_block
from tillstar.plans.facts import (
    SOURCE_ORDER_SCHEMA,
    BASE_PARTITION_COLUMNS,
    VERSION_COLUMNS,
    FactTable,
    conform_orders,
    list_base_partitions,
)
from tillstar.schemas import ORDER_COLUMNS
from tillstar.sources.inputs import read_input, split_into_deliveries
from tillstar.sources.warehouse import (
    TableChange,
    DropTable,
    StagedWrite,
    Warehouse,
    collect_partitions,
)

# Compact recent changes when they exceed both this fraction of the base table and this row count.
SETTLE_SHARE = 0.2
SETTLE_MIN_ROWS = 1_000_000

_TOTALS = ("order_rows", "units", "rows_change", "units_change")


def quantity_or_zero(quantity: Column) -> Column:
    """Cast a quantity to bigint for running totals, treating null or invalid values as 0."""
    return F.coalesce(as_smallint(quantity), F.lit(0)).cast("bigint")


class OrderBook(FactTable):
    """A fact table updated incrementally from the order change feed."""

    def open_with(self, raw_orders: DataFrame) -> None:
        """Load an extract as the initial snapshot of orders, unless one is already loaded."""
        warehouse = self.warehouse
        if self.extract_mark not in warehouse.marks():
            base_orders, _ = self.parts()
            new_orders = raw_orders.join(base_orders, "level_0", "left_anti")
            staged_extract = self.stage_extract(
                new_orders, self.orphan_keys(new_orders)
            )
            warehouse.commit(
                replace(staged_extract, replaces=frozenset()),
                self.view([self.settled_table]),
                DropTable(self.totals_table),
            )

    def keep_store_totals(self) -> None:
        """Initialize per-store totals if absent. Later deliveries update them incrementally."""
        if self.totals_table not in self.warehouse.tables():
            zero_delta = F.lit(0).cast("bigint")
            orders_by_store = self.live_orders().groupBy("store_code")
            totals = orders_by_store.agg(
                F.count("*").alias("order_rows"),
                F.sum(quantity_or_zero(F.col("product_quantity"))).alias("units"),
                zero_delta.alias("rows_change"),
                zero_delta.alias("units_change"),
            )
            self.warehouse.replace(self.totals_table, totals)

    def live_orders(self) -> DataFrame:
        """Return the current version of each order, excluding cancelled orders."""
        active_orders = _overlay_recent_changes(*self.parts()).where(
            ~F.col("cancelled")
        )
        return active_orders.select("level_0", *ORDER_COLUMNS, "last_change_id")

    def store_totals(self) -> DataFrame:
        return self.warehouse.read(self.totals_table)

    def apply(
        self,
        delivery: DataFrame,
        from_totals: Callable[[DataFrame], StagedWrite] | None = None,
    ) -> None:
        """Merge a delivery from the change feed, writing only the changes that take effect.

        If per-store totals are maintained, they are updated in the same commit, along with the
        derived table that ``from_totals`` stages.
        """
        if changes := self.stage(delivery, from_totals):
            self.warehouse.commit(*changes)
            self.settle_if_due()

    def stage(
        self,
        delivery: DataFrame,
        from_totals: Callable[[DataFrame], StagedWrite] | None = None,
    ) -> list[TableChange]:
        """Stage the changes for ``apply``, so that jobs can commit them with other tables."""
        warehouse = self.warehouse
        warehouse.compact(self.recent_table)
        has_totals = self.totals_table in warehouse.tables()
        effective_changes = self._effective_changes(delivery, has_totals)
        appended = warehouse.stage_append(
            self.recent_table, effective_changes, [ORDER_BLOCK]
        )
        if not appended.folders:
            return []
        row_counts = {
            self.recent_table: str(self._recent_rows() + appended.rows.count())
        }
        changes = [replace(appended, marks=row_counts), self.view([self.recent_table])]
        if has_totals:
            totals = warehouse.stage(
                self.totals_table,
                _apply_deltas_to_totals(self.store_totals(), appended.rows),
            )
            changes += [totals, from_totals(totals.rows)] if from_totals else [totals]
        return changes

    def settle_if_due(self) -> None:
        """Compact recent changes into the base table if they exceed the size thresholds."""
        recent_count = self._recent_rows()
        if recent_count > max(
            int(self.warehouse.marks().get(self._due_mark, 0)), SETTLE_MIN_ROWS
        ):
            threshold = int(SETTLE_SHARE * self.parts()[0].count())
            if recent_count > threshold:
                self.settle()
            else:
                self.warehouse.commit(marks={self._due_mark: str(threshold)})

    def settle(self) -> None:
        """Compact recent changes into the base table, rewriting only the affected partitions."""
        warehouse = self.warehouse
        if partitions := warehouse.partitions(self.recent_table):
            orders = _overlay_recent_changes(*self.parts(partitions))
            conformed = conform_orders(orders, self.orphan_keys(orders))
            warehouse.commit(
                warehouse.stage_partitions(
                    self.settled_table,
                    conformed,
                    BASE_PARTITION_COLUMNS,
                    list_base_partitions(partitions),
                ),
                DropTable(self.recent_table),
                self.view([self.settled_table], [self.recent_table]),
            )

    @property
    def _due_mark(self) -> str:
        """Metadata key for the compaction threshold, cached to avoid frequent base table counts."""
        return f"{self.name}/settle_at"

    def _recent_rows(self) -> int:
        snapshot = self.warehouse.snapshot()
        return (
            int(snapshot.marks()[self.recent_table])
            if self.recent_table in snapshot.tables()
            else 0
        )

    def _effective_changes(self, delivery: DataFrame, has_totals: bool) -> DataFrame:
        """Return each order's latest change if it is newer than the stored version.

        The ``was`` column holds the stored version. Any change supersedes an order from the
        extract, so those orders are looked up only when totals need updating.
        """
        changes = with_order_block(delivery).withColumns(
            {
                "last_change_id": F.col("change_id"),
                "cancelled": F.col("change_type") == "delete",
            }
        )
        latest_changes = get_latest_per_key(
            changes.to(SOURCE_ORDER_SCHEMA), ["level_0"], VERSION_COLUMNS
        )
        partitions = collect_partitions(changes, ORDER_BLOCK)
        base_orders, recent_changes = self.parts(
            partitions, skip_extract=not has_totals
        )
        versions = base_orders.unionByName(recent_changes).select(
            "level_0", *VERSION_COLUMNS, "cancelled", "store_code", "product_quantity"
        )
        affected = semi_join_keys(
            versions, latest_changes.select("level_0").where(F.isnotnull("level_0"))
        )
        existing = get_latest_per_key(affected, ["level_0"], VERSION_COLUMNS)
        preimages = existing.select(
            "level_0", F.struct(*existing.columns[1:]).alias("was")
        )
        # Nulls sort first, so any change counts as newer if the order is absent or never changed.
        is_newer = F.struct(*VERSION_COLUMNS) > F.struct(
            *(f"was.{name}" for name in VERSION_COLUMNS)
        )
        return latest_changes.join(preimages, "level_0", "left").where(is_newer)


def merge_order_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Apply the change feed in ``deliveries`` batches by arrival time and return active orders."""
    order_table = OrderBook(Warehouse(spark, warehouse_dir))
    order_table.open_with(read_input(spark, data_dir, ORDERS_EXTRACT))
    for delivery in _split_order_feed(spark, data_dir, deliveries):
        order_table.apply(delivery)
    return order_table.live_orders()


def refresh_store_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = 1,
) -> DataFrame:
    """Incrementally update per-store order and unit totals using only the changed orders.

    ``rows_change`` and ``units_change`` hold the net change since the totals were initialized.
    """
    order_table = OrderBook(Warehouse(spark, warehouse_dir))
    order_table.open_with(read_input(spark, data_dir, ORDERS_EXTRACT))
    order_table.keep_store_totals()
    for delivery in _split_order_feed(spark, data_dir, deliveries):
        order_table.apply(delivery)
    return order_table.store_totals()


def _split_order_feed(
    spark: SparkSession, data_dir: str, deliveries: int
) -> list[DataFrame]:
    feed = read_input(spark, data_dir, "order_feed")
    return split_into_deliveries(feed, "received_at", deliveries)


def _overlay_recent_changes(
    base_orders: DataFrame, recent_changes: DataFrame
) -> DataFrame:
    latest_changes = get_latest_per_key(recent_changes, ["level_0"], VERSION_COLUMNS)
    return base_orders.join(recent_changes, "level_0", "left_anti").unionByName(
        latest_changes
    )


def _apply_deltas_to_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Update totals by subtracting each changed order's old values and adding its new values."""

    def compute_deltas(orders: DataFrame, sign: int) -> DataFrame:
        row_delta = F.lit(sign)
        unit_delta = sign * quantity_or_zero(F.col("product_quantity"))
        active_orders = orders.where(~F.col("cancelled"))
        return active_orders.select(
            "store_code", row_delta, unit_delta, row_delta, unit_delta
        ).toDF("store_code", *_TOTALS)

    return (
        totals.unionByName(compute_deltas(changes, 1))
        .unionByName(compute_deltas(changes.select("was.*"), -1))
        .groupBy("store_code")
        .agg(*(F.sum(name).alias(name) for name in _TOTALS))
        .where((F.col("order_rows") != 0) | (F.col("rows_change") != 0))
    )
