"""Upsert delivered rows into a dimension table.

Each stored row retains the precedence columns from its source delivery. The latest row is therefore
kept regardless of the order in which deliveries are applied, and any delivered row supersedes one
from the extract.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.duplicates import get_latest_per_key
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import union_by_name
from tillstar.operators.screens import (
    find_key_candidates,
    semi_join_keys,
    anti_join_keys,
)
from tillstar.plans.constraints import (
    find_primary_key_violations,
    require_no_violations,
)
from tillstar.plans.dimensions import CARDS, PRODUCTS, Dimension
from tillstar.session import run_in_parallel
from tillstar.sources.deliveries import (
    CARD_PAGES,
    PRODUCT_FILES,
    SALE_TIME_FILES,
    STORE_RESPONSES,
    DeliverySpec,
    ParseResult,
)
from tillstar.sources.inputs import read_input
from tillstar.sources.storage import ScratchFolder
from tillstar.sources.warehouse import StagedWrite, Warehouse

# These sources shuffle after parsing, so their rows are materialized once and reused for both the
# merge and the rejected-row output.
_REGROUPED = (SALE_TIME_FILES, STORE_RESPONSES)


@dataclass(frozen=True)
class Upsert:
    """Upserts deliveries from one source into a dimension table."""

    dimension: Dimension
    kind: DeliverySpec

    def apply_delivery(self, warehouse: Warehouse, delivery: DataFrame) -> None:
        """Upsert a delivery into the stored dimension, recording each key's ``outcome``.

        The outcome is ``kept`` (unchanged from the extract), ``updated`` or ``inserted``. Invalid
        rows are appended to ``<table>_rejected``.
        """
        with ScratchFolder(warehouse.spark) as scratch:
            _, changes = self.stage(warehouse, delivery, scratch)
        warehouse.commit(*changes)

    def stage(
        self, warehouse: Warehouse, delivery: DataFrame, scratch: ScratchFolder
    ) -> tuple[DataFrame, list[StagedWrite]]:
        """Return the delivery's latest row per key and the upsert's validated staged writes."""
        dimension = self.dimension
        key = self.dimension.key
        parsed = self.kind.unpack(delivery, scratch.hold)
        if self.kind in _REGROUPED:
            parsed = ParseResult(scratch.hold(parsed.rows), parsed.unreadable)
        incoming = dimension.typed_rows(parsed.rows).select(
            *dimension.columns, *self.kind.precedence
        )
        latest_rows = scratch.hold(
            get_latest_per_key(incoming, [key], self.kind.precedence)
        )

        def stage_rejected() -> StagedWrite:
            table = f"{dimension.table}_rejected"
            rejected = self._rejected(parsed)
            already_rejected = warehouse.read(table, like=rejected.schema)
            join_keys = list(dict.fromkeys((*self.kind.place, *self.kind.precedence)))
            return warehouse.stage_append(
                table, lookup_join(rejected, already_rejected, join_keys, "left_anti")
            )

        stage_table = partial(self._stage_table, warehouse, latest_rows, scratch)
        return latest_rows, run_in_parallel(
            warehouse.spark, [stage_table, stage_rejected]
        )

    def run(
        self, spark: SparkSession, data_dir: str, warehouse_dir: str | None
    ) -> DataFrame:
        warehouse = Warehouse(spark, warehouse_dir)
        dimension = self.dimension
        if dimension.table not in warehouse.tables():
            raw = read_input(spark, data_dir, dimension.extract)
            warehouse.replace(dimension.table, dimension.build(raw))
        self.apply_delivery(warehouse, read_input(spark, data_dir, self.kind.source))
        return warehouse.read(dimension.table)

    def _stage_table(
        self, warehouse: Warehouse, latest_rows: DataFrame, scratch: ScratchFolder
    ) -> StagedWrite:
        """Rewrite only the folders containing incoming keys, moving those keys to a new folder.

        This separates upserted rows from historical data, which then needs no rewrite when the same
        keys are updated again. Only the first merge rewrites every row, because it adds columns.
        """
        dimension = self.dimension
        table = self.dimension.table
        keys = latest_rows.select(dimension.key)
        existing = dimension.read(warehouse)
        folders = None
        if "outcome" in existing.columns:
            folders = warehouse.folders_holding(table, keys)
            existing = warehouse.read(table, folders)
        candidates = scratch.hold(find_key_candidates(existing, keys))
        merged = self._merge(semi_join_keys(existing, keys, candidates), latest_rows)
        staged = warehouse.stage(table, dimension.declare_key(merged))
        if folders is None or folders:
            unchanged = _with_default_outcome(
                anti_join_keys(existing, keys, candidates)
            )
            schema_aligned = union_by_name(
                [warehouse.empty(staged.rows.schema), unchanged]
            )
            staged_unchanged = warehouse.stage(table, schema_aligned)
            if not staged_unchanged.rows.isEmpty():
                staged = staged.plus(staged_unchanged)
        require_no_violations(
            find_primary_key_violations(staged.rows, dimension), "a merge repeats keys"
        )
        return replace(staged, replaces=folders)

    def _merge(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        key = self.dimension.key
        precedence = self.kind.precedence
        combined = union_by_name([_with_default_outcome(existing), incoming])
        was_extracted = F.bool_or(F.col("outcome") != "inserted").alias("was_extracted")
        outcome = (
            F.when(F.isnull(precedence[0]), "kept")
            .when(F.col("was_extracted"), "updated")
            .otherwise("inserted")
        )
        latest_rows = get_latest_per_key(combined, [key], precedence, was_extracted)
        return latest_rows.withColumn("outcome", outcome).drop("was_extracted")

    def _rejected(self, parsed: ParseResult) -> DataFrame:
        flagged = parsed.rows.withColumn("reason", self.dimension.unusable_reason())
        unreadable = parsed.unreadable.withColumn("reason", F.lit("unreadable"))
        return union_by_name([flagged.where(F.isnotnull("reason")), unreadable])


def _with_default_outcome(df: DataFrame) -> DataFrame:
    return df if "outcome" in df.columns else df.withColumn("outcome", F.lit("kept"))


PRODUCT_UPSERT = Upsert(PRODUCTS, PRODUCT_FILES)
CARD_UPSERT = Upsert(CARDS, CARD_PAGES)


def merge_product_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the product CSV files into ``dim_products`` and return each product's outcome."""
    return PRODUCT_UPSERT.run(spark, data_dir, warehouse_dir).select(
        "product_code",
        "product_name",
        "product_price",
        "still_available",
        "outcome",
        "file_id",
    )


def merge_card_pages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered cards into ``dim_card_details`` and return each card's outcome."""
    return CARD_UPSERT.run(spark, data_dir, warehouse_dir).select(
        "card_number", "expiry_date", "card_provider", "outcome"
    )
