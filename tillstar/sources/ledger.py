"""Exactly-once table appends that tolerate duplicate and late-arriving rows."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.operators.joins import anti_join_history
from tillstar.sources.warehouse import (
    TableChange,
    StagedWrite,
    CreateView,
    Warehouse,
    collect_partitions,
)

DAY_COLUMN = "day"


def day_of(partition: str) -> date:
    """Parse the date from a partition name such as ``day=2024-01-15``."""
    return date.fromisoformat(partition.removeprefix(f"{DAY_COLUMN}="))


def include_adjacent_days(partitions: Iterable[str]) -> frozenset[str]:
    """Expand ``partitions`` to include the previous and next day of each."""
    ordinals = {
        day_of(name).toordinal() + offset
        for name in partitions
        for offset in (-1, 0, 1)
    }
    days = (
        date.fromordinal(day) for day in ordinals if 1 <= day <= date.max.toordinal()
    )
    return frozenset(f"{DAY_COLUMN}={day}" for day in days)


def stage_unseen(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
    time_column: str,
    derived_from: DataFrame | None = None,
) -> StagedWrite:
    """Stage an append of the rows whose ``keys`` are not already in the table.

    Rows with equal keys must be exact duplicates, so they share a ``time_column`` value. The table
    is partitioned by that column's date, so deduplication scans only the days present in ``rows``.
    Unlike a watermark, this sets no limit on lateness; unlike unbounded streaming state, its cost
    does not grow with the history.

    If ``rows`` is expensive to compute, pass its upstream DataFrame as ``derived_from`` to collect
    the days from that instead.
    """
    day = F.col(time_column).cast("date").alias(DAY_COLUMN)
    new_rows = rows.withColumn(DAY_COLUMN, day).distinct()
    if warehouse.partitions(table):
        warehouse.compact(table)
        partitions = collect_partitions(
            (rows if derived_from is None else derived_from).select(day), DAY_COLUMN
        )
        new_rows = anti_join_history(new_rows, warehouse.read(table, partitions), keys)
    return warehouse.stage_append(table, new_rows, [DAY_COLUMN])


@dataclass(frozen=True)
class LedgerTable:
    """A day-partitioned table of distinct rows that supports small updates without a rewrite.

    Entries are append-only: a row is retracted by appending an entry with the opposite sign.
    ``table`` is a view of the rows whose signs sum to a positive value.
    """

    warehouse: Warehouse
    table: str

    @property
    def entries_table(self) -> str:
        return f"{self.table}_entries"

    def rows_of(
        self, keys: DataFrame, partitions: Collection[str], schema: StructType
    ) -> DataFrame:
        """Return the current rows in ``partitions`` that match any of ``keys``."""
        if not self.warehouse.partitions(self.entries_table):
            return self.warehouse.empty(schema)
        self.warehouse.compact(self.entries_table)
        entries = self.warehouse.read(self.entries_table, partitions).join(
            keys, keys.columns, "left_semi"
        )
        net_counts = entries.groupBy(*schema.names).agg(F.sum("sign").alias("sign"))
        return net_counts.where(F.col("sign") > 0).drop("sign")

    def stage_revision(
        self, old_rows: DataFrame, new_rows: DataFrame
    ) -> list[TableChange]:
        """Stage the inserts and retractions that replace ``old_rows`` with ``new_rows``."""
        signed_rows = new_rows.withColumn("sign", F.lit(1)).unionByName(
            old_rows.withColumn("sign", F.lit(-1))
        )
        entries = (
            signed_rows.groupBy(*new_rows.columns)
            .agg(F.sum("sign").alias("sign"))
            .where("sign <> 0")
        )
        view_query = (
            f"SELECT {', '.join(new_rows.columns)} FROM {{{self.entries_table}}}"
            " GROUP BY ALL HAVING sum(sign) > 0"
        )
        staged_entries = self.warehouse.stage_append(
            self.entries_table, entries, [DAY_COLUMN]
        )
        return [staged_entries, CreateView(self.table, view_query)]
