"""Ranking, running totals and lag values for groups of any size.

A window processes each group in a single task. When a group may cover much or all of the table,
``SortedSlices`` first range-partitions the rows into evenly sized slices. Windows then run within
each slice, and a one-row summary per slice propagates values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.sources.storage import ScratchFolder

_GROUP = "_group"
_SLICE = "_slice"


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the group limit in every task before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of ``column`` over all of ``df`` as a scalar subquery."""
    return df.agg(F.sum(column)).scalar()


@dataclass(frozen=True)
class SortedSlices:
    """Rows range-partitioned by group and sort order into slices of roughly equal size."""

    frame: DataFrame
    order: tuple[Column | str, ...]

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_by: Sequence[Column | str],
        scratch: ScratchFolder | None = None,
    ) -> SortedSlices:
        """Range-partition ``df`` into slices. Ties on ``order_by`` are ordered arbitrarily.

        Range boundaries come from a random sample, so the result is materialized once: a retried
        task must see the same boundaries.
        """
        sliced_df = df.repartitionByRange(*group_cols, *order_by).withColumns(
            {
                _GROUP: F.struct(*group_cols) if group_cols else F.lit(0),
                _SLICE: F.spark_partition_id(),
            }
        )
        return cls(
            (scratch or ScratchFolder(df.sparkSession)).hold(sliced_df), tuple(order_by)
        )

    def rows(self) -> DataFrame:
        return self.frame.drop(_GROUP, _SLICE)

    def with_running_totals(self, amounts: Mapping[str, Column]) -> SortedSlices:
        """Add a per-group running total of each non-null amount, including the current row."""
        preceding_window = _cross_slice_window().rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = F.struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in amounts)
        )
        carryover_df = (
            self.frame.groupBy(_GROUP, _SLICE)
            .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
            .select(_GROUP, _SLICE, offsets.alias("_carried"))
        )
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            name: F.sum(amount).over(running_window)
            + F.coalesce(F.col("_carried")[name], F.lit(0))
            for name, amount in amounts.items()
        }
        return self._with_carried(carryover_df, totals)

    def with_previous(self, name: str, value: Column) -> SortedSlices:
        """Add the previous row's non-null ``value`` within the group (null for the first row).

        The sort order must have no ties.
        """
        carryover_df = (
            self.frame.withColumns(
                {"_last": value, "_next": F.lead(value).over(self._within_slice())}
            )
            .where(F.col("_next").isNull())
            .select(
                _GROUP,
                _SLICE,
                F.lag("_last").over(_cross_slice_window()).alias("_carried"),
            )
        )
        previous = F.coalesce(F.lag(value).over(self._within_slice()), "_carried")
        return self._with_carried(carryover_df, {name: previous})

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(_GROUP, _SLICE).orderBy(*self.order)

    def _with_carried(
        self, carryover_df: DataFrame, columns: Mapping[str, Column]
    ) -> SortedSlices:
        joined_df = self.frame.join(carryover_df, [_GROUP, _SLICE])
        return replace(
            self, frame=joined_df.withColumns(dict(columns)).drop("_carried")
        )


def as_of_join(
    events_df: DataFrame, versions_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Left join each event to the latest version of its key at or before its ``time_col``.

    ``versions_df`` must have at most one row per key and time. Comparing every event with every
    version of its key would be quadratic for a hot key. Instead, both are unioned into one
    timeline, where a running count of versions gives each event the version number to join on.
    """
    version_starts_df = versions_df.select(key, time_col, F.lit(1).alias("_opens"))
    timeline_df = events_df.withColumn("_opens", F.lit(0)).unionByName(
        version_starts_df, allowMissingColumns=True
    )
    timeline_slices = SortedSlices.cut(
        timeline_df, [key], [time_col, F.desc("_opens"), F.xxhash64(*events_df.columns)]
    )
    versioned_df = timeline_slices.with_running_totals(
        {"_version": F.col("_opens")}
    ).rows()
    version_slices = SortedSlices.cut(
        versions_df, [key], [time_col]
    ).with_running_totals({"_version": F.lit(1)})
    return lookup_join(
        versioned_df.where(F.col("_opens") == 0),
        version_slices.rows().drop(time_col),
        [key, "_version"],
        "left",
    ).drop("_opens", "_version")


def _cross_slice_window() -> WindowSpec:
    return Window.partitionBy(_GROUP).orderBy(_SLICE)
