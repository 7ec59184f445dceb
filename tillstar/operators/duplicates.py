"""Deduplicate rows by key, or flag the duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row for each key, ordered by the ``order_by`` columns.

    Tied rows must be exact duplicates. A single ``order_by`` column must be non-null; with several,
    nulls sort first. ``extra_aggs`` are additional aggregates over all rows of each key.

    Uses an aggregation rather than a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # One aggregate per column lets Spark prune unused columns and skip cleaning them.
        return grouped.agg(
            *(F.max_by(name, *order_by).alias(name) for name in value_cols), *extra_aggs
        )
    latest_df = grouped.agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row"), *extra_aggs
    )
    return latest_df.select(
        *("_row.*" if name == "_row" else name for name in latest_df.columns)
    )


def flag_duplicates(df: DataFrame, keys: Sequence[str], row_id_col: str) -> DataFrame:
    """Flag every row that shares its ``keys`` with another, using null-safe equality.

    Adds ``is_duplicate``, ``group_size`` and ``first_row``, the group's minimum ``row_id_col``.
    Group sizes are aggregated and joined back, so no single task has to hold an entire group.
    """
    duplicate_groups_df = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("group_size"), F.min(row_id_col).alias("first_row"))
        .where(F.col("group_size") > 1)
    )
    return lookup_join(df, duplicate_groups_df, keys, "left").withColumns(
        {
            "is_duplicate": F.col("group_size").isNotNull(),
            "group_size": F.coalesce("group_size", F.lit(1)),
            "first_row": F.coalesce("first_row", row_id_col),
        }
    )
