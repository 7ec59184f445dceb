"""Joins between a large, skewed table and a table without hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    only_if: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one or a few rows per join key.

    Keys are compared with null-safe equality. ``only_if`` is an additional join condition.

    There is no broadcast hint: Spark broadcasts ``lookup_df`` if its measured size is small and
    shuffles otherwise. Adaptive query execution (AQE) splits skewed partitions, but only if each
    side has its own shuffle. With plain equality, the shuffle is shared whenever the step before or
    after the join groups by the same key, as deduplicating a dimension does. A null-safe join is
    planned on derived keys, so it never shares a shuffle and skew handling can always apply.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    if only_if is not None:
        conditions.append(only_if)
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def anti_join_history(
    df: DataFrame, history_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose ``keys`` are not in ``history_df``, a much larger table with unique keys.

    An anti join can broadcast only its right side, so it would shuffle the whole history. Semi
    joining the history to the incoming keys first needs only a scan, as long as ``df`` is small.
    """
    existing_keys_df = history_df.select(*keys).join(
        df.select(*keys).distinct(), list(keys), "left_semi"
    )
    return lookup_join(df, existing_keys_df, keys, "left_anti")


def find_orphan_rows(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose foreign ``key`` is non-null and has no match in ``parent_df``."""
    return lookup_join(
        df.where(F.col(key).isNotNull()), parent_df.select(key), key, "left_anti"
    )


def nullify_orphan_keys(
    df: DataFrame, parent_df: DataFrame, key: str, orphan_col: str
) -> DataFrame:
    """Set the foreign ``key`` to null where it has no match in ``parent_df``, keeping all rows.

    Keys in ``parent_df`` must be unique. The original value is saved in ``orphan_col`` so the
    reference can be restored later.
    """
    parent_keys_df = parent_df.select(key, F.lit(True).alias("_known"))
    return (
        lookup_join(df, parent_keys_df, key, "left")
        .withColumns(
            {
                key: F.when(F.col("_known"), F.col(key)),
                orphan_col: F.when(F.col("_known").isNull(), F.col(key)),
            }
        )
        .drop("_known")
    )
