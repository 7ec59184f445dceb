"""Partition the pairwise comparisons within a group of any size into tiles of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join

TILE_COLUMNS = ["tile_row", "tile_column"]


def replicate_to_tiles(
    df: DataFrame,
    group_col: str,
    id_col: str,
    is_probe: Column,
    side: int,
    weight: Column | int = 1,
) -> DataFrame:
    """Replicate rows so that each probe/non-probe pair in a group shares exactly one tile.

    A tile is keyed by ``group_col`` and ``TILE_COLUMNS``. Its probe rows and its non-probe rows each
    have a total ``weight`` of up to about ``side``. A group within that limit gets one tile, and a
    group missing either kind of row is dropped.
    """
    grid_shapes = df.groupBy(group_col).agg(
        F.ceil(F.sum(F.when(is_probe, weight).otherwise(0)) / side).alias("tile_row"),
        F.ceil(F.sum(F.when(~is_probe, weight).otherwise(0)) / side).alias(
            "tile_column"
        ),
    )
    tiled_df = lookup_join(df, grid_shapes.where(F.least(*TILE_COLUMNS) > 0), group_col)
    for axis, is_partitioned in zip(TILE_COLUMNS, (is_probe, ~is_probe)):
        hashed_index = F.array(F.pmod(F.xxhash64(id_col), F.col(axis)))
        all_indices = F.sequence(F.lit(0), F.col(axis) - 1)
        tiled_df = tiled_df.withColumn(
            axis, F.explode(F.when(is_partitioned, hashed_index).otherwise(all_indices))
        )
    return tiled_df
