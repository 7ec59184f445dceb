"""Exact co-occurrence counts of frequent item pairs, for baskets of any size.

Enumerating pairs is quadratic in basket size, so it is only done for small baskets, at a bounded
cost per line. Large baskets go through a prefix filter (Chaudhuri et al., "A Primitive Operator
for Similarity Joins in Data Cleaning", 2006):

* A pair needs ``min_baskets`` shared baskets. Each item's ``min_baskets - 1`` largest baskets (its
  suffix) can be skipped, and every frequent pair still co-occurs in a basket outside both suffixes.
* Suffix baskets are then probed only for the candidate pairs found elsewhere.

This avoids exploding very large baskets into pairs while keeping the counts exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import top_n_per_group
from tillstar.sources.storage import materialize

MAX_SMALL_BASKET_SIZE = 32
ITEMS_PER_TILE = 256


def find_frequent_pairs(
    lines: DataFrame,
    min_baskets: int,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
    tile_size: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` with a ``baskets`` count of at least ``min_baskets``.

    ``lines`` must contain distinct, non-null ``basket`` and ``item`` pairs. The two size
    parameters only tune performance and do not affect the result.
    """
    sizes = lines.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(sizes.where(F.col("size") > max_small_basket_size))
    small_lines = lookup_join(lines, large_baskets, "basket", "left_anti")
    large_lines = materialize(lookup_join(lines, large_baskets, "basket"))

    suffixes = top_n_per_group(
        large_lines, ["item"], [F.desc("size"), "basket"], min_baskets - 1
    )
    suffixes = suffixes.select("basket", "item")
    prefixes = large_lines.join(suffixes, ["basket", "item"], "left_anti")
    candidates = materialize(
        _generate_small_basket_pairs(small_lines)
        .unionByName(_generate_prefix_pairs(prefixes, tile_size))
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("baskets"))
    )
    return (
        candidates.unionByName(_probe_suffix_items(candidates, suffixes, large_lines))
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )


def _generate_small_basket_pairs(lines: DataFrame) -> DataFrame:
    """Generate all pairs per small basket. The size limit bounds each list and pairs per line."""
    baskets = lines.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded = baskets.select(
        "items", F.posexplode("items").alias("position", "item_a")
    )
    later_items = F.slice("items", F.col("position") + 2, F.size("items"))
    return exploded.select("item_a", F.explode(later_items).alias("item_b"))


def _generate_prefix_pairs(lines: DataFrame, tile_size: int) -> DataFrame:
    """Self-join the prefix lines of large baskets in bounded tiles distributed across tasks."""
    tile_counts = lines.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiled = lookup_join(lines, tile_counts, "basket").select(
        "basket",
        "item",
        F.pmod(F.xxhash64("item"), "tiles").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"),
    )
    left = tiled.toDF("basket", "item_a", "tile_a", "tile_b")
    right = tiled.toDF("basket", "item_b", "tile_b", "tile_a")
    join_keys = ["basket", "tile_a", "tile_b"]
    return (
        left.repartition(*join_keys)
        .join(right, join_keys)
        .where(F.col("item_a") < F.col("item_b"))
        .select("item_a", "item_b")
    )


def _probe_suffix_items(
    pairs: DataFrame, suffixes: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return one row per pair and basket that has both items and is in either item's suffix."""
    # Each list holds fewer than min_baskets baskets.
    suffix_baskets = suffixes.groupBy("item").agg(F.collect_list("basket"))
    probes = lookup_join(pairs, suffix_baskets.toDF("item_a", "held_a"), "item_a")
    probes = lookup_join(probes, suffix_baskets.toDF("item_b", "held_b"), "item_b")
    probes = probes.select(
        "item_a", "item_b", F.explode(F.array_union("held_a", "held_b")).alias("basket")
    )
    for item_column in ("item_a", "item_b"):
        basket_items = lines.select("basket", F.col("item").alias(item_column))
        probes = lookup_join(probes, basket_items, ["basket", item_column], "left_semi")
    return probes.select("item_a", "item_b", F.lit(1).alias("baskets"))
