"""Connected components, for grouping directly or transitively linked records.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). A path of length n takes about log(n) iterations, the
edge count never grows, and a node's neighbours are never collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.sources.storage import ScratchFolder


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    ``edges`` is a two-column undirected edge list and may contain duplicates. Roots get no row.
    """
    endpoints = edges.columns
    current = (
        edges.select(
            F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
        )
        .where(F.col("high") != F.col("low"))
        .distinct()
    )
    scratch = ScratchFolder(edges.sparkSession)
    current = scratch.hold(current)
    while not _is_star_forest(current):
        previous_scratch = scratch
        scratch = ScratchFolder(edges.sparkSession)
        current = scratch.hold(_small_star(_large_star(current)))
        previous_scratch.discard()
    return current.toDF("node", "root")


def group_by_shared_tokens(
    links: DataFrame, member: str, token: str, group: str
) -> DataFrame:
    """Group members transitively linked by shared tokens; ``group`` is the minimum member.

    Members that share a token are linked only to its minimum member, so a token with n members
    yields n - 1 edges. A member that is its group's minimum, or shares no token, gets no row.
    """
    shared_tokens = (
        links.groupBy(token)
        .agg(F.min(member).alias("_lowest"), F.max(member).alias("_highest"))
        .where(F.col(token).isNotNull() & (F.col("_lowest") != F.col("_highest")))
    )
    edges = lookup_join(links, shared_tokens, token).select(member, "_lowest")
    return connected_components(edges).toDF(member, group)


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, _get_min_neighbours(edges), "high")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()
