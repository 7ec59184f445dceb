"""Cluster near-duplicate embeddings using an inverted multi-index.

Each distinct vector is assigned to its nearest cell and probes the cells closest to it. It is
compared exactly with the vectors assigned to those cells. The probe count is the smallest that
reaches a target recall, first for neighbours at the threshold, then measured against brute force.

Neighbouring cells form a shard, so a vector is shuffled once per shard instead of once per cell.
Large shards are split into tiles. Each tile emits edge counts and a spanning forest, never pairs.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.frames import (
    Columns,
    Workspace,
    make_arrow_udf,
    keep,
    map_batches,
    map_groups,
)
from tillstar.llm.multi_index import MultiIndex, perturb_unit_vectors
from tillstar.llm.ragged import RaggedArray, isin_sorted, to_matrix
from tillstar.llm.tiles import TILE_COLUMNS, replicate_to_tiles
from tillstar.operators.components import connected_components
from tillstar.operators.joins import lookup_join

log = logging.getLogger(__name__)

VECTORS_PER_CELL = 16
SAMPLE_PER_CENTROID = 32
# Longer vectors occupy several slots in a tile, which bounds tile size in bytes as well as rows.
VECTOR_ELEMENTS_PER_SLOT = 128
_ROWS_PER_STEP = 256


@dataclass(frozen=True)
class VectorSearchConfig:
    """Similarity threshold and tuning options for the approximate neighbour search.

    The codebooks are fitted on at most ``sample_size`` vectors, and recall is measured by comparing
    ``recall_queries`` of those with all vectors. A ``recall`` of 1 probes every cell.
    """

    min_cosine: float = 0.93
    recall: float = 0.995
    sample_size: int = 20_000
    recall_queries: int = 1000
    tile_side: int = 8192
    seed: int = 0


def cluster_embeddings(
    embeddings: DataFrame,
    config: VectorSearchConfig = VectorSearchConfig(),
    group_col: str | None = "label",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their ``embedding`` vectors have the same length, their cosine similarity
    in double precision is at least ``config.min_cosine``, and their ``group_col`` values are equal
    and non-null. ``n_links`` counts the other directly linked rows, including duplicates.
    ``component_id`` is the smallest ``vec_id`` in the connected component, or null if there is
    none, and ``kept`` is true when it equals the row's ``vec_id``. Vectors that are null, empty or
    zero, or contain a null or non-finite element, are never linked.
    """
    with Workspace(embeddings.sparkSession) as workspace:
        keyed_df = _add_vector_keys(
            embeddings, F.col(group_col) if group_col else F.lit(0)
        )
        nodes_df = workspace.hold(
            keyed_df.where(F.col("key").isNotNull())
            .groupBy("key", "group", "vector")
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        edges_df = workspace.hold(_find_similarity_edges(nodes_df, config, workspace))
        degrees_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
        roots_df = connected_components(edges_df.select("node", "joined_to"))

        clusters_df = lookup_join(
            lookup_join(nodes_df, degrees_df, "node", "left"), roots_df, "node", "left"
        ).select(
            "key",
            "first_id",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("root"),
        )
        component_ids_df = clusters_df.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        component_id = F.coalesce("component_id", "vec_id")
        labelled_df = lookup_join(clusters_df, component_ids_df, "root")
        return keep(
            lookup_join(
                keyed_df.select("vec_id", "key"), labelled_df, "key", "left"
            ).select(
                "vec_id",
                F.zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                F.col("vec_id").eqNullSafe(component_id).alias("kept"),
            )
        )


def _add_vector_keys(embeddings: DataFrame, label: Column) -> DataFrame:
    """Add a blocking key, ``group``, and a deduplication ``key`` (null for invalid rows)."""
    vector = F.col("embedding").cast("array<double>")
    is_valid = (
        label.isNotNull()
        & F.forall(vector, lambda value: F.abs(value) < math.inf)
        & F.exists(vector, lambda value: value != 0)
    )
    group = F.concat_ws(":", F.size(vector), label.cast("string"))
    key = F.unhex(F.sha2(F.concat(group, vector.cast("string")), 256))
    return embeddings.select(
        "vec_id",
        group.alias("group"),
        vector.alias("vector"),
        F.when(is_valid, key).alias("key"),
    )


def _find_similarity_edges(
    nodes_df: DataFrame, config: VectorSearchConfig, workspace: Workspace
) -> DataFrame:
    """Return each linked node's edge count (``links``) and local root (``joined_to``) per tile."""
    schema = "node long, links long, joined_to long"
    node_count, dimensions = nodes_df.agg(
        F.count("*"), F.mode(F.size("vector"), True)
    ).first()
    if not node_count:
        return nodes_df.sparkSession.createDataFrame([], schema)
    indexed_df, cell_count = _build_index(
        nodes_df, node_count, dimensions, config, workspace
    )

    slots = F.ceil(F.size("vector") / VECTOR_ELEMENTS_PER_SLOT)
    shard_counts_df = nodes_df.groupBy("group").agg(
        F.ceil(F.sum(slots) / config.tile_side).alias("shards")
    )
    shards = F.transform(
        "cells", lambda cell: F.floor(cell * F.col("shards") / cell_count)
    )
    target_shards = F.when(F.col("probes"), F.array_distinct(shards)).otherwise(
        F.slice(shards, 1, 1)
    )
    sharded_df = (
        lookup_join(indexed_df, shard_counts_df, "group")
        .withColumn("probes", F.explode(F.lit([False, True])))
        .withColumn("shard", F.explode(target_shards))
        .select(
            F.struct("group", "shard").alias("shard"),
            "probes",
            "node",
            "copies",
            "cells",
            "vector",
        )
    )
    tiled_df = replicate_to_tiles(
        sharded_df, "shard", "node", F.col("probes"), config.tile_side, slots
    )
    verify = partial(_verify_tile, min_cosine=config.min_cosine, cell_count=cell_count)
    return map_groups(tiled_df, ["shard", *TILE_COLUMNS], verify, schema)


def _build_index(
    nodes_df: DataFrame,
    node_count: int,
    dimensions: int,
    config: VectorSearchConfig,
    workspace: Workspace,
) -> tuple[DataFrame, int]:
    """Return the nodes with their ``cells`` to probe (assigned cell first), and the cell count."""
    rng = np.random.default_rng(config.seed)
    sample = (
        nodes_df.where(F.size("vector") == dimensions)
        .orderBy(F.xxhash64("key", F.lit(config.seed)))
        .limit(config.sample_size)
        .select("node", "key")
    )
    sample = (
        nodes_df.join(F.broadcast(sample), ["node", "key"]).toArrow().sort_by("key")
    )
    unit_vectors = _normalize_vectors(sample["vector"])
    centroid_count = max(
        min(
            math.isqrt(node_count // VECTORS_PER_CELL),
            len(unit_vectors) // SAMPLE_PER_CENTROID,
        ),
        1,
    )
    index = MultiIndex.fit(unit_vectors, centroid_count, rng)

    probe_count = index.cell_count
    if config.recall < 1:
        tuning_vectors = unit_vectors[: 4 * config.recall_queries]
        probe_count = index.visits_for_recall(
            tuning_vectors,
            perturb_unit_vectors(tuning_vectors, config.min_cosine, rng),
            config.recall,
        )
    while True:
        find_cells = partial(_cells, index=index, visits=probe_count)
        cells_udf = make_arrow_udf(nodes_df.sparkSession, find_cells, "array<int>")
        indexed_df = workspace.hold(nodes_df.withColumn("cells", cells_udf("vector")))
        queries = sample.slice(0, config.recall_queries)
        queries = queries.append_column(
            "cells", find_cells(queries["vector"].combine_chunks())
        )
        found_edges, total_edges = _measure_recall(
            indexed_df, queries, config.min_cosine
        )
        log.info(
            "%d of %d cells find %d of %d true links",
            probe_count,
            index.cell_count,
            found_edges,
            total_edges,
        )
        if (
            found_edges >= config.recall * total_edges
            or probe_count == index.cell_count
        ):
            return indexed_df, index.cell_count
        probe_count = min(2 * probe_count, index.cell_count)


def _measure_recall(
    indexed_df: DataFrame, queries: pa.Table, min_cosine: float
) -> tuple[int, int]:
    """Return the number of query edges found by the index and the total found by brute force."""
    query_vectors = _normalize_vectors(queries["vector"])
    probed_cells = to_matrix(queries["cells"])
    query_nodes = queries["node"].to_numpy()
    query_groups = queries["group"].to_numpy()

    def count_edges(batch: pa.RecordBatch) -> Iterator[Columns]:
        for offset in range(0, len(batch), _ROWS_PER_STEP):
            chunk = pa.table(batch.slice(offset, _ROWS_PER_STEP))
            query_idx, row_idx = np.nonzero(
                query_vectors @ _normalize_vectors(chunk["vector"]).T >= min_cosine
            )
            is_edge = query_groups[query_idx] == chunk["group"].to_numpy()[row_idx]
            is_edge &= query_nodes[query_idx] != chunk["node"].to_numpy()[row_idx]
            query_cells = probed_cells[query_idx[is_edge]]
            row_cells = to_matrix(chunk["cells"])[row_idx[is_edge]]
            is_found = (
                (query_cells == row_cells[:, :1]) | (row_cells == query_cells[:, :1])
            ).any(axis=1)
            yield {"met": [is_found.sum()], "links": [len(is_found)]}

    comparable_df = indexed_df.where(F.size("vector") == query_vectors.shape[1])
    counts_df = map_batches(comparable_df, count_edges, "met long, links long")
    return tuple(counts_df.agg(F.sum("met"), F.sum("links")).first())


def _normalize_vectors(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = to_matrix(list_array)
    # Scale first so that squaring very large or very small elements cannot overflow or underflow.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cells(vectors: pa.ListArray, index: MultiIndex, visits: int) -> pa.ListArray:
    cells = np.empty((len(vectors), visits), np.int32)
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        same_length_rows = np.flatnonzero(lengths == length)
        for rows in np.array_split(
            same_length_rows, math.ceil(len(same_length_rows) / _ROWS_PER_STEP)
        ):
            cells[rows] = index.nearest_cells(
                _normalize_vectors(vectors.take(rows)), visits
            )
    return RaggedArray(cells.ravel(), np.arange(len(cells) + 1) * visits).to_arrow()


def _verify_tile(tile: pa.Table, min_cosine: float, cell_count: int) -> Columns:
    nodes, local_ids = np.unique(tile["node"].to_numpy(), return_inverse=True)
    copies = tile["copies"].to_numpy()
    cells = to_matrix(tile["cells"])
    probe_keys = np.sort(
        np.arange(len(cells))[:, None] * cell_count + cells, axis=1
    ).ravel()
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    unit_vectors = _normalize_vectors(tile["vector"])
    is_probe = tile["probes"].to_numpy()
    for probe_rows, indexed_rows in _find_similar_pairs(
        unit_vectors, cells, is_probe, min_cosine
    ):
        # Mutual probes find a pair twice, possibly in two tiles; count only the lower node's probe.
        is_mutual = isin_sorted(
            indexed_rows * cell_count + cells[probe_rows, 0], probe_keys
        )
        should_count = ~is_mutual | (local_ids[probe_rows] < local_ids[indexed_rows])
        pairs = np.stack((probe_rows[should_count], indexed_rows[should_count]))
        np.add.at(degrees, local_ids[pairs].ravel(), copies[pairs[::-1]].ravel())
        roots = _merge_components(roots, *local_ids[pairs])
    has_edges = degrees > 0
    return {
        "node": nodes[has_edges],
        "links": degrees[has_edges],
        "joined_to": nodes[roots[has_edges]],
    }


def _find_similar_pairs(
    unit_vectors: np.ndarray, cells: np.ndarray, is_probe: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (probe, indexed) row indices of pairs that meet ``min_cosine``, in chunks per cell."""
    probe_rows = np.flatnonzero(is_probe)
    indexed_rows = np.flatnonzero(~is_probe)
    order = np.argsort(cells[probe_rows], axis=None)
    probed_cells = cells[probe_rows].ravel()[order]
    probe_rows = probe_rows[order // cells.shape[1]]
    assigned_cells = cells[indexed_rows, 0]
    for cell in np.unique(assigned_cells):
        cell_probes = probe_rows[
            slice(*np.searchsorted(probed_cells, (cell, cell + 1)))
        ]
        cell_members = indexed_rows[assigned_cells == cell]
        for chunk in np.split(
            cell_probes, range(_ROWS_PER_STEP, len(cell_probes), _ROWS_PER_STEP)
        ):
            probe_idx, member_idx = np.nonzero(
                unit_vectors[chunk] @ unit_vectors[cell_members].T >= min_cosine
            )
            yield chunk[probe_idx], cell_members[member_idx]


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along new edges and return each node's root (its lowest connected node)."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
