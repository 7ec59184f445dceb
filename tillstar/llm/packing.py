"""Bin packing of document chunks into training sequences, with a lower bound on sequence count.

Chunks are hashed into partitions of bounded size, each packed with best-fit decreasing. A lower
bound from dual feasible functions (Fekete and Schepers, "New classes of fast lower bounds for bin
packing problems", 2001) either proves a partition optimal or leaves an optimality gap. Partitions
with a gap reshuffle the chunks of their partially filled sequences and repack them.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.frames import Columns, Workspace, keep, map_groups, unique_column_name
from tillstar.llm.ragged import sizes_to_bounds
from tillstar.operators.rows import union_by_name

log = logging.getLogger(__name__)

# The lower bound tries the rounding functions u(1) to u(NUM_DUAL_FEASIBLE_FUNCTIONS).
NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    partition_size: int = 100_000,
    exchanges: int = 3,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    ``pieces`` must have a ``length`` from 1 to ``capacity``; any other value, including null,
    raises ``ValueError``. Other columns pass through, but existing ``sequence_id`` and ``offset``
    columns are replaced. Duplicate rows are packed separately, and empty input gives empty output.

    Each task packs about ``partition_size`` chunks. Repacking stops when every partition is proven
    optimal, when a round saves no sequences, or after ``exchanges`` rounds. A round never increases
    the number of sequences.
    """
    row_id_col = unique_column_name(pieces, "piece_id")
    pieces = keep(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    length = F.col("length")
    num_rows, num_valid, num_short = pieces.agg(
        F.count("*"),
        F.count_if(length.between(1, capacity)),
        F.count_if(length < capacity),
    ).first()
    if num_valid < num_rows:
        raise ValueError(
            f"{num_rows - num_valid} pieces have no length from 1 to {capacity}"
        )

    singletons = pieces.withColumns(
        {"sequence_id": F.col(row_id_col), "offset": F.lit(0).cast("long")}
    )
    pending = singletons.where(length < capacity).select(
        F.col(row_id_col).alias("piece_id"),
        length.cast("long"),
        "sequence_id",
        "offset",
    )
    assignments = _pack_and_exchange(
        pending, num_short, capacity, partition_size, exchanges
    )
    packed = pieces.where(length < capacity).join(
        assignments.withColumnRenamed("piece_id", row_id_col), row_id_col
    )
    return singletons.where(length == capacity).unionByName(packed).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``token_ids`` and document offsets."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        token_ids.alias("token_ids"),
    )


def _pack_and_exchange(
    pending: DataFrame,
    num_pending: int,
    capacity: int,
    partition_size: int,
    exchanges: int,
) -> DataFrame:
    """Return each chunk's final sequence and offset, starting from one chunk per sequence."""
    finalized = []
    needs_repack = (F.col("gap") > 0) & (F.col("fill") < capacity)
    with Workspace(pending.sparkSession) as workspace:
        for iteration in range(exchanges + 1):
            num_partitions = max(math.ceil(num_pending / partition_size), 1)
            partition_id = F.pmod(
                F.xxhash64("sequence_id", F.lit(iteration)), F.lit(num_partitions)
            )
            packed = workspace.hold(
                map_groups(
                    pending.withColumn("partition", partition_id),
                    ["partition"],
                    partial(_repack, capacity=capacity),
                    "piece_id long, length long, sequence_id long, offset long,"
                    " fill long, gap long, saved long",
                )
            )
            num_pending, num_saved = packed.agg(
                F.count_if(needs_repack), F.sum("saved")
            ).first()
            log.info(
                "packing pass %d saved %d sequences; %d pieces open",
                iteration,
                num_saved or 0,
                num_pending,
            )
            finalized.append(packed.where(~needs_repack))
            pending = packed.where(needs_repack)
            if not (num_pending and num_saved):
                break
        return keep(
            union_by_name([*finalized, pending]).select(
                "piece_id", "sequence_id", "offset"
            )
        )


def _repack(pieces: pa.Table, capacity: int) -> Columns:
    """Repack all chunks of a group of sequences, unless that would need more sequences."""
    pieces = pieces.sort_by([("length", "descending"), ("piece_id", "ascending")])
    piece_ids, lengths, sequence_ids, offsets = (
        pieces[name].to_numpy()
        for name in ("piece_id", "length", "sequence_id", "offset")
    )
    initial_count = np.count_nonzero(offsets == 0)
    bin_ids, new_offsets = pack_best_fit(lengths, capacity)
    if np.count_nonzero(new_offsets == 0) <= initial_count:
        sequence_ids = piece_ids[bin_ids]
        offsets = new_offsets
    sequence_indices = np.unique(sequence_ids, return_inverse=True)[1]
    sequence_lengths = np.bincount(sequence_indices, lengths).astype(np.int64)
    return {
        "piece_id": piece_ids,
        "length": lengths,
        "sequence_id": sequence_ids,
        "offset": offsets,
        "fill": sequence_lengths[sequence_indices],
        "gap": np.full(
            len(piece_ids),
            len(sequence_lengths) - bin_count_lower_bound(lengths, capacity),
        ),
        # Set on the first row only, so that it can be summed across partitions.
        "saved": np.where(
            np.arange(len(piece_ids)) == 0, initial_count - len(sequence_lengths), 0
        ),
    }


def pack_best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place each item, in order, into the fullest bin that has room for it.

    Returns each item's bin ID (the index of the bin's first item) and its offset in that bin.
    """
    bins_by_free_space = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    bin_ids, offsets = [], []
    for item_idx, length in enumerate(lengths.tolist()):
        bin_id, free_space = item_idx, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack these items.

    A dual feasible function transforms lengths so that items that fit in a bin still do, so the
    transformed total also gives a bound. Each function tried drops items below a margin, counts
    items that leave less than the margin free as a full bin, and rounds the rest with a step
    function.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    margins = np.arange(capacity // 2 + 1)
    num_large = len(lengths) - sizes_to_bounds(counts)[capacity - margins + 1]
    size_mappings = [sizes]
    for steps in range(1, NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        size_mappings.append(
            np.where(remainder == 0, sizes * steps, quotient * capacity)
        )
    best_bound = 0
    for mapping in size_mappings:
        prefix_sums = sizes_to_bounds(counts * mapping)
        totals = (
            prefix_sums[capacity - margins + 1]
            - prefix_sums[margins]
            + num_large * mapping[capacity]
        )
        best_bound = max(best_bound, -(-totals.max() // mapping[capacity]))
    return int(best_bound)
