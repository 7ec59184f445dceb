"""Suffix array construction and repeated substring detection within one shard of text.

Uses the GSACA algorithm from Baier, "Linear-time suffix sorting: a new approach for suffix array
construction" (2016), which needs neither recursion nor symbol renaming.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillstar.llm.ragged import RaggedArray, sizes_to_bounds, concat_ranges


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of every suffix in sorted order. Symbols must be non-negative."""
    group, prev_smaller = _group_by_lyndon_prefix(
        np.append(symbols.astype(np.int64), -1)
    )
    return np.array(_order_within_groups(group, prev_smaller)[1:], np.int64)


def _group_by_lyndon_prefix(text: np.ndarray) -> tuple[list[int], list[int]]:
    """Group suffixes by their longest Lyndon prefix, processing groups in descending order.

    A group is identified by its start index in the suffix array. Returns each suffix's group and
    previous smaller suffix. The text ends in a sentinel smaller than all other symbols, so index -1
    maps to group 0 and means "none".
    """
    _, ranks, counts = np.unique(text, return_inverse=True, return_counts=True)
    bounds = sizes_to_bounds(counts)
    group = bounds[ranks].tolist()
    by_symbol = np.argsort(ranks, kind="stable").tolist()
    group_end = dict(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
    # Lazy deletion: a suffix that changes group leaves a stale entry, which is skipped later.
    members = {start: by_symbol[start:end] for start, end in group_end.items()}
    prev_smaller = [-1] * len(text)

    for group_start in range(len(text) - 1, 0, -1):
        if group_start not in members:
            continue
        child_counts: dict[int, int] = {}
        for suffix in members.pop(group_start):
            if group[suffix] == group_start:
                parent = suffix - 1
                while group[parent] >= group_start:
                    parent = prev_smaller[parent]
                prev_smaller[suffix] = parent
                child_counts[parent] = child_counts.get(parent, 0) + 1
        child_counts.pop(-1, None)

        # A parent's prefix is extended by this group's prefix once per child, so the parent sorts
        # after the rest of its own group. Parents with more children sort later.
        subgroups: dict[tuple[int, int], list[int]] = {}
        for parent, count in child_counts.items():
            subgroups.setdefault((-count, group[parent]), []).append(parent)
        for (_, old_group), parents in sorted(subgroups.items()):
            new_group = group_end[old_group] - len(parents)
            group_end[old_group], group_end[new_group] = new_group, group_end[old_group]
            members[new_group] = parents
            for parent in parents:
                group[parent] = new_group
    return group, prev_smaller


def _order_within_groups(group: list[int], prev_smaller: list[int]) -> list[int]:
    """Order the suffixes within each group by induced sorting.

    Scans suffixes in ascending order, inserting those whose Lyndon prefix ends just before each.
    """
    order = [len(group) - 1] * len(group)
    next_slot = list(range(len(group)))
    for sorted_suffix in order:
        suffix = sorted_suffix - 1
        while group_start := group[suffix]:
            order[next_slot[group_start]] = suffix
            next_slot[group_start] += 1
            group[suffix] = 0
            suffix = prev_smaller[suffix]
    return order


def find_repeated_windows(
    texts: RaggedArray,
    anchor_offsets: np.ndarray,
    copies: np.ndarray,
    length: int,
    block_size: int,
) -> np.ndarray:
    """Return a mask of the offsets in ``texts`` where a repeated window of ``length`` bytes starts.

    ``copies`` holds each text's occurrence count. Identical windows must have the same position
    relative to their texts' ``anchor_offsets``. Blocks of ``block_size`` bytes counted from the
    anchor are then aligned, so the suffix array is built over blocks instead of bytes. Adjacent
    suffixes identify repeated runs of whole blocks, and the few bytes of each window that extend
    beyond its run are compared afterwards.
    """
    block_offsets = anchor_offsets % block_size
    block_counts = (texts.sizes - block_offsets) // block_size
    positions = concat_ranges(
        texts.bounds[:-1] + block_offsets, block_counts, step=block_size
    )
    symbols = _factorize_rows(sliding_window_view(texts.values, block_size)[positions])
    order = build_suffix_array(symbols)

    run_length = (length - block_size + 1) // block_size
    row_ids = np.repeat(np.arange(len(texts)), block_counts)
    order = order[
        (positions + run_length * block_size <= texts.bounds[row_ids + 1])[order]
    ]
    prefixes = sliding_window_view(symbols, run_length)[order]
    run_ids = sizes_to_bounds((prefixes[1:] != prefixes[:-1]).any(axis=1))
    is_shared = np.bincount(run_ids, copies[row_ids[order]])[run_ids] > 1
    run_ids = run_ids[is_shared]
    positions = positions[order[is_shared]]
    row_ids = row_ids[order[is_shared]]

    edge_size = length - run_length * block_size
    edges = sliding_window_view(np.pad(texts.values, (edge_size, edge_size)), edge_size)
    run_id_bytes = run_ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    context = np.hstack((edges[positions], run_id_bytes, edges[positions + length]))
    is_repeated = np.zeros(len(texts.values), bool)
    for shift in range(block_size):
        starts = positions - shift
        in_bounds = (starts >= texts.bounds[row_ids]) & (
            starts + length <= texts.bounds[row_ids + 1]
        )
        window_ids = _factorize_rows(
            context[in_bounds, edge_size - shift : context.shape[1] - shift]
        )
        is_repeated[starts[in_bounds]] = (
            np.bincount(window_ids, copies[row_ids[in_bounds]])[window_ids] > 1
        )
    return is_repeated


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of a byte matrix, with one integer code per distinct row."""
    buffers = [None, pa.py_buffer(rows.tobytes())]
    values = pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers)
    return values.dictionary_encode().indices.to_numpy()
