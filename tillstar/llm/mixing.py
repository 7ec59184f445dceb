"""Mix sources to target weights by sampling whole documents.

Each source is repeated in full as many times as its target allows. Filling the remaining budget
is a subset-sum problem over its document sizes. It is solved on a histogram of exact sizes, which
grows only with the square root of the source's total size. The resulting number of documents of
each size is then sampled using a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.frames import Columns, Workspace, keep, map_groups, unique_column_name
from tillstar.llm.words import WORD_PATTERN
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import SortedSlices

# The knapsack considers up to this many selected and this many unselected documents per size.
_KNAPSACK_ITEMS_PER_SIZE = 32
# Sizes are added to the knapsack in ascending order while its DP table fits in this many bits.
_MAX_DP_TABLE_BITS = 1 << 29


def word_count(column: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(column, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` by cycling through ``pattern``.

    Sources are ordered by code point, with nulls last.
    """
    sources = docs.select("source").distinct()
    sorted_sources = SortedSlices.cut(sources, [], [F.asc_nulls_last("source")])
    weight = F.get(
        F.lit(list(pattern)), ((F.col("place") - 1) % len(pattern)).cast("int")
    )
    ranked_sources = sorted_sources.with_running_totals({"place": F.lit(1)}).rows()
    return ranked_sources.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the mix, adding ``copies``, ``source_size`` and ``target`` columns to ``docs``.

    ``docs`` has ``doc_id``, ``source`` and a ``size`` in tokens or words. ``weights`` has a
    ``weight`` per ``source``; a source without a positive weight gets no copies. ``budget`` times
    the total size is allocated across sources by weight. Each source is capped at ``max_copies``
    times its own size, and the excess is redistributed.

    A null source is treated like any other. A null or negative size counts as 0, and such a
    document is repeated like the rest of its source. Duplicate rows are separate documents. Other
    columns pass through, unless an output column of the same name replaces them. The result is
    deterministic for a given input and ``seed``.
    """
    row_id_col = unique_column_name(docs, "row")
    docs = keep(
        docs.drop("copies", "source_size", "target").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    doc_sizes = docs.select(
        F.col(row_id_col).alias("row"),
        "source",
        F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("draw"),
    )
    with Workspace(docs.sparkSession) as workspace:
        counts = workspace.hold(doc_sizes.groupBy("source", "size").count())
        targets = _allocate_source_targets(
            counts, weights, budget, max_copies, workspace
        )
        quotas = map_groups(
            lookup_join(counts, targets, "source"),
            ["source"],
            _compute_size_quotas,
            f"source {docs.schema['source'].dataType.simpleString()}, size long,"
            " source_size long, target double, passes long, extra long",
        )
        sorted_docs = SortedSlices.cut(
            doc_sizes, ["source", "size"], ["draw", "row"], workspace
        )
        ranked_docs = sorted_docs.with_running_totals({"place": F.lit(1)}).rows()
        copies = F.col("passes") + (F.col("place") <= F.col("extra")).cast("long")
        copy_counts = keep(
            lookup_join(ranked_docs, quotas, ["source", "size"]).select(
                F.col("row").alias(row_id_col),
                "source_size",
                "target",
                copies.alias("copies"),
            )
        )
    return docs.join(copy_counts, row_id_col).drop(row_id_col)


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    copy_indices = F.sequence(F.lit(0), F.col("copies") - 1)
    return mixed_docs.where(F.col("copies") > 0).withColumn(
        "copy", F.explode(copy_indices)
    )


def _allocate_source_targets(
    counts: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    workspace: Workspace,
) -> DataFrame:
    """Compute each source's target size by water-filling.

    Raise the allocation per unit of weight until the budget is exhausted or all sources are capped.
    """
    sizes = counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources = workspace.hold(lookup_join(sizes, weights, "source", "left"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_copies
    level = 0.0
    while True:
        capped = cap <= weight * level
        remaining = budget * F.sum("source_size") - F.sum(
            F.when(capped, cap).otherwise(0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            target = F.least(cap.cast("double"), weight * level)
            return sources.select("source", "source_size", target.alias("target"))
        level = next_level


def _compute_size_quotas(source: pa.Table) -> Columns:
    """For each size in a source, count the full passes and the documents that get an extra copy."""
    source = source.sort_by("size")
    sizes = source["size"].to_numpy()
    counts = source["count"].to_numpy()
    source_size = source["source_size"][0].as_py()
    target = source["target"][0].as_py()
    passes, remaining = divmod(round(target), max(source_size, 1))
    return {
        **{name: source[name] for name in ("source", "size", "source_size", "target")},
        "passes": np.full(len(sizes), passes),
        "extra": fit_budget(sizes, counts, remaining),
    }


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return how many documents of each size to select so their total is closest to ``budget``.

    ``sizes`` must be in ascending order. A DP table over a budget of billions is infeasible and
    would be biased towards some sizes, so each size is first allocated its proportional share.
    Some documents of each size are then deselected, and the knapsack fills the remaining budget
    from those and a bounded number of unselected ones. In a small source, every document is a
    candidate.
    """
    selected = _allocate_proportionally(sizes, counts, budget)
    deselected = np.minimum(selected, _KNAPSACK_ITEMS_PER_SIZE)
    candidates = deselected + np.minimum(counts - selected, _KNAPSACK_ITEMS_PER_SIZE)
    table_bits = np.cumsum(candidates * sizes) * np.cumsum(
        np.ceil(np.log2(candidates + 1))
    )
    mask = (sizes > 0) & (table_bits <= _MAX_DP_TABLE_BITS)
    selected -= deselected * mask
    return selected + _bounded_knapsack(
        sizes, candidates * mask, budget - int(selected @ sizes)
    )


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of each size, carrying rounding errors over to smaller sizes."""
    fraction = budget / max(int(sizes @ counts), 1)
    selected = np.rint(fraction * counts).astype(np.int64)
    residual = 0.0
    for index in np.flatnonzero(sizes)[::-1]:
        residual += fraction * sizes[index] * counts[index]
        selected[index] = min(max(round(residual / sizes[index]), 0), counts[index])
        residual -= selected[index] * sizes[index]
    return selected


def _bounded_knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Select at most ``counts`` items of each size so their sum is closest to ``budget``.

    Ties are broken in favour of the lower sum.
    """
    items = []
    # Bit s of entry i is set if some subset of the first i items sums to s.
    reachable = [1]
    for index, (size, remaining_count) in enumerate(
        zip(sizes.tolist(), counts.tolist())
    ):
        quantity = 1
        while quantity := min(quantity, remaining_count):
            items.append((index, quantity, quantity * size))
            reachable.append(reachable[-1] | reachable[-1] << quantity * size)
            remaining_count -= quantity
            quantity *= 2

    sums = reachable.pop()
    budget = min(max(budget, 0), sums.bit_length() - 1)
    lower_sum = (sums & ((2 << budget) - 1)).bit_length() - 1
    upper_bits = sums >> budget
    upper_sum = budget + (upper_bits & -upper_bits).bit_length() - 1
    remaining_sum = lower_sum if budget - lower_sum <= upper_sum - budget else upper_sum

    selected = np.zeros_like(counts)
    for (index, quantity, item_size), previous_sums in zip(
        reversed(items), reversed(reachable)
    ):
        if not previous_sums >> remaining_sum & 1:
            selected[index] += quantity
            remaining_sum -= item_size
    return selected
