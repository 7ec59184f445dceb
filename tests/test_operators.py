"""Test DataFrame operators against pure Python reference implementations on small random inputs."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, frame, rows
from tillstar.operators import components
from tillstar.operators.cooccurrence import find_frequent_pairs
from tillstar.operators.duplicates import flag_duplicates, get_latest_per_key
from tillstar.operators.gaps import gaps_within_day, merge_sessions
from tillstar.operators.joins import nullify_orphan_keys, find_orphan_rows
from tillstar.operators.ordering import SortedSlices, as_of_join, top_n_per_group
from tillstar.operators.rows import (
    RANGE_CHUNK,
    drop_columns,
    expand_range,
    union_by_name,
)


def test_drop_columns_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="missing columns: b"):
        drop_columns(frame(spark, a=[1]), "a", "b")


def test_union_by_name_keeps_duplicates_and_null_fills_missing_columns(spark):
    union_df = union_by_name(
        [frame(spark, a=[1, 1], b=["x", "x"]), frame(spark, c=[True], a=[2])]
    )
    assert row_multiset(union_df) == {(1, "x", None): 2, (2, None, True): 1}


def test_expand_range_distributes_large_range_across_partitions(spark):
    large_size = 20 * RANGE_CHUNK + 1
    expanded_df = expand_range(
        frame(spark, size=[0, -1, None, 1, large_size]), "size", "n"
    )
    stats_df = expanded_df.groupBy("size").agg(
        F.count("n"), F.count_distinct("n"), F.max("n")
    )
    assert set(rows(stats_df)) == {
        (1, 1, 1, 0),
        (large_size, large_size, large_size, large_size - 1),
    }
    assert expanded_df.select(F.spark_partition_id()).distinct().count() > 1


def test_get_latest_per_key_returns_entire_row_including_nulls(spark):
    versions_df = frame(
        spark,
        key=list("aaab"),
        t=[1, 2, 2, None],
        n=[9, 1, 2, 0],
        v=["x", "y", None, "z"],
    )
    assert set(rows(get_latest_per_key(versions_df, ["key"], ["t", "n"]))) == {
        ("a", 2, 2, None),
        ("b", None, 0, "z"),
    }


def test_flag_duplicates_groups_nulls_separately_from_empty_strings(spark):
    df = frame(spark, id=[1, 2, 3, 4], key=[None, None, "", "a"])
    flagged_df = flag_duplicates(df, ["key"], "id")
    assert rows(
        flagged_df.orderBy("id"), "is_duplicate", "group_size", "first_row"
    ) == [
        (True, 2, 1),
        (True, 2, 1),
        (False, 1, 3),
        (False, 1, 4),
    ]


def test_nullify_orphan_keys_preserves_rows_and_leaves_no_orphans(spark):
    fact_df = frame(spark, key=["a", "z", None])
    dim_df = frame(spark, key=["a"])
    repaired_df = nullify_orphan_keys(fact_df, dim_df, "key", "was")
    assert rows(find_orphan_rows(fact_df, dim_df, "key")) == [("z",)]
    assert row_multiset(repaired_df) == Counter(
        [("a", None), (None, "z"), (None, None)]
    )
    assert find_orphan_rows(repaired_df, dim_df, "key").isEmpty()


def test_top_n_per_group(spark):
    scores_df = frame(spark, group=["a", "a", "a", None], score=[1, 3, 2, 5])
    top_df = top_n_per_group(scores_df, ["group"], [F.desc("score")], 2)
    assert set(rows(top_df)) == {("a", 3, 1), ("a", 2, 2), (None, 5, 1)}


@pytest.mark.parametrize("groups", [[], ["group"]])
def test_sorted_slices_compute_running_totals_and_lag_across_partitions(
    spark, settings, groups
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    group_keys = [rng.choice(["hot"] * 6 + ["cold", None]) for _ in range(300)]
    amounts = [rng.randrange(-5, 9) for _ in group_keys]
    slices = SortedSlices.cut(
        frame(spark, n=list(range(300)), group=group_keys, v=amounts), groups, ["n"]
    )
    result = slices.with_previous("before", F.col("v")).with_running_totals(
        {"sum": F.col("v")}
    )

    expected = set()
    for group_key in set(group_keys) if groups else ["all"]:
        indices = [n for n in range(300) if not groups or group_keys[n] == group_key]
        values = [amounts[n] for n in indices]
        expected |= set(zip(indices, [None, *values], accumulate(values)))
    assert set(rows(result.rows(), "n", "before", "sum")) == expected
    assert slices.frame.where("group = 'hot'").select("_slice").distinct().count() > 3


def test_as_of_join_matches_latest_version_at_or_before_event_time(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(9)
    events = [(rng.choice("aaaabc"), rng.randrange(40)) for _ in range(300)]
    versions = sorted({(rng.choice("aab"), rng.randrange(5, 40)) for _ in range(25)})
    joined_df = as_of_join(
        frame(spark, **dict(zip(("key", "time"), zip(*events)))),
        frame(spark, **dict(zip(("key", "time"), zip(*versions)))).withColumn(
            "v", F.col("time")
        ),
        "key",
        "time",
    )
    assert row_multiset(joined_df) == Counter(
        (
            key,
            time,
            max((t for k, t in versions if k == key and t <= time), default=None),
        )
        for key, time in events
    )


def test_gaps_ignore_duplicates_and_do_not_cross_days(spark):
    events_df = frame(spark, day=[1, 1, 1, 1, 2], second=[50, 10, 10, 15, 0])
    assert set(rows(gaps_within_day(events_df, ["day"], "second"))) == {
        (1, 10, 5),
        (1, 15, 35),
        (1, 50, None),
        (2, 0, None),
    }


def test_sessions_merge_when_gap_equals_timeout_or_intervals_overlap(spark):
    start = datetime(2024, 1, 1, 23)
    minutes = [
        (0, 0),
        (30, 30),
        (60, 300),
        (70, 70),
        (200, 200),
        (330, 330),
        (360.001, 360.001),
    ]
    start_times, end_times = (
        [str(start + timedelta(minutes=n)) for n in offsets]
        for offsets in zip(*minutes)
    )
    intervals_df = frame(
        spark, key=["k"] * 7, first_at=start_times, last_at=end_times, n=[1] * 7
    ).withColumns(
        {name: F.col(name).cast("timestamp_ntz") for name in ("first_at", "last_at")}
    )
    sessions_df = merge_sessions(
        intervals_df, "key", timedelta(minutes=30), ["n"]
    ).orderBy("first_at")
    assert rows(sessions_df, "last_at", "n") == [
        (start + timedelta(minutes=330), 6),
        (start + timedelta(minutes=360.001), 1),
    ]


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return {node: root for node, root in roots.items() if node != root}


def test_connected_components_on_random_graph_with_self_loops_and_hub(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [(7, 7), *((999, spoke) for spoke in range(400, 500))]
    components_df = components.connected_components(
        frame(spark, **dict(zip("ab", zip(*edges))))
    )
    assert row_multiset(components_df) == Counter(
        reference_connected_components(edges).items()
    )


def test_connected_components_converges_quickly_on_long_chain(spark, monkeypatch):
    iterations = []
    large_star = components._large_star
    monkeypatch.setattr(
        components, "_large_star", lambda e: iterations.append(1) or large_star(e)
    )
    chain_df = spark.range(500).select("id", (F.col("id") + 1).alias("next"))
    assert row_multiset(components.connected_components(chain_df), "root") == {
        (0,): 500
    }
    assert len(iterations) <= 10


@pytest.mark.parametrize(
    ("min_baskets", "small_basket", "tile_items"),
    [(3, 100, 512), (3, 4, 3), (2, 0, 5), (1, 4, 512)],
)
def test_frequent_pairs_are_exact_across_thresholds_and_tile_sizes(
    spark, min_baskets, small_basket, tile_items
):
    rng = random.Random(7)
    sizes = [1, 2, 3, 4, 12, 30]
    baskets = [sorted(rng.sample(range(40), rng.choice(sizes))) for _ in range(25)]
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    basket_items_df = frame(spark, **dict(zip(("basket", "item"), zip(*basket_items))))
    pairs_df = find_frequent_pairs(
        basket_items_df, min_baskets, small_basket, tile_items
    )
    assert row_multiset(pairs_df) == Counter(
        (*pair, n) for pair, n in counts.items() if n >= min_baskets
    )


def test_large_baskets_are_counted_without_generating_all_pairs(spark):
    large_baskets_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    basket_items_df = large_baskets_df.union(frame(spark, basket=[5, 5], item=[10, 20]))
    assert rows(find_frequent_pairs(basket_items_df, 3)) == [(10, 20, 3)]
