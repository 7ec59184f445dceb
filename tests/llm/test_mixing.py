"""Check source mixing against hand-computed targets and a brute-force subset search."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_words,
    table,
    with_clashing_columns,
)
from tests.support import row_multiset, rows
from tillstar.llm import mixing, queries

SCHEMA = "doc_id long, source string, size long"


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(0, 90), st.integers(1, 4), min_size=1, max_size=5),
    st.floats(0, 1),
)
def test_small_budget_fit_matches_brute_force_optimum(counts_by_size, fraction):
    sizes, counts = np.array(sorted(counts_by_size.items())).T
    budget = int(fraction * (sizes @ counts))
    selected_counts = mixing.fit_budget(sizes, counts, budget)
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    subset_sums = (
        np.array(list(product(*(range(count + 1) for count in counts)))) @ sizes
    )
    assert abs(selected_counts @ sizes - budget) == abs(subset_sums - budget).min()


def test_large_budget_fit_is_exact_and_preserves_size_distribution():
    sizes = np.arange(7, 20_000, 3)
    counts = 10**10 // sizes
    budget = int(sizes @ counts) // 3 + 1
    selected_counts = mixing.fit_budget(sizes, counts, budget)
    assert selected_counts @ sizes == budget
    assert selected_counts / counts == pytest.approx(1 / 3, rel=1e-3)


def test_redistributes_excess_budget_from_capped_sources(spark):
    counts_by_source = {"B": 10, "a": 50, "é": 20, None: 120}
    records = [
        (n, source, 5)
        for source, count in counts_by_source.items()
        for n in range(count)
    ]
    docs = table(spark, records, SCHEMA)
    weights = mixing.assign_cyclic_weights(docs, (3, 1, 2))
    assert dict(rows(weights)) == {"B": 3, "a": 1, "é": 2, None: 3}

    mixed_df = mixing.mix_sources(docs, weights)
    assert dict(rows(mixed_df, "source", "target")) == {
        "B": 100,
        "a": 300,
        "é": 200,
        None: 900,
    }
    assert row_multiset(mixing.explode_copies(mixed_df), "source", "copy") == {
        **{(source, 0): count for source, count in counts_by_source.items()},
        **{("B", 1): 10, ("a", 1): 10, ("é", 1): 20, (None, 1): 60},
    }
    assert row_multiset(
        mixing.mix_sources(docs.repartition(5), weights)
    ) == row_multiset(mixed_df)
    assert row_multiset(mixing.mix_sources(docs, weights, seed=1)) != row_multiset(
        mixed_df
    )


def test_handles_edge_case_rows(spark):
    records = [
        *[(None, "a", 10)] * 8,
        (1, "a", None),
        (2, "empty", 0),
        (3, "unlisted", 20),
    ]
    docs = with_clashing_columns(table(spark, records, SCHEMA))
    weights = table(spark, [("a", 1.0), ("empty", 1.0)], "source string, weight double")
    mixed_df = mixing.mix_sources(docs, weights, budget=0.3)
    assert row_multiset(
        mixed_df.where("copies > 0"), "source", "size", "copies", "row"
    ) == {("a", 10, 1, "mine"): 3}
    assert mixed_df.count() == len(records)
    assert mixing.mix_sources(table(spark, [], SCHEMA), weights).isEmpty()

    word_counts = rows(documents(spark, EDGE_CASE_TEXTS).select(mixing.word_count()))
    assert word_counts == [(len(split_words(text)),) for text in EDGE_CASE_TEXTS]


def test_sample_corpus_meets_targets_within_tolerance(spark, data_root):
    mix = queries.source_mix(spark, str(data_root / "sf0.1")).toPandas()
    source_totals = mix.groupby("source").agg(
        {"taken": "sum", "size": "sum", "target": "first"}
    )
    assert source_totals.target.sum() == pytest.approx(
        1.5 * source_totals["size"].sum()
    )
    assert (source_totals.taken - source_totals.target).abs().max() <= 0.5
    assert (mix.taken <= 2 * mix["size"]).all()
