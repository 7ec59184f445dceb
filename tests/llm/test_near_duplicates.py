"""Check near-duplicate clustering of texts and vectors against brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    split_words,
    table,
    with_clashing_columns,
)
from tests.support import row_multiset
from tillstar.llm import queries
from tillstar.llm.embedding_dedup import VectorSearchConfig, cluster_embeddings
from tillstar.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tillstar.llm.multi_index import MultiIndex, perturb_unit_vectors
from tillstar.llm.tiles import TILE_COLUMNS, replicate_to_tiles

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_component_ids(num_nodes: int, edges) -> list[int]:
    component_ids = np.arange(num_nodes)
    for edge in edges:
        low, high = sorted(component_ids[list(edge)])
        component_ids[component_ids == high] = low
    return component_ids.tolist()


def reference_text_clusters(texts: list[str | None]) -> Counter:
    def get_shingles(text: str | None) -> set:
        words = split_words((text or "").encode().lower().decode())
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = list(map(get_shingles, texts))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 75 * (len(a) + len(b) - overlap)
    ]
    roots = reference_component_ids(len(shingle_sets), edges)
    return Counter(
        (n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(roots)
    )


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    words = [f"w{n}" for n in range(104)]
    edit_chain = [generate_text(1, 200)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 4, step))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("A  b\tC", "a b c", "a b", "É", "é", "a b c d e", "a b c d"),
        *(" ".join(part) for part in (words, words[:79], words[26:])),
        *edit_chain[::-1],
    ]
    clusters_df = cluster_near_duplicates(
        with_clashing_columns(documents(spark, texts))
    )
    assert row_multiset(clusters_df) == reference_text_clusters(texts)


def test_skewed_lsh_buckets_do_not_lose_matches(spark):
    base_text = generate_text(1, 150)
    passage = generate_text(2, 100)
    shared_prefix_texts = [
        f"{passage} {generate_text(n, 10 + n % 60)}" for n in range(10, 130)
    ]
    texts = [
        *(replace_random_words(base_text, 2 + n % 6, n) for n in range(150)),
        *shared_prefix_texts,
        *(f"{text} again" for text in shared_prefix_texts[::7]),
        *[generate_text(3, 50)] * 100,
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), MinHashConfig(tile_side=16)
    )
    assert row_multiset(clusters_df) == reference_text_clusters(texts)


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    texts = [
        text_a,
        text_a,
        f"{text_a} more",
        text_b,
        text_c,
        f"{text_c} more",
        None,
        None,
    ]
    docs = with_clashing_columns(
        documents(spark, texts, [4, 4, 4, None, None, 2, 8, 9])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df, "doc_id") == Counter(
        [(4,), (None,), (2,), (8,), (9,)]
    )
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_clusters_match_reference(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    texts = (
        spark.read.parquet(f"{sf_dir}/documents.parquet")
        .orderBy("doc_id")
        .toPandas()
        .text
    )
    assert row_multiset(
        queries.similar_documents(spark, sf_dir)
    ) == reference_text_clusters(list(texts))


def test_tiles_are_bounded_and_cover_each_pair_once(spark):
    members_df = spark.range(300).select(
        "id", F.lit(0).alias("group"), (F.col("id") < 100).alias("probes")
    )
    tiled_df = replicate_to_tiles(members_df, "group", "id", F.col("probes"), side=50)
    assert max(row_multiset(tiled_df, *TILE_COLUMNS, "probes").values()) < 75
    pairs_df = tiled_df.where("probes").join(
        tiled_df.where("NOT probes").withColumnRenamed("id", "met"), TILE_COLUMNS
    )
    assert Counter(row_multiset(pairs_df, "id", "met").values()) == {1: 100 * 200}


def random_unit_vectors(
    rng: np.random.Generator, count: int, dimensions: int = 32
) -> np.ndarray:
    vectors = rng.normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_embeddings_df(spark, vectors: np.ndarray, labels: np.ndarray):
    return table(
        spark,
        list(zip(range(len(labels)), vectors.tolist(), labels.tolist())),
        VECTOR_SCHEMA,
    )


def test_nearest_cells_are_ordered_by_distance():
    rng = np.random.default_rng(0)
    vectors = random_unit_vectors(rng, 200, 7)
    index = MultiIndex.fit(vectors, 5, rng)
    centroids = np.array(
        [np.r_[first, second] for first in index.first for second in index.second]
    )
    cells_by_distance = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    assert (index.nearest_cells(vectors, 25) == cells_by_distance).all()


def test_exhaustive_search_finds_each_matching_pair_once(spark):
    rng = np.random.default_rng(1)
    centroids = random_unit_vectors(rng, 60)
    dense_cluster = perturb_unit_vectors(
        np.repeat(centroids[:1], 150, axis=0), 0.965, rng
    )
    vectors = np.vstack(
        [
            *(perturb_unit_vectors(centroids, 0.965, rng) for _ in range(5)),
            dense_cluster,
            dense_cluster[:20],
        ]
    )
    labels = np.arange(len(vectors)) % 2
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = reference_component_ids(len(vectors), np.argwhere(adjacency))
    expected = Counter(
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in enumerate(roots)
    )

    config = VectorSearchConfig(recall=1, tile_side=32)
    assert (
        row_multiset(
            cluster_embeddings(make_embeddings_df(spark, 3 * vectors, labels), config)
        )
        == expected
    )


def test_meets_target_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    vectors = random_unit_vectors(rng, 2000)
    above_threshold = perturb_unit_vectors(vectors[:1500], 0.931, rng)
    below_threshold = perturb_unit_vectors(vectors[1500:], 0.929, rng)
    embeddings_df = make_embeddings_df(
        spark,
        np.vstack([vectors, above_threshold, below_threshold]),
        np.zeros(4000, int),
    )
    clusters = cluster_embeddings(
        embeddings_df, VectorSearchConfig(recall=0.95, tile_side=256)
    ).toPandas()
    should_match = clusters.vec_id % 2000 < 1500
    assert clusters.n_links.max() == 1 and clusters.n_links[~should_match].sum() == 0
    assert clusters.n_links[should_match].mean() == pytest.approx(0.97, abs=0.03)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    records = [
        *((n, vector, 0) for n, vector in enumerate(invalid_vectors * 2, 20)),
        *((n, [1.0, 0.0], None) for n in (10, 11)),
        (1, [1e300, 0.0], 0),
        *[(2, [1e-300, 0.0], 0)] * 2,
        (None, [1.0, 0.1], 0),
        (3, [1.0, 0.0], 1),
        (4, [1.0, 0.0, 0.0], 0),
        (5, [2.0, 0.0, 0.1], 0),
    ]
    clusters_df = cluster_embeddings(
        with_clashing_columns(table(spark, records, VECTOR_SCHEMA))
    )
    assert row_multiset(clusters_df) == Counter(
        [
            *((n, 0, n, True) for n in (3, 10, 11, *range(20, 32))),
            *((n, 3, 1, n == 1) for n in (1, 2, 2, None)),
            *((n, 1, 4, n == 4) for n in (4, 5)),
        ]
    )
    assert cluster_embeddings(table(spark, [], VECTOR_SCHEMA)).isEmpty()
