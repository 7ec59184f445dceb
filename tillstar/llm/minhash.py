"""Near-duplicate document clustering with MinHash and locality-sensitive hashing (LSH).

Each document is represented as a set of word shingles. Its signature holds the minimum of each of
many universal hash functions over that set, and documents that match on an entire band share an LSH
bucket. Candidate pairs are filtered by signature, verified by exact Jaccard similarity, and
clustered with the alternating large-star/small-star connected components algorithm.

Only cluster membership is needed, so buckets are never expanded into all their pairs:

1. Identical shingle sets are deduplicated into a single node.
2. Each node is compared with the leader of each of its buckets, the node with the smallest set.
3. In buckets that still span several clusters, nodes that provably cannot match another cluster are
   pruned. Remaining nodes outside the bucket's largest cluster are compared with all the others in
   tiles of bounded size, and each tile emits only the edges that merge two clusters.

As a result, two similar documents that share any bucket always end up in the same cluster.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce
from operator import add
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.frames import (
    Columns,
    Workspace,
    make_arrow_udf,
    document_key,
    keep,
    map_groups,
    unique_column_name,
)
from tillstar.llm.ragged import RaggedArray, isin_sorted, to_matrix, iter_text_slices
from tillstar.llm.tiles import TILE_COLUMNS, replicate_to_tiles
from tillstar.llm.words import GOLDEN_RATIO_64, WordSpans, mix64, hash_word_ngrams
from tillstar.operators.components import connected_components
from tillstar.operators.joins import lookup_join

# Tolerance of the signature filter, in standard deviations above the expected mismatch count.
SIGNATURE_MARGIN = 5
# Larger sets occupy several slots in a tile, which bounds tile size in bytes as well as in rows.
SHINGLES_PER_SLOT = 2048

Sizes = TypeVar("Sizes", Column, np.ndarray)


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for shingling, LSH banding and the similarity threshold.

    Text is split on ASCII whitespace, with A to Z lowercased. Two sets match if their Jaccard
    similarity is at least ``percent``. With the defaults, the probability that a pair shares no
    bucket is 1 in 200,000 at exactly 75% similarity, and 1 in 20 million at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4
    seed: int = 0
    tile_side: int = 1024

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @property
    def max_misses(self) -> float:
        """Maximum number of signature positions in which matching sets may differ."""
        p_miss = 1 - self.percent / 100
        return self.hashes * p_miss + SIGNATURE_MARGIN * math.sqrt(
            self.hashes * p_miss * (1 - p_miss)
        )

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        word_hashes = WordSpans.between_spaces(texts, lower=True).hashes()
        shingles = hash_word_ngrams(word_hashes, self.shingle_words)
        return shingles.with_values(shingles.values.view(np.int64)).distinct()

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [self.shingles(batch).to_arrow() for batch in iter_text_slices(texts)]
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [self._sketch(self.shingles(batch)) for batch in iter_text_slices(texts)]
        )

    def _sketch(self, shingle_sets: RaggedArray) -> pa.StructArray:
        """Compute each set's size, digest, buckets and signature (1 byte per hash, 8 per long)."""
        keys = shingle_sets.values.view(np.uint64) >> 32
        coefficients = mix64(
            (np.arange(2 * self.hashes, dtype=np.uint64) + (self.seed << 32) + 1)
            * GOLDEN_RATIO_64
        )
        min_hashes = np.empty((len(shingle_sets), self.hashes), np.uint64)
        hashed = shingle_sets.with_values(np.empty_like(keys))
        # Multiply-add-shift on 32-bit keys is a strongly universal hash family.
        for hash_idx, (multiplier, increment) in enumerate(coefficients.reshape(-1, 2)):
            np.add(
                np.multiply(keys, multiplier, out=hashed.values),
                increment,
                out=hashed.values,
            )
            min_hashes[:, hash_idx] = hashed.reduce(np.minimum) >> 32
        min_hashes = mix64(min_hashes + coefficients[::2])
        buckets = min_hashes.reshape(len(shingle_sets), self.bands, self.band_rows).sum(
            axis=2
        )
        signatures = np.pad(
            min_hashes.astype(np.uint8), ((0, 0), (0, -self.hashes % 8))
        )
        fields = {
            "size": shingle_sets.sizes,
            "digest": pa.array(
                [xxhash.xxh3_128_digest(row) for row in shingle_sets], pa.binary()
            ),
            "buckets": pa.array(list(buckets.view(np.int64)), pa.list_(pa.int64())),
            "signature": pa.array(
                list(signatures.view(np.int64)), pa.list_(pa.int64())
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def signatures_agree(self, left_col: str, right_col: str) -> Column:
        """Check whether two signatures differ in at most ``max_misses`` positions."""
        indices = range(math.ceil(self.hashes / 8))
        mismatches = (
            _count_nonzero_bytes(F.col(left_col)[i].bitwiseXOR(F.col(right_col)[i]))
            for i in indices
        )
        return reduce(add, mismatches) <= self.max_misses

    def links(self, intersection: Sizes, union: Sizes) -> Sizes:
        return 100 * intersection >= self.percent * union


def cluster_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the row's cluster, and ``kept`` is true if that
    is the row's own ID. A text with fewer words than a shingle counts as one shingle. Null texts
    and texts without words match nothing. Rows with a null ``doc_id`` are clustered normally, but
    ``component_id`` is null only if every ID in the cluster is. Duplicate rows get the same result.
    """
    return _assign_clusters(docs, minhash).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest ``doc_id``, with all columns."""
    key_col = unique_column_name(docs, "key")
    representatives = _assign_clusters(docs, minhash).where(
        F.col("key") == F.col("first.key")
    )
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(
        representatives.select(F.col("key").alias(key_col)).distinct(), key_col
    ).drop(key_col)


def _assign_clusters(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, set ``size`` and cluster representative ``first``."""
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", document_key().alias("key"), F.ifnull("text", F.lit("")).alias("text")
    )
    sketch_udf = make_arrow_udf(
        spark,
        minhash.sketches,
        "size long, digest binary, buckets array<long>, signature array<long>",
    )
    with Workspace(spark) as workspace:
        sketches = workspace.hold(
            texts.withColumn("sketch", sketch_udf("text")).select(
                "doc_id", "key", "sketch.*"
            )
        )
        nodes = workspace.hold(
            sketches.where(F.col("size") > 0)
            .dropDuplicates(["digest"])
            .withColumn("node", F.monotonically_increasing_id())
        )
        roots = _with_roots(
            nodes.select("digest", "node"),
            _find_components(nodes, texts, minhash, workspace),
        )
        sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
        members = lookup_join(
            sketches.select("doc_id", "key", "size", "digest"), roots, "digest", "left"
        )
        representatives = (
            members.where(F.col("size") > 0)
            .groupBy("root")
            .agg(F.min(sort_key).alias("first"))
        )
        return keep(
            lookup_join(members, representatives, "root", "left").select(
                "doc_id", "key", "size", F.coalesce("first", sort_key).alias("first")
            )
        )


def _find_components(
    nodes: DataFrame, texts: DataFrame, minhash: MinHashConfig, workspace: Workspace
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a lower node ID."""
    members = workspace.hold(_find_candidate_buckets(nodes))
    shingle_sets = workspace.hold(
        _compute_shingle_sets(nodes.join(members, "node", "left_semi"), texts, minhash)
    )
    signatures = nodes.select("node", "signature")

    leader_pairs = (
        members.where(F.col("node") != F.col("leader"))
        .select("node", "leader")
        .distinct()
    )
    signature_pairs = _join_pair_attributes(
        leader_pairs.toDF("node", "other_node"), signatures
    )
    candidate_pairs = signature_pairs.where(
        minhash.signatures_agree("signature", "other_signature")
    )
    components = connected_components(
        workspace.hold(_verify_candidate_pairs(candidate_pairs, shingle_sets, minhash))
    )

    candidates = workspace.hold(
        _filter_multi_cluster_buckets(_with_roots(members.drop("leader"), components))
    )
    viable_candidates = workspace.hold(
        _prune_candidates(candidates, shingle_sets, minhash)
    )
    with_probes = workspace.hold(_add_probe_rows(viable_candidates))
    node_attributes = shingle_sets.join(
        nodes.select("node", "signature", "buckets"), "node"
    )
    new_edges = workspace.hold(
        _find_cross_cluster_edges(with_probes, node_attributes, minhash)
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``size`` and ``leader`` for members of multi-node buckets."""
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    leaders = members.groupBy("bucket").agg(
        F.min(F.struct("size", "node"))["node"].alias("leader"),
        F.count("*").alias("count"),
    )
    return lookup_join(
        members, leaders.where(F.col("count") > 1).drop("count"), "bucket"
    )


def _compute_shingle_sets(
    nodes: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    shingles_udf = make_arrow_udf(
        nodes.sparkSession, minhash.shingle_lists, "array<long>"
    )
    node_texts = texts.dropDuplicates(["key"]).join(nodes.select("key", "node"), "key")
    return node_texts.select("node", shingles_udf("text").alias("shingles"))


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join ``attributes`` onto both the ``node`` and the ``other_node`` of each pair."""
    pairs = pairs.select("node", "other_node")
    return lookup_join(
        lookup_join(pairs, _add_other_prefix(attributes), "other_node"),
        attributes,
        "node",
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{column}" for column in df.columns))


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity meets the threshold."""
    intersection_size = F.size(F.array_intersect("shingles", "other_shingles")).cast(
        "long"
    )
    total_size = F.size("shingles").cast("long") + F.size("other_shingles")
    # Same check as ``MinHashConfig.links``, rearranged so that the intersection is computed once.
    is_similar = (
        100 + minhash.percent
    ) * intersection_size >= minhash.percent * total_size
    return (
        _join_pair_attributes(pairs, shingle_sets)
        .where(is_similar)
        .select("node", "other_node")
    )


def _with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(df, components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("mixed")
    )
    return lookup_join(members, bucket_flags.where("mixed"), "bucket", "left_semi")


def _prune_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Drop bucket members that have too many ``private`` shingles to match another cluster.

    A shingle is private if no candidate in another cluster contains it, so it adds to the union of
    any cross-cluster pair but not to the intersection. This prunes buckets in which many documents
    have only a single passage in common.
    """
    node_shingles = shingle_sets.join(
        candidates.select("node", "root").distinct(), "node"
    ).select("node", "root", F.explode("shingles").alias("shingle"))
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("crosses")
    )
    shared_counts = (
        lookup_join(
            node_shingles, shingle_flags.where("crosses"), "shingle", "left_semi"
        )
        .groupBy("node")
        .count()
    )
    members = (
        lookup_join(candidates, shared_counts.toDF("node", "shared"), "node")
        .where(minhash.links(F.col("shared"), F.col("size")))
        .withColumn("private", F.col("size") - F.col("shared"))
    )
    min_private = members.groupBy("bucket").agg(F.min("private").alias("fewest"))
    can_match = minhash.links(F.col("shared"), F.col("size") + F.col("fewest"))
    return lookup_join(members, min_private, "bucket", "left_semi", only_if=can_match)


def _add_probe_rows(members: DataFrame) -> DataFrame:
    """Keep multi-cluster buckets and add a probe row for each node outside the largest cluster."""
    cluster_sizes = members.groupBy("bucket", "root").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root"))["root"].alias("main"),
        F.count("*").alias("classes"),
    )
    probe_flags = F.when(F.col("root") == F.col("main"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    return lookup_join(
        members, bucket_stats.where(F.col("classes") > 1), "bucket"
    ).select("bucket", "node", "root", "size", F.explode(probe_flags).alias("probes"))


def _find_cross_cluster_edges(
    members: DataFrame, node_attributes: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return enough edges between roots to connect all clusters that match within a bucket."""
    slots = F.ceil(F.col("size") / SHINGLES_PER_SLOT)
    tiled = replicate_to_tiles(
        members, "bucket", "node", F.col("probes"), minhash.tile_side, slots
    )
    merge_clusters = partial(_merge_tile_clusters, minhash=minhash)
    return map_groups(
        lookup_join(tiled, node_attributes, "node"),
        ["bucket", *TILE_COLUMNS],
        merge_clusters,
        "node long, root long",
    )


def _merge_tile_clusters(tile: pa.Table, minhash: MinHashConfig) -> Columns:
    """Merge a tile's clusters. Probes check nodes in other clusters, closest signature first."""
    shingle_sets = RaggedArray.of_lists(tile["shingles"])
    signatures = to_matrix(tile["signature"]).view(np.uint8)
    buckets = to_matrix(tile["buckets"])
    earlier_buckets = buckets[:, : np.argmax(buckets[0] == tile["bucket"][0].as_py())]
    roots = tile["root"].to_numpy().copy()
    is_probe = tile["probes"].to_numpy()
    edges = {"node": [], "root": []}
    for probe in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(~is_probe & (roots != roots[probe]))
        # Compare each pair only in the first bucket it shares.
        candidates = candidates[
            (earlier_buckets[candidates] != earlier_buckets[probe]).all(axis=1)
        ]
        mismatches = (signatures[candidates] != signatures[probe]).sum(axis=1)
        candidates = candidates[np.argsort(mismatches)][
            : np.count_nonzero(mismatches <= minhash.max_misses)
        ]
        batch_size = 1
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_sets = shingle_sets.take(batch)
            overlaps = batch_sets.where(
                isin_sorted(batch_sets.values, shingle_sets[probe])
            ).sizes
            is_similar = minhash.links(
                overlaps, batch_sets.sizes + len(shingle_sets[probe]) - overlaps
            )
            for root in np.unique(roots[batch[is_similar]]):
                edges["node"].append(roots[probe])
                edges["root"].append(root)
                roots[roots == roots[probe]] = root
            candidates = candidates[roots[candidates] != roots[probe]]
            batch_size *= 4
    return edges


def _count_nonzero_bytes(value: Column) -> Column:
    """Count the nonzero bytes in a long: adding 255 to an isolated byte carries unless it is 0."""
    byte_mask = 0x00FF00FF00FF00FF
    carry_mask = 0x0100010001000100
    even = value.bitwiseAND(byte_mask)
    odd = F.shiftrightunsigned(value, 8).bitwiseAND(byte_mask)
    return add(
        *(
            F.bit_count((masked + byte_mask).bitwiseAND(carry_mask))
            for masked in (even, odd)
        )
    )
