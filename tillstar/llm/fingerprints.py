"""I-Match fingerprints with randomised lexicons.

The lexicon holds the corpus terms within a range of inverse document frequency (IDF): the most
common terms are uninformative, and the rarest are typos and ids. A text's signature is a hash of
its sorted distinct lexicon terms (Chowdhury et al., "Collection statistics for fast duplicate
document detection", 2002). Changing one term changes the signature, so additional signatures are
computed over random subsets of the lexicon, some of which exclude that term (Kolcz et al.,
"Improved robustness of signature-based near-replica detection via lexicon randomization", 2004).

Here the sampling rate decreases geometrically across subsets, starting from the full lexicon. Dense
subsets match only for near-duplicates, while sparse ones also match for less similar texts, so the
number of matching signatures gives a similarity estimate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.frames import (
    Columns,
    make_arrow_udf,
    keep,
    map_batches,
    unique_column_name,
    sanitize_text,
)
from tillstar.llm.ragged import (
    RaggedArray,
    isin_sorted,
    sizes_to_bounds,
    iter_text_slices,
)
from tillstar.llm.words import GOLDEN_RATIO_64, WordSpans, mix64
from tillstar.operators.joins import lookup_join

NUM_SUBSETS = 128
MIN_SAMPLING_RATE = 1 / 1024
# Texts with fewer lexicon terms are fingerprinted on all of their terms to avoid false matches.
MIN_TERMS = 5

# Terms are hashed into this many buckets, and each subset is a sample of the buckets.
_NUM_TERM_BUCKETS = 1 << 16
_TERM_COUNT_CHUNK_BYTES = 8 << 20


class Lexicon:
    """The terms of a corpus whose IDF is between ``min_idf`` and ``max_idf``.

    Terms are lower-cased runs of letters and digits. A term found in ``n`` of ``N`` rows has IDF
    ``ln(N / n)``, counted over all rows, including duplicates and nulls. Terms found in only one
    row are always excluded. A lexicon of up to ``max_broadcast`` terms, at 8 bytes each, is
    broadcast to the executors. A larger one is joined instead, with identical results.
    """

    def __init__(
        self,
        docs: DataFrame,
        min_idf: float = math.log(20),
        max_idf: float = math.log(100_000),
        max_broadcast: int = 8_000_000,
    ) -> None:
        spark = docs.sparkSession
        partial_counts_df = map_batches(
            docs.select(sanitize_text().alias("text")),
            _count_terms,
            "term long, documents long",
        )
        doc_counts_df = partial_counts_df.groupBy("term").agg(
            F.sum("documents").alias("documents")
        )
        idf = F.log(docs.count() / F.col("documents"))
        in_lexicon = idf.between(min_idf, max_idf) & (F.col("documents") > 1)
        self.terms = keep(doc_counts_df.where(in_lexicon).select("term"))
        self._shared = None
        if self.terms.count() <= max_broadcast:
            terms = self.terms.toArrow()["term"].to_numpy().view(np.uint64)
            self._shared = spark.sparkContext.broadcast(np.sort(terms))

    def fingerprint(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add ``output_col``, holding one 32-bit signature of the full text per lexicon subset.

        The first is the standard I-Match signature, and 0 means the subset contains none of the
        text's terms. Null and empty texts produce all zeros. Other columns are preserved.
        """
        if self._shared is None:
            return self._fingerprint_by_join(
                docs.drop(output_col), text_col, output_col
            )
        broadcast_terms = self._shared

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            term_chunks = (
                _hash_distinct_terms(chunk) for chunk in iter_text_slices(texts)
            )
            return pa.concat_arrays(
                [
                    _compute_signatures(
                        terms, isin_sorted(terms.values, broadcast_terms.value)
                    )
                    for terms in term_chunks
                ]
            )

        fingerprint_udf = make_arrow_udf(
            docs.sparkSession, fingerprint_batch, "array<int>"
        )
        return docs.withColumn(output_col, fingerprint_udf(sanitize_text(text_col)))

    def _fingerprint_by_join(
        self, docs: DataFrame, text_col: str, output_col: str
    ) -> DataFrame:
        spark = docs.sparkSession
        join_key = unique_column_name(docs.withColumn(output_col, F.lit(0)), "key")
        docs = docs.withColumn(join_key, F.unhex(F.sha2(sanitize_text(text_col), 256)))
        term_hashes = make_arrow_udf(spark, _term_hash_lists, "array<long>")(
            sanitize_text(text_col)
        )
        terms_df = docs.dropDuplicates([join_key]).select(
            join_key, F.explode_outer(term_hashes).alias("term")
        )
        flagged_df = lookup_join(
            terms_df, self.terms.withColumn("known", F.lit(True)), "term", "left"
        )
        entry = F.struct("term", F.col("known").isNotNull().alias("known"))
        entries = F.sort_array(F.collect_list(F.when(F.col("term").isNotNull(), entry)))
        signatures = make_arrow_udf(spark, _fingerprint_entries, "array<int>")(
            "entries"
        ).alias(output_col)
        fingerprints_df = (
            flagged_df.groupBy(join_key)
            .agg(entries.alias("entries"))
            .select(join_key, signatures)
        )
        return lookup_join(docs, fingerprints_df, join_key).drop(join_key)


def estimate_jaccard(left_col: str, right_col: str) -> Column:
    """Estimate the Jaccard similarity of two texts' terms from their fingerprint columns.

    A signature matches when its subset contains a shared term and no unshared ones. At similarity
    J, that probability summed over geometrically spaced sampling rates is proportional to
    ``-ln(1 - J)``, regardless of text length. Identical fingerprints return 1, even if neither
    text has any terms.
    """
    subsets_per_e_fold = (NUM_SUBSETS - 1) / -math.log(MIN_SAMPLING_RATE)
    match_count = F.size(
        F.array_remove(F.zip_with(left_col, right_col, _value_if_equal), 0)
    )
    estimate = 1 - F.exp(-match_count / subsets_per_e_fold)
    return F.when(F.col(left_col) == F.col(right_col), 1.0).otherwise(estimate)


def _value_if_equal(one: Column, other: Column) -> Column:
    return F.when(one == other, one).otherwise(0)


def _hash_distinct_terms(texts: pa.Array) -> RaggedArray:
    """Return sorted distinct term hashes per text, 63-bit so NumPy and Spark sort them the same."""
    hashes = WordSpans.terms(texts).hashes()
    return hashes.with_values(hashes.values >> 1).distinct()


def _count_terms(batch: pa.RecordBatch) -> Iterator[Columns]:
    for texts in iter_text_slices(batch["text"], _TERM_COUNT_CHUNK_BYTES):
        hashes = np.concatenate(
            [_hash_distinct_terms(chunk).values for chunk in iter_text_slices(texts)]
        )
        terms, doc_counts = np.unique(hashes, return_counts=True)
        yield {"term": terms.view(np.int64), "documents": doc_counts}


def _term_hash_lists(texts: pa.Array) -> pa.Array:
    term_chunks = [
        _hash_distinct_terms(chunk).to_arrow() for chunk in iter_text_slices(texts)
    ]
    return pa.concat_arrays(term_chunks).cast(pa.list_(pa.int64()))


def _fingerprint_entries(entries: pa.ListArray) -> pa.Array:
    terms, in_lexicon = (
        field.to_numpy(zero_copy_only=False) for field in entries.flatten().flatten()
    )
    bounds = sizes_to_bounds(entries.value_lengths().to_numpy())
    return _compute_signatures(RaggedArray(terms.view(np.uint64), bounds), in_lexicon)


@cache
def _subsets_by_bucket() -> RaggedArray:
    """Return the lexicon subsets that include each term bucket."""
    buckets = np.arange(_NUM_TERM_BUCKETS, dtype=np.uint64)
    is_sampled = np.stack(
        [
            mix64((buckets * NUM_SUBSETS + subset + 1) * GOLDEN_RATIO_64) >> 32
            < round(sampling_rate * 2**32)
            for subset, sampling_rate in enumerate(
                np.geomspace(1, MIN_SAMPLING_RATE, NUM_SUBSETS)
            )
        ],
        axis=1,
    )
    return RaggedArray(
        np.nonzero(is_sampled)[1].astype(np.uint8),
        sizes_to_bounds(is_sampled.sum(axis=1)),
    )


def _compute_signatures(terms: RaggedArray, in_lexicon: np.ndarray) -> pa.ListArray:
    """Compute a signature per text and subset by summing the term hashes and mixing the sum."""
    below_min_terms = terms.where(in_lexicon).sizes < MIN_TERMS
    selected_terms = terms.where(in_lexicon | np.repeat(below_min_terms, terms.sizes))
    subsets = _subsets_by_bucket().take(
        (selected_terms.values % _NUM_TERM_BUCKETS).view(np.int64)
    )
    signature_idx = (
        np.repeat(selected_terms.owners() * NUM_SUBSETS, subsets.sizes) + subsets.values
    )
    hash_sums = np.zeros(len(selected_terms) * NUM_SUBSETS, np.uint64)
    np.add.at(
        hash_sums, signature_idx, np.repeat(mix64(selected_terms.values), subsets.sizes)
    )
    bounds = np.arange(len(selected_terms) + 1) * NUM_SUBSETS
    return RaggedArray(mix64(hash_sums).astype(np.int32), bounds).to_arrow()
