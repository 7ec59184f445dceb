"""Exact substring deduplication: find and remove long substrings that repeat in a corpus.

A suffix array of the whole corpus does not fit on one machine, so the corpus is sharded by content.
The *anchor* of a window of ``min_length`` bytes is its minimizer (the shorter substring with the
lowest hash), and consecutive windows that share an anchor form a *segment*. Identical windows have
identical anchors, so they land in the same shard, whose suffix array finds them. Three lossless
optimisations keep shards small:

* a segment with a unique anchor cannot repeat, so its bytes are never shuffled;
* identical segments are deduplicated by a 128-bit digest and sent to the shard once, with a count;
* the segments of an anchor that is still skewed are resharded by longer anchors. The longest anchor
  is the whole window, which has only one variant.

Word-level repeats use the same search, over texts encoded with one fixed-width code per word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.frames import (
    Columns,
    Workspace,
    make_arrow_udf,
    document_key,
    keep,
    map_batches,
    map_groups,
    unique_column_name,
)
from tillstar.llm.ragged import RaggedArray, iter_text_slices
from tillstar.llm.suffix_array import find_repeated_windows
from tillstar.llm.words import GOLDEN_RATIO_64, WordSpans, eight_byte_windows, mix64
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import with_column_computed_once

SPANS_TYPE = "array<struct<start: long, end: long>>"

BLOCKS_PER_WINDOW = 16
SHARD_BYTES = 1 << 20
_WINDOWS_PER_STEP = 1 << 15
_STEPS_PER_BATCH = 32
_WORD_CODE = np.dtype("<u4")


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = 400,
    max_variants: int = 4096,
    min_words: int | None = None,
) -> DataFrame:
    """Add ``repeated_spans``: the maximal UTF-8 byte ranges of ``text`` covered by repeats.

    A byte is covered if it is part of a substring of ``min_length`` bytes that also occurs
    elsewhere, in the same document or another. Overlapping occurrences count, and substrings never
    cross document boundaries. Spans are sorted, with ``start`` inclusive and ``end`` exclusive.

    A passage of many short words can be shorter than ``min_length``. Setting ``min_words`` also adds
    ``repeated_word_spans``: the zero-based word ranges covered by repeats of that many words. Words
    are split on ASCII whitespace, all of which is treated alike, and compared by 32-bit hash.

    Null and short texts have no spans. Rows are compared by text only, so a duplicate row counts as
    a repeat, and ``doc_id`` may be null. Other columns pass through. An anchor with more than
    ``max_variants`` distinct segments is resharded, which does not affect the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = docs.select(
        document_key().alias("key"), F.col("text").cast("binary").alias("content")
    )
    spans_by_column = {"repeated_spans": _find_spans(texts, min_length, max_variants)}
    if min_words is not None:
        spans_by_column["repeated_word_spans"] = _find_word_spans(
            texts, min_words, max_variants
        )
    join_key = unique_column_name(docs, "key")
    keyed_docs = docs.drop(*spans_by_column).withColumn(join_key, document_key())
    for name, spans in spans_by_column.items():
        keyed_docs = lookup_join(
            keyed_docs, spans.toDF(join_key, name), join_key, "left"
        )
        keyed_docs = keyed_docs.withColumn(
            name, F.coalesce(name, F.array().cast(SPANS_TYPE))
        )
    return keyed_docs.drop(join_key)


def remove_repeated_spans(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Remove every span found by ``find_repeated_spans`` from ``text``, keeping no occurrence.

    Partially covered characters are removed entirely. Documents left empty or whitespace-only are
    dropped. Documents without repeats are unchanged, even if their text is null or empty.
    """
    docs_with_spans = find_repeated_spans(docs, min_length)
    has_no_repeats = F.size("repeated_spans") == 0
    remaining_text = bytes_outside_spans(docs.sparkSession, whole_characters=True).cast(
        "string"
    )
    cleaned_docs = with_column_computed_once(docs_with_spans, "text", remaining_text)
    return cleaned_docs.where(has_no_repeats | F.col("text").rlike(r"\S")).drop(
        "repeated_spans"
    )


def bytes_outside_spans(spark: SparkSession, whole_characters: bool = False) -> Column:
    """Return the concatenated bytes of ``text`` that fall outside its ``repeated_spans``."""
    content = F.col("text").cast("binary")
    remove_udf = make_arrow_udf(
        spark, partial(_remove_spans_batch, whole_characters=whole_characters), "binary"
    )
    return F.coalesce(
        remove_udf(F.when(F.size("repeated_spans") > 0, content), "repeated_spans"),
        content,
    )


def _find_spans(
    texts: DataFrame, min_symbols: int, max_variants: int, width: int = 1
) -> DataFrame:
    """Return the maximal repeated spans per key, measured in symbols of ``width`` bytes."""
    spark = texts.sparkSession
    length = min_symbols * width
    texts = texts.where(F.octet_length("content") >= length)
    anchor_lengths = sorted(
        {math.ceil(length * fraction) for fraction in (0.32, 0.92, 1)}
    )
    symbol_span = F.struct(
        F.ceil(F.col("start") / width).alias("start"),
        F.floor(F.col("end") / width).alias("end"),
    )
    merge_udf = make_arrow_udf(spark, _merge_spans, SPANS_TYPE)
    with Workspace(spark) as workspace:
        return keep(
            _find_covering_spans(texts, length, anchor_lengths, max_variants, workspace)
            .groupBy("key")
            .agg(F.sort_array(F.collect_set(symbol_span)).alias("spans"))
            .select("key", merge_udf("spans").alias("spans"))
        )


def _find_word_spans(texts: DataFrame, min_words: int, max_variants: int) -> DataFrame:
    """Return the maximal repeated word spans per key."""
    non_null_texts = texts.where(F.col("content").isNotNull())
    with Workspace(texts.sparkSession) as workspace:
        encoded = workspace.hold(
            map_batches(non_null_texts, _encode_words, "key binary, content binary")
        )
        return _find_spans(encoded, min_words, max_variants, _WORD_CODE.itemsize)


def _encode_words(batch: pa.RecordBatch) -> Iterator[Columns]:
    chunks = (
        WordSpans.between_spaces(texts).hashes()
        for texts in iter_text_slices(batch["content"])
    )
    codes = [
        hashes.astype(_WORD_CODE).tobytes() for chunk in chunks for hashes in chunk
    ]
    yield {"key": batch["key"], "content": codes}


def _find_covering_spans(
    texts: DataFrame,
    length: int,
    anchor_lengths: Sequence[int],
    max_variants: int,
    workspace: Workspace,
) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` rows that together cover all repeats in ``texts``."""
    anchor_length, *longer_anchors = anchor_lengths
    segments = _segments_with_shared_anchors(texts, length, anchor_length, workspace)
    variants = workspace.hold(_deduplicate_segments(segments, texts))
    is_skewed = F.col("variants") > max_variants if longer_anchors else F.lit(False)
    total_bytes, has_skew = variants.agg(F.sum("size"), F.bool_or(is_skewed)).first()

    shard = F.pmod(F.xxhash64("anchor"), F.lit((total_bytes or 0) // SHARD_BYTES + 1))
    spans = map_groups(
        variants.where(~is_skewed).select(
            shard.alias("shard"), "key", "content", "lead", "copies"
        ),
        ["shard"],
        partial(_search_shard, length=length),
        "key binary, start long, end long",
    )
    if has_skew:
        copy_number = F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(2))))
        skewed_texts = (
            variants.where(is_skewed)
            .withColumn("copy", copy_number)
            .select("key", "content")
        )
        spans = spans.union(
            _find_covering_spans(
                skewed_texts, length, longer_anchors, max_variants, workspace
            )
        )

    return lookup_join(
        segments, spans.withColumnRenamed("key", "digest"), "digest"
    ).select(
        "key",
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end")),
    )


def _segments_with_shared_anchors(
    texts: DataFrame, length: int, anchor_length: int, workspace: Workspace
) -> DataFrame:
    """Return the locations of segments whose anchor occurs more than once, without their bytes.

    ``lead`` is the offset of the anchor within the segment.
    """
    with Workspace(texts.sparkSession) as temp_workspace:
        segments = temp_workspace.hold(
            map_batches(
                texts,
                partial(
                    _split_into_segments, length=length, anchor_length=anchor_length
                ),
                "key binary, offset int, size int, lead int, anchor long, digest binary",
            )
        )
        shared_anchors = (
            segments.groupBy("anchor")
            .count()
            .where(F.col("count") > 1)
            .select("anchor")
        )
        return workspace.hold(
            lookup_join(segments, shared_anchors, "anchor", "left_semi")
        )


def _deduplicate_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct segment with its bytes, keyed by digest."""
    distinct_segments = segments.groupBy("anchor", "digest", "size", "lead").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "offset")).alias("source")
    )
    variant_counts = segments.groupBy("anchor").agg(
        F.count_distinct("digest").alias("variants")
    )
    metadata = F.struct(
        "digest", "source.offset", "size", "lead", "anchor", "copies", "variants"
    )
    segments_by_key = (
        lookup_join(distinct_segments, variant_counts, "anchor")
        .groupBy(F.col("source.key").alias("key"))
        .agg(F.collect_list(metadata).alias("wanted"))
    )
    return map_batches(
        texts.dropDuplicates(["key"])
        .join(segments_by_key, "key")
        .select("content", "wanted"),
        _read_segments,
        "key binary, content binary, size int, lead int, anchor long, copies long, variants long",
    )


def _split_into_segments(
    batch: pa.RecordBatch, length: int, anchor_length: int
) -> Iterator[Columns]:
    texts = RaggedArray.of_bytes(batch["content"])
    data = memoryview(texts.values)
    # Offsets at which windows start or stop crossing the boundary into the next text.
    breaks = np.union1d(texts.bounds, texts.bounds[1:] - length + 1)
    chunk_starts = range(0, len(data) - length + 1, _WINDOWS_PER_STEP)
    for first_chunk in range(0, len(chunk_starts), _STEPS_PER_BATCH):
        segments = np.hstack(
            [
                _find_chunk_segments(texts.values, start, breaks, length, anchor_length)
                for start in chunk_starts[first_chunk : first_chunk + _STEPS_PER_BATCH]
            ]
        )
        row_ids = np.searchsorted(texts.bounds, segments[0], side="right") - 1
        in_bounds = segments[0] + length <= texts.bounds[row_ids + 1]
        (starts, ends, anchor_offsets, anchors), row_ids = (
            segments[:, in_bounds],
            row_ids[in_bounds],
        )
        yield {
            "key": batch["key"].take(row_ids),
            "offset": starts - texts.bounds[row_ids],
            "size": ends - starts,
            "lead": anchor_offsets,
            "anchor": anchors,
            "digest": [
                xxhash.xxh3_128_digest(data[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
        }


def _find_chunk_segments(
    data: np.ndarray, start: int, breaks: np.ndarray, length: int, anchor_length: int
) -> np.ndarray:
    """Return the starts, ends, anchor offsets and anchor hashes of the segments in one chunk."""
    hashes = _hash_substrings(
        data[start : start + _WINDOWS_PER_STEP + length - 1], anchor_length
    )
    argmins = _sliding_argmin(hashes, length - anchor_length + 1)
    chunk_breaks = (
        breaks[slice(*np.searchsorted(breaks, (start, start + len(argmins))))] - start
    )
    anchor_changes = np.flatnonzero(argmins[1:] != argmins[:-1]) + 1
    bounds = np.unique(
        np.concatenate(([0, len(argmins)], anchor_changes, chunk_breaks))
    )
    positions = argmins[bounds[:-1]].astype(np.int64)
    ends = start + bounds[1:] + length - 1
    return np.stack(
        (
            start + bounds[:-1],
            ends,
            positions - bounds[:-1],
            hashes[positions].view(np.int64),
        )
    )


def _hash_substrings(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes, using prefix doubling."""
    prefix_length = min(size, 8)
    hashes = eight_byte_windows(data)[: len(data) - prefix_length + 1] << np.uint64(
        64 - 8 * prefix_length
    )
    while prefix_length < size:
        step = min(prefix_length, size - prefix_length)
        prefix_hashes = hashes[:-step] * GOLDEN_RATIO_64
        prefix_hashes ^= prefix_hashes >> 29
        hashes = prefix_hashes * GOLDEN_RATIO_64 + hashes[step:]
        prefix_length += step
    return mix64(hashes)


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each window, comparing only the upper 32 bits."""
    packed = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        packed = np.minimum(packed[:-step], packed[step:])
        width += step
    return packed.astype(np.uint32)


def _read_segments(batch: pa.RecordBatch) -> Iterator[Columns]:
    texts = RaggedArray.of_bytes(batch["content"])
    segments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
    row_ids = batch["wanted"].value_parent_indices().to_numpy()
    starts = texts.bounds[row_ids] + segments["offset"].to_numpy()
    ends = starts + segments["size"].to_numpy()
    for chunk_start in range(0, len(segments), _WINDOWS_PER_STEP):
        chunk = slice(chunk_start, chunk_start + _WINDOWS_PER_STEP)
        contents = [
            texts.values[a:b].tobytes() for a, b in zip(starts[chunk], ends[chunk])
        ]
        columns = {name: segments[name][chunk] for name in segments.column_names}
        yield {**columns, "key": columns["digest"], "content": contents}


def _search_shard(shard: pa.Table, length: int) -> Columns:
    texts = RaggedArray.of_bytes(shard["content"])
    block_size = max(length // BLOCKS_PER_WINDOW, 1)
    anchor_offsets = shard["lead"].to_numpy()
    copies = shard["copies"].to_numpy()
    starts = np.flatnonzero(
        find_repeated_windows(texts, anchor_offsets, copies, length, block_size)
    )
    row_ids = np.searchsorted(texts.bounds, starts, side="right") - 1
    starts -= texts.bounds[row_ids]
    row_ids, starts, ends = _merge_touching_intervals(row_ids, starts, starts + length)
    return {"key": shard["key"].take(row_ids), "start": starts, "end": ends}


def _merge_touching_intervals(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent spans. Their starts and ends must both be sorted."""
    is_boundary = np.ones(len(row_ids) + 1, bool)
    is_boundary[1:-1] = (row_ids[1:] != row_ids[:-1]) | (starts[1:] > ends[:-1])
    return row_ids[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _merge_spans(spans: pa.ListArray) -> pa.ListArray:
    bounds = (field.to_numpy() for field in spans.flatten().flatten())
    row_ids, starts, ends = _merge_touching_intervals(
        spans.value_parent_indices().to_numpy(), *bounds
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(len(spans) + 1)),
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
    )


def _remove_spans_batch(
    contents: pa.Array, spans: pa.ListArray, whole_characters: bool
) -> pa.Array:
    def remove_spans(content: bytes, row_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in row_spans)]
        ends = [*(span["start"] for span in row_spans), len(content)]
        parts = (content[start:end] for start, end in zip(starts, ends))
        if whole_characters:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    rows = zip(contents.to_pylist(), spans.to_pylist())
    return pa.array(
        [remove_spans(*row) if row[1] else None for row in rows], pa.binary()
    )
