"""Tests comparing suffix arrays and repeated spans with brute-force reference implementations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support import row_multiset, rows
from tillstar.llm import queries
from tillstar.llm.repeats import find_repeated_spans, remove_repeated_spans
from tillstar.llm.suffix_array import build_suffix_array


def brute_force_spans(texts: list[str | None], length: int) -> list[tuple]:
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in encoded_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    spans = []
    for data, doc_windows in zip(encoded_texts, windows):
        covered = bytearray(len(data))
        for start in (i for i, window in enumerate(doc_windows) if counts[window] > 1):
            covered[start : start + length] = b"x" * length
        spans.append(tuple(run.span() for run in re.finditer(b"x+", covered)))
    return spans


def brute_force_word_spans(texts: list[str | None], length: int) -> list[tuple]:
    windows = [
        [" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]
        for words in map(split_words, texts)
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    spans = []
    for doc_windows in windows:
        covered = bytearray(len(doc_windows) + length)
        for start in (i for i, window in enumerate(doc_windows) if counts[window] > 1):
            covered[start : start + length] = b"x" * length
        spans.append(tuple(run.span() for run in re.finditer(b"x+", covered)))
    return spans


def assert_spans(spark, texts, ids=None, min_length=400, **options) -> None:
    docs_df = with_clashing_columns(documents(spark, texts, ids))
    spans_df = find_repeated_spans(docs_df, min_length, **options)
    actual = Counter(
        (text, tuple(map(tuple, spans)))
        for text, spans in rows(spans_df, "text", "repeated_spans")
    )
    assert actual == Counter(zip(texts, brute_force_spans(texts, min_length)))


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.integers(1, 4),
    st.lists(st.integers(0, 99)),
)
def test_suffix_array_matches_sorted_suffixes(pattern, repetitions, tail):
    text = pattern * repetitions + tail
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.array(text, int)).tolist() == expected


def test_finds_spans_in_duplicates_overlaps_and_edge_cases(spark):
    base = generate_text(1, 900)
    passage = generate_text(2, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        replace_random_words(base, 6, seed=3),
        *(
            f"{marker}{generate_text(size, 200)[:size]}{marker}"
            for size in (399, 400, 401)
            for marker in "<>"
        ),
        f"{passage} {generate_text(4, 100)} {passage}",
        "a" * 400,
        "b" * 401,
        "é" * 300,
        generate_text(5, 200)[:250],
        generate_text(5, 200)[250:500],
        generate_text(5, 200),
        *[generate_text(6, 150)] * 2,
        *(generate_text(seed, 150) for seed in (7, 8)),
    ]
    assert_spans(spark, texts, [*range(len(texts) - 4), 77, 77, None, None])


def test_splitting_frequent_passage_preserves_all_spans(spark):
    passage = generate_text(0, 110)
    texts = [
        f"{generate_text(n % 25, 60)} {passage[n % 7 * 20 :]} {generate_text(100 + n, 60)}"
        for n in range(40)
    ]
    assert_spans(spark, [*texts, *texts[:3], passage[:390] + "!" * 20], max_variants=2)


@pytest.mark.parametrize("length", [1, 9, 37])
def test_custom_min_length_on_small_alphabet(spark, length):
    rng = random.Random(length)
    parts = ["".join(rng.choices("ab", k=rng.randrange(1, 25))) for _ in range(9)]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(30)]
    assert_spans(spark, [*texts, "xyz"], min_length=length)


def test_finds_word_spans_in_edge_cases_and_frequent_passage(spark):
    passage = generate_text(0, 110)
    base = generate_text(1, 900)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n % 25, 30)} {passage[n % 7 * 20 :]} {generate_text(100 + n, 60)}"
            for n in range(40)
        ),
        base,
        replace_random_words(base, 12, seed=3).replace(" ", " \n"),
        f"{generate_text(50, 60)} between {generate_text(50, 60)}",
        *[generate_text(60, 150)] * 2,
        *(generate_text(seed, 150) for seed in (70, 80)),
    ]
    docs_df = documents(spark, texts, [*range(len(texts) - 4), 77, 77, None, None])
    spans_df = find_repeated_spans(
        with_clashing_columns(docs_df), max_variants=2, min_words=51
    )
    actual = Counter(
        (text, tuple(map(tuple, spans)))
        for text, spans in rows(spans_df, "text", "repeated_word_spans")
    )
    assert actual == Counter(zip(texts, brute_force_word_spans(texts, 51)))


def test_passage_of_over_fifty_short_words_is_reported_but_not_removed(spark, tmp_path):
    passages = [generate_text(word_count, word_count) for word_count in (50, 51, 60)]
    texts = [f"{marker} {passage} {marker}" for passage in passages for marker in "<>"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeated_passages(spark, str(tmp_path)).orderBy("doc_id")
    expected = [(0, word_count) for word_count in (0, 0, 51, 51, 60, 60)]
    assert rows(result_df, "n_removed", "n_repeated_words") == expected


def test_removal_respects_character_boundaries_and_preserves_unaffected_rows(spark):
    passage = generate_text(1, 200)
    texts = [f"one {passage}é", f"two,{passage}è", passage, None, "", "clean"]
    trimmed_df = remove_repeated_spans(with_clashing_columns(documents(spark, texts)))
    assert dict(rows(trimmed_df, "doc_id", "text")) == {
        0: "one ",
        1: "two,",
        3: None,
        4: "",
        5: "clean",
    }
    assert set(rows(trimmed_df, "key")) == {("mine",)}


def test_removal_handles_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        rows(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
    )
    word_spans = dict(zip(texts, brute_force_word_spans(list(texts.values()), 51)))
    expected = Counter()
    for (doc_id, text), spans in zip(
        texts.items(), brute_force_spans(list(texts.values()), 400)
    ):
        remaining = bytearray(data := text.encode())
        for start, end in reversed(spans):
            del remaining[start:end]
        digest = hashlib.sha256(remaining).hexdigest()
        word_count = sum(end - start for start, end in word_spans[doc_id])
        expected[
            doc_id,
            len(data),
            len(data) - len(remaining),
            len(spans),
            digest,
            word_count,
        ] += 1
    assert row_multiset(queries.repeated_passages(spark, data_dir)) == expected
