"""Tests for tokenisation, chunking and packing, using the base tokenizer and brute force."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import row_multiset, rows
from tillstar.llm import packing, queries
from tillstar.llm.tokens import DEFAULT_TOKENIZER, CachingTokenizer, tokenize_and_chunk

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [*"ab1 \n\t.'é×漢𝄞\u00a0\u0085\x1c", "'s", "'ll", " the", "<|endoftext|>"]
    )
).map("".join)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def load(name: str) -> tuple[Tokenizer, str]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokenizer, tokenizer_json


def get_validated_sequence_lengths(packed_df, capacity: int) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous and fit capacity."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    sequence_lengths = list(map(sum, sequences.values()))
    assert max(sequence_lengths) <= capacity
    return sequence_lengths


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_caching_tokenizer_matches_base_tokenizer(name):
    tokenizer, tokenizer_json = load(name)
    encoder = CachingTokenizer(tokenizer_json)

    @HYPOTHESIS_SETTINGS
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1))
    def assert_token_ids_match(texts):
        actual = [
            ids.tolist() for batch in encoder.encode(pa.array(texts)) for ids in batch
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_token_ids_match()


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 20), min_size=1, max_size=6))
def test_lower_bound_never_exceeds_optimum(lengths):
    def count_bins(items) -> int:
        fills = accumulate(
            items, lambda fill, item: fill + item if fill + item <= 20 else item
        )
        return sum(fill == item for fill, item in zip(fills, items))

    bound = packing.bin_count_lower_bound(np.array(lengths), 20)
    assert sum(lengths) / 20 <= bound <= min(map(count_bins, permutations(lengths)))


def test_lower_bound_is_tighter_than_total_size_bound():
    assert packing.bin_count_lower_bound(np.full(30, 35), 100) == 15
    assert packing.bin_count_lower_bound(np.array([70] * 10 + [40] * 10), 100) == 15


def test_best_fit_selects_fullest_bin_with_capacity():
    bin_ids, offsets = packing.pack_best_fit(np.array([7, 6, 4, 2, 2, 1]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == (
        [0, 1, 1, 0, 4, 0],
        [0, 0, 6, 7, 0, 9],
    )


def test_chunking_and_packing_preserve_all_document_tokens(spark):
    tokenizer, _ = load(DEFAULT_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(generate_text(n, 5 * n) for n in range(30)),
    ]
    texts, ids = [*texts, "twice", "twice", "no id"], [*range(len(texts)), 99, 99, None]
    pieces_df = tokenize_and_chunk(
        with_clashing_columns(documents(spark, texts, ids)), max_length=64
    )
    packed_df = packing.pack_pieces(with_clashing_columns(pieces_df), capacity=64)

    expected = Counter()
    for doc_id, text in zip(ids, texts):
        tokens = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(
            range((len(tokens) - 1) % 64 + 1, len(tokens) + 1, 64)
        ):
            start = max(end - 64, 0)
            expected[
                doc_id, piece_index, start, end - start, tokens[start:end].tobytes()
            ] += 1
    assert row_multiset(packed_df, *pieces_df.columns) == expected
    assert set(rows(packed_df, "piece_id", "key")) == {("mine", "mine")}

    sequences = dict(
        rows(packing.assemble_sequences(packed_df), "sequence_id", "token_ids")
    )
    assert len(sequences) == len(get_validated_sequence_lengths(packed_df, 64))
    for sequence_id, offset, tokens in rows(
        packed_df, "sequence_id", "offset", "token_ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(tokens)


def test_partition_exchanges_reduce_sequence_count(spark):
    rng = random.Random(1)
    pieces_df = table(
        spark, [(rng.randint(20, 50),) for _ in range(2000)], "length long"
    )
    baseline_lengths, exchanged_lengths = (
        get_validated_sequence_lengths(
            packing.pack_pieces(pieces_df, 100, partition_size=100, exchanges=rounds),
            100,
        )
        for rounds in (0, 3)
    )
    assert sum(baseline_lengths) == sum(exchanged_lengths)
    assert len(exchanged_lengths) < len(baseline_lengths)


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert packing.pack_pieces(tokenize_and_chunk(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(table(spark, [(None,), (0,), (5,), (2000,)], "length long"))


def test_sample_corpus_is_packed_efficiently(spark, data_root):
    tokenizer, _ = load(DEFAULT_TOKENIZER)
    packed_df = queries.packed_documents(spark, str(data_root / "sf0.01"))
    sequence_lengths = get_validated_sequence_lengths(packed_df, 1024)
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 1024
    texts = dict(
        rows(
            spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"),
            "doc_id",
            "text",
        )
    )
    pieces = rows(packed_df, "doc_id", "start", "length", "ids_crc32")
    for doc_id, start, length, checksum in pieces[::20]:
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        assert checksum == zlib.crc32(np.array(ids[start : start + length], "<u4"))
