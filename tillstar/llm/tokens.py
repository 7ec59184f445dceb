"""Tokenise documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from tillstar.llm.frames import Columns, map_batches, sanitize_text
from tillstar.llm.ragged import (
    RaggedArray,
    sizes_to_bounds,
    concat_ranges,
    iter_text_slices,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes of text over which words are deduplicated, so each distinct word is tokenised once.
_VOCABULARY_BYTES = 32 << 20
# Bytes of text to split into words, or encode to token ids, at a time.
_CHUNK_BYTES = 1 << 20
_WORDS_PER_CALL = 64


def _make_byte_mask(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


_ALPHANUMERIC = _make_byte_mask(string.ascii_letters + string.digits)
_PUNCTUATION = _make_byte_mask(string.punctuation)
_WHITESPACE = _make_byte_mask(" \n")
# Pairs of adjacent bytes that the byte-level split pattern never puts in the same token.
_SPLIT_BOUNDARY_MASK = np.outer(_ALPHANUMERIC, _PUNCTUATION | _WHITESPACE) | np.outer(
    _PUNCTUATION, _WHITESPACE
)
# Lead bytes of two-byte UTF-8 characters. No character in this range is whitespace.
_UTF8_TWO_BYTE_LEADS = range(0xC3, 0xE0)


def tokenize_and_chunk(
    docs: DataFrame,
    max_length: int = 1024,
    eos_id: int = 2,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id``, and split into chunks of ``max_length`` tokens.

    Only documents over ``max_length`` are split, and only the first chunk may be shorter. The output
    columns are ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset within the
    document), ``length`` and ``token_ids`` (little-endian 32-bit integers). A null text is treated
    as empty and yields one chunk containing ``eos_id``. Duplicate rows yield duplicate chunks.
    Special tokens that appear literally in a text are encoded as ordinary text.

    ``tokenizer_file`` is a ``tokenizers`` library file and is only needed on the driver.
    It defaults to the byte-level vocabulary in the ``TOKENIZER_DIR`` directory.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        offset = 0
        for ids in _get_tokenizer(definition.value).encode(batch["text"]):
            yield _chunk_token_ids(
                batch["doc_id"].slice(offset, len(ids)), ids, max_length, eos_id
            )
            offset += len(ids)

    return map_batches(
        docs.select(docs["doc_id"].cast("long"), sanitize_text().alias("text")),
        tokenize_batch,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def _chunk_token_ids(
    doc_ids: pa.Array, ids: RaggedArray, max_length: int, eos_id: int
) -> Columns:
    n_tokens = ids.sizes + 1
    n_chunks = -(-n_tokens // max_length)
    chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    ends = concat_ranges(
        n_tokens - (n_chunks - 1) * max_length, n_chunks, step=max_length
    )
    lengths = np.minimum(ends, max_length)
    tokens = np.insert(ids.values, ids.bounds[1:], eos_id).astype("<u4")
    offsets = (tokens.itemsize * sizes_to_bounds(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(tokens)]
    return {
        "doc_id": doc_ids.take(np.repeat(np.arange(len(ids)), n_chunks)),
        "piece": chunk_indices,
        "start": ends - lengths,
        "length": lengths,
        "token_ids": pa.Array.from_buffers(pa.binary(), len(chunk_indices), buffers),
    }


class CachingTokenizer:
    """A tokenizer that avoids re-encoding repeated words.

    Byte-level BPE tokenises words independently, so texts are split at guaranteed token boundaries,
    the distinct words are tokenised, and their ids are reused for each occurrence. Other tokenizer
    types fall back to encoding whole texts. Both paths produce the same ids.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_word = (
            isinstance(tokenizer.model, models.BPE)
            and not (
                tokenizer.model.end_of_word_suffix
                or tokenizer.model.continuing_subword_prefix
            )
            and tokenizer.normalizer is None
            and isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
            and tokenizer.pre_tokenizer.use_regex
            and not tokenizer.pre_tokenizer.add_prefix_space
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[RaggedArray]:
        """Yield the token ids of non-null texts in batches, preserving input order."""
        if self._by_word:
            return chain.from_iterable(
                map(self._encode_by_word, iter_text_slices(texts, _VOCABULARY_BYTES))
            )
        return (
            self._encode_each(chunk.to_pylist())
            for chunk in iter_text_slices(texts, _CHUNK_BYTES)
        )

    def _encode_each(self, texts: list[str]) -> RaggedArray:
        rows = [
            np.array(encoding.ids, np.uint32)
            for start in range(0, len(texts), _WORDS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _WORDS_PER_CALL], add_special_tokens=False
            )
        ]
        return RaggedArray(
            np.concatenate([np.empty(0, np.uint32), *rows]),
            sizes_to_bounds(list(map(len, rows))),
        )

    def _encode_by_word(self, texts: pa.Array) -> Iterator[RaggedArray]:
        chunks, bounds = zip(
            *map(_split_into_words, iter_text_slices(texts, _CHUNK_BYTES))
        )
        words = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        ids_by_word, word_rows = self._encode_words(words.dictionary)
        indices = np.split(words.indices.to_numpy(), np.cumsum(list(map(len, chunks))))
        for word_indices, word_bounds in zip(indices, bounds):
            ids = ids_by_word.take(word_rows[word_indices])
            yield RaggedArray(ids.values, ids.bounds[word_bounds])

    def _encode_words(self, words: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the token ids of distinct words in unspecified order, and each word's row index.

        Per-call overhead exceeds the cost of encoding a word, so words that cannot merge across
        their boundaries are concatenated into one text.
        """
        raw = RaggedArray.of_bytes(words)
        can_concat = (
            _WHITESPACE[raw.values[raw.bounds[:-1]]]
            & _ALPHANUMERIC[raw.values[raw.bounds[1:] - 1]]
        )
        concat_words = RaggedArray.of_bytes(words.filter(can_concat))
        batches = RaggedArray(
            concat_words.values,
            np.append(concat_words.bounds[::_WORDS_PER_CALL], concat_words.bounds[-1]),
        )
        texts = [batch.tobytes().decode() for batch in batches] + words.filter(
            ~can_concat
        ).to_pylist()
        ids = self._encode_each(texts).values
        order = np.argsort(~can_concat, kind="stable")
        bounds = np.searchsorted(
            sizes_to_bounds(self._token_bytes[ids]), sizes_to_bounds(raw.sizes[order])
        )
        return RaggedArray(ids, bounds), np.argsort(order)


@lru_cache(maxsize=1)
def _get_tokenizer(definition: str) -> CachingTokenizer:
    # Disable tokenizer parallelism by default, as Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingTokenizer(definition)


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of non-empty words, and return it with each text's bounds."""
    raw = RaggedArray.of_bytes(texts)
    data = raw.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _SPLIT_BOUNDARY_MASK.ravel()[
        (data[:-1].astype(np.uint16) << 8) | data[1:]
    ]
    is_lead_byte = (data[:-2] >= _UTF8_TWO_BYTE_LEADS.start) & (
        data[:-2] < _UTF8_TWO_BYTE_LEADS.stop
    )
    is_boundary[2:-1] |= is_lead_byte & (data[2:] == ord(" "))
    is_boundary[raw.bounds] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(offsets, raw.bounds)
