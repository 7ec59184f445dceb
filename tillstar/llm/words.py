"""Vectorised tokenisation and 64-bit word hashing."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.ragged import RaggedArray, sizes_to_bounds, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_SPACE = ord(" ")
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_ASCII_LOWER = _WHITESPACE_TO_SPACE.lower()
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\pL\pM\pN\x00-\x7F]"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets and lengths of the words in a batch of normalised texts."""

    windows: np.ndarray
    starts: RaggedArray
    lengths: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array, lower: bool = False) -> WordSpans:
        """Split on ASCII whitespace; ``lower`` lower-cases ASCII letters only."""
        return cls._split(texts, _ASCII_LOWER if lower else _WHITESPACE_TO_SPACE)

    @classmethod
    def terms(cls, texts: pa.Array) -> WordSpans:
        """Tokenise into lower-cased runs of Unicode letters and digits."""
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
        )
        return cls._split(cleaned, _PUNCTUATION_TO_SPACE)

    @classmethod
    def _split(cls, texts: pa.Array, translation_table: bytes) -> WordSpans:
        raw = RaggedArray.of_bytes(texts)
        delimited = np.insert(raw.values, raw.bounds, _SPACE)
        data = np.frombuffer(delimited.tobytes().translate(translation_table), np.uint8)
        word_boundaries = np.flatnonzero(np.diff(data == _SPACE)) + 1
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        bounds = np.searchsorted(starts, raw.bounds + np.arange(len(raw.bounds)))
        return cls(eight_byte_windows(data), RaggedArray(starts, bounds), ends - starts)

    def hashes(self, prefix_len: int | None = None) -> RaggedArray:
        """Hash each word, using only its first ``prefix_len`` bytes if given."""
        lengths = (
            self.lengths if prefix_len is None else np.minimum(self.lengths, prefix_len)
        )
        counts = (lengths + 7) // 8
        offsets = concat_ranges(self.starts.values, counts, step=8)
        bytes_left = (np.repeat(self.starts.values + lengths, counts) - offsets).astype(
            np.uint64
        )
        chunks = self.windows[offsets] << (64 - 8 * np.minimum(bytes_left, 8))
        mixed = RaggedArray(
            mix64(chunks + bytes_left * GOLDEN_RATIO_64), sizes_to_bounds(counts)
        )
        return self.starts.with_values(mixed.reduce(np.add))


def hash_word_ngrams(word_hashes: RaggedArray, n: int) -> RaggedArray:
    """Hash each word n-gram. A text with fewer than ``n`` words has one hash, or none if empty."""
    padded = word_hashes.padded(n - 1)
    num_windows = max(len(padded.values) - n + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(n):
        hashes = mix64(hashes) + padded.values[offset : offset + num_windows]
    counts = np.maximum(word_hashes.sizes - n + 1, word_hashes.sizes > 0)
    return RaggedArray(
        hashes[concat_ranges(padded.bounds[:-1], counts)], sizes_to_bounds(counts)
    )
