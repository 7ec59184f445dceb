"""Ragged arrays: variable-length rows in one flat array, for vectorised numpy text processing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the arrays derived from one slice of a batch to fit in the CPU cache.
SLICE_BYTES = 1 << 18


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges of ``sizes[i]`` values from ``starts[i]``, spaced by ``step``."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - step * bounds[:-1], sizes) + np.arange(
        0, step * bounds[-1], step
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split an array of non-null texts into slices of about ``slice_bytes``, keeping texts whole."""
    starts = sizes_to_bounds(pc.binary_length(texts).to_numpy())[:-1]
    slice_bounds = [
        0,
        *(np.flatnonzero(np.diff(starts // slice_bytes)) + 1),
        len(texts),
    ]
    return (texts[start:end] for start, end in pairwise(slice_bounds))


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more non-null lists of equal length to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values present in ``sorted_values``, which must be ascending."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build a ragged byte array from non-null strings or binary values."""
        texts = texts.cast(pa.large_binary())
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        sizes = pc.list_value_length(lists).to_numpy()
        return cls(pc.list_flatten(lists).to_numpy(), sizes_to_bounds(sizes))

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.bounds)

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.bounds[rows]
        sizes = self.bounds[rows + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, sizes)], sizes_to_bounds(sizes)
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def padded(self, count: int) -> RaggedArray:
        """Return a copy with ``count`` zeros appended to each row."""
        values = np.insert(self.values, np.repeat(self.bounds[1:], count), 0, axis=0)
        return RaggedArray(values, self.bounds + count * np.arange(len(self.bounds)))

    def distinct(self) -> RaggedArray:
        """Return each row's distinct values in ascending order."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.bounds] = True
        return sorted_rows.where(is_first[:-1])

    def reduce(self, operation: np.ufunc) -> np.ndarray:
        """Reduce each row to one value with ``operation``. Empty rows reduce to zero."""
        non_empty = self.sizes > 0
        result = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        result[non_empty] = operation.reduceat(self.values, self.bounds[:-1][non_empty])
        return result

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )
