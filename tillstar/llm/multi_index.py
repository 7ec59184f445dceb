"""Inverted multi-index: a grid of cells built from two small codebooks, one per half of a vector.

Two codebooks of K centroids define K * K cells, and the distance to a cell is the sum of two
centroid distances. Cells can therefore be probed in order of increasing distance without
enumerating them all (Babenko and Lempitsky, "The inverted multi-index", 2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

_KMEANS_ITERATIONS = 12


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of K centroids. Cell ``i * K + j`` pairs centroids ``i`` and ``j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_centroids: int, rng: np.random.Generator
    ) -> MultiIndex:
        halves = np.array_split(sample, 2, axis=1)
        return cls(*(_fit_kmeans(half, num_centroids, rng) for half in halves))

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells by increasing distance, using the multi-sequence algorithm.

        With both codebooks sorted by distance, only the first unvisited cell in each grid row can
        be next. Vectors are truncated or zero-padded to match the dimension of the codebooks.
        """
        split = self.first.shape[1]
        dim = self.first.shape[1] + self.second.shape[1]
        vectors = np.pad(
            vectors[:, :dim], ((0, 0), (0, max(dim - vectors.shape[1], 0)))
        )
        row_dists = _relative_squared_distances(vectors[:, :split], self.first)
        col_dists = _relative_squared_distances(vectors[:, split:], self.second)
        col_order = np.argsort(col_dists, axis=1)
        col_dists = np.pad(
            np.sort(col_dists, axis=1), ((0, 0), (0, 1)), constant_values=np.inf
        )

        indices = np.arange(len(vectors))
        cursors = np.zeros(row_dists.shape, np.int32)
        frontier = row_dists + col_dists[:, :1]
        for _ in range(self.cell_count):
            row = frontier.argmin(axis=1)
            yield row * len(self.second) + col_order[indices, cursors[indices, row]]
            cursors[indices, row] += 1
            frontier[indices, row] = (
                row_dists[indices, row] + col_dists[indices, cursors[indices, row]]
            )

    def nearest_cells(self, vectors: np.ndarray, num_cells: int) -> np.ndarray:
        """Return each vector's ``num_cells`` nearest cells, starting with its assigned cell."""
        return np.stack(list(islice(self.traverse(vectors), num_cells)), axis=1).astype(
            np.int32
        )

    def visits_for_recall(
        self, left: np.ndarray, right: np.ndarray, recall: float
    ) -> int:
        """Return the number of cells to probe to reach ``recall`` on the given vector pairs.

        A pair is found once either vector probes the other's assigned cell.
        """
        left_assigned = next(self.traverse(left))
        right_assigned = next(self.traverse(right))
        found = np.zeros(len(left), bool)
        for num_probes, (left_cells, right_cells) in enumerate(
            zip(self.traverse(left), self.traverse(right)), 1
        ):
            found |= (left_cells == right_assigned) | (right_cells == left_assigned)
            if found.mean() >= recall:
                return num_probes
        return self.cell_count


def perturb_unit_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_centroids, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _relative_squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=num_centroids)[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
