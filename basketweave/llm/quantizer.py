"""Product quantizer for an inverted multi-index, with one codebook for each half of a vector."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_K_MEANS_ITERATIONS = 10


class ProductQuantizer(NamedTuple):
    """Maps a vector to cell ``i * len(second) + j`` using the nearest centroid for each half."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> ProductQuantizer:
        """Fit a separate k-means codebook to each half of the sample vectors."""
        halves = np.hsplit(sample, [(sample.shape[1] + 1) // 2])
        return cls(*(_fit_k_means(half, n_centroids) for half in halves))

    @property
    def n_cells(self) -> int:
        """The number of centroid pairs."""
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        rows, columns = (
            distances.argmin(axis=1) for distances in self.distances(vectors)
        )
        return rows * len(self.second) + columns

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return a matrix of squared subvector-to-centroid distances for each codebook."""
        return list(
            map(squared_distances, np.hsplit(vectors, [self.first.shape[1]]), self)
        )

    def cells_near(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cell ids by increasing summed distance, using the multi-sequence algorithm.

        With both centroid lists sorted, distances never decrease along a row, so the heap only
        needs to hold the next pair from each visited row.
        """
        half_distances = [distances[0] for distances in self.distances(vector[None])]
        rows, columns = (
            np.argsort(dists, kind="stable").tolist() for dists in half_distances
        )
        row_dists, column_dists = (np.sort(dists).tolist() for dists in half_distances)
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(heap, (row_dists[i] + column_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (row_dists[i + 1] + column_dists[0], i + 1, 0))


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with a matrix product, subject to rounding error."""
    return (
        (vectors**2).sum(axis=1)[:, None]
        - 2 * vectors @ others.T
        + (others**2).sum(axis=1)
    )


def _fit_k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from distinct points to avoid duplicate centroids."""
    distinct_points = np.unique(points, axis=0) if points.shape[1] else points[:1]
    centroids = np.random.default_rng(0).permutation(distinct_points)[:n_centroids]
    for _ in range(_K_MEANS_ITERATIONS):
        batches = np.array_split(points, 1 + len(points) // 4096)
        labels = np.concatenate(
            [squared_distances(b, centroids).argmin(axis=1) for b in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, None, len(centroids))[:, None]
        np.add.at(sums, labels, points)
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids
