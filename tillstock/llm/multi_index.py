"""Cell assignment and probe order for an inverted multi-index.

Each half of a vector is quantised with its own codebook, so K centroids per half give K * K
cells. A query's distance to a cell is the sum of its halves' distances to the two centroids. Here
that distance is the negated inner product. See Babenko and Lempitsky, "The Inverted Multi-Index"
(2012).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_POINTS_PER_CHUNK = 4096


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) // _POINTS_PER_CHUNK + 1)
    return np.concatenate(
        [(chunk @ centroids.T - half_norms).argmax(axis=1) for chunk in chunks]
    )


def _kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm on the distinct points, so duplicates do not skew the centroids."""
    points = np.unique(points, axis=0) if points.shape[1] else points[:1]
    centroids = np.random.default_rng(0).permutation(points)[:num_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


@dataclass(frozen=True)
class Codebooks:
    """The centroids of the first (``front``) and second (``back``) subvectors."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        return cls(
            *(_kmeans(half, num_centroids) for half in _split_subvectors(sample))
        )

    @property
    def cell_count(self) -> int:
        return len(self.front) * len(self.back)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        front, back = _split_subvectors(vectors)
        return _find_nearest_centroids(front, self.front) * len(
            self.back
        ) + _find_nearest_centroids(back, self.back)

    def half_distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        front, back = _split_subvectors(query)
        return -(self.front @ front), -(self.back @ back)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells in ascending order of summed distance.

        Both halves' centroids are sorted, and a heap holds the next pair of each row in progress.
        """
        distances = self.half_distances(query)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_dists, col_dists = (np.sort(half).tolist() for half in distances)
        frontier = [(row_dists[0] + col_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier, (row_dists[row] + col_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_dists[row + 1] + col_dists[0], row + 1, 0)
                )
