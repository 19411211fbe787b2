"""Balanced clustering and a graph index for approximate nearest-centroid search."""

import math

import numpy as np

_GRAPH_DEGREE = 24
_SPLIT_ITERATIONS = 8
_MAX_MATRIX_CELLS = 1 << 21


def fit_balanced_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Fit up to `k` centroids by bisecting k-means, with fixed split sizes to balance clusters."""
    if k <= 1 or len(sample) <= 1:
        return sample.mean(axis=0, keepdims=True)
    left_k = k // 2
    left_size = max(len(sample) * left_k // k, 1)
    centered = sample - sample.mean(axis=0)
    direction = centered[np.einsum("ij,ij->i", centered, centered).argmax()]
    for _ in range(_SPLIT_ITERATIONS):
        left, right = np.split(
            sample[np.argsort(sample @ direction, kind="stable")], [left_size]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return np.vstack(
        [
            fit_balanced_centroids(left, left_k),
            fit_balanced_centroids(right, k - left_k),
        ]
    )


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between `points` and `others`."""
    squared_norm_sums = (points * points).sum(axis=1)[:, None] + (others * others).sum(
        axis=1
    )
    return np.maximum(squared_norm_sums - 2 * points @ others.T, 0)


class CentroidGraph:
    """A k-nearest-neighbor graph over centroids.

    Each centroid also links to the next one by index, which keeps every node reachable.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        count = len(centroids)
        blocks = np.array_split(centroids, math.ceil(count * count / _MAX_MATRIX_CELLS))
        neighbors = np.vstack(
            [
                squared_distances(block, centroids).argsort()[:, :_GRAPH_DEGREE].copy()
                for block in blocks
            ]
        )
        successors = (np.arange(count) + 1) % count
        missing_successor = (neighbors != successors[:, None]).all(axis=1)
        neighbors[missing_successor, -1] = successors[missing_successor]
        self._links = neighbors
        self._entries = np.arange(0, count, math.isqrt(count))
        self._lengths = (centroids * centroids).sum(axis=1)

    def search(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Find the approximate `k` nearest centroids for each point.

        Returns their indices and squared distances, nearest first.
        """
        cells_per_point = len(self.centroids) + _GRAPH_DEGREE * self.centroids.shape[1]
        blocks = np.array_split(
            points, max(len(points) * cells_per_point // _MAX_MATRIX_CELLS, 1)
        )
        k = min(k, len(self.centroids))
        indices, distances = zip(*(self._beam_search(block, k) for block in blocks))
        return np.vstack(indices), np.vstack(distances)

    def _beam_search(
        self, points: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each point's nearest unexpanded centroid until its entire beam is expanded."""
        beam = np.zeros((len(points), width), np.int64)
        distances = np.full(beam.shape, np.inf)
        pending = np.zeros(beam.shape, bool)
        visited = np.zeros((len(points), len(self.centroids)), bool)
        rows = np.arange(len(points))
        candidates = np.tile(self._entries, (len(points), 1))
        while len(rows):
            is_new = ~visited[rows[:, None], candidates]
            visited[rows[:, None], candidates] = True
            dot_products = np.einsum(
                "ijk,ik->ij", self.centroids[candidates], points[rows]
            )
            new_distances = np.where(
                is_new, self._lengths[candidates] - 2 * dot_products, np.inf
            )
            order = np.hstack([distances[rows], new_distances]).argsort(kind="stable")[
                :, :width
            ]
            for state, update in (
                (beam, candidates),
                (distances, new_distances),
                (pending, is_new),
            ):
                state[rows] = np.take_along_axis(
                    np.hstack([state[rows], update]), order, axis=1
                )
            rows = rows[pending[rows].any(axis=1)]
            nearest = pending[rows].argmax(axis=1)
            pending[rows, nearest] = False
            candidates = self._links[beam[rows, nearest]]
        return beam, np.maximum(distances + (points * points).sum(axis=1)[:, None], 0)
