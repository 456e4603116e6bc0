"""Inverted lists with product-quantised residuals (Jégou, Douze and Schmid, 2011)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

SUBSPACE_WIDTH = 8
CODEWORDS = 256

# Widens the distance bounds so that rounding errors do not prune valid candidates.
TOLERANCE = 1e-4

_KMEANS_STEPS = 8
_ROWS_PER_CENTROID = 32
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ quantiser: one centroid per inverted list and a residual codebook per subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, n_lists: int) -> Self:
        """Fit on randomly ordered points whose dimension is a multiple of ``SUBSPACE_WIDTH``."""
        centroids = _kmeans(points, n_lists)
        sample = points[: CODEWORDS * _ROWS_PER_CENTROID]
        residuals = sample - centroids[_nearest_centroids(sample, centroids)]
        return cls(
            centroids,
            np.stack(
                [_kmeans(subvectors, CODEWORDS) for subvectors in _subspaces(residuals)]
            ),
        )

    @property
    def width(self) -> int:
        """The dimension of the indexed vectors."""
        return self.centres.shape[1]

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's list id, PQ code (one byte per subspace) and reconstruction error."""
        list_ids = _nearest_centroids(points, self.centres)
        residuals = points - self.centres[list_ids]
        codes = [
            _nearest_centroids(*pair)
            for pair in zip(_subspaces(residuals), self.codebooks)
        ]
        decoded = np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        errors = np.linalg.norm(residuals - decoded, axis=1)
        return list_ids, np.stack(codes, axis=1).astype(np.uint8), errors

    def probes(
        self, points: np.ndarray, list_ids: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return a boolean mask of the inverted lists that each point must probe.

        Two points in different lists lie on opposite sides of the hyperplane midway between their
        centroids. If they are within ``radius`` of each other, one is within ``radius / 2`` of that
        hyperplane. Each point therefore only needs to probe lists whose hyperplane is that close.
        """
        distances = _squared_distances(points, self.centres)
        excess = distances - np.take_along_axis(distances, list_ids[:, None], axis=1)
        centroid_distances = np.sqrt(
            _squared_distances(self.centres[list_ids], self.centres)
        )
        return excess <= radius * centroid_distances + TOLERANCE

    def table_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's PQ codes (rows) to exact queries (columns)."""
        total = np.zeros((len(codes), len(queries)), np.float32)
        residuals = _subspaces(queries - self.centres[list_id])
        for subvectors, codebook, code in zip(residuals, self.codebooks, codes.T):
            total += _squared_distances(codebook, subvectors).astype(np.float32)[code]
        return total


def _subspaces(points: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(points, points.shape[1] // SUBSPACE_WIDTH)


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(
        (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids * centroids).sum(axis=1) / 2
    batches = np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Compute approximate k-means centroids. Their quality affects search speed, not results."""
    points = np.ascontiguousarray(points, np.float32)
    centroids = points[:k].copy()
    for _ in range(_KMEANS_STEPS):
        labels = _nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T], axis=1
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids.astype(np.float64)
