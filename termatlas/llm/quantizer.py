"""Inverted lists with product-quantised residuals (IVF-PQ; Jégou et al., 2011) for unit vectors."""

from typing import NamedTuple

import numpy as np

SUBSPACE_WIDTH = 8
CODES = 256

_KMEANS_PASSES = 8
_DISTANCE_BATCH_SIZE = 2**21
# Allows for rounding error in double-precision squared distances and their square roots.
_ROUNDING_TOLERANCE = 1e-6


class Quantizer(NamedTuple):
    """An IVF-PQ quantizer: a centroid per inverted list (`centres`) and a codebook per subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> "Quantizer":
        """Train on vectors whose dimension is a multiple of `SUBSPACE_WIDTH`."""
        sample = sample.astype(np.float32)
        rng = np.random.default_rng(0)
        centroids = _kmeans(sample, n_lists, rng)
        residuals = _split_subspaces(
            sample - centroids[_nearest_centroids(sample, centroids)]
        )
        codebooks = np.array(
            [_kmeans(subvectors[: 32 * CODES], CODES, rng) for subvectors in residuals]
        )
        return cls(centroids, codebooks)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's assigned list id, PQ codes and reconstruction error."""
        vectors = vectors.astype(np.float32)
        list_ids = _nearest_centroids(vectors, self.centres)
        residuals = _split_subspaces(vectors - self.centres[list_ids])
        codes = np.array(
            [_nearest_centroids(*pair) for pair in zip(residuals, self.codebooks)]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return list_ids, codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def probes(
        self, vectors: np.ndarray, list_ids: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return a boolean mask of the lists each vector probes, always including its own.

        The segment between members of two lists crosses the hyperplane midway between their
        centroids. So if two vectors are within `radius` of each other, at least one is within
        `radius / 2` of that hyperplane and probes the other's list.
        """
        centroids = self.centres.astype(np.float64)
        distances = _squared_distances(vectors.astype(np.float64), centroids)
        centroid_distances = np.sqrt(
            _squared_distances(centroids[list_ids], centroids).clip(min=0)
        )
        # Equals the distance to the hyperplane times twice the distance between the centroids.
        excess = distances - np.take_along_axis(distances, list_ids[:, None], axis=1)
        return excess <= radius * centroid_distances + _ROUNDING_TOLERANCE

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from raw queries to a list's encoded vectors by table lookup."""
        total = np.zeros((len(codes), len(queries)), np.float32)
        residuals = _split_subspaces(queries.astype(np.float32) - self.centres[list_id])
        for subvectors, codebook, subspace_codes in zip(
            residuals, self.codebooks, codes.T
        ):
            total += _squared_distances(codebook, subvectors)[subspace_codes]
        return total.T


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).swapaxes(0, 1)


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * others.T)
    distances += (others**2).sum(axis=1)
    distances += (points**2).sum(axis=1)[:, None]
    return distances


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    assignments = []
    batch_size = _DISTANCE_BATCH_SIZE // len(centroids) + 1
    for start in range(0, len(points), batch_size):
        distances = _squared_distances(points[start : start + batch_size], centroids)
        assignments.append(distances.argmin(axis=1).astype(np.int32))
    return np.concatenate(assignments)


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:n_clusters]]
    for _ in range(_KMEANS_PASSES):
        assignments = _nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.array(
            [np.bincount(assignments, column, len(centroids)) for column in points.T]
        ).T
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
