"""Inverted file index with product-quantized residuals (IVF-PQ; Jégou, Douze and Schmid, 2011)."""

import math
from typing import NamedTuple

import numpy as np

NUM_CODEWORDS = 256
KMEANS_ITERATIONS = 8
ROWS_PER_CENTROID = 8
BLOCK_ROWS = 512
# Allows for rounding error in float32 distances.
DISTANCE_TOLERANCE = 2e-3


class Quantizer(NamedTuple):
    """An IVF-PQ quantizer with coarse centroids in ``levels`` and a residual codebook per subspace.

    Each level clusters the residuals of the previous level. An inverted list corresponds to one
    centroid from each level, so a few thousand centroids can define millions of lists.
    """

    levels: tuple[np.ndarray, ...]
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, subspaces: int, spacing: float
    ) -> "Quantizer":
        """Fit about ``lists`` inverted lists, using as few levels as the sample size allows.

        A cluster of near-duplicates within ``spacing`` of each other is not split across lists.
        """
        subspaces = min(subspaces, sample.shape[1])
        residuals = _resize_vectors(
            sample, math.ceil(sample.shape[1] / subspaces) * subspaces
        )
        max_centroids = max(math.ceil(len(sample) / ROWS_PER_CENTROID), 2)
        num_levels = max(math.ceil(math.log(lists, max_centroids)), 1)
        levels = []
        for _ in range(num_levels):
            levels.append(
                centroids := _fit_spaced_centroids(
                    residuals, math.ceil(lists ** (1 / num_levels)), spacing
                )
            )
            residuals = residuals - centroids[_nearest_centroids(residuals, centroids)]
        subvectors = np.split(residuals[: 32 * NUM_CODEWORDS], subspaces, axis=1)
        return cls(
            tuple(levels),
            np.stack([_kmeans(subvector, NUM_CODEWORDS) for subvector in subvectors]),
        )

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Zero-pad or truncate vectors to the index dimension. Neither increases distances."""
        return _resize_vectors(vectors, self.levels[0].shape[1])

    def probes(self, points: np.ndarray, reach: float) -> tuple[np.ndarray, ...]:
        """Assign points to inverted lists and find the lists to probe within radius ``reach``.

        Returns each point's assigned list ID, followed by parallel arrays of point indices and
        list IDs to probe, ordered by point.
        """
        point_indices = np.arange(len(points))
        list_ids = np.zeros(len(points), np.int64)
        residuals = points
        is_assigned = np.ones(len(points), bool)
        for centroids in self.levels:
            nearest, rows, centroid_ids = _assign_and_probe(residuals, centroids, reach)
            is_assigned = is_assigned[rows] & (centroid_ids == nearest[rows])
            point_indices = point_indices[rows]
            list_ids = list_ids[rows] * len(centroids) + centroid_ids
            if centroids is not self.levels[-1]:
                residuals = residuals[rows] - centroids[centroid_ids]
        return list_ids[is_assigned], point_indices, list_ids

    def centres(self, lists: np.ndarray | int) -> np.ndarray:
        """Return each inverted list's center, the sum of its centroids across levels."""
        ids_by_level = np.unravel_index(
            lists, [len(centroids) for centroids in self.levels]
        )
        return sum(
            centroids[centroid_ids]
            for centroids, centroid_ids in zip(self.levels, ids_by_level)
        )

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's PQ code (one byte per subspace) and reconstruction error."""
        subvectors = np.split(
            points - self.centres(list_ids), len(self.codebooks), axis=1
        )
        codes = [
            _nearest_centroids(subvector, codebook)
            for subvector, codebook in zip(subvectors, self.codebooks)
        ]
        errors = [
            subvector - codebook[code]
            for subvector, codebook, code in zip(subvectors, self.codebooks, codes)
        ]
        return np.column_stack(codes).astype(np.uint8), np.linalg.norm(
            np.hstack(errors), axis=1
        )

    def distances(
        self, points: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from points to a list's codes via subspace lookup tables."""
        subvectors = np.split(
            points - self.centres(list_id), len(self.codebooks), axis=1
        )
        tables = (
            _squared_distances(subvector, codebook)
            for subvector, codebook in zip(subvectors, self.codebooks)
        )
        return np.sqrt(sum(table[:, code] for table, code in zip(tables, codes.T)))


def _resize_vectors(vectors: np.ndarray, dim: int) -> np.ndarray:
    resized = np.zeros((len(vectors), dim), np.float32)
    resized[:, : vectors.shape[1]] = vectors[:, :dim]
    return resized


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    distances = a @ (-2 * b.T)
    distances += np.einsum("ij,ij->i", a, a)[:, None]
    distances += np.einsum("ij,ij->i", b, b)
    return np.maximum(distances, 0, out=distances)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = np.split(points, range(BLOCK_ROWS, len(points), BLOCK_ROWS))
    half_sq_norms = np.einsum("ij,ij->i", centroids, centroids) / 2
    return np.concatenate(
        [(block @ centroids.T - half_sq_norms).argmax(axis=1) for block in blocks]
    )


def _assign_and_probe(
    points: np.ndarray, centroids: np.ndarray, reach: float
) -> list[np.ndarray]:
    """Return each point's nearest centroid and the (point, centroid) index pairs to probe.

    A point probes its nearest centroid and any whose boundary with it is within ``reach``.
    """
    block_results = []
    for start in range(0, len(points), BLOCK_ROWS):
        distances = _squared_distances(points[start : start + BLOCK_ROWS], centroids)
        nearest = distances.argmin(axis=1)
        centroid_distances = np.sqrt(_squared_distances(centroids[nearest], centroids))
        probe_mask = distances - distances.min(axis=1)[
            :, None
        ] <= 2 * centroid_distances * (reach + DISTANCE_TOLERANCE)
        rows, centroid_ids = np.nonzero(probe_mask)
        block_results.append((nearest, start + rows, centroid_ids))
    return [np.concatenate(values) for values in zip(*block_results)]


def _fit_spaced_centroids(
    points: np.ndarray, num_centroids: int, spacing: float
) -> np.ndarray:
    """Fit up to ``num_centroids`` centroids, deduplicating those in the same dense cluster."""
    centroids = _kmeans(points, num_centroids)
    # In high dimensions, centroids can be close to each other but far from any point. Keep those.
    in_dense_cluster = (
        np.linalg.norm(
            centroids - points[_nearest_centroids(centroids, points)], axis=1
        )
        <= spacing
    )
    keep_mask = np.ones(len(centroids), bool)
    for index in np.flatnonzero(in_dense_cluster):
        if keep_mask[index]:
            remaining = slice(index + 1, None)
            sq_distances = _squared_distances(
                centroids[index, None], centroids[remaining]
            )[0]
            keep_mask[remaining] &= (sq_distances > spacing**2) | ~in_dense_cluster[
                remaining
            ]
    return centroids[keep_mask]


def _kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialized from the first points. Input must be in random order."""
    centroids = points[:num_centroids].copy()
    for _ in range(KMEANS_ITERATIONS):
        nearest = _nearest_centroids(points, centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(nearest, coords, len(centroids)) for coords in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
