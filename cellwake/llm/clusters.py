"""Cluster vectors by residual quantization, using a few small codebooks.

A cluster's centre is the sum of one centroid from each codebook. Each codebook is fitted by
k-means to the residuals of the previous ones, so four codebooks can encode billions of clusters.
"""

import math
from dataclasses import dataclass

import numpy as np

from cellwake.llm.arrays import iter_batch_slices

_MAX_CENTROIDS = 256
_ITERATIONS = 12
_DISTANCES_PER_STEP = 2**20


@dataclass(frozen=True)
class Clusters:
    """A residual quantizer. Each codebook is a matrix of at most 256 centroids."""

    codebooks: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, sample: np.ndarray, num_clusters: int) -> "Clusters":
        """Fit approximately ``num_clusters`` clusters. ``sample`` must be in random order."""
        num_codebooks = max(1, math.ceil(math.log(num_clusters, _MAX_CENTROIDS)))
        codebooks = []
        for _ in range(num_codebooks):
            centroids = sample[: math.ceil(num_clusters ** (1 / num_codebooks))].copy()
            for _ in range(_ITERATIONS):
                labels = _squared_distances(sample, centroids).argmin(axis=1)
                for label in np.unique(labels):
                    centroids[label] = sample[labels == label].mean(axis=0)
            codebooks.append(centroids)
            sample = np.roll(sample - centroids[labels], len(centroids), axis=0)
        return cls(tuple(codebooks))

    @property
    def count(self) -> int:
        """The number of clusters."""
        return math.prod(map(len, self.codebooks))

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Find the ids of each vector's ``k`` nearest clusters by beam search, nearest first."""
        batch_slices = iter_batch_slices(
            np.full(len(vectors), k * _MAX_CENTROIDS), _DISTANCES_PER_STEP
        )
        return np.vstack(
            [self._descend(vectors[batch_slice], k) for batch_slice in batch_slices]
        )

    def _descend(self, vectors: np.ndarray, k: int) -> np.ndarray:
        cluster_ids = np.zeros((len(vectors), 1), np.int64)
        residuals = vectors[:, None, :]
        for centroids in self.codebooks:
            distances = _squared_distances(residuals, centroids).reshape(
                len(vectors), -1
            )
            parent, child = np.divmod(
                np.argsort(distances, axis=1)[:, :k], len(centroids)
            )
            cluster_ids = (
                np.take_along_axis(cluster_ids, parent, axis=1) * len(centroids) + child
            )
            residuals = (
                np.take_along_axis(residuals, parent[:, :, None], axis=1)
                - centroids[child]
            )
        return cluster_ids


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (vectors**2).sum(axis=-1, keepdims=True) + (centroids**2).sum(
        axis=1
    )
    return squared_norms - 2 * np.tensordot(vectors, centroids.T, 1)
