"""Cross-polytope locality-sensitive hashing (LSH) for angular distance.

Each hash applies a pseudo-random rotation to a unit vector and returns the nearest signed axis
(Andoni et al., "Practical and optimal LSH for angular distance", 2015). A rotation is three rounds
of random sign flips and a fast Hadamard transform, so no rotation matrix is needed.
"""

import math
from dataclasses import dataclass

import numpy as np

from cellwake.llm.arrays import iter_batch_slices

_ROUNDS = 3
_MIN_WIDTH = 8
_SCORES_PER_STEP = 2**19


@dataclass(frozen=True)
class CrossPolytopes:
    """LSH tables keyed by concatenated hashes, where hash ``h`` selects among ``axes[h]`` axes."""

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimensions: int, buckets: float, tables: int, seed: int
    ) -> "CrossPolytopes":
        """Generate random tables with one full polytope plus extra axes to approach ``buckets``."""
        width = max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())
        axes = [width]
        while (
            remaining_factor := buckets / math.prod(2 * num_axes for num_axes in axes)
        ) >= 2:
            axes.append(min(width, int(remaining_factor / 2)))
        signs = np.random.default_rng(seed).choice(
            [-1.0, 1.0], (tables, len(axes), _ROUNDS, width)
        )
        return cls(signs, tuple(axes))

    @property
    def buckets(self) -> int:
        """The number of buckets in one table."""
        return math.prod(2 * num_axes for num_axes in self.axes)

    def probe(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each vector's ``num_probes`` most likely buckets per table, its own bucket first.

        Bucket ids are unique across tables. The result is indexed by vector, table and rank.
        """
        width = self.signs.shape[-1]
        unit_vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        unit_vectors = np.pad(
            unit_vectors, [(0, 0), (0, width - unit_vectors.shape[1])]
        )
        bucket_ids = np.empty(
            (len(unit_vectors), len(self.signs), min(num_probes, self.buckets)),
            np.int64,
        )
        for batch_slice in iter_batch_slices(
            np.full(len(unit_vectors), num_probes * width), _SCORES_PER_STEP
        ):
            for table in range(len(self.signs)):
                bucket_ids[batch_slice, table] = self._probe_table(
                    unit_vectors[batch_slice], table, num_probes
                )
        return bucket_ids

    def _probe_table(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        """Beam search over the hashes, scoring each key by the sum of its signed coordinates."""
        scores = np.zeros((len(unit_vectors), 1))
        keys = np.full((len(unit_vectors), 1), table)
        for signs, num_axes in zip(self.signs[table], self.axes):
            rotated = unit_vectors
            for flips in signs:
                rotated = hadamard_transform(rotated * flips)
            signed_coords = np.hstack([rotated[:, :num_axes], -rotated[:, :num_axes]])
            candidate_scores = (scores[:, :, None] + signed_coords[:, None, :]).reshape(
                len(unit_vectors), -1
            )
            # Padded vectors can have tied coordinates; round so float error does not reorder them.
            top_idx = np.argsort(-candidate_scores.round(9), axis=1, kind="stable")[
                :, :num_probes
            ]
            scores = np.take_along_axis(candidate_scores, top_idx, axis=1)
            parent, axis = np.divmod(top_idx, 2 * num_axes)
            keys = np.take_along_axis(keys, parent, axis=1) * 2 * num_axes + axis
        return keys


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each row. Row length must be a power of two."""
    width = vectors.shape[1]
    for _ in range(width.bit_length() - 1):
        even, odd = vectors[:, 0::2], vectors[:, 1::2]
        vectors = np.hstack([even + odd, even - odd])
    return vectors / math.sqrt(width)
