"""Multikey quicksort for byte strings within a single task (Bentley and Sedgewick, 1997)."""

from dataclasses import dataclass

import numpy as np

from cellwake.llm.arrays import concat_ranges


@dataclass(frozen=True)
class Strings:
    """Byte strings stored as matrix rows, each padded with at least one zero byte."""

    rows: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, values: list[bytes]) -> "Strings":
        """Pack the values into rows whose width is a multiple of eight bytes."""
        sizes = np.array([len(value) for value in values], np.int64)
        width = sizes.max(initial=0) // 8 * 8 + 8
        return cls(
            np.array(values, f"S{width}").view(np.uint8).reshape(-1, width), sizes
        )

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the common prefix length in bytes for each ``left`` and ``right`` index pair."""
        mismatches = self.rows[left] != self.rows[right]
        mismatches[:, -1] = True
        return np.minimum(
            mismatches.argmax(axis=1), np.minimum(self.sizes[left], self.sizes[right])
        )

    def sorted_order(self) -> np.ndarray:
        """Return the indices that sort the strings in ascending order.

        Each sort key is eight bytes, with the string length as the final key. Every unsorted
        segment is partitioned three ways around a random pivot; only the partition equal to the
        pivot advances to the next key. Each iteration is vectorized across all segments.
        """
        keys = np.column_stack([self.rows.view(">u8"), self.sizes.view(np.uint64)])
        rng = np.random.default_rng(0)
        order = np.arange(len(keys))
        starts = np.array([0])
        sizes = np.array([len(keys)])
        depths = np.array([0])
        while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
            starts = starts[unsorted]
            sizes = sizes[unsorted]
            depths = depths[unsorted]
            positions = concat_ranges(starts, sizes)
            segment_ids = np.repeat(np.arange(len(sizes)), sizes)
            key = keys[order[positions], depths[segment_ids]]
            pivot = keys[order[starts + rng.integers(sizes)], depths][segment_ids]
            partition_ids = 3 * segment_ids + (key >= pivot) + (key > pivot)
            order[positions] = order[
                positions[np.argsort(partition_ids, kind="stable")]
            ]

            partition_sizes = np.bincount(
                partition_ids, minlength=3 * len(sizes)
            ).reshape(-1, 3)
            starts = (
                starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
            ).ravel()
            sizes = partition_sizes.ravel()
            depths = (depths[:, None] + [0, 1, 0]).ravel()
        return order
