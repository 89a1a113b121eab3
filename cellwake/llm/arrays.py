"""Array helpers shared by tasks: hashing, ragged ranges, connected components and minimizers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

# The multipliers and the increment of the SplitMix64 generator.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    values += _GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Return the start offsets of contiguous segments of these sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: ArrayLike, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_batch_slices(sizes: ArrayLike, limit: int) -> Iterator[slice]:
    """Yield batch slices of total size at most ``limit``. An oversized item gets its own batch."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def build_list_array(
    num_rows: int, row_indices: np.ndarray, values: np.ndarray
) -> pa.Array:
    """Group ``values`` by ``row_indices`` into an Arrow list array of length ``num_rows``."""
    offsets = sizes_to_offsets(np.bincount(row_indices, minlength=num_rows)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, values[np.argsort(row_indices, kind="stable")]
    )


def label_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node with the smallest id in its connected component. ``edges`` is 2 x N."""
    labels = np.arange(num_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        edges = labels[edges]
    return labels


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset of ``data``, zero-padding the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_ngrams(hashes: np.ndarray, length: int, stride: int = 1) -> np.ndarray:
    """Hash every n-gram of ``length`` hashes spaced ``stride`` positions apart."""
    num_ngrams = max(0, len(hashes) - (length - 1) * stride)
    combined = hashes[:num_ngrams].copy()
    for offset in range(stride, length * stride, stride):
        combined *= _GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_ngrams]
    return mix_bits(combined)


def select_minimizers(
    hashes: np.ndarray, window_size: int, window_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the minimum hash in each window. ``window_starts`` must be in ascending order.

    Hashes are compared by their upper 32 bits and ties go to the leftmost, so identical windows
    select the same offset. Returns each minimizer's position and the starts of the first and last
    windows that selected it.
    """
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    positions = (minima[window_starts] & _LOW_32_BITS_MASK).view(np.int64)
    changes = np.flatnonzero(np.diff(positions, prepend=-1, append=-1))
    return (
        positions[changes[:-1]],
        window_starts[changes[:-1]],
        window_starts[changes[1:] - 1],
    )
