"""Pack many small records into a single binary value for shuffling.

Blocks are byte-transposed: the first byte of every record, then the second, and so on. The high
bytes of ids and positions then form long runs, which shuffle compression reduces to almost nothing.
"""

from collections.abc import Buffer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellwake.llm.arrays import sizes_to_offsets


def pack_blocks(
    records: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct bucket ids and a block of records for each. Ids must be below 2**31."""
    sorted_keys = np.sort(buckets.astype(np.int64) << 32 | np.arange(len(records)))
    bucket_ids, counts = np.unique(sorted_keys >> 32, return_counts=True)
    width = records.dtype.itemsize
    matrix = np.frombuffer(records.take(sorted_keys & 2**32 - 1), np.uint8).reshape(
        -1, width
    )
    planes = _to_binary_array(matrix.T.ravel(), np.tile(counts, width))
    by_block = planes.take(np.arange(len(planes)).reshape(width, -1).T.ravel())
    return bucket_ids, _to_binary_array(by_block.buffers()[2], counts * width)


def unpack_blocks(blocks: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack blocks into a single array of records, preserving order."""
    width = dtype.itemsize
    counts = pc.binary_length(blocks).to_numpy() // width
    planes = _to_binary_array(b"".join(blocks.to_pylist()), np.repeat(counts, width))
    by_plane = planes.take(np.arange(len(planes)).reshape(-1, width).T.ravel())
    plane_bytes = np.frombuffer(by_plane.buffers()[2], np.uint8, counts.sum() * width)
    return plane_bytes.reshape(width, -1).T.ravel().view(dtype)


def _to_binary_array(data: Buffer, sizes: np.ndarray) -> pa.Array:
    """Wrap a buffer as a zero-copy Arrow binary array with the given value sizes."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
