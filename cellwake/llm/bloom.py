"""A fixed-size Bloom filter that can be broadcast regardless of how many hashes it contains."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col

_CELLS_PER_PAGE = 2**11


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter in which each hash sets bits within a single 64-bit cell.

    Lookups may return false positives, but never false negatives.
    """

    cells: Broadcast

    @classmethod
    def empty(cls, spark: SparkSession, size_bytes: int) -> "BloomFilter":
        """Create an empty filter of ``size_bytes`` bytes."""
        return cls(
            spark.sparkContext.broadcast(np.zeros(max(1, size_bytes // 8), np.int64))
        )

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned 64-bit hashes that may be in the filter."""
        cell_indices, bitmasks = _locate(hashes, len(self.cells.value))
        return self.cells.value[cell_indices] & bitmasks == bitmasks

    def extended(
        self, df: DataFrame, hash_fn: Callable[[pa.RecordBatch], np.ndarray]
    ) -> "BloomFilter":
        """Return a filter with the hashes of ``df`` added, or ``self`` if no bits change."""
        num_cells = len(self.cells.value)

        def locate_hashes(batches):
            for batch in batches:
                yield pa.record_batch(
                    [*_locate(hash_fn(batch), num_cells)], ["cell", "bits"]
                )

        def build_page(cells: pa.Table) -> pa.Table:
            offset = cells["first"][0].as_py()
            page = np.zeros(min(_CELLS_PER_PAGE, num_cells - offset), np.int64)
            page[cells["cell"].to_numpy() - offset] = cells["bits"].to_numpy()
            return pa.table({"first": [offset], "page": [page.tobytes()]})

        cell_bits = df.mapInArrow(locate_hashes, "cell long, bits long")
        merged = cell_bits.groupBy("cell").agg(bit_or("bits").alias("bits"))
        paged = merged.withColumn("first", col("cell") - col("cell") % _CELLS_PER_PAGE)
        pages = paged.groupBy("first").applyInArrow(
            build_page, "first long, page binary"
        )
        updated_cells = self.cells.value.copy()
        for offset, page in pages.collect():
            updated_cells[offset : offset + _CELLS_PER_PAGE] |= np.frombuffer(
                page, np.int64
            )
        if np.array_equal(updated_cells, self.cells.value):
            return self
        return BloomFilter(df.sparkSession.sparkContext.broadcast(updated_cells))


def _locate(hashes: np.ndarray, num_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's cell index and a mask of its three bit positions in that cell."""
    one = np.uint64(1)
    bitmasks = (
        one << (hashes & 63) | one << (hashes >> 6 & 63) | one << (hashes >> 12 & 63)
    )
    return ((hashes >> 32) * np.uint64(num_cells) >> 32).view(np.int64), bitmasks.view(
        np.int64
    )
