"""Partition sizing helpers that keep tasks small regardless of input size."""

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK_SETTING = "spark.cellwake.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

_BYTES_PER_TASK = 16 * 2**20
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

# Maps (session, setting) to the original value followed by the active overrides.
_values: dict[tuple[SparkSession, str], list[str | None]] = {}
_lock = threading.Lock()


def get_task_count(spark: SparkSession, row_count: float) -> int:
    """Return the number of tasks needed for at most ``spark.cellwake.rowsPerTask`` rows each."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(1, math.ceil(row_count / rows_per_task))


def limit_task_size(
    spark: SparkSession, row_count: int = 0
) -> AbstractContextManager[None]:
    """Temporarily cap bytes per task and ensure enough shuffle partitions for ``row_count`` rows.

    Spark sizes tasks by compressed bytes, and repetitive data is many times larger in memory.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_settings = {
        name: min(parse_bytes(spark.conf.get(name)), _BYTES_PER_TASK)
        for name in _PARTITION_SIZE_SETTINGS
    }
    partitions_key = (
        _INITIAL_PARTITIONS_SETTING
        if spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        else _SHUFFLE_PARTITIONS_SETTING
    )
    num_partitions = max(
        int(spark.conf.get(partitions_key)), get_task_count(spark, row_count)
    )
    return _override_settings(spark, size_settings | {partitions_key: num_partitions})


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, int]
) -> Iterator[None]:
    """Temporarily override session settings. Contexts may overlap and exit in any order."""
    with _lock:
        for name, value in settings.items():
            _values.setdefault((spark, name), [spark.conf.get(name, None)]).append(
                str(value)
            )
            spark.conf.set(name, str(value))
    try:
        yield
    finally:
        with _lock:
            for name, value in settings.items():
                original, *overrides = _values.pop((spark, name))
                overrides.remove(str(value))
                if overrides:
                    _values[spark, name] = [original, *overrides]
                    spark.conf.set(name, overrides[-1])
                elif original is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original)
