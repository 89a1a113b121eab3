"""A table bucketed by a single key, for per-key processing and point lookups.

Non-hot keys are hashed into buckets, with one sorted file per bucket, so joins, aggregations and
windows on the key do not shuffle their rows. A lookup reads one bucket, where min/max statistics
and Bloom filters prune nearly all other row groups. A hot key would skew its bucket into one huge
task, so hot-key rows are stored separately in as many files as needed.

Each later delivery appends one file per bucket without rewriting existing files. Every write has
its own directory and is committed by a marker file.
"""

import json
import math
import uuid
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cellwake.operators.skew import hot_values, null_safe_isin, estimate_size_in_bytes
from cellwake.sizing import get_task_count
from cellwake.sources.files import Files, literal_path
from cellwake.sources.targets import conform_by_name, ensure_scratch_database

ROW_GROUP_BYTES = 8 * 2**20

_MARKER_FILE = "buckets.json"
_DELIVERY_MARKERS_DIR = "deliveries"
_BYTES_PER_BUCKET = 512 * 2**20
_MOST_LITERAL_KEYS = 1000


class BucketedTable:
    """Snapshot of the bucketed table at ``path``, taken when opened. Any session can open it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        fs = Files(spark)
        delivery_markers = fs.names(f"{path}/{_DELIVERY_MARKERS_DIR}")
        marker = (
            f"{_DELIVERY_MARKERS_DIR}/{delivery_markers[-1]}"
            if delivery_markers
            else _MARKER_FILE
        )
        self._layout = layout = json.loads(fs.read_text(f"{path}/{marker}"))
        self.key: str = layout["order"][0]
        self.schema = StructType.fromJson(layout["schema"])
        self.deliveries: dict[str, object] = layout["deliveries"]
        # Map each write directory to its hot keys. Once a key is hot, it stays hot.
        root = fs.qualified(path)
        self._writes = {
            f"{root}/{write_dir}": hot_keys for write_dir, hot_keys in layout["writes"]
        }
        self.hot_values: list = layout["writes"][-1][1]
        self._name = self._register()

    @classmethod
    def create(
        cls,
        rows: DataFrame,
        path: str,
        key: str,
        secondary_sort_cols: Sequence[str] = (),
        buckets: int | None = None,
        row_group_bytes: int = ROW_GROUP_BYTES,
    ) -> Self:
        """Write ``rows`` unchanged to a new table bucketed by a string or integer ``key``.

        ``rows`` should be a scan or a materialized DataFrame. ``buckets`` defaults to an estimate
        based on its size; tables that are joined together should have the same bucket count. The
        table becomes visible only after the write completes.
        """
        spark = rows.sparkSession
        if cls.exists_at(spark, path):
            raise FileExistsError(path)
        layout = {
            "schema": rows.schema.toNullable().jsonValue(),
            "order": [key, *secondary_sort_cols],
            "buckets": buckets or _estimate_bucket_count(rows),
            "row_group_bytes": row_group_bytes,
            "deliveries": {},
        }
        layout["writes"] = [_write(rows, path, layout, [])]
        Files(spark).write_text(f"{path}/{_MARKER_FILE}", json.dumps(layout))
        return cls(spark, path)

    def append(self, delivery: str, rows: DataFrame, metadata: object = None) -> Self:
        """Append ``rows`` idempotently per ``delivery`` name and return the latest snapshot.

        ``rows`` should be a scan or a materialized DataFrame. The append is atomic, so it is safe
        to retry after an interruption. JSON-serializable ``metadata`` is committed with the rows
        and exposed in ``deliveries``. Existing rows are not read.
        """
        latest = type(self)(self.spark, self.path)
        fs = Files(self.spark)
        if delivery in latest.deliveries:
            return latest
        layout = latest._layout
        rows = conform_by_name(rows, self.schema)
        layout["writes"].append(_write(rows, self.path, layout, latest.hot_values))
        layout["deliveries"][delivery] = metadata
        marker = (
            f"{self.path}/{_DELIVERY_MARKERS_DIR}/{len(layout['deliveries']):09}.json"
        )
        if fs.exists(marker):
            raise FileExistsError(
                f"another writer has published {marker}; run this one again"
            )
        fs.write_text(marker, json.dumps(layout))
        return type(self)(self.spark, self.path)

    @staticmethod
    def exists_at(spark: SparkSession, path: str) -> bool:
        """Return whether a bucketed table exists at ``path``."""
        return Files(spark).exists(f"{path}/{_MARKER_FILE}")

    def parts(self) -> list[DataFrame]:
        """Return the bucketed rows, followed by the hot-key rows if there are any."""
        bucketed_rows = self.spark.table(self._name).drop("_write")
        if not self.hot_values:
            return [bucketed_rows]
        hot_paths = (
            literal_path(f"{write_dir}/hot")
            for write_dir, hot_keys in self._writes.items()
            if hot_keys
        )
        hot_rows = self.spark.read.schema(self.schema).parquet(*hot_paths)
        initial_hot_keys = self._layout["writes"][0][1]
        if not (
            new_hot_keys := [
                value for value in self.hot_values if value not in initial_hot_keys
            ]
        ):
            return [bucketed_rows, hot_rows]
        # A key that became hot in a later delivery still has its earlier rows in a bucket.
        is_newly_hot = null_safe_isin(col(self.key), new_hot_keys)
        return [
            bucketed_rows.where(~is_newly_hot),
            hot_rows.union(bucketed_rows.where(is_newly_hot)),
        ]

    def read(self) -> DataFrame:
        """Return all rows. Use ``per_key`` instead to take advantage of bucketing."""
        return self.per_key(lambda df: df)

    def per_key(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the bucketed and hot-key rows separately and union the results.

        ``transform`` must not combine rows with different keys.
        """
        return reduce(DataFrame.unionByName, map(transform, self.parts()))

    def rows_with(self, values: Collection) -> DataFrame:
        """Look up the rows for a small set of keys using bucket pruning. Null matches nothing."""
        bucketed_rows, *hot_parts = self.parts()
        key = col(self.key)
        hot_keys = [value for value in values if value in self.hot_values]
        rows = bucketed_rows.where(
            key.isin([value for value in values if value not in hot_keys])
        )
        return rows.union(hot_parts[0].where(key.isin(hot_keys))) if hot_keys else rows

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Like ``rows_with``, but for a materialized DataFrame with any number of distinct keys.

        If there are too many keys for an IN filter, a semi join is used instead. It redistributes
        only the keys, so the bucketed rows are still not shuffled.
        """
        keys_df = keys_df.select(self.key)
        if len(key_rows := keys_df.take(_MOST_LITERAL_KEYS + 1)) <= _MOST_LITERAL_KEYS:
            return self.rows_with([value for (value,) in key_rows])
        hot_keys = keys_df.where(col(self.key).isin(self.hot_values)).collect()
        joined = self.parts()[0].join(keys_df, self.key, "left_semi")
        return self.rows_with([value for (value,) in hot_keys]).unionByName(joined)

    def _register(self) -> str:
        """Register the files as an external catalog table and return its name.

        Spark reads bucketing metadata only from the catalog. Each write is a table partition, and
        one task reads a bucket's files across all partitions.
        """
        *_, latest_dir = self._writes
        table_name = _catalog_name(self.spark, latest_dir)
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({self.schema.toDDL()}, _write int) USING parquet
            PARTITIONED BY (_write)
            CLUSTERED BY (`{self.key}`) SORTED BY (`{"`, `".join(self._layout["order"])}`)
            INTO {self._layout["buckets"]} BUCKETS LOCATION {{location}}""",
            location=latest_dir,
        )
        locations = {
            f"at_{n}": f"{write_dir}/ordinary"
            for n, write_dir in enumerate(self._writes)
        }
        partition_specs = (
            f"PARTITION (_write = {n}) LOCATION {{{param}}}"
            for n, param in enumerate(locations)
        )
        self.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}",
            **locations,
        )
        return table_name


def per_key(
    rows: DataFrame | BucketedTable, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` through ``BucketedTable.per_key``, or directly to a plain DataFrame."""
    return (
        rows.per_key(transform) if isinstance(rows, BucketedTable) else transform(rows)
    )


def as_dataframe(rows: DataFrame | BucketedTable) -> DataFrame:
    """Convert a bucketed table to a DataFrame. A DataFrame is returned unchanged."""
    return per_key(rows, lambda df: df)


def _write(
    rows: DataFrame, path: str, layout: dict, existing_hot_keys: list
) -> tuple[str, list]:
    """Write rows to a new directory under ``path`` and return its name and hot keys."""
    spark = rows.sparkSession
    fs = Files(rows.sparkSession)
    key = layout["order"][0]
    sort_cols = layout["order"]
    buckets = layout["buckets"]
    write_dir = fs.qualified(fs.new_folder(path, "write-"))
    hot_keys = list(
        dict.fromkeys(
            [*existing_hot_keys, *hot_values(rows, col(key), partitions=buckets)]
        )
    )
    is_hot = null_safe_isin(col(key), hot_keys)
    options = {
        "compression": "zstd",
        "parquet.block.size": layout["row_group_bytes"],
        f"parquet.bloom.filter.enabled#{key}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
        # Parquet does not write a Bloom filter for a dictionary-encoded column.
        f"parquet.enable.dictionary#{key}": False,
    }
    if hot_keys:
        hot_rows = rows.where(is_hot).sortWithinPartitions(*sort_cols)
        hot_rows.write.options(**options).parquet(f"{write_dir}/hot")
    bucketed_path = f"{write_dir}/ordinary"
    writer = (
        rows.where(~is_hot)
        .repartition(buckets, key)
        .write.options(path=bucketed_path, **options)
    )
    writer = writer.bucketBy(buckets, key).sortBy(*sort_cols)
    writer.saveAsTable(_catalog_name(spark, bucketed_path), format="parquet")
    return write_dir.rpartition("/")[2], hot_keys


def _estimate_bucket_count(rows: DataFrame) -> int:
    """Estimate the bucket count from both the data size and the row count.

    A single task sorts each bucket, and compressed size alone is a poor predictor of memory use.
    """
    spark = rows.sparkSession
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets_by_size = math.ceil(estimate_size_in_bytes(rows) / _BYTES_PER_BUCKET)
    buckets_by_rows = get_task_count(spark, rows.count())
    return min(
        max_buckets,
        max(buckets_by_size, buckets_by_rows, spark.sparkContext.defaultParallelism),
    )


def _catalog_name(spark: SparkSession, folder: str) -> str:
    return f"{ensure_scratch_database(spark)}.buckets_{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex}"
