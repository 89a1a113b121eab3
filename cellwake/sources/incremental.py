"""Parquet tables that are updated incrementally, one delivery at a time.

A delivery is a named batch of new rows, such as a load or a streaming micro-batch. Applying a
delivery is idempotent, even after a partial failure. All tables except ``ChangeTable`` are plain
partitioned Parquet directories that any reader can use. Concurrent writers to the same table are
not supported.
"""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by
from pyspark.sql.types import StructType

from cellwake.functions.times import epoch_seconds_to_date, day_key
from cellwake.operators.skew import (
    run_clustered_by_key,
    null_safe_isin,
    split_by_candidate_keys,
)
from cellwake.sources.files import Files
from cellwake.sources.schemas import INT, TEXT, columns
from cellwake.sources.targets import FolderTable, Partition, Target


class Partitioning(NamedTuple):
    """A table's partition column and the expression that derives it.

    The column must have low cardinality, such as a calendar date.
    """

    name: str
    value: Column

    def touched_by(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partitions that the rows of ``df`` belong to."""
        return [tuple(row) for row in df.select(self.value).distinct().collect()]

    def within(self, df: DataFrame, partitions: Collection[Partition]) -> DataFrame:
        """Filter ``df`` to the given partitions."""
        return df.where(null_safe_isin(self.value, [value for (value,) in partitions]))

    def added_to(self, schema: StructType) -> StructType:
        """Return ``schema`` with the partition column appended if it is missing."""
        return (
            schema
            if self.name in schema.names
            else columns(schema, **{self.name: TEXT})
        )


def partition_by_day(time_col: str) -> Partitioning:
    """Partition by the date of a string column containing valid timestamps or dates."""
    return Partitioning("day_str", day_key(time_col))


def partition_by_timestamp_date(timestamp_col: str) -> Partitioning:
    """Partition like ``partition_by_day``, using a column of epoch seconds."""
    return Partitioning(
        "day_str", epoch_seconds_to_date(col(timestamp_col)).cast("string")
    )


def null_safe_semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``left_df`` with a matching key in ``right_df``, treating nulls as equal."""
    return _null_safe_join(left_df, right_df, keys, "left_semi")


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``left_df`` with no matching key in ``right_df``, treating nulls as equal."""
    return _null_safe_join(left_df, right_df, keys, "left_anti")


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_condition = F.expr(
        " AND ".join(f"ours.`{key}` <=> theirs.`{key}`" for key in keys)
    )
    return left_df.alias("ours").join(right_df.alias("theirs"), join_condition, how)


class DeliveryLog:
    """An append-only table that stores each delivery in its own partition directories."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
    ):
        self.schema = schema
        self.partitioning = partitioning
        self._derived = dict([partitioning] if partitioning else [])
        storage_schema = columns(
            partitioning.added_to(schema) if partitioning else schema, delivery=TEXT
        )
        self._table = FolderTable(
            spark, path, storage_schema, [*self._derived, "delivery"]
        )

    def add(self, delivery: str, df: DataFrame) -> None:
        """Write a delivery's rows, overwriting any left by a previous attempt."""
        delivery_df = df.withColumns({**self._derived, "delivery": lit(delivery)})
        self._table.replace_partitions(delivery_df)

    def partitions_of(self, delivery: str) -> list[Partition]:
        """Return the partitions containing a delivery's rows, using only directory listings."""
        return [
            partition[:-1] for partition in self._table.folders(self._places(delivery))
        ]

    def partitions_without(
        self, delivery: str, candidates: Collection[Partition]
    ) -> list[Partition]:
        """Return the candidate partitions that contain rows from any other delivery."""
        delivery_paths = set(
            self._table.folders(
                [(*partition, delivery) for partition in candidates]
            ).values()
        )
        fs = Files(self._table.spark)
        return [
            partition
            for partition, folder in self._table.folders(candidates).items()
            if any(
                f"{folder}/{name}" not in delivery_paths for name in fs.names(folder)
            )
        ]

    def rows_of(self, delivery: str) -> DataFrame:
        """Read the rows of one delivery."""
        return self._table.read_partitions(self._places(delivery)).select(
            *self.schema.names
        )

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        without: str | None = None,
    ) -> DataFrame:
        """Read the whole table or the given partitions, optionally excluding one delivery."""
        df = (
            self._table.read()
            if partitions is None
            else self._table.read_partitions(partitions)
        )
        if without is not None:
            df = df.where(col("delivery") != without)
        return df.select(*self.schema.names)

    def near(
        self,
        delivery: str,
        df: DataFrame,
        keys: Sequence[str],
        touched: Collection[Partition],
    ) -> DataFrame:
        """Return other deliveries' rows in ``touched`` partitions that may share a key with ``df``.

        The result includes every match and may include a few false positives. The keys must
        determine a row's partition.
        """
        overlapping_partitions = self.partitions_without(delivery, touched)
        late_df = self.partitioning.within(df, overlapping_partitions)
        return split_by_candidate_keys(
            self.read(overlapping_partitions, without=delivery), late_df, keys
        )[0]

    def _places(self, delivery: str) -> list[Partition]:
        partitions = self._table.partitions() if self.partitioning else [()]
        return [(*partition, delivery) for partition in partitions]


class MergeTable:
    """A keyed table in which each delivery rewrites only the affected partitions.

    New partition contents are computed from the old ones, so an in-place overwrite could not be
    retried after a failure. Instead, they are first written to ``_merge/staged`` and the delivery
    is marked pending. The remaining step, copying the staged rows into place, is idempotent. If it
    is interrupted, the next writer completes it before doing anything else.

    Merged rows are clustered by ``clustered_by``, which is useful for key columns with long values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partitioning: Partitioning,
        clustered_by: str | None = None,
    ):
        self.schema = schema
        self.keys = list(keys)
        self.partitioning = partitioning
        self._clustered_by = clustered_by
        self._values = [name for name in schema.names if name not in keys]
        self._table = FolderTable(
            spark, path, partitioning.added_to(schema), [partitioning.name]
        )
        self._staged = FolderTable(spark, f"{self._table.path}/_merge/staged", schema)
        self._pending = f"{self._table.path}/_merge/pending"
        self._applied = f"{self._table.path}/_merge/applied"
        self._files = Files(spark)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions."""
        df = (
            self._table.read()
            if partitions is None
            else self._table.read_partitions(partitions)
        )
        return df.select(*self.schema.names)

    def read_except(
        self, partitions: Collection[Partition], exclude_df: DataFrame
    ) -> DataFrame:
        """Read partitions, excluding keys in ``exclude_df``. Only possible matches are shuffled."""
        candidates_df, unmatched_df = split_by_candidate_keys(
            self.read(partitions), exclude_df, self.keys
        )
        return unmatched_df.unionByName(
            null_safe_anti_join(candidates_df, exclude_df, self.keys)
        )

    def partitions(self) -> list[Partition]:
        """Return the table's existing partitions."""
        return self._table.partitions()

    def partitions_of(self, delivery: str) -> list[Partition]:
        """Return the partitions rewritten by an applied delivery."""
        manifest = self._files.read_text(f"{self._applied}/{_marker(delivery)}")
        return [(value,) for value in manifest.splitlines()]

    def needs(self, delivery: str) -> bool:
        """Complete any interrupted merge, then return whether ``delivery`` is not yet applied."""
        for marker in self._files.names(self._pending):
            self._publish(marker)
        return not self._files.exists(f"{self._applied}/{_marker(delivery)}")

    def upsert(
        self,
        delivery: str,
        changes_df: DataFrame,
        touched: Collection[Partition] | None = None,
    ) -> None:
        """Update rows whose keys appear in ``changes_df`` and insert rows with new keys."""
        latest_values = {
            name: max_by(name, isnotnull("_is_new")) for name in self._values
        }
        self.accumulate(
            delivery,
            changes_df.withColumn("_is_new", lit(True)),
            latest_values,
            touched,
        )

    def accumulate(
        self,
        delivery: str,
        changes_df: DataFrame,
        aggregates: Mapping[str, Column] | None = None,
        touched: Collection[Partition] | None = None,
    ) -> None:
        """Aggregate each key's existing row with any number of rows from ``changes_df``.

        Value columns are summed unless ``aggregates`` overrides them, for example with a maximum.
        Pass the ``touched`` partitions, if known, to skip the scan that finds them. Existing rows
        that cannot match any change are copied without a shuffle.
        """
        if not self.needs(delivery):
            return
        if touched is None:
            touched = self.partitioning.touched_by(changes_df)
        agg_exprs = {
            **{name: F.sum(name) for name in self._values},
            **(aggregates or {}),
        }

        def aggregate_by_key(df: DataFrame) -> DataFrame:
            agg_columns = (agg_exprs[name].alias(name) for name in self._values)
            return df.groupBy(*self.keys).agg(*agg_columns)

        candidates_df, unmatched_df = split_by_candidate_keys(
            self.read(touched), self._late(changes_df, touched), self.keys
        )
        combined_df = changes_df.unionByName(candidates_df, allowMissingColumns=True)
        cluster_key = self._clustered_by
        merged_df = (
            run_clustered_by_key(combined_df, cluster_key, aggregate_by_key, changes_df)
            if cluster_key
            else aggregate_by_key(combined_df)
        )
        self.rewrite(delivery, touched, merged_df.unionByName(unmatched_df))

    def rewrite(
        self, delivery: str, partitions: Collection[Partition], df: DataFrame
    ) -> None:
        """Apply a delivery by overwriting ``partitions`` with ``df``.

        The caller must check ``needs`` first. ``df`` may also contain rows for new partitions.
        """
        self._staged.replace(df.select(*self.schema.names))
        marker = _marker(delivery)
        manifest = "".join(f"{value}\n" for (value,) in partitions)
        self._files.write_text(f"{self._pending}/{marker}", manifest)
        self._publish(marker)

    def _late(self, df: DataFrame, partitions: Collection[Partition]) -> DataFrame:
        """Filter ``df`` to the subset of ``partitions`` that already exist in the table."""
        return self.partitioning.within(df, self._table.folders(partitions))

    def _publish(self, marker: str) -> None:
        manifest = self._files.read_text(f"{self._pending}/{marker}")
        staged_df = self._staged.read().withColumn(*self.partitioning)
        self._table.replace_partitions(
            staged_df, [(value,) for value in manifest.splitlines()]
        )
        self._files.rename(f"{self._pending}/{marker}", f"{self._applied}/{marker}")


class ChangeTable:
    """A keyed merge-on-read table for deliveries whose keys are spread across the whole table.

    As in an LSM tree, each delivery writes one run with one row per key. ``combine`` aggregates
    runs to one row per key, each with the ``delivery_no`` of its latest change. Every eighth run in
    a level is compacted with the previous seven into one run at the next level, so read and write
    amplification grow only logarithmically with the number of deliveries.

    The active runs are determined solely by the base-8 digits of the delivery count. A new run is
    written to an inactive directory and then committed by a single marker file.
    """

    _RUNS_PER_LEVEL = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        combine: Mapping[str, Column],
    ):
        self.schema = schema
        self._keys = list(keys)
        self._combine = [expr.alias(name) for name, expr in combine.items()]
        self._runs = FolderTable(
            spark, path, columns(schema, delivery_no=INT, run=TEXT), ["run"]
        )
        self._applied = f"{self._runs.path}/_applied"
        self._files = Files(spark)

    def needs(self, delivery: str) -> bool:
        """Return whether ``delivery`` is not yet applied."""
        return not self._files.exists(f"{self._applied}/{_marker(delivery)}")

    def add(self, delivery: str, changes_df: DataFrame) -> None:
        """Write a delivery with any number of changes per key. Skip it if already applied."""
        if not self.needs(delivery):
            return
        delivery_no = self._deliveries() + 1
        runs_before = self._counting_runs(delivery_no - 1)
        runs_after = self._counting_runs(delivery_no)
        [(run,)] = runs_after - runs_before
        df = changes_df.select(*self.schema.names).withColumn(
            "delivery_no", lit(delivery_no)
        )
        df = df.unionByName(
            self._runs.read_partitions(runs_before - runs_after).drop("run")
        )
        self._runs.replace_partitions(
            self._combined(df).withColumn("run", lit(run)), [(run,)]
        )
        self._files.write_text(f"{self._applied}/{_marker(delivery)}", "")

    def read(self, before_latest: bool = False) -> DataFrame:
        """Return one merged row per key.

        Set ``before_latest`` to read the snapshot preceding the latest delivery, which remains
        available until the next delivery starts.
        """
        active_runs = self._counting_runs(self._deliveries() - before_latest)
        return self._combined(self._runs.read_partitions(active_runs)).select(
            *self.schema.names
        )

    def _deliveries(self) -> int:
        return len(self._files.names(self._applied))

    def _combined(self, df: DataFrame) -> DataFrame:
        latest_delivery_no = F.max("delivery_no").alias("delivery_no")
        return df.groupBy(*self._keys).agg(*self._combine, latest_delivery_no)

    def _counting_runs(self, delivery_count: int) -> set[Partition]:
        runs, level = set(), 0
        while delivery_count > 0:
            delivery_count, run_count = divmod(delivery_count, self._RUNS_PER_LEVEL)
            runs |= {(f"{level}-{slot}",) for slot in range(run_count)}
            level += 1
        return runs


def rewrite_table(
    target: Target, staging_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Overwrite a table with the result of ``transform``, without losing data if interrupted.

    The new rows are staged in ``staging_dir``, which must be the same for every run on this table.
    Each run first publishes any pending rows left there by an interrupted run.
    """
    fs = Files(target.spark)
    pending_marker = f"{staging_dir}/pending"

    def publish() -> None:
        target.replace(FolderTable.existing(target.spark, f"{staging_dir}/rows").read())
        fs.rename(pending_marker, f"{staging_dir}/published/{uuid.uuid4().hex}")

    if fs.exists(pending_marker):
        publish()
    staging_table = FolderTable(target.spark, f"{staging_dir}/rows", target.schema)
    staging_table.replace(transform(target.read()).select(*target.schema.names))
    fs.write_text(pending_marker, "")
    publish()


def _marker(delivery: str) -> str:
    return f"delivery-{quote(delivery, safe='')}"
