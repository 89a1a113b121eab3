"""Subscriber erasure from stored tables, with an audit report of erased and retained rows."""

import json
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import batched, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    ifnull,
    lit,
    trim,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from cellwake.functions.collation import lower_ascii
from cellwake.functions.numbers import null_to_zero
from cellwake.functions.text import empty_to_null
from cellwake.operators.skew import filter_by_membership
from cellwake.sources.files import Files
from cellwake.sources.schemas import BIGINT, TEXT, TEXT_LIST, columns
from cellwake.sources.targets import FolderTable, Partition

_SUBSCRIBER_KEY_COL = "_subscriber"
_STAGING_PREFIX = "kept-"
_ERASURE_STATS_SCHEMA = columns(
    datelabel=TEXT,
    erased_rows=BIGINT,
    erased_subscribers=BIGINT,
    partitions=ArrayType(TEXT_LIST),
)
_COUNT_COLUMNS = ("erased_rows", "erased_subscribers", "kept_rows", "kept_subscribers")


class ErasureRequest:
    """A resumable request to erase subscribers from named Parquet tables with an ``mdn`` column.

    Key matching ignores leading and trailing spaces and ASCII case; null and blank keys never
    match. Only partitions containing a requested subscriber are rewritten, and all other rows are
    preserved. Concurrent writes to the tables are not allowed.

    The ``progress`` directory is exclusive to this request and never retains requested keys or
    erased rows. Each table's erasure counts are saved there before any deletion. Retained rows are
    then staged there in batches of partitions and overwrite the originals, which is idempotent.
    """

    def __init__(
        self,
        tables: Mapping[str, FolderTable],
        progress: str,
        partitions_per_step: int = 32,
    ):
        self.tables = dict(tables)
        self.progress = progress
        self._partitions_per_step = partitions_per_step
        self._spark = next(iter(tables.values())).spark
        self._files = Files(self._spark)

    def run(self, keys: DataFrame, max_steps: int | None = None) -> None:
        """Erase the subscribers in the first column of ``keys``. Run again to resume.

        ``max_steps`` limits the steps in this run. Rerunning a completed erasure modifies no table.
        """
        keys_dir = self._files.new_folder(self.progress, "keys-")
        try:
            keys_table = FolderTable(
                self._spark, keys_dir, columns(**{_SUBSCRIBER_KEY_COL: TEXT})
            )
            keys_table.append(
                keys.select(_normalise_mdn(keys[0]).alias(_SUBSCRIBER_KEY_COL))
                .dropna()
                .distinct()
            )
            self._require_same_list(keys_table.read())
            for name, marker, partitions in islice(
                self._open_steps(keys_table.read()), max_steps
            ):
                self._rewrite(name, marker, partitions, keys_table.read())
        finally:
            self._files.discard(keys_dir)

    def report(self) -> DataFrame:
        """Return erased and remaining row and subscriber counts per table and ``datelabel``."""
        table_reports = []
        for name, table in self.tables.items():
            retained = _with_subscriber_key(table.read()).groupBy(_datelabel(table))
            retained = retained.agg(
                count("*"), count_distinct(_SUBSCRIBER_KEY_COL)
            ).toDF("datelabel", *_COUNT_COLUMNS[2:])
            combined = retained.unionByName(
                self._erased(name).read(), allowMissingColumns=True
            )
            table_reports.append(combined.withColumn("table_name", lit(name)))
        by_table_date = reduce(DataFrame.union, table_reports).groupBy(
            "table_name", "datelabel"
        )
        return by_table_date.agg(
            *(null_to_zero(F.sum(column)).alias(column) for column in _COUNT_COLUMNS)
        )

    def leftovers(self) -> list[str]:
        """List temporary paths left by interrupted runs and writers. This job deletes only its own."""
        prefixes_by_dir = {self.progress: ("keys-", _STAGING_PREFIX)}
        prefixes_by_dir |= {
            table.path: ("_temporary", ".spark-staging")
            for table in self.tables.values()
        }
        return [
            f"{directory}/{name}"
            for directory, prefixes in prefixes_by_dir.items()
            for name in self._files.names(directory, hidden=True)
            if name.startswith(prefixes)
        ]

    def _require_same_list(self, erasure_keys: DataFrame) -> None:
        checksum_path = f"{self.progress}/checksum"
        checksum = str(
            erasure_keys.agg(bit_xor(xxhash64(_SUBSCRIBER_KEY_COL))).first()[0]
        )
        if not self._files.exists(checksum_path):
            self._files.write_text(checksum_path, checksum)
        elif self._files.read_text(checksum_path) != checksum:
            raise ValueError(f"{self.progress} belongs to another list of subscribers")

    def _open_steps(
        self, erasure_keys: DataFrame
    ) -> Iterator[tuple[str, str, list[Partition]]]:
        """Yield the table name, marker path and partitions of each pending step."""
        for name in self.tables:
            plan_path = f"{self.progress}/tables/{name}/plan"
            if not self._files.exists(plan_path):
                steps = batched(
                    self._count_erased(name, erasure_keys), self._partitions_per_step
                )
                self._files.write_text(plan_path, json.dumps(list(steps)))
            for step_index, partitions in enumerate(
                json.loads(self._files.read_text(plan_path))
            ):
                if not self._files.exists(f"{plan_path}-{step_index}-done"):
                    yield name, f"{plan_path}-{step_index}", [
                        tuple(values) for values in partitions
                    ]

    def _count_erased(self, name: str, erasure_keys: DataFrame) -> list[list[str]]:
        """Save a table's erasure counts before deletion and return the affected partitions."""
        table = self.tables[name]
        stats_table = self._erased(name)
        partition_values = array(
            *(ifnull(column, lit("")) for column in table.partition_by)
        )
        # Pre-aggregate so each key is joined once per partition rather than once per row.
        partition_cols = [
            column
            for column in table.partition_by
            if column not in ("mdn", "datelabel")
        ]
        grouped = table.read().groupBy("mdn", _datelabel(table), *partition_cols)
        matched = _with_subscriber_key(grouped.agg(count("*").alias("_rows"))).join(
            erasure_keys, _SUBSCRIBER_KEY_COL
        )
        agg_exprs = (
            F.sum("_rows"),
            count_distinct(_SUBSCRIBER_KEY_COL),
            collect_set(partition_values),
        )
        stats_table.replace(matched.groupBy("datelabel").agg(*agg_exprs))
        affected_partitions = (
            stats_table.read().select(explode("partitions")).distinct()
        )
        return sorted(values for (values,) in affected_partitions.collect())

    def _rewrite(
        self,
        name: str,
        marker: str,
        partitions: list[Partition],
        erasure_keys: DataFrame,
    ) -> None:
        table, fs = self.tables[name], self._files
        if not fs.exists(marker):
            staging_dir = fs.new_folder(self.progress, _STAGING_PREFIX)
            self._stage(table.read_partitions(partitions), erasure_keys, staging_dir)
            fs.write_text(marker, staging_dir.rpartition("/")[2])
        staging_dir = f"{self.progress}/{fs.read_text(marker)}"
        retained = self._spark.read.schema(table.schema).parquet(staging_dir)
        if table.partition_by:
            table.replace_partitions(retained, listed=partitions)
        else:
            table.replace(retained)
        fs.rename(marker, f"{marker}-done")
        for entry in fs.names(self.progress):
            if entry.startswith(_STAGING_PREFIX):
                fs.discard(f"{self.progress}/{entry}")

    def _stage(self, df: DataFrame, erasure_keys: DataFrame, staging_dir: str) -> None:
        """Anti-join ``df`` against ``erasure_keys`` and write the result to ``staging_dir``."""
        keys_dir = self._files.new_folder(self.progress, "keys-")

        def materialize_keys(keys: DataFrame) -> DataFrame:
            keys_table = FolderTable(self._spark, keys_dir, keys.schema)
            keys_table.append(keys)
            return keys_table.read()

        try:
            retained = filter_by_membership(
                _with_subscriber_key(df),
                erasure_keys,
                [_SUBSCRIBER_KEY_COL],
                "left_anti",
                materialize_keys,
            )
            FolderTable(self._spark, staging_dir, df.schema).append(
                retained.drop(_SUBSCRIBER_KEY_COL)
            )
        finally:
            self._files.discard(keys_dir)

    def _erased(self, name: str) -> FolderTable:
        return FolderTable(
            self._spark, f"{self.progress}/tables/{name}/erased", _ERASURE_STATS_SCHEMA
        )


def _normalise_mdn(mdn: Column) -> Column:
    return empty_to_null(lower_ascii(trim(mdn)))


def _with_subscriber_key(df: DataFrame) -> DataFrame:
    return df.withColumn(_SUBSCRIBER_KEY_COL, _normalise_mdn(col("mdn")))


def _datelabel(table: FolderTable) -> Column:
    label = col("datelabel") if "datelabel" in table.schema.names else lit(None)
    return label.cast("string").alias("datelabel")
