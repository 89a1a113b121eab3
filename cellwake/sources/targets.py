"""Write targets for jobs: Parquet directories, catalog tables and JDBC tables."""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import nullcontext
from functools import cached_property
from itertools import pairwise
from typing import Self
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from cellwake.sizing import limit_task_size
from cellwake.sources.files import COMPACT_PARQUET_OPTIONS, Files, literal_path
from cellwake.sources.schemas import TEXT, columns, merge_schemas
from cellwake.workspace import scratch_folder

Partition = tuple[str, ...]

SCRATCH_DATABASE = "cellwake_scratch"

# Directory name Spark uses for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Stores the evolved schema after columns are added, since there may be no data file with all of them.
_SCHEMA_EVOLUTION_DIR = "_columns"


def conform_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to ``schema`` by case-insensitive name and cast them to its types.

    Missing columns are filled with nulls. Extra columns raise ``ValueError``, because dropping
    them would lose data.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    if extra_columns := source_fields.keys() - {name.lower() for name in schema.names}:
        raise ValueError(f"the target has no column for {sorted(extra_columns)}")

    def conform_column(field: StructField) -> Column:
        source = source_fields.get(field.name.lower())
        value = lit(None) if source is None else df[source.name]
        type_matches = source is not None and source.dataType == field.dataType
        return value if type_matches else value.cast(field.dataType)

    return df.select(*map(conform_column, schema)).toDF(*schema.names)


def conform_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to ``schema`` by position and cast them to its types."""
    if len(df.columns) != len(schema):
        raise ValueError(f"the target has {len(schema)} columns, not {len(df.columns)}")
    return conform_by_name(df.toDF(*schema.names), schema)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python tuples, using Arrow to avoid Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def ensure_scratch_database(spark: SparkSession) -> str:
    """Create the catalog database for scratch tables if it does not exist, and return its name."""
    create_sql = (
        f"CREATE DATABASE IF NOT EXISTS {SCRATCH_DATABASE} LOCATION {{location}}"
    )
    spark.sql(create_sql, location=scratch_folder(spark, "database"))
    return SCRATCH_DATABASE


class Target(ABC):
    """Base class for target tables. Incoming data is conformed to the table schema on write."""

    spark: SparkSession

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    @abstractmethod
    def _write(self, rows: DataFrame, mode: str) -> None:
        """Write rows that already conform to the table schema."""

    @abstractmethod
    def _widen(self, schema: StructType) -> None:
        """Evolve the table to ``schema``, which appends new columns to the existing ones."""

    @cached_property
    def schema(self) -> StructType:
        """The table schema."""
        return self.read().schema

    def add_columns(self, schema: StructType) -> None:
        """Add any columns in ``schema`` that the table lacks. Existing columns keep their types.

        No data is rewritten: old and new files are read together, with nulls for missing columns.
        """
        if (merged_schema := merge_schemas(self.schema, schema)) != self.schema:
            self._widen(merged_schema)

    def append(self, rows: DataFrame, add_columns: bool = False) -> None:
        """Append rows without deduplicating, matching columns by name."""
        if add_columns:
            self.add_columns(rows.schema)
        self._write(conform_by_name(rows, self.schema), "append")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table, matching columns by position."""
        self._write(conform_by_position(rows, self.schema), "overwrite")


class FolderTable(Target):
    """A table backed by a Parquet directory. A missing directory reads as an empty table.

    Writes do not shuffle, so a large partition is written in parallel by every task holding its
    rows. Each task writes one file per partition it has rows for, so repartition data that is
    scattered across many partitions first to avoid small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._files = Files(spark)

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table, inferring its schema and partition columns from the directory."""
        fs, folder, partition_by = Files(spark), path, []
        while subfolders := [name for name in fs.names(folder) if "=" in name]:
            partition_by.append(subfolders[0].split("=")[0])
            folder = f"{folder}/{subfolders[0]}"
        if schema_files := fs.names(f"{path}/{_SCHEMA_EVOLUTION_DIR}"):
            schema_json = fs.read_text(
                f"{path}/{_SCHEMA_EVOLUTION_DIR}/{schema_files[-1]}"
            )
            return cls(
                spark, path, StructType.fromJson(json.loads(schema_json)), partition_by
            )
        # Treat partition values as strings; otherwise a load partition 06 would be written as 6.
        file_schema = spark.read.parquet(literal_path(folder)).schema
        schema = columns(file_schema, **dict.fromkeys(partition_by, TEXT))
        return cls(spark, path, schema, partition_by)

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> Self:
        """Create an empty table in the session's shared scratch directory."""
        return cls(spark, scratch_folder(spark, name), schema, partition_by)

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return self._files.exists(self.path)

    def read(self) -> DataFrame:
        return self._scan([self.path] if self.exists() else [])

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions without listing files in any others.

        Each partition is a tuple of values for one or more leading partition columns.
        """
        return self._scan(self.folders(partitions).values())

    def partitions(self) -> list[Partition]:
        """List the existing top-level partitions."""
        return [(value,) for value in self._subfolders(self.path)]

    def folders(self, partitions: Collection[Partition]) -> dict[Partition, str]:
        """Map each of ``partitions`` to its path, omitting those that do not exist."""
        paths: dict[Partition, str] = {(): self.path} if partitions else {}
        for depth in range(1, max(map(len, partitions), default=0) + 1):
            prefixes = {tuple(partition[:depth]) for partition in partitions}
            paths = {
                (*parent, value): subfolder
                for parent, folder in paths.items()
                for value, subfolder in self._subfolders(folder).items()
                if (*parent, value) in prefixes
            }
        return paths

    def replace_partitions(
        self, rows: DataFrame, listed: Collection[Partition] = ()
    ) -> None:
        """Write ``rows`` idempotently using dynamic partition overwrite.

        Partitions in ``listed`` that receive no rows are emptied. All others are left unchanged.
        """
        files_before = {
            path: self._files.names(path) for path in self.folders(listed).values()
        }
        self._write(
            conform_by_name(rows, self.schema), "overwrite", overwrite="dynamic"
        )
        for folder, file_names in files_before.items():
            if self._files.names(folder) == file_names:
                empty_df = create_local_dataframe(self.spark, [], self.schema).drop(
                    *self.partition_by
                )
                empty_df.write.parquet(folder, mode="overwrite")

    def _write(self, rows: DataFrame, mode: str, overwrite: str = "static") -> None:
        writer = rows.write.partitionBy(*self.partition_by).options(
            **COMPACT_PARQUET_OPTIONS
        )
        # Limit task size for partitioned writes, since each task first sorts its rows by partition.
        with limit_task_size(rows.sparkSession) if self.partition_by else nullcontext():
            writer.option("partitionOverwriteMode", overwrite).parquet(
                self.path, mode=mode
            )

    def _widen(self, schema: StructType) -> None:
        self._files.write_text(
            f"{self.path}/{_SCHEMA_EVOLUTION_DIR}/{len(schema):05}.json", schema.json()
        )
        self.schema = schema

    def _scan(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        if self.partition_by:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(literal_path, paths)).select(*self.schema.names)

    def _subfolders(self, folder: str) -> dict[str, str]:
        dirs_by_value = {
            name.split("=", 1)[1]: name
            for name in self._files.names(folder)
            if "=" in name
        }
        return {
            (
                "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
            ): f"{folder}/{name}"
            for value, name in dirs_by_value.items()
        }


class CatalogTable(Target):
    """An existing table in Spark's catalog, named ``table`` or ``database.table``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    @classmethod
    def scratch(cls, spark: SparkSession, table: str, schema: StructType) -> Self:
        """Create an empty table in the scratch database, stored in the shared scratch directory."""
        name = f"{ensure_scratch_database(spark)}.{table}_{uuid.uuid4().hex}"
        empty_df = create_local_dataframe(spark, [], schema)
        empty_df.write.saveAsTable(
            name, format="parquet", path=scratch_folder(spark, table)
        )
        return cls(spark, name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _write(self, rows: DataFrame, mode: str) -> None:
        rows.write.insertInto(self.name, overwrite=mode == "overwrite")

    def _widen(self, schema: StructType) -> None:
        columns_ddl = schema[len(self.schema) :].toDDL()
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({columns_ddl})",
            {"name": self.name},
        )
        self.schema = self.read().schema


class DatabaseTable(Target):
    """An existing table in a relational database, accessed over JDBC.

    ``options`` are passed through to Spark's JDBC source: credentials, ``batchsize``,
    ``numPartitions`` (the maximum number of connections) and so on. ``column_names`` maps
    DataFrame column names to database column names where they differ. ``predicates`` are
    SQL conditions that partition the read across tasks; every row must match exactly one.

    Each task commits independently, so a failed append can leave a partial write.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        options: Mapping[str, str] | None = None,
        column_names: Mapping[str, str] | None = None,
        predicates: Sequence[str] = (),
    ):
        self.spark = spark
        self.url = url
        self.table = table
        self.options = {"batchsize": "10000", "fetchsize": "10000", **(options or {})}
        self.column_names = dict(column_names or {})
        self.predicates = list(predicates)

    def read(self) -> DataFrame:
        df = self.spark.read.jdbc(
            self.url,
            self.table,
            predicates=self.predicates or None,
            properties=self.options,
        )
        return df.withColumnsRenamed(
            {db_name: df_name for df_name, db_name in self.column_names.items()}
        )

    def append(self, rows: DataFrame, add_columns: bool = False) -> None:
        """Append rows, matching columns by name. Omitted columns use the database defaults."""
        if add_columns:
            self.add_columns(rows.schema)
        input_columns = {name.lower() for name in rows.columns}
        insert_schema = StructType(
            [field for field in self.schema if field.name.lower() in input_columns]
        )
        self._write(conform_by_name(rows, insert_schema), "append")

    def _write(self, rows: DataFrame, mode: str) -> None:
        writer = rows.withColumnsRenamed(self.column_names).write.option(
            "truncate", True
        )
        writer.jdbc(self.url, self.table, mode=mode, properties=self.options)

    def _widen(self, schema: StructType) -> None:
        new_columns = schema.names[len(self.schema) :]
        raise ValueError(
            f"add {new_columns} to {self.table} in the database, which owns its types"
        )


def build_range_predicates(expression: str, boundaries: Sequence[str]) -> list[str]:
    """Build JDBC ``predicates`` that range-partition a string column at ascending boundaries."""
    quoted = ["'" + boundary.replace("'", "''") + "'" for boundary in boundaries]
    return [
        f"{expression} IS NULL OR {expression} < {quoted[0]}",
        *(
            f"{expression} >= {low} AND {expression} < {high}"
            for low, high in pairwise(quoted)
        ),
        f"{expression} >= {quoted[-1]}",
    ]


def store(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a new table in the shared scratch directory and read it back."""
    table = FolderTable.scratch(df.sparkSession, name, df.schema, partition_by)
    table.replace(df)
    return table.read()
