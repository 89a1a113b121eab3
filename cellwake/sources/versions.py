"""A versioned Parquet table with atomic commits.

Rows are staged in a new directory that is invisible to readers. A small marker file then commits
the next version by listing its directories, so readers see either the old or the new snapshot even
if a writer fails midway. Committed directories are immutable, so earlier versions can be retained,
read and restored without copying data.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cellwake.sources.files import Files, literal_path
from cellwake.sources.incremental import null_safe_anti_join
from cellwake.sources.schemas import TEXT, columns, merge_schemas
from cellwake.sources.targets import (
    FolderTable,
    Target,
    conform_by_name,
    create_local_dataframe,
)

_VERSION_MARKERS_DIR = "_versions"
_BATCH = "_batch"


class VersionError(Exception):
    """A version does not exist any more or yet, or another writer came in between."""


class Part(NamedTuple):
    """The directory for one partition of one write. Supersedes older rows with matching ``keys``."""

    folder: str
    partition: str
    rows: int
    files: int
    size: int
    is_packed: bool = False
    keys: Sequence[str] = ()


@dataclass(frozen=True)
class Version:
    """Version metadata stored in a marker file. Version 0 is the empty table and has no marker."""

    number: int
    change: str
    schema: StructType
    partition_by: str | None
    parts: Sequence[Part] = ()
    deliveries: Sequence[str] = ()

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize a version from the output of ``to_json``."""
        fields = json.loads(text)
        parts = [Part(**part) for part in fields["parts"]]
        return cls(
            **fields | {"schema": StructType.fromJson(fields["schema"]), "parts": parts}
        )

    def to_json(self) -> str:
        """Serialize this version to JSON for its marker file."""
        parts = [part._asdict() for part in self.parts]
        return json.dumps(
            vars(self) | {"schema": self.schema.jsonValue(), "parts": parts}
        )


class VersionedTable(Target):
    """A table with version history that supports concurrent readers and a single writer.

    ``schema`` and ``partition_by`` (a string column) apply only to new tables; existing tables use
    their stored metadata. As in any Parquet directory, an empty partition value is read as null.
    Writes with a ``delivery`` ID are idempotent: a delivery that is already committed is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._empty = schema and Version(0, "create", columns(schema), partition_by)
        self._data = f"{self.path}/data"
        self._files = Files(spark)

    @staticmethod
    def exists_at(spark: SparkSession, path: str) -> bool:
        """Return whether a versioned table exists at ``path``."""
        return Files(spark).exists(f"{path}/{_VERSION_MARKERS_DIR}")

    @property
    def schema(self) -> StructType:
        """The schema of the current version."""
        return self.version().schema

    def numbers(self) -> list[int]:
        """List the committed version numbers in ascending order."""
        return [
            int(name.split(".")[0])
            for name in self._files.names(f"{self.path}/{_VERSION_MARKERS_DIR}")
        ]

    def version(self, version_number: int | None = None) -> Version:
        """Return the metadata of a committed version, defaulting to the current one."""
        if version_number is None:
            version_number = max(self.numbers(), default=0)
        if version_number == 0 and self._empty:
            return self._empty
        if not self._files.exists(self._marker(version_number)):
            raise VersionError(f"{self.path} has no version {version_number}")
        return Version.from_json(self._files.read_text(self._marker(version_number)))

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read a snapshot using that version's schema. Later commits do not affect the result."""
        version = self.version(version_number)
        df = self.read_parts([], version.schema)
        for _, group in groupby(
            version.parts, lambda part: part.folder if part.keys else None
        ):
            first, *rest = group
            newer_df = self.read_parts([first, *rest], version.schema)
            df = (
                null_safe_anti_join(df, newer_df, first.keys) if first.keys else df
            ).union(newer_df)
        return df

    def read_parts(self, parts: Collection[Part], schema: StructType) -> DataFrame:
        """Read the given parts. Columns added after a part was written are read as null."""
        if not parts:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        paths = (literal_path(f"{self._data}/{part.folder}") for part in parts)
        return reader.parquet(*paths).select(*schema.names)

    def append(
        self,
        rows: DataFrame,
        add_columns: bool = False,
        delivery: str | None = None,
        batch: Column | None = None,
    ) -> None:
        """Append rows in a single commit, which also evolves the schema if ``add_columns`` is set.

        In a partitioned table, rows with different ``batch`` values are written to separate files.
        """
        if not self.holds(delivery):
            schema = (
                merge_schemas(self.schema, rows.schema) if add_columns else self.schema
            )
            self.publish(
                "append", self.stage(rows, schema, batch), (), schema, delivery
            )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], delivery: str | None = None
    ) -> None:
        """Upsert ``rows``, replacing all existing rows that match on ``keys`` (null-safe).

        Uses merge-on-read: only ``rows`` are written, and readers merge them with older data.
        Overwrite the table with its own contents to compact the accumulated upserts.
        """
        if self.version().partition_by:
            raise ValueError("a partitioned table takes no upserts")
        if not self.holds(delivery):
            parts = [
                part._replace(keys=list(keys)) for part in self.stage(rows, self.schema)
            ]
            self.publish("upsert", parts, delivery=delivery)

    def roll_back(self, version_number: int) -> None:
        """Restore an earlier version's data and schema with a new, metadata-only commit."""
        target = self.version(version_number)
        if not all(
            self._files.exists(f"{self._data}/{part.folder}") for part in target.parts
        ):
            raise VersionError(f"the files of version {version_number} have been swept")
        self._mark(
            replace(
                target,
                number=self.version().number + 1,
                change=f"back to {version_number}",
            )
        )

    def holds(self, delivery: str | None) -> bool:
        """Return whether the current version already includes ``delivery``."""
        return delivery in self.version().deliveries

    def stage(
        self, rows: DataFrame, schema: StructType, batch: Column | None = None
    ) -> list[Part]:
        """Write rows to new, uncommitted directories without shuffling."""
        path = self._files.new_folder(self._data, "write=")
        partition_col = self.version().partition_by
        rows = conform_by_name(rows, schema)
        partition_by = [partition_col, _BATCH] if partition_col else []
        if partition_col:
            rows = rows.withColumn(_BATCH, lit("all") if batch is None else batch)
            schema = columns(schema, **{_BATCH: TEXT})
        staging_table = FolderTable(self.spark, path, schema, partition_by)
        staging_table.append(rows)

        partition_stats = (
            staging_table.read().groupBy(*partition_by[:1]).count().fillna("").collect()
        )
        row_counts = {
            tuple(partition): count for *partition, count in partition_stats if count
        }
        return [
            Part(
                folder.removeprefix(f"{self._data}/"),
                "".join(partition),
                row_counts[partition],
                *self._files.usage(folder),
            )
            for partition, folder in staging_table.folders(row_counts).items()
        ]

    def publish(
        self,
        operation: str,
        added: Collection[Part] = (),
        removed: Collection[Part] = (),
        schema: StructType | None = None,
        delivery: str | None = None,
    ) -> None:
        """Commit the next version. All ``removed`` parts must still be in the current version."""
        current = self.version()
        removed_folders = {part.folder for part in removed}
        retained_parts = [
            part for part in current.parts if part.folder not in removed_folders
        ]
        if len(retained_parts) + len(removed_folders) != len(current.parts):
            raise VersionError(
                f"another writer has changed {self.path} in the meantime"
            )
        schema = merge_schemas(current.schema, schema or current.schema)
        deliveries = [*current.deliveries, *([] if delivery is None else [delivery])]
        parts = [*retained_parts, *added]
        version_number = current.number + 1
        self._mark(
            Version(
                version_number,
                operation,
                schema,
                current.partition_by,
                parts,
                deliveries,
            )
        )

    def sweep(self, keep: int | None = None) -> list[str]:
        """Vacuum incomplete writes and directories not referenced by the last ``keep`` versions.

        All versions are retained by default. Only directories written by this process are deleted;
        the remaining unreferenced paths are returned for a storage administrator to clean up.
        """
        if keep is not None and keep < 1:
            raise ValueError("the current version must be kept")
        versions = map(self.version, self.numbers()[-(keep or 0) :])
        referenced = {part.folder for version in versions for part in version.parts}
        referenced_writes, candidates = {
            folder.split("/")[0] for folder in referenced
        }, []
        for write_dir in self._files.names(self._data):
            if write_dir not in referenced_writes:
                candidates.append(write_dir)
            elif write_dir not in referenced:
                candidates += (
                    f"{write_dir}/{name}"
                    for name in self._files.names(f"{self._data}/{write_dir}")
                )
        paths = (
            f"{self._data}/{folder}"
            for folder in candidates
            if folder not in referenced
        )
        return [path for path in paths if not self._files.discard(path)]

    def _write(self, rows: DataFrame, mode: str) -> None:
        removed = self.version().parts if mode == "overwrite" else ()
        self.publish(mode, self.stage(rows, self.schema), removed)

    def _widen(self, schema: StructType) -> None:
        self.publish("add columns", schema=schema)

    def _mark(self, version: Version) -> None:
        if self._files.exists(marker_path := self._marker(version.number)):
            raise VersionError(f"another writer has published version {version.number}")
        self._files.write_text(marker_path, version.to_json())

    def _marker(self, version_number: int) -> str:
        return f"{self.path}/{_VERSION_MARKERS_DIR}/{version_number:010}.json"
