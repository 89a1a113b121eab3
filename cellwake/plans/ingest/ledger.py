"""Resumable folder ingestion that loads each file exactly once, even if interrupted."""

from collections.abc import Iterator, Mapping
from itertools import batched, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cellwake.plans.ingest.loads import LoadError
from cellwake.sources.delimited import (
    REJECTS_SCHEMA,
    Layout,
    accepted_rows,
    list_files,
    read_records,
    rejected_rows,
)
from cellwake.sources.schemas import BIGINT, TEXT, columns
from cellwake.sources.targets import FolderTable, create_local_dataframe

LEDGER_SCHEMA = columns(file_name=TEXT, records=BIGINT)


class ResumableLoad:
    """A resumable load into one feed's ``rows``, ``rejects`` and ``ledger`` tables in ``folder``.

    Rows and rejects are partitioned by file, and a file is committed to the ledger only after both
    are written. A file missing from the ledger is reloaded, overwriting any partial output from an
    earlier run.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        rows_schema = columns(layout.schema, file_name=TEXT)
        self.rows = FolderTable(spark, f"{folder}/rows", rows_schema, ["file_name"])
        self.rejects = FolderTable(
            spark, f"{folder}/rejects", REJECTS_SCHEMA, ["file_name"]
        )
        self.ledger = FolderTable(spark, f"{folder}/ledger", LEDGER_SCHEMA)

    def run(
        self, source: str, max_files: int | None = None, files_per_step: int = 1000
    ) -> int:
        """Load pending files from the ``source`` folder and return the number of files loaded.

        Files in a batch are loaded in parallel, and an interruption loses at most one batch of
        work. Files beyond ``max_files`` are left for a later run.
        """
        loaded_count = 0
        pending_files = self._unfinished(source, files_per_step)
        for batch in batched(islice(pending_files, max_files), files_per_step):
            self._load(dict(batch))
            loaded_count += len(batch)
        return loaded_count

    def account(self) -> DataFrame:
        """Return each committed file's record count and its actual loaded and rejected counts."""
        counts_df = _with_row_counts(self.ledger.read(), self.rows.read(), "loaded")
        return _with_row_counts(counts_df, self.rejects.read(), "rejected")

    def _unfinished(self, source: str, page_size: int) -> Iterator[tuple[str, str]]:
        """Yield the name and path of each file not in the ledger, one listing page at a time."""
        for page in map(dict, batched(list_files(self.spark, source), page_size)):
            files_df = create_local_dataframe(
                self.spark, zip(page), columns(file_name=TEXT)
            )
            for (name,) in sorted(
                files_df.join(self.ledger.read(), "file_name", "anti").collect()
            ):
                yield name, page[name]

    def _load(self, paths: Mapping[str, str]) -> None:
        records = read_records(self.spark, list(paths.values()), self.layout)
        record_counts = dict(records.groupBy("file_name").count().take(len(paths) + 1))
        # Files in different subfolders can share a name and would overwrite the same partition.
        if nested_files := record_counts.keys() - paths.keys():
            raise LoadError(
                f"{min(nested_files)} lies in a subfolder, which the ledger cannot track"
            )
        self.rejects.replace_partitions(rejected_rows(records, self.layout))
        self.rows.replace_partitions(accepted_rows(records, self.layout))
        ledger_entries = ((name, record_counts.get(name, 0)) for name in paths)
        self.ledger.append(
            create_local_dataframe(self.spark, ledger_entries, LEDGER_SCHEMA).coalesce(
                1
            )
        )


def _with_row_counts(
    files_df: DataFrame, records: DataFrame, count_col: str
) -> DataFrame:
    counts_df = records.groupBy("file_name").agg(count("*").alias(count_col))
    return files_df.join(counts_df, "file_name", "left").fillna({count_col: 0})
