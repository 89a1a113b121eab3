"""Load delimited files into existing tables, and transfer tables by export and reload."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, sort_array, when
from pyspark.sql.types import IntegralType

from cellwake.functions.numbers import null_to_zero
from cellwake.sources.delimited import (
    Layout,
    accepted_rows,
    export_rows,
    is_rejected,
    read_records,
    rejected_rows,
    split_records,
)
from cellwake.sources.inbox import inbox_records
from cellwake.sources.targets import Target
from cellwake.workspace import materialize


class LoadError(Exception):
    """Raised when a load would lose or has lost data."""


class LoadTotals(NamedTuple):
    """A load's non-empty, accepted and rejected record counts, and the files with rejects."""

    records: int
    accepted: int
    rejected: int
    faulty_files: list[str]


def load_files(
    spark: SparkSession,
    path: str,
    layout: Layout,
    target: Target,
    rejects: Target | None = None,
    add_columns: bool = False,
) -> LoadTotals:
    """Append the records of a file, or of all files in a folder, to an existing table.

    Fields are matched to target columns by name and validated against their types. With
    ``add_columns``, missing columns are added to the target. Duplicates are preserved. Invalid
    records go to ``rejects``; without that table, any invalid record fails the load before the
    target is modified. If the target has a ``file_name`` column, it is populated with each row's
    source file. No shuffle is required.

    Counts are observed while the valid records are written, so fully valid input is parsed once.
    Only files found to contain invalid records are read again.
    """
    layout = layout.typed_like(target.schema)
    records = read_records(spark, [path], layout)
    observation = Observation()
    observed_df = records.withColumn(
        "faulty_file", when(is_rejected(layout), col("file_name"))
    )
    observed_df = observed_df.observe(
        observation,
        count("*").alias("records"),
        count("faulty_file").alias("rejected"),
        sort_array(collect_set("faulty_file")).alias("faulty_files"),
    )
    valid_df = accepted_rows(observed_df, layout)
    valid_df = (
        valid_df if "file_name" in target.schema.names else valid_df.drop("file_name")
    )
    if rejects is None:
        valid_df = materialize(valid_df)
    else:
        target.append(valid_df, add_columns)

    metrics = observation.get
    totals = LoadTotals(**metrics, accepted=metrics["records"] - metrics["rejected"])
    if totals.rejected:
        rejected_df = rejected_rows(
            records.where(col("file_name").isin(totals.faulty_files)), layout
        )
        if rejects is None:
            raise LoadError(_format_reject(rejected_df.first()))
        rejects.append(rejected_df)
    elif rejects is None:
        target.append(valid_df, add_columns)
    return totals


def _format_reject(reject: Row) -> str:
    return (
        f"{reject.file_name}: {reject.reason} at field {reject.field_no} of the record "
        f"that starts with {reject.first_field!r}, {reject.second_field!r}"
    )


def find_inbox_rejects(inbox: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Validate inbox records for the given layouts and return the rejects, without loading."""
    rejected_dfs = (
        rejected_rows(split_records(inbox_records(inbox, layout), layout), layout)
        for layout in layouts
    )
    return reduce(DataFrame.unionByName, rejected_dfs)


def export_and_reload(
    rows: DataFrame, folder: str, layout: Layout, target: Target
) -> None:
    """Export rows to a new folder, append its files to ``target`` and reconcile control totals.

    The change in the target's row count and in the sum of each integer column must match the
    exported data.
    """
    before = _compute_control_totals(target.read(), layout)
    load_files(rows.sparkSession, folder, export_rows(rows, folder, layout), target)
    source_totals = _compute_control_totals(rows, layout)
    after = _compute_control_totals(target.read(), layout)
    for name, expected in source_totals.asDict().items():
        if (actual := after[name] - before[name]) != expected:
            raise LoadError(f"{name}: {expected} were sent but {actual} arrived")


def _compute_control_totals(rows: DataFrame, layout: Layout) -> Row:
    integer_cols = [
        field.name
        for field in layout.schema
        if isinstance(field.dataType, IntegralType)
    ]
    sums = (
        null_to_zero(F.sum(col(name).cast("decimal(28)"))).alias(name)
        for name in integer_cols
    )
    return rows.agg(count("*").alias("rows"), *sums).first()
