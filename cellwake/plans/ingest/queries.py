"""Ingestion jobs for a warehouse folder whose inbox table holds the source files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from cellwake.plans.ingest.extract import extract_cohort_days, read_extract
from cellwake.plans.ingest.loads import (
    LoadTotals,
    find_inbox_rejects,
    load_files,
    export_and_reload,
)
from cellwake.plans.traffic.rollup import aggregate_cohort_flows
from cellwake.sizing import limit_task_size
from cellwake.sources import delimited
from cellwake.sources.inbox import unpack_inbox
from cellwake.sources.partitions import split_by_load_date
from cellwake.sources.schemas import (
    BIGINT,
    LOAD,
    SIGNALS,
    TEXT,
    columns,
    read_table,
    read_tables,
)
from cellwake.sources.targets import (
    DatabaseTable,
    FolderTable,
    create_local_dataframe,
    store,
)
from cellwake.workspace import scratch_folder


def load_flow_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load traffic totals from the inbox into a new table, quarantining invalid records."""
    return _load_inbox(spark, data_dir, delimited.FLOW_TOTALS)


def load_signal_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load signalling events from the inbox into a new table, quarantining invalid records."""
    return _load_inbox(spark, data_dir, delimited.SIGNALS)


def load_subscriber_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load subscriber attributes from the inbox, parsing the string ``NULL`` as null."""
    return _load_inbox(spark, data_dir, delimited.SUBSCRIBER_LABELS)


def load_station_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sector coordinates from the inbox to a copy of their staging table."""
    return _load_inbox(spark, data_dir, delimited.STATION_GEO, on_top_of="station_geo")


def load_station_addr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append site addresses from the inbox to a copy of their staging table."""
    return _load_inbox(
        spark, data_dir, delimited.STATION_ADDR, on_top_of="station_addr"
    )


def load_station_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append manually assigned categories from the inbox to a copy of their staging table."""
    return _load_inbox(
        spark, data_dir, delimited.STATION_CATEGORY, on_top_of="station_category"
    )


def load_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files for every layout and return the control totals observed during each write."""
    summary_rows = []
    for name, layout in delimited.LAYOUTS.items():
        target = FolderTable.scratch(spark, name, layout.schema)
        *counts, faulty_files = _load_inbox_files(spark, data_dir, layout, target)
        summary_rows.append((name, *counts, len(faulty_files), target.read().count()))
    metric_types = dict.fromkeys([*LoadTotals._fields, "stored_rows"], BIGINT)
    return create_local_dataframe(
        spark, summary_rows, columns(layout=TEXT, **metric_types)
    )


def _load_inbox(
    spark: SparkSession,
    data_dir: str,
    layout: delimited.Layout,
    on_top_of: str | None = None,
) -> DataFrame:
    target = FolderTable.scratch(spark, layout.name, layout.schema)
    if on_top_of:
        target.append(read_table(spark, data_dir, on_top_of))
    _load_inbox_files(spark, data_dir, layout, target)
    return target.read()


def _load_inbox_files(
    spark: SparkSession, data_dir: str, layout: delimited.Layout, target: FolderTable
) -> LoadTotals:
    folder = scratch_folder(spark, f"{layout.name}-files")
    layout = unpack_inbox(read_table(spark, data_dir, "inbox_records"), layout, folder)
    rejects = FolderTable.scratch(
        spark, f"{layout.name}-rejects", delimited.REJECTS_SCHEMA
    )
    return load_files(spark, folder, layout, target, rejects)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all traffic, signalling and station files in the inbox and store the rejects."""
    inbox = read_table(spark, data_dir, "inbox_records")
    return store(find_inbox_rejects(inbox, delimited.NETWORK_LAYOUTS), "rejects").drop(
        "fields"
    )


def flow_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cohort's traffic totals as TSV files and reload them into an analysis table."""
    totals = store(
        aggregate_cohort_flows(*read_tables(spark, data_dir, "flows", "cohort")),
        "flow-totals",
    )
    layout = delimited.FLOW_TOTALS
    target = FolderTable.scratch(spark, "flow-analysis", layout.schema)
    export_and_reload(totals, scratch_folder(spark, "flow-export"), layout, target)
    return target.read()


def cohort_signal_extract(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[tuple[str, str]] = (
        ("20160719", "20160727"),
        ("20160725", "20160803"),
    ),
) -> DataFrame:
    """Extract the cohort's signalling for the given date ranges into one folder of daily files."""
    signals, guess_signals, cohort = read_tables(
        spark, data_dir, "signals", "guess_signals", "cohort"
    )
    feed = FolderTable.scratch(spark, "signal-feed", SIGNALS, LOAD.names)
    with limit_task_size(spark):
        feed.append(signals.union(guess_signals))
    folder = scratch_folder(spark, "cohort-extract")
    for start_date, end_date in ranges:
        extract_cohort_days(feed.read(), cohort, start_date, end_date, folder)
    return read_extract(spark, folder)
