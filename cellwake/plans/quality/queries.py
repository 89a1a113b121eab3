"""Entry points that run the data quality reports against a warehouse directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellwake.plans.quality import reports, spellings
from cellwake.sources.schemas import TABLES, read_all_signals, read_table, read_tables
from cellwake.sources.targets import FolderTable

# Inclusive date ranges in which daily loads are expected.
EXPECTED_PERIODS = (("20160716", "20160803"), ("20170101", "20170110"))


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a backfill would find in the traffic table for each manifest line."""
    return reports.audit_manifest(
        *read_tables(spark, data_dir, "manifest_lines", "flows")
    )


def date_spine_coverage(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[tuple[str, str]] = EXPECTED_PERIODS,
) -> DataFrame:
    """Report each feed's row and load counts for every expected day."""
    return reports.report_daily_coverage(
        *read_tables(spark, data_dir, "flows", "signals"), ranges
    )


def signal_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing keys, invalid timestamps, late rows and duplicates per signalling load."""
    return reports.audit_signal_loads(read_table(spark, data_dir, "signals"))


def flow_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing fields, invalid timestamps and byte counts, and late rows per traffic load."""
    return reports.audit_flow_loads(read_table(spark, data_dir, "flows"))


def station_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events affected by missing, swapped or conflicting station coordinates."""
    return reports.audit_station_positions(
        *read_tables(spark, data_dir, "station_geo", "signals")
    )


def cohort_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each cohort key for traffic, events, labels and duplicate entries."""
    cohort, flows, labels = read_tables(
        spark, data_dir, "cohort", "flows", "subscriber_labels"
    )
    return reports.audit_cohort_keys(
        cohort, flows, read_all_signals(spark, data_dir), labels
    )


def key_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the feeds and master tables with standardised keys, and return the spelling map."""
    tables = {
        name: read_table(spark, data_dir, name) for name in spellings.KEYED_TABLES
    }
    targets = {name: FolderTable.scratch(spark, name, TABLES[name]) for name in tables}
    return spellings.standardise_keys(tables, targets)
