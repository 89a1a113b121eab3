"""Append-only streaming tables for file ingestion and event deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, lit

from cellwake.operators.skew import run_clustered_by_key
from cellwake.plans.mobility.events import is_valid_event
from cellwake.sources.delimited import (
    REJECTS_SCHEMA,
    Layout,
    accepted_rows,
    rejected_rows,
)
from cellwake.sources.incremental import DeliveryLog, partition_by_day
from cellwake.sources.schemas import EVENT, SIGNALS, TEXT, columns


class LoadedFiles:
    """Accepted and rejected records from a stream of delimited files, tagged with their source file."""

    def __init__(self, spark: SparkSession, folder: str, layout: Layout):
        self.folder = folder
        self.layout = layout
        self.rejects = DeliveryLog(spark, f"{folder}/rejects", REJECTS_SCHEMA)
        accepted_schema = columns(columns(file_name=TEXT), layout.schema)
        self._rows = DeliveryLog(spark, f"{folder}/rows", accepted_schema)

    def apply(self, delivery: str, records: DataFrame) -> None:
        """Write a micro-batch from ``stream_records``."""
        self.rejects.add(delivery, rejected_rows(records, self.layout))
        self._rows.add(delivery, accepted_rows(records, self.layout))

    def read(self) -> DataFrame:
        """Return all accepted records."""
        return self._rows.read()


class DistinctEvents:
    """Signalling events deduplicated across all batches, however late a duplicate arrives.

    Duplicates have the same timestamp, so a batch is only compared with the day partitions it
    covers. Within those partitions, only potential duplicates are shuffled.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.quarantine = DeliveryLog(spark, f"{folder}/quarantine", SIGNALS)
        self._events = DeliveryLog(
            spark, f"{folder}/events", EVENT, partition_by_day("start_time")
        )

    def apply(self, delivery: str, signals: DataFrame) -> None:
        """Append the batch's new events and quarantine rows with a missing key or invalid timestamp."""
        self.quarantine.add(delivery, signals.where(~is_valid_event()))
        events = signals.where(is_valid_event()).select(*EVENT.names)
        affected_days = self._events.partitioning.touched_by(events)
        existing_events = self._events.near(
            delivery, events, EVENT.names, affected_days
        )
        combined = events.withColumn("is_new", lit(True)).union(
            existing_events.select("*", lit(False))
        )
        self._events.add(
            delivery, run_clustered_by_key(combined, "mdn", self._first_seen, signals)
        )

    def read(self) -> DataFrame:
        """Return all deduplicated events."""
        return self._events.read()

    @staticmethod
    def _first_seen(df: DataFrame) -> DataFrame:
        events = df.groupBy(*EVENT.names).agg(bool_and("is_new").alias("is_new"))
        return events.where("is_new").drop("is_new")
