"""Signalling history partitioned by event date rather than load date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, md5, to_json, when

from cellwake.functions.times import day_key, is_valid_time
from cellwake.sizing import limit_task_size
from cellwake.sources.schemas import LOAD, SIGNALS, TEXT, columns
from cellwake.sources.versions import VersionedTable

UNKNOWN_DAY = "unknown"


class DailySignalStore(VersionedTable):
    """Raw signalling rows partitioned by event date (``day_str``), or ``unknown`` if it is invalid.

    Each load adds a file to every partition it has rows for, including late-arriving rows, so the
    table needs regular compaction.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, columns(columns(day_str=TEXT), SIGNALS), "day_str"
        )

    def deliver(self, delivery_id: str, signals: DataFrame) -> None:
        """Append one or more loads idempotently, skipping an already committed ``delivery_id``."""
        event_date = when(is_valid_time("start_time"), day_key("start_time")).otherwise(
            UNKNOWN_DAY
        )
        load_id = md5(to_json(array(*LOAD.names)))
        # Keep tasks small: a task spanning many loads and dates must sort its rows to write them.
        with limit_task_size(signals.sparkSession):
            self.append(
                signals.withColumn("day_str", event_date),
                delivery=delivery_id,
                batch=load_id,
            )
