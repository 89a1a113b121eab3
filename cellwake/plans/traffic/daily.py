"""Daily traffic totals per subscriber, updated incrementally as loads arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cellwake.functions.times import day_key
from cellwake.plans.traffic.flows import is_attributable
from cellwake.sources.incremental import DeliveryLog, MergeTable, partition_by_day
from cellwake.sources.schemas import BIGINT, FLOWS, TEXT, columns

DAILY_TRAFFIC_SCHEMA = columns(
    mdn=TEXT,
    day_str=TEXT,
    flow_count=BIGINT,
    download_bytes=BIGINT,
    upload_bytes=BIGINT,
    last_datelabel=TEXT,
)


class DailyTraffic:
    """Incremental table of flow counts and byte totals per subscriber and day.

    Flows with a null subscriber or an invalid start time are quarantined. Late-arriving flows
    count towards their event date. Only the day partitions affected by a delivery are read and
    rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        merge_keys = ["mdn", "day_str"]
        self.folder = folder
        self.quarantine = DeliveryLog(spark, f"{folder}/quarantine", FLOWS)
        self._days = MergeTable(
            spark,
            f"{folder}/days",
            DAILY_TRAFFIC_SCHEMA,
            merge_keys,
            partition_by_day("day_str"),
        )

    def apply(self, delivery: str, flows: DataFrame) -> None:
        """Merge flows into the daily totals, skipping a ``delivery`` that was already applied."""
        if not self._days.needs(delivery):
            return
        self.quarantine.add(delivery, flows.where(~is_attributable()))
        increments = flows.where(is_attributable()).withColumns(
            {
                "day_str": day_key("starttime"),
                "flow_count": lit(1),
                "last_datelabel": col("datelabel"),
            }
        )
        self._days.accumulate(
            delivery, increments, {"last_datelabel": F.max("last_datelabel")}
        )

    def read(self) -> DataFrame:
        """Return the current daily totals."""
        return self._days.read()
