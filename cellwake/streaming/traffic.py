"""Hourly traffic totals, updated incrementally from the flow stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring, when

from cellwake.functions.times import is_valid_time
from cellwake.plans.mobility.events import is_valid_event
from cellwake.plans.traffic.flows import flow_bytes, is_attributable
from cellwake.plans.traffic.rollup import join_cohort
from cellwake.sources.incremental import MergeTable, partition_by_day
from cellwake.sources.schemas import BIGINT, TEXT, columns


class CohortTraffic:
    """Cohort flow and byte totals per hour and site. A key listed n times is counted n times."""

    _TOTALS = columns(flow_count=BIGINT, download_bytes=BIGINT, upload_bytes=BIGINT)

    def __init__(self, spark: SparkSession, folder: str, cohort: DataFrame):
        self.folder = folder
        self._cohort = cohort
        key_schema = columns(hour_start=TEXT, site=TEXT)
        schema = columns(key_schema, self._TOTALS)
        self._hours = MergeTable(
            spark,
            f"{folder}/hours",
            schema,
            key_schema.names,
            partition_by_day("hour_start"),
        )

    def apply(self, batch_id: str, flows: DataFrame) -> None:
        """Add a batch of flows to the totals for their start hours."""
        listing_count = col("listings")
        weighted_flows = join_cohort(
            flows.where(is_valid_time("starttime")), self._cohort
        ).select(
            _hour_start("starttime"),
            "site",
            listing_count.alias("flow_count"),
            (listing_count * col("download_bytes")).alias("download_bytes"),
            (listing_count * col("upload_bytes")).alias("upload_bytes"),
        )
        self._hours.accumulate(batch_id, weighted_flows)

    def read(self) -> DataFrame:
        """Return the current totals per hour and site."""
        return self._hours.read()


class HourlyActivity:
    """Hourly totals per subscriber from the signalling and traffic feeds.

    The feeds are unioned and aggregated rather than joined, so neither waits for the other and
    there is no join fan-out.
    """

    _TOTALS = columns(event_count=BIGINT, flow_count=BIGINT, total_bytes=BIGINT)

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        key_schema = columns(mdn=TEXT, hour_start=TEXT)
        schema = columns(key_schema, self._TOTALS)
        self._hours = MergeTable(
            spark,
            f"{folder}/hours",
            schema,
            key_schema.names,
            partition_by_day("hour_start"),
            clustered_by="mdn",
        )

    @classmethod
    def combine(cls, signals: DataFrame, flows: DataFrame) -> DataFrame:
        """Union the two feeds into the single stream that ``apply`` expects."""
        zero, one = lit(0), lit(1)
        events = signals.where(is_valid_event()).select(
            "mdn", _hour_start("start_time"), one, zero, zero
        )
        traffic = flows.where(is_attributable()).select(
            "mdn", _hour_start("starttime"), zero, one, flow_bytes()
        )
        col_names = ["mdn", "hour_start", *cls._TOTALS.names]
        return events.toDF(*col_names).union(traffic.toDF(*col_names))

    def apply(self, batch_id: str, activity: DataFrame) -> None:
        """Add a batch of the combined stream to the hourly totals."""
        self._hours.accumulate(batch_id, activity)

    def read(self) -> DataFrame:
        """Return the current totals, with ``seen_in`` naming the feeds that contributed to each."""
        seen_in = (
            when(col("flow_count") == 0, "signals")
            .when(col("event_count") == 0, "flows")
            .otherwise("both")
        )
        return self._hours.read().withColumn("seen_in", seen_in)


def _hour_start(time_col: str) -> Column:
    return concat(substring(time_col, 1, 13), lit(":00:00")).alias("hour_start")
