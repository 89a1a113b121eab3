"""Streaming station tables: load per station and each subscriber's last known station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from cellwake.functions.times import floor_epoch_seconds, format_epoch_seconds
from cellwake.operators.skew import run_clustered_by_key
from cellwake.plans.mobility.events import is_valid_event, filter_located_events
from cellwake.plans.stations.lookup import category_or_unknown, match_stations
from cellwake.sources.incremental import (
    ChangeTable,
    DeliveryLog,
    MergeTable,
    partition_by_timestamp_date,
    partition_by_day,
)
from cellwake.sources.schemas import BIGINT, TEXT, columns


class StationLoad:
    """Event counts and exact distinct subscriber counts per station over sliding windows.

    Window length and slide are in seconds. Distinct counts are not additive, so a log tracks the
    subscribers counted in each window. A batch adds all its events but only unlogged subscribers.
    """

    def __init__(
        self, spark: SparkSession, folder: str, length: int = 3600, slide: int = 1800
    ):
        if length % slide:
            raise ValueError("the window length must be a multiple of the slide")
        self.folder = folder
        self._length, self._slide = length, slide
        visits_schema = columns(
            moment=BIGINT,
            base_station=TEXT,
            mdn=TEXT,
            event_count=BIGINT,
            subscribers=BIGINT,
        )
        self._visits = DeliveryLog(
            spark,
            f"{folder}/visits",
            visits_schema,
            partition_by_timestamp_date("moment"),
        )
        key_schema = columns(window_start=TEXT, base_station=TEXT)
        totals_schema = columns(key_schema, event_count=BIGINT, subscribers=BIGINT)
        self._windows = MergeTable(
            spark,
            f"{folder}/windows",
            totals_schema,
            key_schema.names,
            partition_by_day("window_start"),
        )

    def apply(self, batch_id: str, signals: DataFrame) -> None:
        """Add a batch of signalling events to the totals of every window that contains them."""
        if not self._windows.needs(batch_id):
            return
        slot_start = floor_epoch_seconds(col("moment"), self._slide).alias("moment")
        events = filter_located_events(signals).select(
            slot_start, "base_station", "mdn"
        )
        key_cols = events.columns
        events = events.withColumn("is_new", lit(True))
        windowed_events = self._in_windows(events)
        affected_days = self._visits.partitioning.touched_by(
            self._in_windows(events.select("moment", "is_new").distinct())
        )
        counted_visits = self._visits.near(
            batch_id, windowed_events, key_cols, affected_days
        ).where("subscribers = 1")
        combined_df = events.union(counted_visits.select(*key_cols, lit(False)))
        self._visits.add(
            batch_id,
            run_clustered_by_key(combined_df, "mdn", self._new_visits, signals),
        )
        window_start = format_epoch_seconds(col("moment"))
        changes = self._visits.rows_of(batch_id).withColumn(
            "window_start", window_start
        )
        self._windows.accumulate(batch_id, changes, touched=affected_days)

    def read(self) -> DataFrame:
        """Return the current totals per window and station."""
        return self._windows.read()

    def _in_windows(self, df: DataFrame) -> DataFrame:
        """Explode new events into one row per window. Counted visits already have their window."""
        offsets = when(col("is_new"), lit(list(range(0, self._length, self._slide))))
        exploded_df = df.withColumn("offset", explode(offsets.otherwise(lit([0]))))
        return exploded_df.withColumn("moment", col("moment") - col("offset")).drop(
            "offset"
        )

    def _new_visits(self, df: DataFrame) -> DataFrame:
        visits = self._in_windows(df).groupBy("moment", "base_station", "mdn")
        visits = visits.agg(
            count_if("is_new").alias("event_count"),
            bool_and("is_new").cast("long").alias("subscribers"),
        )
        return visits.where(col("event_count") > 0)


class LastKnownStation:
    """Each subscriber's latest event and station category. Older events only add to the count."""

    _SIGHTING = columns(
        start_time=TEXT, base_station=TEXT, sector=TEXT, bs_cat_seq=BIGINT
    )

    def __init__(self, spark: SparkSession, folder: str, stations: DataFrame):
        self.folder = folder
        self._stations = stations
        schema = columns(columns(mdn=TEXT), self._SIGHTING, event_count=BIGINT)
        latest_event = F.max(struct(*self._SIGHTING.names))
        aggregations = {name: latest_event[name] for name in self._SIGHTING.names}
        aggregations["event_count"] = F.sum("event_count")
        self._latest = ChangeTable(
            spark, f"{folder}/latest", schema, ["mdn"], aggregations
        )

    def apply(self, batch_id: str, signals: DataFrame) -> None:
        """Store one row per subscriber from a batch of signalling events."""
        events = signals.where(is_valid_event() & isnotnull("base_station"))
        enriched_events = match_stations(events, self._stations).withColumns(
            {"bs_cat_seq": category_or_unknown("bs_cat_seq"), "event_count": lit(1)}
        )
        self._latest.add(batch_id, enriched_events)

    def read(self) -> DataFrame:
        """Return one row per subscriber seen so far."""
        return self._latest.read()
