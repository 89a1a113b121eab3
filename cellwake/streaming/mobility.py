"""Per-subscriber moves and sessions from the signalling stream, updated for late-arriving events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, lit

from cellwake.functions.times import epoch_seconds_to_date, format_epoch_seconds
from cellwake.operators.sessions import assign_sessions
from cellwake.operators.skew import prefilter_by_keys
from cellwake.plans.mobility.events import (
    SUBSCRIBER_KEY,
    EVENT_SCHEMA,
    detect_hot_subscribers,
    daily_moves,
    sequence_signals,
    is_valid_event,
    filter_valid_events,
)
from cellwake.sizing import limit_task_size
from cellwake.sources.files import COMPACT_PARQUET_OPTIONS
from cellwake.sources.incremental import (
    DeliveryLog,
    MergeTable,
    partition_by_timestamp_date,
    partition_by_day,
    null_safe_anti_join,
)
from cellwake.sources.schemas import BIGINT, TEXT, columns
from cellwake.sources.targets import FolderTable
from cellwake.workspace import materialize, reusing_scratch


class DailyMoves:
    """Daily move metrics for each subscriber.

    A late event can add, shift or remove moves, but only within its own day. Events are partitioned
    by day, and only the days in a batch are recomputed. For small batches, recomputation is further
    limited to the subscribers in the batch.
    """

    _DAY = columns(mdn=TEXT, day_str=TEXT)

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._events = DeliveryLog(
            spark, f"{folder}/events", EVENT_SCHEMA, partition_by_day("start_time")
        )
        measures = dict.fromkeys(
            ["event_count", "move_count", "out_sec", "in_sec"], BIGINT
        )
        schema = columns(self._DAY, **measures)
        self._days = MergeTable(
            spark,
            f"{folder}/days",
            schema,
            self._DAY.names,
            partition_by_day("day_str"),
        )

    @reusing_scratch
    def apply(self, delivery: str, signals: DataFrame) -> None:
        """Recompute and upsert the subscriber-days affected by a batch of signalling rows."""
        if not self._days.needs(delivery):
            return
        self._events.add(
            delivery, signals.where(is_valid_event()).select(*EVENT_SCHEMA.names)
        )
        affected_days = self._events.partitions_of(delivery)
        new_events = self._events.rows_of(delivery).withColumn(
            *self._events.partitioning
        )
        existing_events = self._events.read(affected_days, without=delivery).withColumn(
            *self._events.partitioning
        )
        key_cols = self._DAY.names
        affected_events = prefilter_by_keys(
            existing_events, new_events.select(*key_cols).distinct(), key_cols
        )
        updates = sequence_signals(affected_events.unionByName(new_events)).per_key(
            daily_moves
        )
        updates = updates.withColumn("day_str", col("date").cast("string"))
        self._days.upsert(delivery, updates, touched=affected_days)

    def read(self) -> DataFrame:
        """Return one row per subscriber and day processed so far."""
        return self._days.read()


class PresenceSessions:
    """Subscriber network sessions, split by inactivity gaps longer than ``max_gap`` seconds.

    Raw events are not retained. Each session is stored as one interval per station, and new events
    are merged in as zero-length intervals. Only sessions close in time to a new event from the same
    subscriber are recomputed. Sessions are partitioned by end date, and only the affected
    partitions are rewritten.
    """

    _VISITS = columns(
        mdn=TEXT, moment=BIGINT, end_moment=BIGINT, base_station=TEXT, events=BIGINT
    )
    _SESSIONS = columns(
        mdn=TEXT,
        first_time=TEXT,
        last_time=TEXT,
        event_count=BIGINT,
        station_count=BIGINT,
    )

    def __init__(self, spark: SparkSession, folder: str, max_gap: int = 7200):
        self.folder = folder
        self._max_gap = max_gap
        visit_key = ["mdn", "moment", "base_station"]
        self._visits = MergeTable(
            spark,
            f"{folder}/visits",
            self._VISITS,
            visit_key,
            partition_by_timestamp_date("end_moment"),
        )
        sessions_schema = columns(self._SESSIONS, day_str=TEXT)
        self._sessions = FolderTable(
            spark, f"{folder}/sessions", sessions_schema, ["day_str"]
        )

    @reusing_scratch
    def apply(self, delivery: str, signals: DataFrame) -> None:
        """Create, extend and merge sessions from a batch of signalling rows."""
        if self._visits.needs(delivery):
            events = materialize(
                filter_valid_events(signals, "base_station"), **COMPACT_PARQUET_OPTIONS
            )
            affected_visits = materialize(
                self._visits_near(events), **COMPACT_PARQUET_OPTIONS
            )
            event_intervals = events.withColumns(
                {"end_moment": col("moment"), "events": lit(1)}
            )
            intervals = affected_visits.unionByName(event_intervals)
            with limit_task_size(intervals.sparkSession, intervals.count()):
                hot_keys = detect_hot_subscribers(intervals)
                merged = assign_sessions(
                    intervals, SUBSCRIBER_KEY, ["events"], self._max_gap, hot_keys
                )
                merged = materialize(
                    merged.per_key(self._per_station), **COMPACT_PARQUET_OPTIONS
                )
            affected_days = self._visits.partitioning.touched_by(
                affected_visits.unionByName(merged)
            )
            unchanged_visits = self._visits.read_except(affected_days, affected_visits)
            self._visits.rewrite(
                delivery, affected_days, unchanged_visits.unionByName(merged)
            )
        # Sessions are derived solely from visits, so this write is safe to retry after a failure.
        affected_days = self._visits.partitions_of(delivery)
        sessions = self._per_session(self._visits.read(affected_days)).withColumn(
            *partition_by_day("last_time")
        )
        self._sessions.replace_partitions(sessions, listed=affected_days)

    def read(self) -> DataFrame:
        """Return all sessions so far, including those still open."""
        return self._sessions.read().drop("day_str")

    def _visits_near(self, events: DataFrame) -> DataFrame:
        """Return the stored visits of sessions that ``events`` may extend or overlap."""
        spans = events.groupBy(
            col("mdn").alias("owner"),
            epoch_seconds_to_date(col("moment")).alias("date"),
        )
        bounds = F.min("moment").alias("first"), F.max("moment").alias("last")
        spans = materialize(spans.agg(*bounds), **COMPACT_PARQUET_OPTIONS)
        dates = sorted(row.date for row in spans.select("date").distinct().collect())
        if not dates:
            return self._visits.read([])
        padded_start = col("moment") - self._max_gap
        padded_end = col("end_moment") + self._max_gap
        earliest_day = spans.agg(
            epoch_seconds_to_date(F.min("first") - self._max_gap).cast("string")
        ).first()
        visits = self._visits.read(
            [day for day in self._visits.partitions() if day >= earliest_day]
        )
        # Filter by date at scan time to keep unrelated historical sessions out of the join.
        visits = visits.where(
            exists(
                lit(dates),
                lambda date: date.between(
                    epoch_seconds_to_date(padded_start),
                    epoch_seconds_to_date(padded_end),
                ),
            )
        )
        is_within_gap = (col("last") >= padded_start) & (col("first") <= padded_end)
        return visits.join(
            spans, (col("mdn") == col("owner")) & is_within_gap, "left_semi"
        )

    @staticmethod
    def _per_station(intervals: DataFrame) -> DataFrame:
        """Aggregate to one row per session and station, each with the session's start and end times."""
        visits = intervals.groupBy(
            "mdn", col("session").alias("moment"), "base_station"
        ).agg(F.max("end_moment").alias("end_moment"), F.sum("events").alias("events"))
        session_end = F.max("end_moment").over(Window.partitionBy("mdn", "moment"))
        return visits.withColumn("end_moment", session_end)

    @staticmethod
    def _per_session(visits: DataFrame) -> DataFrame:
        sessions = visits.groupBy("mdn", "moment", "end_moment").agg(
            format_epoch_seconds(col("moment")).alias("first_time"),
            format_epoch_seconds(col("end_moment")).alias("last_time"),
            F.sum("events").alias("event_count"),
            count("base_station").alias("station_count"),
        )
        return sessions.drop("moment", "end_moment")
