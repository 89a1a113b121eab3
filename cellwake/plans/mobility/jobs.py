"""Jobs that write mobility profiles and update them incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, max_by, struct, when

from cellwake.functions.collation import Collation, exact
from cellwake.functions.times import is_valid_time
from cellwake.operators.skew import (
    extract_and_sample,
    split_by_candidate_keys,
    prefilter_by_keys,
)
from cellwake.plans.ingest.loads import load_files
from cellwake.plans.mobility.calendar import STUDY_CALENDAR, Calendar
from cellwake.plans.mobility.digests import (
    DIGEST_SCHEMA,
    build_daily_digests,
    build_profiles_from_digests,
)
from cellwake.plans.mobility.events import EVENT_SCHEMA, is_valid_event
from cellwake.plans.mobility.profile import FEATURES, PROFILE_SCHEMA, build_profiles
from cellwake.sizing import limit_task_size
from cellwake.sources import delimited
from cellwake.sources.bucketed import BucketedTable, as_dataframe
from cellwake.sources.files import COMPACT_PARQUET_OPTIONS
from cellwake.sources.incremental import (
    ChangeTable,
    DeliveryLog,
    MergeTable,
    partition_by_day,
    null_safe_semi_join,
)
from cellwake.sources.targets import Target, conform_by_name
from cellwake.workspace import materialize, reusing_scratch


def build_profile_table(
    signals: DataFrame | BucketedTable,
    stations: DataFrame,
    categories: DataFrame,
    calendar: Calendar,
    target: Target,
    bad_times: Target,
    collation: Collation = exact,
) -> None:
    """Append one profile per subscriber to ``target``.

    Rows without a valid timestamp go to ``bad_times``. Nothing is written if ``categories`` has
    duplicate keys. Signals bucketed by subscriber are profiled without a shuffle, unless the
    ``collation`` can merge distinct keys.
    """
    signals_df = as_dataframe(signals)
    invalid_rows, sample = extract_and_sample(signals_df, ~is_valid_time("start_time"))
    if isinstance(signals, BucketedTable) and collation is exact:
        profiles = signals.per_key(
            lambda df: build_profiles(df, stations, categories, calendar)
        )
    else:
        profiles = build_profiles(
            signals_df,
            stations,
            categories,
            calendar,
            sample=sample,
            collation=collation,
        )
    bad_times.append(invalid_rows)
    target.append(profiles)


def profile_signal_files(
    spark: SparkSession,
    folder: str,
    stations: DataFrame,
    categories: DataFrame,
    *,
    events: Target,
    target: Target,
    rejects: Target,
    bad_times: Target,
    calendar: Calendar = STUDY_CALENDAR,
    layout: delimited.Layout = delimited.SIGNALS,
) -> None:
    """Load a folder of signalling files into ``events`` and build profiles from the full table.

    ``target`` and ``bad_times`` are derived from the event table, so each run overwrites them.
    """
    load_files(spark, folder, layout, events, rejects)
    signals = events.read()
    invalid_rows, sample = extract_and_sample(signals, ~is_valid_time("start_time"))
    profiles = build_profiles(signals, stations, categories, calendar, sample=sample)
    bad_times.replace(conform_by_name(invalid_rows, bad_times.schema))
    target.replace(conform_by_name(profiles, target.schema))


class ProfileStore:
    """A profile table and its source events, updated incrementally from new and late-arriving data.

    Events are partitioned by day, and each subscriber-day is aggregated into a digest that is
    independent of other days. A delivery reads only the event partitions for the days it covers.
    Its subscribers' profiles are then recomputed from their digests, which forward-fills a late
    event's category into later days, and only those profiles are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stations: DataFrame,
        categories: DataFrame,
        calendar: Calendar = STUDY_CALENDAR,
    ):
        self.folder = folder
        self._stations = stations
        self._categories = categories
        self._calendar = calendar
        self._events = DeliveryLog(
            spark, f"{folder}/events", EVENT_SCHEMA, partition_by_day("start_time")
        )
        self._digests = MergeTable(
            spark,
            f"{folder}/digests",
            DIGEST_SCHEMA,
            ["mdn", "day_str", "event_no"],
            partition_by_day("day_str"),
        )
        latest_features = {name: max_by(name, "delivery_no") for name in FEATURES}
        self._profiles = ChangeTable(
            spark, f"{folder}/profiles", PROFILE_SCHEMA, ["mdn"], latest_features
        )

    @reusing_scratch
    def apply(self, delivery: str, signals: DataFrame) -> None:
        """Merge a delivery of signalling rows, skipping it if its name has already been applied."""
        if not self._profiles.needs(delivery):
            return
        affected_subscribers = materialize(signals.select("mdn").distinct())
        if self._digests.needs(delivery):
            self._events.add(
                delivery, signals.where(is_valid_event()).select(*EVENT_SCHEMA.names)
            )
            self._digest(delivery)
        digests = self._digests.read()
        with limit_task_size(digests.sparkSession, digests.count()):
            history = prefilter_by_keys(digests, affected_subscribers, ["mdn"])
            new_profiles = build_profiles_from_digests(
                history, affected_subscribers, self._categories, self._calendar
            )
            self._profiles.add(
                delivery,
                null_safe_semi_join(new_profiles, affected_subscribers, ["mdn"]),
            )

    def read(self) -> DataFrame:
        """Return the current profiles."""
        return self._profiles.read()

    def read_changes(self) -> DataFrame:
        """Return the current profiles, each with its ``change_kind`` for the latest delivery."""
        features = struct(*FEATURES)
        previous = (
            self._profiles.read(before_latest=True)
            .select("mdn", features)
            .toDF("key", "old")
        )
        change_kind = when(isnull("old"), "inserted").when(
            col("old") != features, "updated"
        )
        joined = self.read().join(previous, expr("mdn <=> key"), "left")
        return joined.select(
            *PROFILE_SCHEMA.names,
            change_kind.otherwise("unchanged").alias("change_kind"),
        )

    def _digest(self, delivery: str) -> None:
        """Recompute the digests of the subscriber-days that have events in a stored delivery."""
        day_keys = ["mdn", "day_str"]
        days = self._events.partitions_of(delivery)
        partitioning = self._events.partitioning
        events = self._events.rows_of(delivery).withColumn(*partitioning)
        unchanged_digests = self._digests.read([])
        if overlapping_days := self._events.partitions_without(delivery, days):
            late_events = partitioning.within(events, overlapping_days)
            existing_events = self._events.read(
                overlapping_days, without=delivery
            ).withColumn(*partitioning)
            # The same key filter splits both tables, so a subscriber-day is either recomputed or retained.
            affected_events, _ = split_by_candidate_keys(
                existing_events, late_events, day_keys
            )
            _, unchanged_digests = split_by_candidate_keys(
                self._digests.read(overlapping_days), late_events, day_keys
            )
            events = events.unionByName(
                materialize(affected_events, **COMPACT_PARQUET_OPTIONS)
            )
        with limit_task_size(events.sparkSession, events.count()):
            new_digests = build_daily_digests(events, self._stations, self._categories)
            self._digests.rewrite(
                delivery, days, new_digests.unionByName(unchanged_digests)
            )
