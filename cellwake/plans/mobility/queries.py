"""Entry points that run the mobility jobs against a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from cellwake.functions.collation import case_blind
from cellwake.plans.mobility import events, journeys, places, population, routines
from cellwake.plans.mobility.calendar import STUDY_CALENDAR
from cellwake.plans.mobility.jobs import (
    ProfileStore,
    build_profile_table,
    profile_signal_files,
)
from cellwake.plans.mobility.profile import (
    PROFILE_SCHEMA,
    build_profiles,
    build_weekly_profiles,
)
from cellwake.plans.mobility.restatement import Restatement
from cellwake.plans.stations.corrections import (
    VisitorIndex,
    find_affected_visits,
    summarise_correction_impact,
)
from cellwake.plans.stations.dimension import upsert_stations
from cellwake.sources import delimited
from cellwake.sources.inbox import unpack_inbox
from cellwake.sources.partitions import split_by_load_date
from cellwake.sources.schemas import SIGNALS, read_all_signals, read_table, read_tables
from cellwake.sources.targets import FolderTable, Target, store
from cellwake.sources.versions import VersionedTable
from cellwake.workspace import scratch_folder


def mobility_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store mean move times and place signatures for the labelled population."""
    return _build_and_store_profiles(spark, data_dir, "signals").read()


def mobility_profile_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store mobility profiles for the unlabelled population in a separate table."""
    return _build_and_store_profiles(spark, data_dir, "guess_signals").read()


def case_blind_mobility_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles using a case- and padding-insensitive collation for keys."""
    inputs = read_tables(spark, data_dir, "signals", "stations", "categories")
    return build_profiles(*inputs, collation=case_blind)


def _build_and_store_profiles(
    spark: SparkSession,
    data_dir: str,
    event_table: str,
    kind: type[Target] = FolderTable,
) -> Target:
    target = kind(
        spark, scratch_folder(spark, f"{event_table}-profiles"), PROFILE_SCHEMA
    )
    bad_times = FolderTable.scratch(spark, f"{event_table}-bad-times", SIGNALS)
    inputs = read_tables(spark, data_dir, event_table, "stations", "categories")
    build_profile_table(*inputs, STUDY_CALENDAR, target, bad_times)
    return target


def station_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each station's visitors and report the subscriber impact of upserting surveyed categories."""
    signals, stations = read_tables(spark, data_dir, "signals", "stations")
    index = VisitorIndex.build(signals, scratch_folder(spark, "visitor-index"))
    corrected_stations = _store_corrected_stations(spark, data_dir)
    return summarise_correction_impact(
        find_affected_visits(signals, stations, corrected_stations, index)
    )


def profile_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate stored profiles against the corrected station dimension and return the changes."""
    signals, stations, categories = read_tables(
        spark, data_dir, "signals", "stations", "categories"
    )
    target = _build_and_store_profiles(spark, data_dir, "signals", VersionedTable)
    index = VisitorIndex.build(signals, scratch_folder(spark, "visitor-index"))
    restatement = Restatement(target, scratch_folder(spark, "restatement"))
    restatement.run(
        signals,
        stations,
        _store_corrected_stations(spark, data_dir),
        categories,
        index=index,
    )
    return restatement.read()


def _store_corrected_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = ("stations", "station_geo", "station_category", "categories")
    merged = upsert_stations(*read_tables(spark, data_dir, *table_names))
    return store(
        merged.select("bs_id", "bs_sector", "bs_cat_seq"), "corrected-stations"
    )


def signal_dumps_to_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox's signalling files, then build and store profiles in the same run."""
    folder = scratch_folder(spark, "signal-files")
    layout = unpack_inbox(
        read_table(spark, data_dir, "inbox_records"), delimited.SIGNALS, folder
    )
    target = FolderTable.scratch(spark, "profiles", PROFILE_SCHEMA)
    profile_signal_files(
        spark,
        folder,
        *read_tables(spark, data_dir, "stations", "categories"),
        events=FolderTable.scratch(spark, "signals", SIGNALS),
        target=target,
        rejects=FolderTable.scratch(spark, "rejects", delimited.REJECTS_SCHEMA),
        bad_times=FolderTable.scratch(spark, "bad-times", SIGNALS),
        layout=layout,
    )
    return target.read()


def mobility_profile_upsert(
    spark: SparkSession, data_dir: str, first_new_load: str = "20160728"
) -> DataFrame:
    """Build profiles from loads before ``first_new_load``, upsert the rest and report the changes."""
    signals, *dimensions = read_tables(
        spark, data_dir, "signals", "stations", "categories"
    )
    initial_signals, new_signals = split_by_load_date(signals, first_new_load)
    profile_store = ProfileStore(
        spark, scratch_folder(spark, "profile-store"), *dimensions
    )
    profile_store.apply(f"before-{first_new_load}", initial_signals)
    profile_store.apply(f"from-{first_new_load}", new_signals)
    return profile_store.read_changes()


def weekly_mobility_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a profile per subscriber and week, with weekdays and weekends as the day types."""
    inputs = read_tables(spark, data_dir, "signals", "stations", "categories")
    return store(
        build_weekly_profiles(*inputs), "weekly-profiles", partition_by=["week_start"]
    )


def subscriber_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each subscriber's events and add day type, previous station, dwell time and move flag."""
    return events.build_trajectories(
        read_table(spark, data_dir, "signals"), STUDY_CALENDAR
    )


def daily_move_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each subscriber's first and last move of every day."""
    return events.compute_move_bounds(
        read_table(spark, data_dir, "signals"), STUDY_CALENDAR
    )


def daytype_move_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile's mean move times with their underlying day counts and totals."""
    return events.compute_mean_move_times(
        read_table(spark, data_dir, "signals"), STUDY_CALENDAR
    )


def signal_place_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a place category and weight, forward-filling for unknown stations."""
    return places.resolve_event_places(
        *read_tables(spark, data_dir, "signals", "stations", "categories")
    )


def daily_category_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum dwell time in seconds per subscriber, day and place category."""
    inputs = read_tables(spark, data_dir, "signals", "stations", "categories")
    return places.compute_daily_dwell(*inputs, STUDY_CALENDAR)


def category_dwell_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one place signature digit per subscriber, day type and category."""
    return places.compute_dwell_digits(
        *read_tables(spark, data_dir, "signals", "stations"), STUDY_CALENDAR
    )


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 dwell time per place category."""
    inputs = read_tables(spark, data_dir, "signals", "stations")
    return places.compute_dwell_quantiles(
        *inputs, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def station_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive events at one station into stays."""
    return journeys.detect_stays(read_table(spark, data_dir, "signals"))


def station_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and ping-pong handovers between stations on weekdays and weekends."""
    return journeys.build_handover_matrix(read_table(spark, data_dir, "signals"))


def daily_travel_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscriber's daily travel distances."""
    return journeys.compute_travel_ranges(
        *read_tables(spark, data_dir, "signals", "station_geo")
    )


def home_work_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subscriber's home station, work station and commute distance."""
    return journeys.infer_home_and_work_stations(
        *read_tables(spark, data_dir, "signals", "station_geo")
    )


def subscriber_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and store the trips between each subscriber's stops."""
    inputs = read_tables(spark, data_dir, "signals", "stations", "station_geo")
    return store(journeys.detect_trips(*inputs), "trips")


def frequent_place_routines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences of place categories visited on weekdays and weekends."""
    return routines.mine_frequent_routines(
        *read_tables(spark, data_dir, "signals", "stations")
    )


def hourly_population_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers, arrivals and departures per grid cell at each hourly snapshot."""
    station_geo = read_table(spark, data_dir, "station_geo")
    return population.compute_hourly_population(
        read_all_signals(spark, data_dir), station_geo
    )
