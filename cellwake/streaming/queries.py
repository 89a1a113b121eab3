"""Queries that populate the streaming tables by replaying historical warehouse data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from cellwake.plans.mobility.jobs import ProfileStore
from cellwake.sources import delimited
from cellwake.sources.inbox import unpack_inbox
from cellwake.sources.schemas import read_table, read_tables
from cellwake.streaming.ingest import DistinctEvents, LoadedFiles
from cellwake.streaming.mobility import DailyMoves, PresenceSessions
from cellwake.streaming.runner import run_available_now, replay
from cellwake.streaming.stations import LastKnownStation, StationLoad
from cellwake.streaming.traffic import CohortTraffic, HourlyActivity
from cellwake.workspace import scratch_folder


def stream_signal_dump_load(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Ingest all inbox signalling files via a landing directory, restarting the query per wave."""
    inbox = read_table(spark, data_dir, "inbox_records")
    landing_dir = scratch_folder(spark, "watched")
    table = LoadedFiles(
        spark, scratch_folder(spark, "loaded-signals"), delimited.SIGNALS
    )
    arrival_wave = pmod(xxhash64("file_name"), waves)
    for wave in range(waves):
        layout = unpack_inbox(
            inbox.where(arrival_wave == wave),
            table.layout,
            f"{landing_dir}/wave-{wave}",
        )
        run_available_now(delimited.stream_records(spark, landing_dir, layout), table)
    return table.read()


def stream_signal_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of signalling events."""
    table = DistinctEvents(spark, scratch_folder(spark, "distinct-events"))
    return replay(read_tables(spark, data_dir, "signals"), table)


def stream_cohort_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly totals of the cohort's traffic per site."""
    flows, cohort = read_tables(spark, data_dir, "flows", "cohort")
    return replay(
        [flows], CohortTraffic(spark, scratch_folder(spark, "cohort-traffic"), cohort)
    )


def stream_signal_flow_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine signals and flows per subscriber and hour, flagging activity found in only one feed."""
    table = HourlyActivity(spark, scratch_folder(spark, "hourly-activity"))
    return replay(
        read_tables(spark, data_dir, "signals", "flows"), table, HourlyActivity.combine
    )


def stream_station_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct subscribers per station in sliding one-hour windows."""
    table = StationLoad(spark, scratch_folder(spark, "station-load"))
    return replay(read_tables(spark, data_dir, "signals"), table)


def stream_last_known_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each subscriber's latest station and place category."""
    signals, stations = read_tables(spark, data_dir, "signals", "stations")
    return replay(
        [signals],
        LastKnownStation(spark, scratch_folder(spark, "last-known"), stations),
    )


def stream_daily_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each subscriber's first and last move per day."""
    table = DailyMoves(spark, scratch_folder(spark, "daily-moves"))
    return replay(read_tables(spark, data_dir, "signals"), table)


def stream_presence_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each subscriber's events, splitting on long inactivity gaps."""
    table = PresenceSessions(spark, scratch_folder(spark, "presence"))
    return replay(read_tables(spark, data_dir, "signals"), table)


def stream_mobility_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update mobility profiles incrementally, handling late and out-of-order events."""
    signals, *dimensions = read_tables(
        spark, data_dir, "signals", "stations", "categories"
    )
    return replay(
        [signals], ProfileStore(spark, scratch_folder(spark, "profiles"), *dimensions)
    )
