"""Tests for streaming recovery from mid-batch failures and handling of late-arriving events."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cellwake.plans.mobility.digests import build_daily_digests
from cellwake.plans.mobility.jobs import ProfileStore
from cellwake.plans.mobility.sql import PROFILES_SQL
from cellwake.plans.traffic.daily import DailyTraffic
from cellwake.sources import delimited
from cellwake.sources.incremental import DeliveryLog, MergeTable
from cellwake.sources.partitions import split_by_load_date
from cellwake.sources.schemas import (
    CATEGORIES,
    FLOWS,
    SIGNALS,
    STATIONS,
    read_table,
    read_tables,
)
from cellwake.sources.targets import FolderTable
from cellwake.streaming import sql
from cellwake.streaming.ingest import DistinctEvents, LoadedFiles
from cellwake.streaming.mobility import DailyMoves, PresenceSessions
from cellwake.streaming.runner import run_available_now, read_parquet_stream
from cellwake.streaming.stations import LastKnownStation, StationLoad
from cellwake.streaming.traffic import CohortTraffic, HourlyActivity
from cellwake.workspace import scratch_root
from tests.support import (
    Interrupted,
    assert_matches_sql,
    to_multiset,
    list_parquet_files,
    inject_failure,
    plan_nodes,
    record_shuffles,
    table,
)


def fail_before_commit(stream, sink, monkeypatch):
    """Apply a micro-batch, then fail before Spark commits it so that it is replayed on restart."""
    original_apply = sink.apply

    def apply_then_fail(batch_id, batch_df):
        original_apply(batch_id, batch_df)
        raise Interrupted

    with monkeypatch.context() as patch:
        patch.setattr(sink, "apply", apply_then_fail)
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            run_available_now(stream, sink)


@pytest.mark.parametrize(
    "kind, feed, standing, last_write, statement",
    [
        (DistinctEvents, "signals", [], 2, sql.DISTINCT_EVENTS_SQL),
        (DailyMoves, "signals", [], 2, sql.DAILY_MOVES_SQL),
        (PresenceSessions, "signals", [], 2, sql.PRESENCE_SESSIONS_SQL),
        (StationLoad, "signals", [], 2, sql.STATION_LOAD_SQL),
        (LastKnownStation, "signals", ["stations"], 1, sql.LAST_KNOWN_STATION_SQL),
        (ProfileStore, "signals", ["stations", "categories"], 2, PROFILES_SQL),
        (CohortTraffic, "flows", ["cohort"], 1, sql.COHORT_TRAFFIC_SQL),
        (HourlyActivity, "signals flows", [], 1, sql.HOURLY_ACTIVITY_SQL),
    ],
    ids=[
        "dedup",
        "moves",
        "presence",
        "load",
        "last known",
        "profiles",
        "cohort",
        "activity",
    ],
)
def test_results_are_unaffected_by_restarts_and_out_of_order_loads(
    spark,
    awkward_warehouse,
    tmp_path,
    monkeypatch,
    kind,
    feed,
    standing,
    last_write,
    statement,
):
    sources = {
        f"{tmp_path}/{name}": read_table(spark, awkward_warehouse, name)
        for name in feed.split()
    }
    sink = kind(
        spark, f"{tmp_path}/state", *read_tables(spark, awkward_warehouse, *standing)
    )

    def write_landing_files(newer: bool):
        for landing_dir, df in sources.items():
            split_by_load_date(df, "20160726")[newer].write.parquet(
                landing_dir, mode="append"
            )

    write_landing_files(newer=True)
    streams = [
        read_parquet_stream(spark, landing_dir, df.schema)
        for landing_dir, df in sources.items()
    ]
    stream = kind.combine(*streams) if len(streams) > 1 else streams[0]
    run_available_now(stream, sink)

    write_landing_files(newer=False)
    inject_failure(monkeypatch, FolderTable, "replace_partitions", on_call=last_write)
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        run_available_now(stream, sink)
    fail_before_commit(stream, sink, monkeypatch)
    run_available_now(stream, sink)

    assert_matches_sql(sink.read(), statement, awkward_warehouse)


def test_files_arriving_during_downtime_are_ingested_exactly_once(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    sink = LoadedFiles(spark, f"{tmp_path}/state", delimited.SIGNALS)
    stream = delimited.stream_records(spark, str(landing_dir), delimited.SIGNALS)
    # Synthetic records; the last one has an extra field.
    (landing_dir / "one.tsv").write_text("a\na\nlong" + "\t" * 7)
    fail_before_commit(stream, sink, monkeypatch)
    (landing_dir / "two.tsv").write_text("a\n")
    for _ in range(2):
        run_available_now(stream, sink)

    rows = to_multiset(sink.read().select("file_name", "mdn"))
    assert rows == {("one.tsv", "a"): 2, ("two.tsv", "a"): 1}
    assert to_multiset(sink.rejects.read().select("file_name", "first_field")) == {
        ("one.tsv", "long"): 1
    }


def test_late_event_merges_sessions_across_midnight(spark, tmp_path):
    def create_signals(*events):
        rows = [
            dict(mdn="u", start_time=f"2016-07-{day_time}", base_station=station)
            for day_time, station in events
        ]
        return table(spark, SIGNALS, rows)

    sessions = PresenceSessions(spark, str(tmp_path))
    sessions.apply(
        "one",
        create_signals(
            ("20 10:00:00", "A"), ("25 22:00:00", "A"), ("26 02:00:00", "A")
        ),
    )
    assert sessions.read().count() == 3
    unaffected_files = sorted((tmp_path / "sessions/day_str=2016-07-20").iterdir())
    sessions.apply("no valid event", create_signals(("32 00:00:00", "A")))
    sessions.apply("two", create_signals(("26 00:00:00", None), ("26 04:00:01", "B")))

    assert to_multiset(sessions.read()) == to_multiset(
        [
            ("u", "2016-07-20 10:00:00", "2016-07-20 10:00:00", 1, 1),
            ("u", "2016-07-25 22:00:00", "2016-07-26 02:00:00", 3, 1),
            ("u", "2016-07-26 04:00:01", "2016-07-26 04:00:01", 1, 1),
        ]
    )
    assert (
        sorted((tmp_path / "sessions/day_str=2016-07-20").iterdir()) == unaffected_files
    )


def test_invalid_events_are_quarantined_exactly_once(spark, tmp_path):
    rows = [dict(start_time="2016-07-26 10:00:00"), dict(mdn="u", start_time="noon")]
    distinct_events = DistinctEvents(spark, str(tmp_path))
    for _ in range(2):
        distinct_events.apply("same delivery", table(spark, SIGNALS, rows))
    assert distinct_events.read().isEmpty()
    assert to_multiset(distinct_events.quarantine.read()) == to_multiset(
        table(spark, SIGNALS, rows)
    )


def test_daily_totals_include_late_flows_and_ignore_replayed_batches(spark, tmp_path):
    def create_flow(load_date, download_bytes, mdn="u"):
        return dict(
            mdn=mdn,
            starttime="2016-07-26 10:00:00",
            download_bytes=download_bytes,
            datelabel=load_date,
        )

    store = DailyTraffic(spark, str(tmp_path))
    batches = {
        "on time": [create_flow("20160726", 5), create_flow("20160726", 1, mdn=None)],
        "late": [create_flow("20160729", -2)],
    }
    for batch_id in ("on time", "late", "on time"):
        store.apply(batch_id, table(spark, FLOWS, batches[batch_id]))
    assert to_multiset(store.read()) == to_multiset(
        [("u", "2016-07-26", 2, 3, None, "20160729")]
    )
    assert store.quarantine.read().count() == 1


def create_events(spark, *events):
    """Create a DataFrame of July 2016 events from "subscriber station day time" strings."""
    parsed_events = (event.split(maxsplit=2) for event in events)
    rows = [
        dict(mdn=mdn, base_station=station, start_time=f"2016-07-{day_time}")
        for mdn, station, day_time in parsed_events
    ]
    return table(spark, SIGNALS, rows)


@pytest.mark.parametrize("form", ["text", "parquet"])
def test_year_old_file_arriving_after_recent_file_is_ingested_exactly_once(
    spark, tmp_path, form
):
    landing_dir = tmp_path / "landing"
    state_dir = f"{tmp_path}/state"
    landing_dir.mkdir()
    if form == "text":
        sink = LoadedFiles(spark, state_dir, delimited.SIGNALS)
        stream = delimited.stream_records(spark, str(landing_dir), delimited.SIGNALS)
    else:
        sink = DistinctEvents(spark, state_dir)
        stream = read_parquet_stream(spark, str(landing_dir), SIGNALS)

    for mdn, age_seconds in {"fresh": 0, "archived": 365 * 86400}.items():
        df = create_events(spark, f"{mdn} A 26 10:00:00")
        files_before = set(landing_dir.iterdir())
        df = df.select("mdn") if form == "text" else df
        df.write.save(str(landing_dir), format=form, mode="append")
        for file in set(landing_dir.iterdir()) - files_before:
            os.utime(file, (time.time() - age_seconds,) * 2)
        run_available_now(stream, sink)
    run_available_now(stream, sink)
    assert to_multiset(sink.read().select("mdn")) == {("fresh",): 1, ("archived",): 1}


def test_profile_batch_does_not_scan_events_from_other_days(strained, tmp_path):
    stations_df = table(
        strained, STATIONS, [(1, "home", "h1", 1), (2, "work", "w1", 2)]
    )
    categories_df = table(strained, CATEGORIES, [(1, 1, None), (2, 10, None)])
    store = ProfileStore(strained, str(tmp_path), stations_df, categories_df)

    def apply_batch(batch_id, *events):
        # Corrupt the existing event files so that any scan of them fails.
        for file in list_parquet_files(tmp_path / "events"):
            file.write_text("x")
        store.apply(batch_id, create_events(strained, *events))
        return dict(store.read().select("mdn", "wd_move_loc").collect())

    assert apply_batch("first", "u home 25 08:00:00", "v work 26 08:00:00") == {
        "u": 0,
        "v": 10,
    }
    files_before = list_parquet_files(tmp_path / "profiles")
    assert apply_batch("new day", "u unlisted 28 08:00:00") == {"u": 1, "v": 10}
    assert apply_batch("late", "u work 27 08:00:00") == {"u": 10, "v": 10}
    assert files_before < list_parquet_files(tmp_path / "profiles")


def test_small_batch_does_not_rewrite_last_known_station_files(spark, tmp_path):
    last_known_station = LastKnownStation(
        spark, str(tmp_path), table(spark, STATIONS, [])
    )
    last_known_station.apply(
        "many", create_events(spark, *(f"u{n} A 26 10:00:00" for n in range(100)))
    )
    files_before = list_parquet_files(tmp_path)
    last_known_station.apply(
        "few", create_events(spark, "u1 B 27 10:00:00", "u2 B 20 10:00:00")
    )

    assert files_before < list_parquet_files(tmp_path)
    assert (
        spark.read.parquet(
            *map(str, list_parquet_files(tmp_path) - files_before)
        ).count()
        == 2
    )
    actual = to_multiset(
        last_known_station.read().select("base_station", "event_count")
    )
    assert actual == {("A", 1): 98, ("B", 2): 1, ("A", 2): 1}


def test_very_late_row_rewrites_only_its_partition_and_leaves_no_scratch_dirs(
    strained, tmp_path
):
    def get_partition_days(files):
        return {file.parent.name[-2:] for file in files if "_merge" not in file.parts}

    scratch_dir = Path(scratch_root(strained).removeprefix("file:"))
    sessions = PresenceSessions(strained, str(tmp_path))
    history = (f"{mdn} A {day} 10:00:00" for mdn in "uv" for day in range(18, 28))
    sessions.apply("history", create_events(strained, *history))
    files_before = list_parquet_files(tmp_path)
    scratch_dirs_before = set(scratch_dir.glob("*/")) | set(scratch_dir.glob("*/*/"))
    sessions.apply(
        "mixed", create_events(strained, "u B 19 11:00:00", "u A 28 10:00:00")
    )

    assert get_partition_days(files_before ^ list_parquet_files(tmp_path)) == {
        "19",
        "28",
    }
    assert (
        set(scratch_dir.glob("*/")) | set(scratch_dir.glob("*/*/"))
        == scratch_dirs_before
    )
    assert to_multiset(sessions.read().select("event_count", "station_count")) == {
        (1, 1): 20,
        (2, 2): 1,
    }


def busy_day(spark):
    return create_events(spark, *(f"u{n} A 26 10:00:00" for n in range(300)))


def test_late_event_does_not_shuffle_unaffected_hourly_rows(
    strained, tmp_path, monkeypatch
):
    activity = HourlyActivity(strained, str(tmp_path))
    empty_flows_df = table(strained, FLOWS, [])
    activity.apply("day", activity.combine(busy_day(strained), empty_flows_df))
    shuffle_counts = record_shuffles(monkeypatch, MergeTable, "rewrite")
    activity.apply(
        "late",
        activity.combine(create_events(strained, "u1 B 26 10:30:00"), empty_flows_df),
    )
    assert 0 < sum(shuffle_counts) < 30
    assert to_multiset(activity.read().select("event_count")) == {(1,): 299, (2,): 1}


def test_late_event_does_not_shuffle_unaffected_digests(
    strained, tmp_path, monkeypatch
):
    stations_df = table(strained, STATIONS, [(1, "A", "A1", 1), (2, "B", "B1", 2)])
    categories_df = table(strained, CATEGORIES, [(1, 1, None), (2, 10, None)])
    store = ProfileStore(strained, str(tmp_path), stations_df, categories_df)
    store.apply("day", busy_day(strained))
    shuffle_counts = record_shuffles(monkeypatch, MergeTable, "rewrite", "mdn")
    store.apply("late", create_events(strained, "u1 B 26 11:00:00"))
    assert 0 < sum(shuffle_counts) < 30
    assert to_multiset(store.read().select("wday_out_time")) == {
        (0,): 299,
        (11 * 3600,): 1,
    }


def test_late_duplicate_does_not_shuffle_unaffected_events(
    strained, tmp_path, monkeypatch
):
    distinct_events = DistinctEvents(strained, str(tmp_path))
    distinct_events.apply("day", busy_day(strained))
    shuffle_counts = record_shuffles(monkeypatch, DeliveryLog, "add")
    distinct_events.apply(
        "late", create_events(strained, "u1 A 26 10:00:00", "u1 B 26 10:00:00")
    )
    assert 0 < sum(shuffle_counts) < 30
    assert to_multiset(distinct_events.read().select("base_station")) == {
        ("A",): 300,
        ("B",): 1,
    }


def test_late_event_does_not_shuffle_unaffected_station_visits(
    strained, tmp_path, monkeypatch
):
    station_load = StationLoad(strained, str(tmp_path))
    station_load.apply("day", busy_day(strained))
    shuffle_counts = record_shuffles(monkeypatch, DeliveryLog, "add")
    station_load.apply(
        "late", create_events(strained, "u1 A 26 10:10:00", "new A 26 10:20:00")
    )
    assert 0 < sum(shuffle_counts) < 30
    assert to_multiset(station_load.read().select("event_count", "subscribers")) == {
        (302, 301): 2
    }


def test_late_event_rewrites_partition_without_shuffling_unaffected_sessions(
    strained, tmp_path, monkeypatch
):
    sessions = PresenceSessions(strained, str(tmp_path))
    sessions.apply("day", busy_day(strained))
    shuffle_counts = record_shuffles(monkeypatch, MergeTable, "rewrite")
    sessions.apply("late", create_events(strained, "u1 B 26 11:00:00"))
    assert len(shuffle_counts) == 1 and sum(shuffle_counts) < 30
    assert to_multiset(sessions.read().select("event_count", "station_count")) == {
        (1, 1): 299,
        (2, 2): 1,
    }


def test_daily_digests_sort_events_only_once(spark):
    stations_df = table(spark, STATIONS, [(1, "A", "A1", 1)])
    digests_df = build_daily_digests(
        busy_day(spark), stations_df, table(spark, CATEGORIES, [(1, 1, None)])
    )
    sort_nodes = [node for node in plan_nodes(digests_df) if node.nodeName() == "Sort"]
    assert sum("mdn#" in node.output().toString() for node in sort_nodes) == 1
    assert to_multiset(digests_df.select("day_str", "weight.bs_weight_mul")) == {
        ("2016-07-26", 1): 300
    }
