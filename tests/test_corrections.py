"""Tests that station dimension corrections reprocess only the affected data."""

import pytest

from cellwake.functions.collation import case_blind, exact
from cellwake.plans.mobility import restatement
from cellwake.plans.mobility.profile import PROFILE_SCHEMA, build_profiles
from cellwake.plans.mobility.restatement import Restatement
from cellwake.plans.stations.corrections import (
    VisitorIndex,
    find_affected_visits,
    find_changed_stations,
)
from cellwake.plans.stations.lookup import match_stations
from cellwake.plans.storage.history import store_by_subscriber
from cellwake.sources.files import Files
from cellwake.sources.schemas import CATEGORIES, STATIONS
from cellwake.sources.targets import FolderTable
from cellwake.sources.versions import VersionedTable
from cellwake.workspace import materialize
from tests.support import (
    Interrupted,
    to_multiset,
    inject_failure,
    count_scanned_rows,
    table,
)

EVENT_COUNT = 40_000


@pytest.fixture(scope="module")
def city(spark):
    """Build data where subscriber n visits station n % 500 and the next; station 7 is corrected."""
    signals = spark.range(EVENT_COUNT).selectExpr(
        "'u' || id % 2000 AS mdn",
        "format_string('2016-07-26 %02d:30:00', id div 2000) AS start_time",
        "'s' || (id + id div 20000) % 500 AS base_station",
        "'1' AS sector",
    )
    stations, corrected = (
        table(
            spark,
            STATIONS,
            [(n, f"s{n}", "x_1", 2 if n == corrected_id else 1) for n in range(500)],
        )
        for corrected_id in (None, 7)
    )
    categories = table(spark, CATEGORIES, [(1, 1, "home"), (2, 10, "work")])
    return materialize(signals), stations, corrected, categories


@pytest.fixture(scope="module")
def index(city, tmp_path_factory):
    return VisitorIndex.build(
        city[0], str(tmp_path_factory.mktemp("index")), buckets=16
    )


def get_modification_times(directory) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_detects_every_kind_of_station_lookup_change(spark):
    def create_stations(*rows):
        return table(spark, STATIONS, [(n, *row) for n, row in enumerate(rows)])

    unchanged_rows = [("same", "_1", 1), ("same", "_1", 2), (None, "_1", 1)]
    before_df = create_stations(
        *unchanged_rows,
        ("gone", "_1", None),
        ("unknown", "_1", None),
        ("fallback", "_2", 2),
        ("fallback", "_1", 1),
        ("sector", "_1", 1),
        ("needless", "_1", 1),
    )
    after_df = create_stations(
        *unchanged_rows,
        ("new", None, None),
        ("unknown", "_1", 15),
        ("fallback", "_2", 2),
        ("fallback", "_1", 1),
        ("sector", "_1", 1),
        ("sector", "_2", 2),
        ("needless", "_1", 1),
        ("needless", "_2", 1),
    )
    changed_df = find_changed_stations(before_df, after_df.drop("dim_seq"))
    assert to_multiset(changed_df) == to_multiset(
        zip(["gone", "new", "unknown", "fallback", "sector"])
    )


def test_index_lookup_matches_full_scan_and_reads_few_entries(city, index):
    signals, stations, corrected, _ = city
    indexed_visits = find_affected_visits(signals, stations, corrected, index)
    assert 8 <= count_scanned_rows(indexed_visits) < index.visits.read().count() / 8
    assert to_multiset(indexed_visits) == to_multiset(
        find_affected_visits(signals, stations, corrected)
    )
    with pytest.raises(ValueError, match="index covers 40000 rows"):
        find_affected_visits(
            signals.union(signals.limit(1)), stations, corrected, index
        )


def test_incrementally_updated_index_matches_full_scan(city, tmp_path):
    signals, stations, corrected, _ = city
    is_early = signals["start_time"] < "2016-07-26 05"
    initial_index = VisitorIndex.build(
        signals.where(is_early), str(tmp_path), buckets=4
    )
    with pytest.raises(ValueError, match="index covers 10000 rows"):
        find_affected_visits(signals, stations, corrected, initial_index)

    for _ in range(2):
        updated_index = initial_index.add("rest of the day", signals.where(~is_early))

    expected = to_multiset(find_affected_visits(signals, stations, corrected))
    assert len(expected) == 8
    assert (
        to_multiset(find_affected_visits(signals, stations, corrected, updated_index))
        == expected
    )


def test_station_correction_recomputes_and_upserts_only_affected_profiles(
    spark, city, index, tmp_path, monkeypatch
):
    signals, stations, corrected, categories = city
    history = store_by_subscriber(signals, f"{tmp_path}/history", row_group_bytes=2**12)
    target = VersionedTable(spark, f"{tmp_path}/profiles", PROFILE_SCHEMA)
    target.append(build_profiles(signals, stations, categories))
    job = Restatement(target, f"{tmp_path}/progress")

    # Fail after the new profiles are published but before progress is recorded.
    inject_failure(monkeypatch, Files, "write_text", on_call=3)
    with pytest.raises(Interrupted):
        job.run(history, stations, corrected, categories, index=index)
    job.run(history, stations, corrected, categories, index=index)

    visitors = [f"u{n}" for n in range(2000) if n % 500 in (6, 7)]
    assert to_multiset(job.changes.read().select("mdn")) == to_multiset(zip(visitors))
    assert [part.rows for part in target.version().parts] == [2000, len(visitors)]
    assert to_multiset(target.read()) == to_multiset(
        build_profiles(signals, corrected, categories)
    )
    scanned_rows = count_scanned_rows(
        restatement._get_affected_subscriber_events(history, stations, corrected, index)
    )
    assert 20 * len(visitors) <= scanned_rows < EVENT_COUNT / 10


@pytest.mark.parametrize("kind", [FolderTable, VersionedTable])
def test_empty_correction_and_rerun_of_completed_job_write_no_profiles(
    spark, city, tmp_path, kind
):
    signals, stations, corrected, categories = city
    target = kind(spark, f"{tmp_path}/profiles", PROFILE_SCHEMA)
    target.append(build_profiles(signals, stations, categories))
    initial_mtimes = get_modification_times(tmp_path / "profiles")
    Restatement(target, f"{tmp_path}/idle").run(signals, stations, stations, categories)
    assert get_modification_times(tmp_path / "profiles") == initial_mtimes

    Restatement(target, f"{tmp_path}/progress").run(*city)
    final_mtimes = get_modification_times(tmp_path)
    Restatement(target, f"{tmp_path}/progress").run(*city)
    assert get_modification_times(tmp_path) == final_mtimes
    assert to_multiset(target.read()) == to_multiset(
        build_profiles(signals, corrected, categories)
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_lookup_can_ignore_case_and_trailing_spaces_including_hot_keys(
    request, session
):
    spark = request.getfixturevalue(session)
    station_rows = [
        (1, "0a3F ", "0A3F_1", 1),
        (2, "0A3F", "0A3F_b", 2),
        (3, "É", "É_1", 3),
    ]
    expected = {
        ("0A3F", "B "): [("station", 2), ("sector", 2)],
        ("0a3f  ", "1"): [("none", None), ("sector", 1)],
        ("0A3f", "9"): [("none", None), ("station", 1)],
        (" 0A3F", "1"): [("none", None)] * 2,
        ("0A3F\t", "1"): [("none", None)] * 2,
        ("é", "1"): [("none", None)] * 2,
    }
    events = table(spark, "base_station string, sector string", [*expected] * 10)
    for i, collation in enumerate([exact, case_blind]):
        matched_df = match_stations(
            events, table(spark, STATIONS, station_rows), collation
        )
        assert to_multiset(matched_df) == {
            (*cell, *matches[i]): 10 for cell, matches in expected.items()
        }
        # No raw key is hot on its own, but three variants normalise to a single hot key.
        is_split = (
            "Union" in matched_df._jdf.queryExecution().optimizedPlan().toString()
        )
        assert is_split == (session == "strained" and collation is case_blind)
