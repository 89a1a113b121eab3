"""Tests for idempotency and failure recovery in jobs that read and write the same table."""

import pytest

from cellwake.plans.mobility.jobs import profile_signal_files
from cellwake.plans.mobility.profile import PROFILE_SCHEMA, build_profiles
from cellwake.plans.mobility.restatement import Restatement
from cellwake.plans.stations.dimension import MERGED_STATION_SCHEMA, merge_categories
from cellwake.sources.delimited import REJECTS_SCHEMA
from cellwake.sources.schemas import (
    CATEGORIES,
    SIGNALS,
    STATION_CATEGORY,
    STATION_GEO,
    STATIONS,
)
from cellwake.sources.targets import FolderTable
from tests.support import Interrupted, to_multiset, table

CATEGORY_ROWS = [(1, 1, "home"), (2, 10, "work")]


def fail_during_overwrite(target, monkeypatch):
    """Make the next overwrite truncate the target table and then fail."""
    original_replace = target.replace

    def truncate_then_fail(df):
        monkeypatch.undo()
        original_replace(df.limit(0))
        raise Interrupted

    monkeypatch.setattr(target, "replace", truncate_then_fail)


def test_dimension_merge_recovers_from_failure_and_rerun_reports_no_changes(
    spark, tmp_path, monkeypatch
):
    target = FolderTable(spark, f"{tmp_path}/stations", MERGED_STATION_SCHEMA)
    target.append(table(spark, STATIONS, [(3, "A", "A_1", None), (7, "B", "B_1", 1)]))
    sectors = [
        (10, "1", "A"),
        (11, "2", "C"),
        (11, "1", "C"),
        (11, "1", "C"),
        (12, "1", "D"),
    ]
    category_names = [(10, " work "), (11, "work"), (11, "home"), (12, "unheard of")]
    merge_args = (
        table(spark, STATION_GEO, [(*sector, None, None) for sector in sectors]),
        table(
            spark,
            STATION_CATEGORY,
            [dict(bs_seq=seq, bs_cat_desc=name) for seq, name in category_names],
        ),
        table(spark, CATEGORIES, CATEGORY_ROWS),
        f"{tmp_path}/progress",
    )
    expected = [
        (3, "A", "A_1", 2, None, "updated"),
        (7, "B", "B_1", 1, 1, "unchanged"),
        (8, "C", "C_1", 1, None, "inserted"),
        (9, "C", "C_2", 1, None, "inserted"),
    ]
    merge_categories(target, *merge_args)
    assert to_multiset(target.read()) == to_multiset(expected)

    fail_during_overwrite(target, monkeypatch)
    with pytest.raises(Interrupted):
        merge_categories(target, *merge_args)
    merge_categories(target, *merge_args)
    assert to_multiset(target.read()) == to_multiset(
        (*row[:4], row[3], "unchanged") for row in expected
    )


def test_interrupted_or_repeated_restatement_preserves_previous_signatures(
    spark, tmp_path, monkeypatch
):
    events = [
        ("u", "08", "A"),
        ("u", "09", "unlisted"),
        ("v", "08", "B"),
        (None, "08", "A"),
    ]
    rows = [
        dict(mdn=mdn, start_time=f"2016-07-26 {hour}:00:00", base_station=station)
        for mdn, hour, station in events
    ]
    signals_df = table(spark, SIGNALS, rows)
    categories_df = table(spark, CATEGORIES, CATEGORY_ROWS)
    stations_df = table(spark, STATIONS, [(1, "A", "A_1", 1), (2, "B", "B_1", 1)])
    corrected_stations_df = table(
        spark, STATIONS, [(1, "A", "A_1", 2), (2, "B", "B_1", 1)]
    ).drop("dim_seq")
    target = FolderTable(spark, f"{tmp_path}/profiles", PROFILE_SCHEMA)
    target.append(build_profiles(signals_df, stations_df, categories_df))
    restatement = Restatement(target, f"{tmp_path}/progress")

    fail_during_overwrite(target, monkeypatch)
    with pytest.raises(Interrupted):
        restatement.run(signals_df, stations_df, corrected_stations_df, categories_df)
    for _ in range(2):
        restatement.run(signals_df, stations_df, corrected_stations_df, categories_df)
    result_columns = [
        "mdn",
        "wd_move_loc",
        "old_wd_move_loc",
        "recategorised_events",
        "change_kind",
    ]
    assert to_multiset(restatement.read().select(result_columns)) == to_multiset(
        [
            ("u", 10, 1, 2, "updated"),
            ("v", 1, 1, 0, "unchanged"),
            (None, 0, 0, 0, "unchanged"),
        ]
    )


def test_second_file_load_does_not_duplicate_subscribers(spark, tmp_path):
    schemas = dict(
        events=SIGNALS, target=PROFILE_SCHEMA, rejects=REJECTS_SCHEMA, bad_times=SIGNALS
    )
    tables = {
        name: FolderTable.scratch(spark, name, schema)
        for name, schema in schemas.items()
    }
    dimensions = table(spark, STATIONS, []), table(spark, CATEGORIES, [])
    for name, records in {
        "first": "u\tnoon",
        "second": "u\t2016-07-26 08:00:00\nv\tdusk",
    }.items():
        (tmp_path / name).write_text(records)
        profile_signal_files(spark, f"{tmp_path}/{name}", *dimensions, **tables)
    for name in ("target", "bad_times"):
        assert to_multiset(tables[name].read().select("mdn")) == {("u",): 1, ("v",): 1}
