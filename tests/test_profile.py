"""Tests for mobility profiles, using small datasets with hand-computed results."""

import random

import pytest

from cellwake.plans.mobility.calendar import STUDY_CALENDAR, Calendar
from cellwake.plans.mobility.jobs import ProfileStore, build_profile_table
from cellwake.plans.mobility.places import resolve_event_places
from cellwake.plans.mobility.profile import PROFILE_SCHEMA, build_profiles
from cellwake.sources.schemas import CATEGORIES, SIGNALS, STATIONS
from cellwake.sources.targets import FolderTable
from tests.support import to_multiset, table

# Station X is missing from the dimension table, and category 9 has no weight.
STATION_ROWS = [
    (1, "A", "A1", 1),
    (2, "A", "A2", 2),
    (3, "B", "B1", 2),
    (4, "C", "C1", 3),
    (5, "N", "N2", 3),
    (6, "N", "N1", None),
    (7, "W", "W1", 9),
    (8, "A", "A11", 3),
]
CATEGORY_ROWS = [(1, 1, None), (2, 10, None), (3, 100, None)]

# Events are "day-of-July time station/sector". The 26th and 28th are workdays, the 30th a rest day.
CASES = {
    "commutes, and dwell goes to the later event": (
        "26 06:00 A/1, 26 08:00 B/1, 26 18:00 B/1, 26 19:00 A/1, 26 23:00 A/1, "
        "30 09:00 A/1, 30 15:00 C/1",
        (28800, 68400, 54000, 54000, 52, 301),
    ),
    "a last day without a move halves the mean": (
        "26 06:00 A/1, 26 08:00 B/1, 28 10:00 A/1",
        (14400, 14400, 0, 0, 11, 0),
    ),
    "a later day of neither type is the last day": (
        "26 06:00 A/1, 26 08:00 B/1, 28 10:00 A/1, 29 10:00 A/1",
        (28800, 28800, 0, 0, 11, 0),
    ),
    "an event at midnight is no predecessor": (
        "26 00:00 A/1, 26 08:00 B/1, 26 12:00 C/1",
        (43200, 43200, 0, 0, 211, 0),
    ),
    "unlisted stations inherit a category across days": (
        "26 01:00 X/1, 26 02:00 B/1, 26 14:00 X/1, 27 10:00 C/1, 28 10:00 X/1",
        (3600, 25200, 0, 0, 150, 0),
    ),
    "a change of sector is no move, and a whole day is a 9": (
        "30 00:00:01 A/2, 30 23:59:59 A/9",
        (0, 0, 0, 0, 0, 19),
    ),
    "a sector listed without a category does not fall back": (
        "26 01:00 B/1, 26 07:00 W/1, 26 08:00 N/1",
        (25200, 28800, 0, 0, 40, 0),
    ),
    "with no weight to carry, the signature is null": (
        "26 01:00 W/1, 26 02:00 A/1",
        (7200, 7200, 0, 0, None, 0),
    ),
    "a row with an invalid time passes no weight on": (
        "26 25:00 A/1, 32 01:00 X/1, 26 01:00 W/1",
        (0, 0, 0, 0, None, 0),
    ),
    "a row with an invalid time is not the first event": (
        "26 25:00 A/1, 26 01:00 X/1, 26 02:00 W/1",
        (7200, 7200, 0, 0, 0, 0),
    ),
    "seen only on other days": ("27 01:00 A/1, 27 02:00 B/1", (0, 0, 0, 0, 0, 0)),
    "seen only with invalid times": ("32 01:00 A/1", (0, 0, 0, 0, 0, 0)),
    "halves round up, and days are counted per category": (
        "26 06:00 A/1, 26 08:00 B/1, 28 02:00:01 A/1, 28 08:00:01 C/1",
        (28801, 28801, 0, 0, 311, 0),
    ),
    "a missing station hides the moves around it": (
        "26 01:00 A/1, 26 02:00 /1, 26 03:00 B/1",
        (0, 0, 0, 0, 11, 0),
    ),
    "the least of the days' first weights is used": (
        "26 01:00 C/1, 26 02:00 W/1, 26 03:00 A/1, 26 04:00 W/1, 28 01:00 B/1, 28 02:00 W/1",
        (7200, 10800, 0, 0, 121, 0),
    ),
    None: ("26 01:00 A/1, 26 02:00 B/1", (0, 0, 0, 0, 0, 0)),
}
EXPECTED = [(mdn, *features) for mdn, (_, features) in CASES.items()]


def build_signal_rows(mdn, events: str) -> list[tuple]:
    rows = []
    for day, time, location in map(str.split, events.split(", ")):
        station, sector = location.split("/")
        start_time = f"2016-07-{day} {time}:00"[:19]
        rows.append((mdn, start_time, station or None, sector, None, None, None))
    return rows


def build_all_signal_rows() -> list[tuple]:
    rows = [
        row
        for mdn, (events, _) in CASES.items()
        for row in build_signal_rows(mdn, events)
    ]
    random.Random(0).shuffle(rows)
    return rows


def create_dimension_tables(spark, category_rows=CATEGORY_ROWS):
    return table(spark, STATIONS, STATION_ROWS), table(spark, CATEGORIES, category_rows)


def test_profiles_match_hand_computed_values(spark):
    assert to_multiset(
        build_profiles(
            table(spark, SIGNALS, build_all_signal_rows()),
            *create_dimension_tables(spark),
        )
    ) == to_multiset(EXPECTED)


def test_profiles_are_unaffected_by_duplicates_and_hot_keys(strained):
    signals_df = table(strained, SIGNALS, build_all_signal_rows() * 25)
    assert to_multiset(
        build_profiles(signals_df, *create_dimension_tables(strained))
    ) == to_multiset(EXPECTED)


def test_inherited_unknown_category_uses_standard_weight_lookup(spark):
    signals_df = table(
        spark,
        SIGNALS,
        build_signal_rows("u", "26 01:00 X/1, 26 01:00 X/1, 26 02:00 W/1"),
    )
    resolved_df = resolve_event_places(
        signals_df, *create_dimension_tables(spark, [(15, 7, None)])
    ).orderBy("event_no")
    assert [row[-2:] for row in resolved_df.collect()] == [(15, 0), (15, 7), (9, 7)]


def test_explicit_dates_override_weekday_rules(spark):
    events = "25 06:00 A/1, 25 07:00 B/1, 26 06:00 A/1, 26 08:00 B/1, 30 06:00 A/1, 30 11:00 B/1"
    calendar = Calendar(
        workdays=["2016-07-30"], rest_days=["2016-07-26"], by_weekday=True
    )
    signals_df = table(spark, SIGNALS, build_signal_rows("u", events))
    profile = build_profiles(
        signals_df, *create_dimension_tables(spark), calendar
    ).first()
    assert (profile.wday_out_time, profile.eday_out_time) == (9 * 3600, 8 * 3600)


def test_calendar_rejects_overlapping_workdays_and_rest_days():
    with pytest.raises(ValueError, match="2016-07-26"):
        Calendar(workdays=["2016-07-26"], rest_days=["2016-07-26"])


def test_job_appends_by_column_name_and_quarantines_invalid_timestamps(spark, tmp_path):
    existing_df = table(spark, PROFILE_SCHEMA, [("earlier", 1, 2, 3, 4, 5, 6)])
    existing_df.select(*reversed(PROFILE_SCHEMA.names)).write.parquet(
        f"{tmp_path}/profiles"
    )
    target = FolderTable.existing(spark, f"{tmp_path}/profiles")
    quarantine = FolderTable(spark, f"{tmp_path}/bad", SIGNALS)
    signals_df = table(spark, SIGNALS, build_all_signal_rows())

    build_profile_table(
        signals_df, *create_dimension_tables(spark), STUDY_CALENDAR, target, quarantine
    )

    assert to_multiset(target.read().select(*PROFILE_SCHEMA.names)) == to_multiset(
        EXPECTED
    ) + to_multiset(existing_df)
    invalid_timestamps = to_multiset(quarantine.read().select("start_time"))
    assert invalid_timestamps == {
        ("2016-07-26 25:00:00",): 2,
        ("2016-07-32 01:00:00",): 2,
    }


def test_job_rejects_duplicate_category_before_writing(spark, tmp_path):
    target = FolderTable(spark, f"{tmp_path}/profiles", PROFILE_SCHEMA)
    quarantine = FolderTable(spark, f"{tmp_path}/bad", SIGNALS)
    inputs = table(spark, SIGNALS, build_all_signal_rows()), *create_dimension_tables(
        spark, [(2, 1, None), (2, 10, None)]
    )
    with pytest.raises(ValueError, match="category 2"):
        build_profile_table(*inputs, STUDY_CALENDAR, target, quarantine)
    assert not list(tmp_path.iterdir())


def test_applying_batch_records_change_kind_and_is_idempotent(spark, tmp_path):
    def create_batch(**events_by_mdn):
        return table(
            spark,
            SIGNALS,
            [
                row
                for mdn, events in events_by_mdn.items()
                for row in build_signal_rows(mdn, events)
            ],
        )

    store = ProfileStore(spark, str(tmp_path), *create_dimension_tables(spark))
    day_events = "26 06:00 A/1, 26 08:00 B/1"
    store.apply(
        "first", create_batch(late=day_events, repeated=day_events, quiet=day_events)
    )
    second_batch_df = create_batch(
        late="26 07:00 B/1", repeated="26 08:00 B/1", new=day_events
    )
    for _ in range(2):
        store.apply("second", second_batch_df)
        changes_df = store.read_changes().select("mdn", "wday_out_time", "change_kind")
        assert to_multiset(changes_df) == to_multiset(
            [
                ("late", 25200, "updated"),
                ("repeated", 28800, "unchanged"),
                ("quiet", 28800, "unchanged"),
                ("new", 28800, "inserted"),
            ]
        )
