"""Small test cases with hand-calculated expected results."""

import math
import random
from collections import Counter
from itertools import combinations, groupby

import pytest

from cellwake.plans.mobility.calendar import STUDY_CALENDAR
from cellwake.plans.mobility.events import compute_mean_move_times
from cellwake.plans.mobility.journeys import build_handover_matrix, detect_trips
from cellwake.plans.mobility.routines import mine_frequent_routines
from cellwake.plans.quality.reports import audit_flow_loads, audit_station_positions
from cellwake.plans.stations.lookup import match_stations
from cellwake.plans.traffic.usage import hourly_load, traffic_by_place
from cellwake.sources import delimited
from cellwake.sources.schemas import FLOWS, SIGNALS, STATION_GEO, STATIONS
from tests.support import to_multiset, table

KM_PER_DEGREE = 6371 * math.pi / 180


def seen(mdn: str, day: int, route: str) -> list[dict]:
    """Build a subscriber's events for a day in July 2016 from a route like ``A@08:00 B@09:30``."""
    stops = (stop.split("@") for stop in route.split())
    return [
        dict(mdn=mdn, base_station=station, start_time=f"2016-07-{day} {time}:00")
        for station, time in stops
    ]


def flow(start: str, end: str, download_bytes: int, **overrides) -> dict:
    timestamps = dict(starttime=f"2016-07-{start}", endtime=f"2016-07-{end}")
    return (
        dict(mdn="u", url_type="news", download_bytes=download_bytes, upload_bytes=0)
        | timestamps
        | overrides
    )


@pytest.fixture
def stations(spark):
    return table(
        spark, STATIONS, [(1, "A", "A_1", 1), (2, "B", "B_1", 2), (3, "C", "C_1", 1)]
    )


@pytest.mark.parametrize("unordered", [[], ["dim_seq"]], ids=["null order", "no order"])
def test_station_match_uses_lowest_sector_and_category_without_row_order(
    spark, unordered
):
    sector_categories = [
        ("A_2", 5),
        (None, 1),
        ("A_11", 2),
        ("A_1", None),
        ("A_1", 7),
        ("A_1", 6),
    ]
    stations_df = table(
        spark, STATIONS, [(None, "A", *row) for row in sector_categories]
    ).drop(*unordered)
    events_df = table(
        spark, "base_station string, sector string", [("A", n) for n in "123"]
    )
    matched_df = match_stations(events_df, stations_df).select("sector", "bs_cat_seq")
    assert dict(matched_df.collect()) == {"1": 6, "2": 5, "3": 6}


def test_validation_and_loading_parse_stray_quotes_consistently(spark, tmp_path):
    # Synthetic records with stray quotes.
    records = {
        '2,"ab"cd': "abcd",
        '3,"ab" ': "ab ",
        '4,a"b': 'a"b',
        '5,"a""\nb"': 'a"\nb',
    }
    (tmp_path / "addresses.csv").write_text("\n".join(records))
    raw_df = table(
        spark, "file_name string, raw_text string", [("f", text) for text in records]
    )
    layout = delimited.STATION_ADDR
    loaded_df = delimited.read_records(spark, [str(tmp_path)], layout)
    for parsed_df in (loaded_df, delimited.split_records(raw_df, layout)):
        valid_df = delimited.accepted_rows(parsed_df, layout).drop("file_name")
        assert to_multiset(valid_df) == to_multiset(enumerate(records.values(), 2))


def test_stationary_last_day_halves_mean_move_times(spark):
    rows = seen("u", 26, "A@07:00 B@08:00 A@18:00") + seen("u", 28, "A@07:00 A@19:00")
    means_df = compute_mean_move_times(table(spark, SIGNALS, rows), STUDY_CALENDAR)
    assert to_multiset(means_df) == to_multiset(
        [("u", 0, 2, 1, 2, 28800, 64800, 14400, 32400)]
    )


def test_handover_matrix_counts_ping_pongs_within_five_minutes_and_resets_at_midnight(
    spark,
):
    rows = seen("u", 26, "A@08:00 B@08:01 A@08:06 B@08:12") + seen("u", 27, "A@00:01")
    rows += seen("v", 26, "A@09:00 B@09:02") + seen("v", 30, "A@09:00 B@09:02")
    assert to_multiset(
        build_handover_matrix(table(spark, SIGNALS, rows))
    ) == to_multiset(
        [
            (0, "A", "B", 3, 2, 180, 1),
            (0, "B", "A", 1, 1, 300, 0),
            (1, "A", "B", 1, 1, 120, 0),
        ]
    )


def test_trips_span_short_stays_and_exclude_round_trips(spark, stations):
    route = "A@07:00 A@07:30 C@07:40 X@07:50 B@08:00 B@09:00 "
    route += "C@09:10 B@09:20 B@10:00 X@11:00 X@12:00"
    geo_rows = [
        dict(bsid=station, longitude=lon, latitude=0.0)
        for station, lon in zip("ABC", (1.0, 2.0, 4.0))
    ]
    signals_df = table(spark, SIGNALS, seen("u", 26, route) * 2)
    trips_df = detect_trips(signals_df, stations, table(spark, STATION_GEO, geo_rows))
    first_trip, second_trip = sorted(
        trips_df.drop("mdn", "depart_time", "arrive_time").collect()
    )
    assert first_trip[:7] == (1, "A", "B", 1, 2, 1800, 2)
    assert first_trip[7:] == pytest.approx((KM_PER_DEGREE, 5 * KM_PER_DEGREE))
    assert second_trip == (2, "B", "X", 2, 15, 3600, 0, None, None)


def test_routines_allow_gaps_and_count_support_once_per_sequence(spark, stations):
    rows = seen("u", 26, "A@07:00 C@08:00 B@09:00 A@18:00 B@19:00")
    rows += seen("u", 27, "A@07:00 X@08:00 B@09:00 C@18:00") + seen("v", 26, "B@07:00")
    rows += seen("v", 28, "A@07:00 C@08:00") + seen("u", 30, "A@07:00")
    routines_df = mine_frequent_routines(
        table(spark, SIGNALS, rows), stations, least_diaries=2
    )
    support_counts = {"1": 3, "2": 3, "1>1": 2, "1>2": 2, "2>1": 2, "1>2>1": 2}
    assert to_multiset(routines_df) == to_multiset(
        (0, routine, routine.count(">") + 1, n, n / 4)
        for routine, n in support_counts.items()
    )


def test_routines_match_brute_force_for_long_sequences_with_many_categories(strained):
    rng = random.Random(0)
    sequences = {("fleet", 25): [0, *rng.choices(range(1, 600), k=1200), 600]}
    sequences |= {(f"u{n}", 26): rng.choices([0, 1, 2, 3, 600], k=5) for n in range(8)}
    rows, support_counts = [], Counter()
    for (mdn, day), places in sequences.items():
        stops = (f"{place}@{n // 60:02}:{n % 60:02}" for n, place in enumerate(places))
        rows += seen(mdn, day, " ".join(stops))
    collapsed_sequences = [
        [place for place, _ in groupby(places)] for places in sequences.values()
    ]
    candidates = {
        pattern
        for sequence in collapsed_sequences[1:]
        for n in range(1, 6)
        for pattern in combinations(sequence, n)
    }
    for routine in candidates:
        support_counts[routine] = sum(
            all(place in remaining for place in routine)
            for remaining in map(iter, collapsed_sequences)
        )

    stations_df = table(strained, STATIONS, [(n, str(n), "1", n) for n in range(601)])
    routines_df = mine_frequent_routines(
        table(strained, SIGNALS, rows), stations_df, least_diaries=2
    )
    assert to_multiset(routines_df.select("routine", "diary_count")) == to_multiset(
        (">".join(map(str, routine)), n)
        for routine, n in support_counts.items()
        if n >= 2
    )


def test_hourly_load_prorates_bytes_over_flow_duration(spark):
    rows = [
        flow("26 09:59:58", "26 10:00:01", 400),
        flow("26 10:00:01", "26 10:00:01", 7),
    ]
    rows += [flow("26 10:00:02", "25 00:00:00", 1)]
    rows += [flow("01 00:00:00", "20 23:59:59", 480, url_type="video")]
    hourly_df = hourly_load(table(spark, FLOWS, rows))
    assert to_multiset(
        hourly_df.where("url_type = 'news'").drop("url_type")
    ) == to_multiset(
        [("2016-07-26 09:00:00", 1, 1, 200), ("2016-07-26 10:00:00", 3, 2, 208)]
    )
    hourly_bytes = [
        row.carried_bytes for row in hourly_df.where("url_type = 'video'").collect()
    ]
    assert hourly_bytes == pytest.approx([1] * 480)


def test_flow_is_attributed_to_latest_location_at_or_before_its_start(spark, stations):
    bytes_by_time = {
        "07:59:59": 1,
        "08:00:00": 2,
        "08:59:59": 4,
        "09:00:00": 8,
        "23:00:00": 16,
    }
    flows_df = table(
        spark,
        FLOWS,
        [
            flow(f"26 {time}", f"26 {time}", size)
            for time, size in bytes_by_time.items()
        ],
    )
    signals_df = table(spark, SIGNALS, seen("u", 26, "A@08:00 B@09:00 X@10:00"))
    assert to_multiset(
        traffic_by_place(flows_df, signals_df, stations).drop("url_type")
    ) == to_multiset([(None, 1, 1, 1), (1, 2, 1, 6), (2, 1, 1, 8), (15, 1, 1, 16)])


def test_flow_load_audit_counts_each_data_quality_issue(spark):
    valid_row = flow(
        "26 06:00:00", "26 06:00:00", 0, site="s", datelabel="20160726", loadstamp="06"
    )
    overrides = [
        {},
        {"mdn": ""},
        {"mdn": None, "site": None},
        {"url_type": ""},
        {"starttime": "dawn"},
    ]
    overrides += [
        {"endtime": "2016-07-26 05:59:59"},
        {"endtime": None},
        {"upload_bytes": -1},
    ]
    overrides += [{"download_bytes": None}, {"starttime": "2016-07-26 05:59:59"}]
    audit_df = audit_flow_loads(
        table(spark, FLOWS, [valid_row | override for override in overrides])
    )
    assert to_multiset(audit_df) == to_multiset(
        [("20160726", "06", 10, 2, 1, 1, 1, 2, 2, 1)]
    )


def test_station_position_audit_assigns_each_status(spark):
    positions = [
        ("ok", 120.0, 0.0),
        ("ok", 120.004, 0.0),
        ("ok", 0.0, 0.0),
        ("swapped", 0.0, 120.0),
    ]
    positions += [
        ("conflicting", 120.0, 0.0),
        ("conflicting", 120.005, 0.0),
        ("unusable", 0.0, 0.0),
    ]
    statuses = ["ok", "swapped", "conflicting", "unusable", "unmeasured"]
    geo_df = table(spark, STATION_GEO, [(1, "1", *row) for row in positions])
    audit_df = audit_station_positions(
        geo_df,
        table(spark, SIGNALS, [dict(base_station=status) for status in statuses]),
    )
    assert to_multiset(audit_df.select("base_station", "status")) == to_multiset(
        zip(statuses, statuses)
    )
