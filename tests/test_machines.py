from datetime import datetime, timedelta

from cellwake.plans.subscribers.machines import classify_keys
from cellwake.plans.subscribers.queries import machine_subscriber_detection
from cellwake.sources.schemas import FLOWS, SIGNALS, STATION_GEO
from tests.support import sql_rows, table

LONGITUDES = {"home": 126.0, "next door": 126.002, "work": 126.04, "far": 128.0}


def generate_timestamps(interval_minutes, hours=range(24)):
    start = datetime(2016, 7, 25)
    timestamps = (
        start + timedelta(minutes=minute)
        for minute in range(0, 3 * 1440, interval_minutes)
    )
    return [str(timestamp) for timestamp in timestamps if timestamp.hour in hours]


def test_classifies_each_subscriber_type(spark):
    routes = {
        "commuter": (
            generate_timestamps(10, range(6, 24)),
            ["home", "work"] * 50 + ["far"],
        ),
        "night worker": (generate_timestamps(20, [22, 23, *range(7)]), ["work"]),
        "seldom seen": (generate_timestamps(900), ["home", "far"]),
        "meter": (generate_timestamps(20), ["home", "next door"]),
        "meter off the map": (generate_timestamps(20), ["unknown", None]),
        "tracker": (generate_timestamps(20), ["home", "work"]),
        "fleet": (generate_timestamps(5, range(9, 17)), ["home", "far"]),
        None: (generate_timestamps(5), ["home"]),
    }
    signals = [
        dict(mdn=mdn, start_time=time, base_station=stations[n % len(stations)])
        for mdn, (timestamps, stations) in routes.items()
        for n, time in enumerate([*timestamps, "no time"])
    ]
    flows = [dict(mdn="crawler", starttime=time) for time in generate_timestamps(30)]
    geo = [
        dict(bsid=name, longitude=lon, latitude=30.0)
        for name, lon in LONGITUDES.items()
    ]
    result = classify_keys(
        table(spark, SIGNALS, signals),
        table(spark, FLOWS, flows),
        table(spark, STATION_GEO, geo),
    )

    assert {row.mdn: (row.verdict, row.is_flagged) for row in result.collect()} == {
        "commuter": ("person", False),
        "night worker": ("person", False),
        "seldom seen": ("too_few_rows", False),
        "meter": ("fixed_machine", True),
        "meter off the map": ("fixed_machine", True),
        "tracker": ("mobile_machine", True),
        "fleet": ("shared_number", True),
        "crawler": ("automated_traffic", True),
    }


def test_flags_shared_number_and_few_other_subscribers_in_sample_data(spark, warehouse):
    [(busiest_mdn,)] = sql_rows("SELECT mode(mdn) FROM signals", warehouse)
    rows_by_mdn = {
        row.mdn: row for row in machine_subscriber_detection(spark, warehouse).collect()
    }
    assert rows_by_mdn[busiest_mdn].verdict == "shared_number"
    assert (
        1
        < sum(row.is_flagged for row in rows_by_mdn.values())
        < 0.03 * len(rows_by_mdn)
    )


def test_classification_is_unaffected_by_hot_key_handling(spark, strained):
    shared_rows = [
        dict(mdn="shared", start_time=time, base_station=["home", "far"][n % 2])
        for n, time in enumerate(generate_timestamps(5)[:60])
    ] * 100
    other_rows = [
        dict(mdn=str(n % 500), start_time="2016-07-25 12:00:00") for n in range(60_000)
    ]
    geo = [
        dict(bsid=name, longitude=lon, latitude=30.0)
        for name, lon in LONGITUDES.items()
    ]

    def classify(session, signals):
        inputs = zip((SIGNALS, FLOWS, STATION_GEO), (signals, [], geo))
        result = classify_keys(
            *(table(session, *schema_and_rows) for schema_and_rows in inputs)
        )
        return result.where("mdn = 'shared'").collect()

    [baseline] = classify(spark, shared_rows)
    assert (baseline.hop_count, baseline.jump_share) == (5999, 59 / 5999)
    assert (
        classify(spark, shared_rows + other_rows)
        == classify(strained, shared_rows + other_rows)
        == [baseline]
    )
