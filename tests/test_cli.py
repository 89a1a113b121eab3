import pytest

from cellwake.cli import main, get_named_queries
from cellwake.plans.ingest.extract import read_extract
from cellwake.plans.mobility.sql import PROFILES_SQL
from cellwake.plans.quality.sql import MANIFEST_AUDIT_SQL
from cellwake.plans.stations.corrections import VisitorIndex
from cellwake.plans.traffic.sql import LOAD_TOTALS_SQL
from cellwake.sources.schemas import COHORT, FLOW_TOTALS, LOAD, SIGNALS, read_table
from cellwake.sources.targets import CatalogTable
from cellwake.sources.versions import VersionedTable
from cellwake.streaming.sql import HOURLY_ACTIVITY_SQL
from cellwake.streaming.traffic import HourlyActivity
from tests.support import assert_matches_sql, to_multiset, table


def run(*args, **options):
    main(
        [
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def tables(warehouse, *names):
    return {name: f"{warehouse}/{name}.parquet" for name in names}


def test_list_prints_every_query_with_description(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_result(spark, small_warehouse, tmp_path):
    run("query", "manifest_audit", data=small_warehouse, out=tmp_path)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), MANIFEST_AUDIT_SQL, small_warehouse
    )


def test_rollup_and_backfill(spark, small_warehouse, tmp_path):
    inputs = tables(small_warehouse, "flows", "cohort")
    target = CatalogTable.scratch(spark, "totals", FLOW_TOTALS)
    run("rollup", **inputs, datelabel="20160726", loadstamp="12", target=target.name)
    assert_matches_sql(target.read(), LOAD_TOTALS_SQL, small_warehouse)

    manifest = tmp_path / "manifest.txt"
    totals = tmp_path / "totals"
    manifest.write_text("datelabel=20160726/loadstamp=12")
    run(
        "backfill",
        **inputs,
        manifest=manifest,
        target=totals,
        progress=tmp_path / "progress",
    )
    totals_df = spark.read.parquet(str(totals)).drop(*LOAD.names)
    assert_matches_sql(totals_df, LOAD_TOTALS_SQL, small_warehouse)


def test_missing_input_path_exits_with_error(spark, small_warehouse, tmp_path):
    inputs = tables(small_warehouse, "cohort") | {"flows": tmp_path / "flwos"}
    with pytest.raises(SystemExit, match="flwos does not exist"):
        run(
            "rollup",
            **inputs,
            datelabel="20160726",
            loadstamp="12",
            target=tmp_path / "totals",
        )


def test_profile(spark, small_warehouse, tmp_path):
    inputs = tables(small_warehouse, "signals", "stations", "categories")
    run("profile", **inputs, target=tmp_path / "profiles", bad_times=tmp_path / "bad")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/profiles"), PROFILES_SQL, small_warehouse
    )


def test_load_preserves_existing_partitioning(spark, tmp_path):
    existing_df = table(
        spark, SIGNALS, [dict(mdn="a", datelabel="20160726", loadstamp="12")]
    )
    existing_df.write.partitionBy(*LOAD.names).parquet(f"{tmp_path}/signals.parquet")
    (tmp_path / "new.tsv").write_text("b\t\t\t\t\t20160727\t06")
    run(
        "load",
        layout="signals",
        source=tmp_path / "new.tsv",
        target=tmp_path / "signals.parquet",
    )
    loaded_df = read_table(spark, str(tmp_path), "signals").select("mdn", *LOAD.names)
    assert to_multiset(loaded_df) == to_multiset(
        [("a", "20160726", "12"), ("b", "20160727", "06")]
    )


@pytest.mark.parametrize("command", ["load-once", "stream-files"])
def test_directory_load_is_idempotent(spark, tmp_path, command):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/signals.tsv").write_text("a\nb")
    for _ in range(2):
        run(command, layout="signals", source=tmp_path / "in", state=tmp_path / "state")
    assert spark.read.parquet(f"{tmp_path}/state/rows").count() == 2


def test_hourly_activity_stream_requires_and_combines_both_feeds(
    spark, small_warehouse, tmp_path
):
    landing_dirs = {name: f"{tmp_path}/{name}" for name in ("signals", "flows")}
    with pytest.raises(SystemExit, match="needs --signals and --flows"):
        run("stream", "hourly-activity", state=tmp_path / "state")
    for name, directory in landing_dirs.items():
        read_table(spark, small_warehouse, name).write.parquet(directory)
    run("stream", "hourly-activity", state=tmp_path / "state", **landing_dirs)
    activity_df = HourlyActivity(spark, f"{tmp_path}/state").read()
    assert_matches_sql(activity_df, HOURLY_ACTIVITY_SQL, small_warehouse)


def test_coverage_accepts_arbitrary_date_range(spark, small_warehouse, tmp_path):
    feeds = tables(small_warehouse, "flows", "signals")
    run("coverage", **feeds, first_day="20160228", last_day="20160301", out=tmp_path)
    days = spark.read.parquet(str(tmp_path)).select("datelabel")
    assert to_multiset(days) == to_multiset(zip(["20160228", "20160229", "20160301"]))


def test_extract_overwrites_and_reports_only_requested_dates(spark, tmp_path, capsys):
    def run_extract(member, first_day, last_day):
        table(spark, COHORT, [(member,), (member,)]).write.parquet(
            inputs["cohort"], "overwrite"
        )
        run(
            "extract",
            **inputs,
            first_day=first_day,
            last_day=last_day,
            target=tmp_path / "out",
        )
        return capsys.readouterr().out.split()

    # The last field is a synthetic value that exercises every kind of quoting and escaping.
    rows = [
        (mdn, "", " ", "01", "", f"2016072{n}", '"\\\t\r\n')
        for n, mdn in enumerate("aab")
    ]
    inputs = tables(tmp_path, "signals", "cohort")
    table(spark, SIGNALS, rows + rows).write.parquet(inputs["signals"])
    assert run_extract("a", "20160720", "20160721") == [
        "20160720",
        "2",
        "20160721",
        "2",
    ]
    assert run_extract("b", "20160721", "20160722") == [
        "20160721",
        "0",
        "20160722",
        "2",
    ]
    assert run_extract("b", "20160722", "20160720") == []
    assert to_multiset(read_extract(spark, f"{tmp_path}/out")) == {
        rows[0]: 2,
        rows[2]: 2,
    }


def test_jobs_read_bucketed_feeds_and_write_versioned_targets(
    spark, small_warehouse, tmp_path, capsys
):
    signals = tables(small_warehouse, "signals")
    inputs = {"signals": tmp_path / "history"}
    inputs |= tables(small_warehouse, "stations", "categories")
    run("bucket", **signals, target=tmp_path / "history", buckets=3)
    run("index-visitors", signals=tmp_path / "history", target=tmp_path / "index")
    run(
        "profile",
        **inputs,
        target=f"versioned:{tmp_path}/profiles",
        bad_times=tmp_path / "bad",
    )

    read_table(spark, small_warehouse, "stations").limit(0).write.parquet(
        f"{tmp_path}/none"
    )
    subdirs = {
        "target": "profiles",
        "corrected": "none",
        "progress": "progress",
        "index": "index",
    }
    run(
        "restate",
        **inputs,
        **{option: tmp_path / name for option, name in subdirs.items()},
    )
    run("versions", store=tmp_path / "profiles", roll_back=1)
    operations = [line.split("\t")[1] for line in capsys.readouterr().out.splitlines()]
    assert operations == ["append", "upsert", "back to 1"]
    profiles_table = VersionedTable(spark, f"{tmp_path}/profiles")
    assert_matches_sql(profiles_table.read(), PROFILES_SQL, small_warehouse)
    assert profiles_table.read(2).where("wd_move_loc != 0").isEmpty()

    mdn = profiles_table.read().where("wd_move_loc > 0").first().mdn
    run("fetch", store=tmp_path / "history", mdn=mdn, out=tmp_path / "fetched")
    expected = read_table(spark, small_warehouse, "signals").where(f"mdn = '{mdn}'")
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/fetched").drop("event_no")
    ) == to_multiset(expected)


def test_bucketed_feed_and_index_appends_are_idempotent(spark, tmp_path):
    row = dict(mdn="a", start_time="2016-07-26 08:00:00", base_station="A", sector="1")
    table(spark, SIGNALS, [row]).write.parquet(f"{tmp_path}/load")
    for command, target in (("bucket", "history"), ("index-visitors", "index")):
        for options in ({}, {"delivery": "noon"}, {"delivery": "noon"}):
            run(command, signals=tmp_path / "load", target=tmp_path / target, **options)
    run("fetch", store=tmp_path / "history", mdn="a", out=tmp_path / "fetched")
    history_df = spark.read.parquet(f"{tmp_path}/fetched")
    assert to_multiset(history_df.select("event_no")) == to_multiset([(1,), (2,)])
    VisitorIndex(spark, f"{tmp_path}/index").require_current(history_df)


def test_deliveries_support_compaction_and_time_travel(spark, tmp_path):
    row = dict(mdn="a", start_time="2016-07-26 08:00:00")
    table(spark, SIGNALS, [row]).write.parquet(f"{tmp_path}/load")
    for name in ("first", "second", "second"):
        run("deliver", signals=tmp_path / "load", store=tmp_path / "days", name=name)
    run("compact", store=tmp_path / "days", keep_versions=3, out=tmp_path / "report")
    assert to_multiset(spark.read.parquet(f"{tmp_path}/report")) == to_multiset(
        [("2016-07-26", 2, 2, 1, 2)]
    )
    run(
        "deliver",
        signals=f"versioned:{tmp_path}/days@1",
        store=tmp_path / "copy",
        name="old",
    )
    assert VersionedTable(spark, f"{tmp_path}/copy").read().count() == 1


def test_repair_keys_then_erase(spark, awkward_warehouse, tmp_path):
    run("repair-keys", data=awkward_warehouse, target=tmp_path / "copy")
    table(spark, COHORT, [("FLEET",)]).write.parquet(f"{tmp_path}/keys")
    feed_arg = f"feed={tmp_path}/copy/signals.parquet"
    run("erase", feed_arg, keys=tmp_path / "keys", progress=tmp_path / "progress")
    keys_before, keys_after = (
        {row.mdn for row in read_table(spark, directory, "signals").collect()}
        for directory in (awkward_warehouse, f"{tmp_path}/copy")
    )
    assert keys_before - keys_after == {"fleet", "A0"}
