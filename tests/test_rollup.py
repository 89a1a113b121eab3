from collections import Counter

import pytest

from cellwake.operators import skew
from cellwake.plans.traffic.rollup import (
    Backfill,
    roll_up_load,
    aggregate_totals_by_load,
)
from cellwake.sources.partitions import date_spine
from cellwake.sources.schemas import COHORT, FLOW_TOTALS, FLOWS
from cellwake.sources.targets import CatalogTable
from tests.support import Interrupted, to_multiset, inject_failure, table

SUMMARY_COLUMNS = ("mdn", "download_bytes", "upload_bytes")


@pytest.fixture
def flows(spark):
    rows = [
        ("00", "a", 10, 1),
        ("00", "a", 20, None),
        ("00", "b", 5, None),
        ("00", "c", 7, 7),
        ("00", None, 9, 9),
        ("06", "b", -1, 0),
        ("12", "a", 100, 50),
    ]
    records = [
        dict(zip(("loadstamp", *SUMMARY_COLUMNS), row), datelabel="20170101")
        for row in rows
    ]
    return table(spark, FLOWS, records)


@pytest.fixture
def cohort(spark):
    return table(spark, COHORT, [("a",), ("b",), ("b",), (None,)])


def manifest(directory, *loadstamps, extra=()):
    path = directory / f"manifest-{'-'.join(loadstamps)}.txt"
    path.write_text(
        "\n".join([*extra, *(f"datelabel=20170101/loadstamp={s}" for s in loadstamps)])
    )
    return str(path)


def test_rollup_overwrites_table_and_counts_duplicate_cohort_entries(
    spark, flows, cohort
):
    target = CatalogTable.scratch(spark, "totals", FLOW_TOTALS)
    for loadstamp in ("12", "00", "00"):
        roll_up_load(flows, cohort, "20170101", loadstamp, target)
    assert to_multiset(target.read().select(*SUMMARY_COLUMNS)) == to_multiset(
        [("a", 30, 1), ("b", 10, None)]
    )


def test_resumed_backfill_processes_only_pending_loads(
    spark, flows, cohort, tmp_path, monkeypatch
):
    manifest_path = manifest(
        tmp_path, "00", "12", "06", "00", extra=["", "20170101/18"]
    )
    interrupted_backfill = Backfill(spark, f"{tmp_path}/totals", f"{tmp_path}/progress")
    inject_failure(monkeypatch, interrupted_backfill.finished, "append", on_call=2)
    with pytest.raises(Interrupted):
        interrupted_backfill.run(flows, cohort, manifest_path, loads_per_step=1)
    first_load_dir = tmp_path / "totals/datelabel=20170101/loadstamp=00"
    files_before = sorted(first_load_dir.iterdir())

    resumed_backfill = Backfill(spark, f"{tmp_path}/totals", f"{tmp_path}/progress")
    resumed_backfill.run(flows, cohort, manifest_path)

    assert to_multiset(
        resumed_backfill.read().select("loadstamp", *SUMMARY_COLUMNS)
    ) == to_multiset(
        [
            ("00", "a", 30, 1),
            ("00", "b", 10, None),
            ("06", "b", -2, 0),
            ("12", "a", 100, 50),
        ]
    )
    assert sorted(first_load_dir.iterdir()) == files_before
    assert to_multiset(resumed_backfill.malformed.read()) == to_multiset(
        [("20170101/18",)]
    )


def test_new_backfill_overwrites_manifest_partitions_even_with_empty_results(
    spark, flows, cohort, tmp_path
):
    target_path = f"{tmp_path}/totals"
    first_backfill = Backfill(spark, target_path, f"{tmp_path}/one")
    first_backfill.run(flows, cohort, manifest(tmp_path, "00", "06", "12"))
    second_backfill = Backfill(spark, target_path, f"{tmp_path}/two")
    second_backfill.run(
        flows, table(spark, COHORT, [("c",)]), manifest(tmp_path, "00", "06")
    )
    assert to_multiset(
        second_backfill.read().select("loadstamp", "mdn")
    ) == to_multiset([("00", "c"), ("12", "a")])


def test_write_parallelism_scales_with_load_size(scattered, tmp_path):
    loadstamps = ["00"] * 2000 + ["06"]
    rows = [
        dict(mdn="a", host=str(i), datelabel="20170101", loadstamp=loadstamp)
        for i, loadstamp in enumerate(loadstamps)
    ]
    inputs = table(scattered, FLOWS, rows), table(scattered, COHORT, [("a",)])
    backfill = Backfill(scattered, f"{tmp_path}/totals", f"{tmp_path}/progress")
    backfill.run(*inputs, manifest(tmp_path, "00", "06"))

    files_per_partition = Counter(
        path.parent.name for path in (tmp_path / "totals").rglob("*.parquet")
    )
    assert files_per_partition == {"loadstamp=00": 8, "loadstamp=06": 1}
    assert backfill.read().count() == len(rows)


def test_backfill_samples_once_even_if_cohort_is_not_broadcast(strained, monkeypatch):
    keys = ["fleet"] * 300 + [None] * 100 + [f"u{n}" for n in range(100)]
    rows = [
        dict(mdn=key, download_bytes=1, datelabel="20170101", loadstamp=loadstamp)
        for key in keys
        for loadstamp in ("00", "06")
    ]
    cohort_df = table(strained, COHORT, [("fleet",), ("fleet",), ("u7",), (None,)])
    original_sample, sample_calls = skew._sample, []
    monkeypatch.setattr(
        skew, "_sample", lambda df: sample_calls.append(df) or original_sample(df)
    )

    totals_df = aggregate_totals_by_load(table(strained, FLOWS, rows), cohort_df)

    assert len(sample_calls) == 1
    assert to_multiset(
        totals_df.select("loadstamp", "mdn", "download_bytes")
    ) == to_multiset(
        [("00", "fleet", 600), ("00", "u7", 1), ("06", "fleet", 600), ("06", "u7", 1)]
    )


def test_date_spine_is_inclusive_and_deduplicated(spark):
    ranges = [
        ("20160228", "20160301"),
        ("20160229", "20160229"),
        ("20170105", "20170101"),
    ]
    assert to_multiset(date_spine(spark, ranges)) == to_multiset(
        [("20160228", "20160229"), ("20160229", "20160301"), ("20160301", "20160302")]
    )
    assert date_spine(spark, ranges[2:]).isEmpty()
