"""Tests for extracting a large cohort. All keys are synthetic."""

from pathlib import Path

from cellwake.plans.ingest.extract import extract_cohort_days, read_extract
from cellwake.sources import delimited
from cellwake.sources.schemas import SIGNALS
from cellwake.sources.targets import conform_by_name
from cellwake.workspace import scratch_root
from tests.support import to_multiset, list_parquet_files, record_shuffles


def test_extracts_large_cohort_without_shuffling_or_staging_feed_rows(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    scratch_dir = Path(scratch_root(session).removeprefix("file:"))
    existing_files = list_parquet_files(scratch_dir)
    df = session.range(20_000).selectExpr(
        "md5(string(id % 4000)) AS mdn",
        "string(id) AS start_time",
        "'20160720' AS datelabel",
    )
    feed = conform_by_name(df, SIGNALS)
    output_dir = f"{tmp_path}/extract"
    cohort = session.range(3000).selectExpr("md5(string(id)) AS dev_no")
    shuffle_sizes = record_shuffles(
        monkeypatch, delimited, "export_days", "start_time", argument=0
    )

    assert extract_cohort_days(feed, cohort, "20160720", "20160720", output_dir) == {
        "20160720": 15_000
    }
    assert shuffle_sizes == [0]
    assert (
        sum(
            path.stat().st_size
            for path in list_parquet_files(scratch_dir) - existing_files
        )
        < 10_000
    )
    expected = df.where("int(start_time) % 4000 < 3000")
    assert to_multiset(
        read_extract(session, output_dir).select(*df.columns)
    ) == to_multiset(expected)
