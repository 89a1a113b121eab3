"""Tests for subscriber data erasure. All keys are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cellwake.plans.quality.spellings import KEYED_TABLES, standardise_keys
from cellwake.plans.storage.erasure import ErasureRequest
from cellwake.sources import files
from cellwake.sources.files import Files
from cellwake.sources.schemas import COHORT, TABLES, read_table
from cellwake.sources.targets import FolderTable
from tests.support import (
    Interrupted,
    to_multiset,
    list_parquet_files,
    inject_failure,
    record_shuffles,
    table,
)

RETAINED_ROWS = [
    ("stays", "01", "00"),
    ("stays", "01", "00"),
    (" ", "01", "00"),
    (None, "01", "00"),
]
RETAINED_ROWS += [
    ("stays", "01", "06"),
    ("leaver\t", None, "00"),
    ("STAYS", "03", "00"),
]
ERASED_ROWS = [("leaver", "01", "00"), (" LEAVER", "01", "00"), ("leaver", "02", "00")]
ERASED_ROWS += [("leaver2", "02", "00"), ("Leaver ", None, "00")]
EXPECTED_REPORT = [
    ("feed", "01", 2, 1, 5, 1),
    ("feed", "02", 2, 2, 0, 0),
    ("feed", "03", 0, 0, 1, 1),
]
EXPECTED_REPORT += [("feed", None, 1, 1, 1, 1), ("labels", None, 1, 1, 1, 1)]


@pytest.fixture
def erasure(spark, tmp_path):
    df = table(
        spark,
        "mdn string, datelabel string, loadstamp string",
        RETAINED_ROWS + ERASED_ROWS,
    )
    feed = FolderTable(spark, f"{tmp_path}/feed", df.schema, ["datelabel", "loadstamp"])
    labels = FolderTable(spark, f"{tmp_path}/labels", df.schema[:1])
    feed.append(df.coalesce(1))
    labels.append(table(spark, labels.schema, [("leaver",), ("stays",)]))
    return ErasureRequest(
        {"feed": feed, "labels": labels}, f"{tmp_path}/progress", partitions_per_step=2
    )


@pytest.fixture
def keys(spark):
    return table(
        spark, COHORT, zip(["LEAVER ", "leaver", "leaver2", "unknown", "  ", None])
    )


@pytest.mark.parametrize(
    "owner, step, call",
    [
        (Files, "write_text", 3),
        (FolderTable, "replace_partitions", 2),
        (Files, "rename", 4),
    ],
    ids=["while staging", "before publishing", "after publishing"],
)
def test_interrupted_erasure_resumes_and_leaves_no_residual_data(
    erasure, keys, tmp_path, monkeypatch, owner, step, call
):
    unaffected_files = {
        p
        for p in list_parquet_files(tmp_path)
        if {"datelabel=03", "loadstamp=06"} & set(p.parts)
    }
    inject_failure(monkeypatch, owner, step, call)
    with pytest.raises(Interrupted):
        erasure.run(keys)
    erasure.run(keys)
    final_files = list_parquet_files(tmp_path)
    erasure.run(keys)

    assert len(
        unaffected_files
    ) == 2 and unaffected_files < final_files == list_parquet_files(tmp_path)
    assert to_multiset(erasure.tables["feed"].read()) == to_multiset(
        RETAINED_ROWS
    ) and to_multiset(erasure.report()) == to_multiset(EXPECTED_REPORT)
    file_contents = str(
        [pq.ParquetFile(path).read().to_pylist() for path in final_files]
    ).lower()
    assert file_contents.count("leaver") == 1 and erasure.leftovers() == []


def test_new_process_resumes_from_staged_rows_and_reports_staging_path(
    erasure, keys, monkeypatch
):
    inject_failure(monkeypatch, FolderTable, "replace_partitions")
    with pytest.raises(Interrupted):
        erasure.run(keys)
    monkeypatch.setattr(files, "_own_folders", set())
    with pytest.raises(ValueError, match="another list"):
        erasure.run(keys.limit(1))
    erasure.run(keys)
    [staging_path] = erasure.leftovers()
    assert to_multiset(erasure.report()) == to_multiset(EXPECTED_REPORT)
    assert to_multiset(keys.sparkSession.read.parquet(staging_path)) <= to_multiset(
        RETAINED_ROWS
    )


def test_standardise_keys_preserves_rows_and_is_idempotent(
    spark, awkward_warehouse, tmp_path
):
    def standardise_and_verify(source: str, target: Path):
        tables = {name: read_table(spark, source, name) for name in KEYED_TABLES}
        targets = {
            n: FolderTable(spark, f"{target}/{n}.parquet", TABLES[n]) for n in tables
        }
        changed_df = standardise_keys(tables, targets).where(
            "spelling != standard_spelling"
        )
        replacements = dict(
            changed_df.select("spelling", "standard_spelling").collect()
        )
        for name, df in tables.items():
            key_columns = [
                key for key in ("mdn", "base_station", "bs_id") if key in df.columns
            ]
            expected = (
                df.replace(replacements, subset=key_columns) if replacements else df
            )
            assert to_multiset(targets[name].read()) == to_multiset(expected)
        return replacements

    assert standardise_and_verify(awkward_warehouse, tmp_path / "once")["A0"] == "a0"
    assert standardise_and_verify(f"{tmp_path}/once", tmp_path / "twice") == {}


def test_key_list_too_large_to_broadcast_does_not_shuffle_table_rows(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    df = session.range(20_000).selectExpr(
        "md5(string(id % 4000)) AS mdn", "id AS payload"
    )
    feed = FolderTable(session, f"{tmp_path}/feed", df.schema)
    feed.append(df)
    erasure = ErasureRequest({"feed": feed}, f"{tmp_path}/progress")
    shuffled_row_counts = record_shuffles(monkeypatch, FolderTable, "append", "payload")
    erasure.run(session.range(3000).selectExpr("upper(md5(string(id)))"))

    assert sum(shuffled_row_counts) == 0 and erasure.leftovers() == []
    assert to_multiset(feed.read()) == to_multiset(df.where("payload % 4000 >= 3000"))
    assert to_multiset(erasure.report()) == to_multiset(
        [("feed", None, 15_000, 3000, 5000, 1000)]
    )


def test_long_high_cardinality_keys_are_dictionary_encoded(spark, tmp_path):
    key_expr = "sha2(string(if(id % 10 = 0, -1, id % 30011)), 256) AS mdn"
    df = spark.range(0, 300_000, 1, 1).selectExpr(key_expr)
    FolderTable(spark, str(tmp_path), df.schema).append(df)
    assert (
        sum(path.stat().st_size for path in list_parquet_files(tmp_path)) < 300_000 * 8
    )
