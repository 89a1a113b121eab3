"""Tests for versioned tables, compaction and schema evolution."""

import math
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from cellwake.plans.storage.days import DailySignalStore
from cellwake.sources import files
from cellwake.sources.compaction import CompactionGroup, compact, plan_compaction
from cellwake.sources.files import Files
from cellwake.sources.schemas import SIGNALS
from cellwake.sources.targets import CatalogTable, FolderTable
from cellwake.sources.versions import VersionedTable, VersionError
from tests.support import (
    Interrupted,
    to_multiset,
    list_parquet_files,
    inject_failure,
    sum_plan_metric,
    table,
)

PAIRS_SCHEMA = "key string, n long"
INITIAL_ROWS = [("a", 1), ("a", 1), ("", 2), (None, 3)]


@pytest.fixture
def stored(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, f"{tmp_path}/t [1]", table(spark, PAIRS_SCHEMA, []).schema
    )
    assert versioned_table.read().isEmpty()
    versioned_table.append(table(spark, PAIRS_SCHEMA, INITIAL_ROWS))
    return versioned_table


def load(spark, datelabel, row_counts_by_day: dict[int, int]):
    """Build one batch of signalling records with the given row count per day of July 2016."""
    rows = [
        dict(
            mdn=f"{n * 7919:x}",
            start_time=f"2016-07-{day} 08:00:00",
            datelabel=datelabel,
        )
        for day, count in row_counts_by_day.items()
        for n in range(count)
    ]
    return table(spark, SIGNALS, rows).coalesce(1)


@pytest.fixture
def days(spark, tmp_path):
    store = DailySignalStore(spark, f"{tmp_path}/days")
    batches = [load(spark, label, {20: 3, 21: 2, 22: 1, 99: 1}) for label in ("", None)]
    store.deliver("two loads", batches[0].union(batches[1]).coalesce(1))
    return store


def test_task_failure_during_write_leaves_table_unchanged(stored):
    failing_col = when(col("id") < 3, col("id")).otherwise(
        raise_error(lit("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        stored.replace(stored.spark.range(0, 4, 1, 4).select(lit("new"), failing_col))
    assert stored.numbers() == [1] and to_multiset(stored.read()) == to_multiset(
        INITIAL_ROWS
    )


@pytest.mark.parametrize("step", ["write_text", "rename"])
def test_failed_commit_consumes_no_version_and_leaves_no_orphan_files(
    stored, monkeypatch, step
):
    initial_files = list_parquet_files(Path(stored.path))
    doubled_df = stored.read().selectExpr("key", "2 * n")
    inject_failure(monkeypatch, Files, step)
    with pytest.raises(Interrupted):
        stored.replace(doubled_df)
    assert to_multiset(VersionedTable(stored.spark, stored.path).read()) == to_multiset(
        INITIAL_ROWS
    )
    assert (
        stored.sweep() == [] and list_parquet_files(Path(stored.path)) == initial_files
    )

    snapshot_df = stored.read()
    stored.replace(doubled_df)
    assert stored.numbers() == [1, 2] and to_multiset(snapshot_df) == to_multiset(
        INITIAL_ROWS
    )
    assert to_multiset(stored.read()) == to_multiset(
        (key, 2 * n) for key, n in INITIAL_ROWS
    )


def test_schema_evolution_and_rollback_do_not_rewrite_files(stored):
    initial_files = list_parquet_files(Path(stored.path))
    stored.append(
        table(stored.spark, "note string, N int", [("x", 4)]), add_columns=True
    )
    files_after_append = list_parquet_files(Path(stored.path))
    stored.roll_back(1)
    assert initial_files < files_after_append == list_parquet_files(Path(stored.path))
    assert to_multiset(stored.read(2)) == to_multiset(
        [*((*row, None) for row in INITIAL_ROWS), (None, 4, "x")]
    )
    assert (
        to_multiset(stored.read())
        == to_multiset(stored.read(1))
        == to_multiset(INITIAL_ROWS)
    )
    with pytest.raises(VersionError, match="no version 4"):
        stored.read(4)


def test_upsert_replaces_older_rows_and_is_idempotent_per_delivery(stored):
    for rows in ([("a", 7), (None, 8)], [("a", 0)]):
        stored.upsert(table(stored.spark, PAIRS_SCHEMA, rows), ["key"], delivery="fix")
    stored.append(table(stored.spark, PAIRS_SCHEMA, [("a", 9), ("b", 9)]))
    stored.upsert(table(stored.spark, PAIRS_SCHEMA, [("b", 5)]), ["key"])
    expected = to_multiset([("", 2), ("a", 7), (None, 8), ("a", 9), ("b", 5)])
    assert to_multiset(stored.read()) == expected
    stored.replace(stored.read())
    assert to_multiset(stored.read()) == expected and len(stored.version().parts) == 1


def test_cleanup_only_deletes_directories_created_by_current_process(
    stored, monkeypatch, tmp_path
):
    [initial_part] = stored.version().parts
    monkeypatch.setattr(files, "_own_folders", set())
    for _ in range(2):
        stored.replace(stored.read())
    assert stored.sweep(keep=1) == [f"{stored.path}/data/{initial_part.folder}"]
    assert (
        to_multiset(stored.read(1))
        == to_multiset(stored.read(3))
        == to_multiset(INITIAL_ROWS)
    )
    with pytest.raises(VersionError, match="swept"):
        stored.roll_back(2)

    owned_dir = Files(stored.spark).new_folder(str(tmp_path), "own-")
    assert not any(
        map(
            Files(stored.spark).discard, [str(tmp_path), f"{owned_dir}/..", stored.path]
        )
    )


def test_compaction_merges_files_per_partition_and_skips_unchanged_partitions(days):
    initial_files = list_parquet_files(Path(days.path))
    expected_rows = to_multiset(days.read())
    assert len(initial_files) == 8
    assert all(
        len(pq.ParquetFile(path).read()["datelabel"].unique()) == 1
        for path in initial_files
    )
    row_counts = {"2016-07-20": 6, "2016-07-21": 4, "2016-07-22": 2, "unknown": 2}
    assert to_multiset(compact(days)) == to_multiset(
        (day, 2, n, 1, n) for day, n in row_counts.items()
    )
    compacted_files = list_parquet_files(Path(days.path))
    assert len(compacted_files) == 4 and to_multiset(days.read()) == expected_rows

    days.deliver("late", load(days.spark, "20160725", {21: 1}))
    assert ("2016-07-21", 2, 5, 1, 5) in to_multiset(compact(days))
    assert compacted_files - list_parquet_files(Path(days.path)) == {
        p for p in compacted_files if "07-21" in str(p)
    }
    compact(days)
    assert (
        days.numbers() == [1, 2, 3, 4] and len(list_parquet_files(Path(days.path))) == 4
    )
    assert (
        sum_plan_metric(
            days.read().where("day_str = 'unknown'"), "Scan parquet", "numFiles"
        )
        == 1
    )


@pytest.mark.parametrize(
    "owner, step", [(CompactionGroup, "write"), (Files, "write_text")]
)
def test_interrupted_compaction_preserves_rows_and_resumes(
    days, monkeypatch, owner, step
):
    expected_rows = to_multiset(days.read())
    inject_failure(monkeypatch, owner, step, on_call=2)
    with pytest.raises(Interrupted):
        compact(days, partitions_per_step=1)
    assert (
        to_multiset(DailySignalStore(days.spark, days.path).read()) == expected_rows
        and len(plan_compaction(days)) == 3
    )
    compact(days)
    assert (
        to_multiset(days.read()) == expected_rows
        and len(list_parquet_files(Path(days.path))) == 4
    )


def test_compaction_splits_by_target_size_and_keeps_full_files_after_late_data(
    spark, tmp_path
):
    store = DailySignalStore(spark, str(tmp_path))
    store.deliver("large", load(spark, "20160720", {20: 60_000}).repartition(12))
    [initial_part] = store.version().parts
    assert to_multiset(compact(store, math.ceil(initial_part.size / 3))) == {
        ("2016-07-20", 12, 60_000, 3, 60_000): 1
    }
    [compacted_part], compacted_files = store.version().parts, list_parquet_files(
        tmp_path
    )
    store.deliver("late", load(spark, "20160725", {20: 40}).repartition(4))
    assert to_multiset(compact(store, compacted_part.size // 3)) == {
        ("2016-07-20", 7, 60_040, 4, 60_040): 1
    }
    assert compacted_files < list_parquet_files(tmp_path)


def test_compaction_commit_allows_concurrent_append_but_conflicts_with_overwrite(days):
    first_group, second_group, *_ = plan_compaction(days)
    compacted_parts = [group.write(days) for group in (first_group, second_group)]
    days.deliver("meanwhile", load(days.spark, "20160725", {20: 1}))
    days.publish("compact", compacted_parts[0], first_group.parts)
    assert days.read().count() == 15
    days.replace(days.read().limit(0))
    with pytest.raises(VersionError, match="another writer"):
        days.publish("compact", compacted_parts[1], second_group.parts)


def test_compaction_fails_when_partition_is_missing_a_file(days):
    shutil.rmtree(min(list_parquet_files(Path(days.path))).parent)
    with pytest.raises(OSError, match="2016-07-20 do not hold the rows"):
        compact(days)
    assert days.numbers() == [1]


@pytest.mark.parametrize("kind", ["folder", "partitioned", "catalog", "versioned"])
def test_target_reads_old_and_new_files_after_schema_evolution(spark, tmp_path, kind):
    initial_df = table(spark, "n long, key string", [(1, "06")])
    target = {
        "folder": lambda: FolderTable(spark, f"{tmp_path}/t", initial_df.schema),
        "partitioned": lambda: FolderTable(
            spark, f"{tmp_path}/t", initial_df.schema, ["key"]
        ),
        "catalog": lambda: CatalogTable.scratch(spark, "widening", initial_df.schema),
        "versioned": lambda: VersionedTable(spark, f"{tmp_path}/t", initial_df.schema),
    }[kind]()
    target.append(initial_df)
    initial_files = set(target.read().inputFiles())
    target.append(
        table(spark, "note string, KEY string, n int", [("x", "07", 2)]), True
    )
    target.add_columns(table(spark, "n string, size double", []).schema)

    if isinstance(target, FolderTable):
        target = FolderTable.existing(spark, target.path)
    assert target.read().columns == ["n", "key", "note", "size"]
    assert to_multiset(target.read()) == to_multiset(
        [(1, "06", None, None), (2, "07", "x", None)]
    )
    assert initial_files < set(target.read().inputFiles())


def test_large_delivery_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    signals_df = session.range(0, 400_000, 1, 4).selectExpr(
        "sha2(string(id), 256) AS mdn",
        "'' AS start_time",
        "'' AS datelabel",
        "'' AS loadstamp",
    )
    signals_df.write.parquet(f"{tmp_path}/feed")
    feed_df = session.read.parquet(f"{tmp_path}/feed")
    store = DailySignalStore(session, f"{tmp_path}/days")
    store.deliver("large", feed_df)
    [part] = store.version().parts
    assert part.rows == 400_000 and part.files > 1
