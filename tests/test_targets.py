from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by
from cellwake.sources.files import Files
from cellwake.sources.incremental import ChangeTable, MergeTable, partition_by_day
from cellwake.sources.schemas import BIGINT, SIGNALS, TEXT, columns
from cellwake.sources.targets import CatalogTable, FolderTable
from cellwake.workspace import SHARED_FOLDER_SETTING, materialize, scratch_root
from tests.support import Interrupted, to_multiset, inject_failure, table

COUNTS_SCHEMA = columns(day_str=TEXT, key=TEXT, total=BIGINT)


@pytest.mark.parametrize("kind", [FolderTable, CatalogTable])
def test_append_resolves_columns_by_name_and_replace_by_position(spark, kind):
    target = kind.scratch(spark, "counts", COUNTS_SCHEMA)
    assert target.read().isEmpty()
    for _ in range(2):
        target.append(table(spark, "TOTAL int, key string", [(1, "a")]))
    assert to_multiset(target.read()) == {(None, "a", 1): 2}
    target.replace(
        table(spark, "key string, day_str string, other int", [("x", "y", 2)])
    )
    assert to_multiset(target.read()) == to_multiset([("x", "y", 2)])


def test_writes_reject_incompatible_schemas(spark):
    target = FolderTable.scratch(spark, "counts", COUNTS_SCHEMA)
    with pytest.raises(ValueError, match="surplus"):
        target.append(table(spark, "key string, surplus int", []))
    with pytest.raises(ValueError, match="3 columns"):
        target.replace(table(spark, "key string", []))


def test_merge_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    target = MergeTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        ["day_str", "key"],
        partition_by_day("day_str"),
    )
    target.accumulate(
        "first", table(spark, COUNTS_SCHEMA, [("mon", None, 1), ("tue", None, 2)])
    )
    monday_files = sorted((tmp_path / "day_str=mon").iterdir())
    target.accumulate(
        "_2/x", table(spark, COUNTS_SCHEMA, [("tue", None, 3), ("tue", "b", 4)])
    )
    target.upsert("third", table(spark, COUNTS_SCHEMA, [("tue", "b", None)]))

    expected = to_multiset([("mon", None, 1), ("tue", None, 5), ("tue", "b", None)])
    assert to_multiset(target.read()) == expected
    assert (
        to_multiset(spark.read.parquet(str(tmp_path)).select(*COUNTS_SCHEMA.names))
        == expected
    )
    assert sorted((tmp_path / "day_str=mon").iterdir()) == monday_files


@pytest.mark.parametrize(
    "owner, method, call",
    [
        (Files, "write_text", 1),
        (FolderTable, "replace_partitions", 1),
        (Files, "rename", 2),
    ],
    ids=["after staging", "before publishing", "after publishing"],
)
def test_interrupted_merge_applies_each_batch_exactly_once(
    spark, tmp_path, monkeypatch, owner, method, call
):
    def merge_batch(batch_id, total):
        target = MergeTable(
            spark,
            str(tmp_path),
            COUNTS_SCHEMA,
            ["day_str", "key"],
            partition_by_day("day_str"),
        )
        target.accumulate(batch_id, table(spark, COUNTS_SCHEMA, [("mon", "a", total)]))
        return target

    merge_batch("first", 1)
    inject_failure(monkeypatch, owner, method, call)
    with pytest.raises(Interrupted):
        merge_batch("second", 10)
    merge_batch("third", 100)
    assert to_multiset(merge_batch("second", 10).read()) == to_multiset(
        [("mon", "a", 111)]
    )


def test_compaction_does_not_duplicate_or_lose_changes(spark, tmp_path, monkeypatch):
    def add_batch(batch_number):
        totals = ChangeTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], aggregations)
        rows = (
            []
            if batch_number == 9
            else [
                (str(batch_number), None, 1),
                (str(batch_number), str(batch_number % 2), 1),
            ]
        )
        totals.add(f"batch/{batch_number}", table(spark, COUNTS_SCHEMA, rows))
        return totals

    aggregations = {
        "day_str": max_by("day_str", "delivery_no"),
        "total": F.sum("total"),
    }
    inject_failure(monkeypatch, Files, "write_text", on_call=8)
    with pytest.raises(Interrupted):
        for batch_number in range(1, 9):
            add_batch(batch_number)
    for batch_number in (7, 8, 8, 9, 10):
        totals = add_batch(batch_number)
    assert to_multiset(totals.read()) == to_multiset(
        [("10", None, 9), ("10", "0", 5), ("7", "1", 4)]
    )
    assert len({Path(file).parent for file in totals.read().inputFiles()}) == 3


def test_intermediate_tables_are_materialized_in_shared_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        scratch_root(spark).removeprefix("file:") in path for path in files
    )


def test_local_session_without_shared_directory_reuses_one_temp_directory():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert scratch_root(session) == scratch_root(session)
    assert len(checkpoint_dirs) == 2 and Path(checkpoint_dirs[1]).is_dir()


def test_cluster_session_requires_shared_directory():
    def create_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch_root(create_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        scratch_root(create_cluster_session({}))
