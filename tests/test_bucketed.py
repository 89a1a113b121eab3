"""Tests for feeds bucketed by subscriber: shuffle-free jobs and lookups without a full scan."""

import duckdb
import pytest
from pyspark.sql.functions import input_file_name, lit

from cellwake.plans.mobility.calendar import STUDY_CALENDAR
from cellwake.plans.mobility.events import build_trajectories
from cellwake.plans.mobility.profile import build_profiles
from cellwake.plans.storage.history import fetch_history, store_by_subscriber
from cellwake.plans.traffic.rollup import aggregate_cohort_flows
from cellwake.sizing import ROWS_PER_TASK_SETTING
from cellwake.sources import bucketed
from cellwake.sources.bucketed import BucketedTable
from cellwake.sources.files import Files
from cellwake.sources.partitions import split_by_load_date
from cellwake.sources.schemas import SIGNALS, read_table, read_tables
from cellwake.workspace import materialize
from tests.support import (
    Interrupted,
    to_multiset,
    list_parquet_files,
    inject_failure,
    sum_plan_metric,
    count_scanned_rows,
    table,
)

ROW_COUNT = 300_000


@pytest.fixture(scope="module")
def history_folder(spark, tmp_path_factory):
    """Write 10,000 subscribers with 20 rows each, plus a hot key with a third of all rows."""
    directory = tmp_path_factory.mktemp("history")
    feed = spark.range(ROW_COUNT).selectExpr(
        "if(id % 3 = 0, 'fleet', md5(string(id % 10000))) AS mdn",
        "if(id % 3 = 0, 'noon', string(id)) AS start_time",
    )
    store_by_subscriber(feed, str(directory), buckets=4, row_group_bytes=2**16)
    return directory


@pytest.fixture
def history(spark, history_folder):
    return BucketedTable(spark.newSession(), str(history_folder))


def count_shuffled_rows(df, column: str) -> int:
    return sum_plan_metric(df, "Exchange", "shuffleRecordsWritten", column)


def with_hot_key(feed):
    """Add a hot subscriber key that accounts for half of the resulting rows."""
    return materialize(feed.union(feed.withColumn("mdn", lit("fleet"))))


def test_builds_trajectories_and_profiles_without_shuffle(
    spark, small_warehouse, tmp_path
):
    signals, *dimensions = read_tables(
        spark, small_warehouse, "signals", "stations", "categories"
    )
    bucketed_table = store_by_subscriber(with_hot_key(signals), str(tmp_path))
    assert bucketed_table.hot_values == ["fleet"]
    for job in (
        lambda df: build_trajectories(df, STUDY_CALENDAR),
        lambda df: build_profiles(df, *dimensions),
    ):
        assert (
            count_shuffled_rows(job(signals), "moment")
            > 0
            == count_shuffled_rows(job(bucketed_table.parts()[0]), "mdn")
        )
        assert to_multiset(bucketed_table.per_key(job)) == to_multiset(
            job(with_hot_key(signals))
        )


def test_non_broadcast_cohort_join_does_not_shuffle_bucketed_flows(
    spark, warehouse, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    flows, cohort = read_tables(session, warehouse, "flows", "cohort")
    cohort = cohort.union(table(session, cohort.schema, [("fleet",)] * 2))
    expected = aggregate_cohort_flows(with_hot_key(flows), cohort)
    bucketed_table = store_by_subscriber(with_hot_key(flows), str(tmp_path), buckets=5)
    totals = aggregate_cohort_flows(bucketed_table, cohort)
    assert to_multiset(totals) == to_multiset(expected)
    hot_row_count = totals.where("mdn = 'fleet'").count()
    assert (
        count_shuffled_rows(expected, "site")
        > hot_row_count
        == count_shuffled_rows(totals, "site")
    )


def test_fetch_prunes_buckets_and_row_groups(history):
    mdn = history.spark.sql("SELECT md5('7')").first()[0]
    start_times = sorted(str(n) for n in range(7, ROW_COUNT, 10_000) if n % 3)
    history_df = fetch_history(history, mdn)
    assert to_multiset(history_df) == to_multiset(
        (mdn, time, n) for n, time in enumerate(start_times, 1)
    )
    assert (
        len(start_times)
        <= count_scanned_rows(fetch_history(history, mdn))
        < ROW_COUNT / 50
    )


def test_bloom_filters_skip_missing_key_within_min_max_range(history, history_folder):
    query = f"SELECT bloom_filter_length FROM parquet_metadata('{history_folder}/**/*.parquet')"
    lengths = duckdb.sql(f"{query} WHERE path_in_schema = 'mdn'").fetchall()
    assert len(lengths) > 50 and all(length for (length,) in lengths)
    assert count_scanned_rows(fetch_history(history, "8" * 32, None)) == 0


def test_hot_key_spans_multiple_files_and_is_fetched_in_full(history, history_folder):
    assert history.hot_values == ["fleet"]
    assert sum("hot" in path.parts for path in list_parquet_files(history_folder)) > 1
    event_numbers = (
        fetch_history(history, "fleet", "FLEET").toArrow()["event_no"].to_pylist()
    )
    assert sorted(event_numbers) == list(range(1, ROW_COUNT // 3 + 1))


@pytest.mark.parametrize("literals", [2, 1000], ids=["joined", "named"])
def test_looks_up_keys_by_join_or_literal_filter(history, monkeypatch, literals):
    monkeypatch.setattr(bucketed, "_MOST_LITERAL_KEYS", literals)
    keys = history.spark.sql("VALUES md5('1'), md5('2'), 'fleet', 'absent', NULL").toDF(
        "mdn"
    )
    assert history.rows_of(keys).count() == 2 * 20 + ROW_COUNT // 3


def test_table_is_created_atomically_and_reopens_without_catalog_entry(
    strained, awkward_warehouse, tmp_path, monkeypatch
):
    signals = read_table(strained, awkward_warehouse, "signals")
    path = f"{tmp_path}/a b"
    inject_failure(monkeypatch, Files, "write_text")
    with pytest.raises(Interrupted):
        store_by_subscriber(signals, path)
    assert not BucketedTable.exists_at(strained, path)
    strained.sql(f"DROP TABLE {store_by_subscriber(signals, path)._name}")
    reopened_table = BucketedTable(strained, path)
    assert to_multiset(reopened_table.read()) == to_multiset(signals)
    assert to_multiset(reopened_table.rows_with(["a0"])) == to_multiset(
        signals.where("mdn = 'a0'")
    )
    with pytest.raises(FileExistsError):
        store_by_subscriber(signals, path)


def test_append_preserves_existing_files_and_shuffle_free_profiles(
    spark, small_warehouse, tmp_path
):
    signals, *dimensions = read_tables(
        spark, small_warehouse, "signals", "stations", "categories"
    )
    first_batch, second_batch, third_batch = split_by_load_date(
        signals, "20160727", "20160730"
    )
    initial_table = store_by_subscriber(first_batch, f"{tmp_path}/a b", buckets=4)
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }

    initial_table.append("second", second_batch.select(*reversed(second_batch.columns)))
    initial_table.append("empty", second_batch.limit(0))
    updated_table = initial_table.append("third", third_batch)

    assert list(updated_table.deliveries) == ["second", "empty", "third"]
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in initial_mtimes.items()
    )
    assert to_multiset(initial_table.read()) == to_multiset(
        first_batch
    ) and to_multiset(updated_table.read()) == to_multiset(signals)
    assert (
        count_shuffled_rows(
            build_profiles(updated_table.parts()[0], *dimensions), "mdn"
        )
        == 0
    )
    expected = to_multiset(build_profiles(signals, *dimensions))
    assert (
        to_multiset(updated_table.per_key(lambda df: build_profiles(df, *dimensions)))
        == expected
    )


def test_key_that_becomes_hot_on_append_is_not_split_across_parts(strained, tmp_path):
    def create_feed(start_time: str, *keys):
        rows = [(key, start_time) for key in keys]
        return table(strained, "mdn string, start_time string", rows)

    bucketed_table = store_by_subscriber(
        create_feed("1", *["old"] * 50, "new", None, "a"), str(tmp_path)
    )
    bucketed_table = bucketed_table.append(
        "2", create_feed("2", *["new", None] * 50, "old", "a")
    )

    assert set(bucketed_table.hot_values) == {"old", "new", None}
    assert to_multiset(bucketed_table.parts()[0]) == to_multiset(
        [("a", "1"), ("a", "2")]
    )
    counts = bucketed_table.per_key(lambda df: df.groupBy("mdn").count())
    assert to_multiset(counts) == to_multiset(
        [("old", 51), ("new", 51), (None, 51), ("a", 2)]
    )
    assert to_multiset(fetch_history(bucketed_table, "new", "a")) == to_multiset(
        [
            ("a", "1", 1),
            ("a", "2", 2),
            ("new", "1", 1),
            *(("new", "2", n) for n in range(2, 52)),
        ]
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    feed = spark.range(20_000).selectExpr(
        "md5(string(id % 2000)) mdn", "string(id) start_time"
    )
    bucketed_table = store_by_subscriber(feed, str(tmp_path), buckets=16)
    inject_failure(monkeypatch, Files, "rename")
    with pytest.raises(Interrupted):
        bucketed_table.append("again", feed)
    assert BucketedTable(spark, str(tmp_path)).read().count() == 20_000

    for _ in range(2):
        updated_table = bucketed_table.append("again", feed)
    assert updated_table.read().count() == 40_000
    assert (
        20
        <= count_scanned_rows(fetch_history(updated_table, feed.first().mdn))
        < 40_000 / 8
    )


def test_fetch_from_empty_feed_returns_no_rows(spark, tmp_path):
    bucketed_table = store_by_subscriber(table(spark, SIGNALS, []), str(tmp_path))
    assert fetch_history(bucketed_table, "anyone").isEmpty()


def max_bucket_row_count(bucketed_table) -> int:
    return max(
        row_count
        for _, row_count in bucketed_table.parts()[0]
        .groupBy(input_file_name())
        .count()
        .collect()
    )


def test_bucket_row_count_is_bounded_regardless_of_compression(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "1000")
    row_count = 3000 * spark.sparkContext.defaultParallelism
    bucketed_table = store_by_subscriber(
        session.range(row_count).selectExpr("string(id) mdn"), str(tmp_path)
    )
    assert (
        max_bucket_row_count(bucketed_table) < 1300
        and bucketed_table.read().count() == row_count
    )


def test_key_exceeding_bucket_size_is_stored_and_fetched_separately(
    scattered, tmp_path
):
    feed = scattered.range(30_000).selectExpr(
        "if(id % 20 = 0, 'busy', string(id)) AS mdn", "string(id) AS start_time"
    )
    bucketed_table = store_by_subscriber(feed, str(tmp_path), buckets=30)
    assert (
        bucketed_table.hot_values == ["busy"]
        and max_bucket_row_count(bucketed_table) < 1300
    )
    assert to_multiset(
        fetch_history(bucketed_table, "busy").select("event_no")
    ) == to_multiset(zip(range(1, 1501)))
