"""Tests that skew-aware operators return correct results and distribute hot keys across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from cellwake.operators import skew
from cellwake.operators.ranking import first_match_per_key, number_rows
from cellwake.operators.sessions import assign_sessions
from cellwake.operators.skew import (
    fits_broadcast,
    detect_hot_keys,
    lookup_join,
    filter_by_membership,
    prefilter_by_keys,
)
from cellwake.operators.timeline import (
    FirstValue,
    Lead,
    LastNonNull,
    Lag,
    Timeline,
    RunningSum,
)
from tests.support import to_multiset, table


def rows_per_task(df) -> list[int]:
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def create_skewed_rows(spark, num_rows=30_000, hot_key_interval=3):
    """Create rows nine seconds apart, assigning one in every `hot_key_interval` to key -1."""
    ids_df = spark.range(num_rows)
    return ids_df.selectExpr(
        f"if(id % {hot_key_interval} = 0, -1, id % 5000) AS key", "id * 9 AS moment"
    )


def test_detects_only_dominant_keys_as_hot(scattered):
    df = create_skewed_rows(scattered)
    assert to_multiset(
        df.where(detect_hot_keys(df, ["key"])).select("key").distinct()
    ) == to_multiset([(-1,)])
    assert detect_hot_keys(df.where("key >= 0"), ["key"]) is None
    assert detect_hot_keys(df.limit(0), ["key"]) is None


@pytest.mark.parametrize(
    "size, one_in, is_hot",
    [(30_000, 3, True), (30_000, 10, False), (900_000, 10, True)],
)
def test_default_hot_key_threshold_requires_high_share_or_row_count(
    spark, size, one_in, is_hot
):
    assert (
        detect_hot_keys(create_skewed_rows(spark, size, one_in), ["key"]) is not None
    ) == is_hot


def test_prefilter_avoids_shuffle_when_keys_exceed_broadcast_limit(strained):
    facts_df = create_skewed_rows(strained)
    keys_df = strained.range(-1, 5000, 50).selectExpr("int(id) AS key")
    filtered_df = prefilter_by_keys(facts_df, keys_df.union(keys_df), ["key"])
    assert (
        "hashpartitioning"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert to_multiset(filtered_df) == to_multiset(
        facts_df.join(keys_df, "key", "left_semi")
    )
    assert prefilter_by_keys(facts_df, keys_df.limit(0), ["key"]).isEmpty()


def test_dense_bloom_filter_has_no_false_negatives_and_few_false_positives(strained):
    filtered_df = prefilter_by_keys(
        strained.range(6_000_000), strained.range(5_000_000), ["id"]
    )
    counts_by_membership = dict(
        filtered_df.groupBy(expr("id < 5000000")).count().collect()
    )
    assert (
        counts_by_membership[True] == 5_000_000 and counts_by_membership[False] < 60_000
    )


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_membership_filter_is_exact_even_if_all_keys_pass_bloom_filter(
    strained, monkeypatch, how
):
    monkeypatch.setattr(skew, "_SIEVE_ROW", "(_hash & 0)")
    monkeypatch.setattr(skew, "_SIEVE_BITS", "1L")
    facts_df = table(strained, "key int", zip([1, 1, None, None, 2, 3, 3]))
    keys_df = table(strained, "key int", zip([1, 1, 2, None, 4]))
    assert to_multiset(
        filter_by_membership(facts_df, keys_df, ["key"], how)
    ) == to_multiset(facts_df.join(keys_df, "key", how))


def test_large_tables_are_not_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(spark.range(10**9).where("id % 2 = 0").distinct())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(strained, how):
    facts_df = table(
        strained, "key int", [(key,) for key in [1] * 50 + [None] * 50 + [2, 2, 3]]
    )
    dimension_df = table(
        strained, "key int, name string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert to_multiset(
        lookup_join(facts_df, dimension_df, ["key"], how)
    ) == to_multiset(facts_df.join(dimension_df, "key", how))


@pytest.mark.parametrize("hot", [None, "key = 'a'", "true"])
def test_running_values_match_sequential_scan_of_sorted_rows(spark, hot):
    rng = random.Random(3)
    events = [
        (
            rng.choice("aab"),
            rng.randrange(-1000, 3000, 100),
            rng.choice([None] * 9 + [1, 2]),
        )
        for _ in range(150)
    ]
    expected = []
    for key in "ab":
        key_events = sorted(
            (e for e in events if e[0] == key), key=lambda e: (e[1], e[2] or 0)
        )
        timestamps = [None, *(timestamp for _, timestamp, _ in key_events), None]
        last_non_null = None
        for row_number, event in enumerate(key_events, 1):
            last_non_null = event[2] or last_non_null
            window_values = (
                timestamps[row_number - 1],
                timestamps[row_number + 1],
                timestamps[1],
            )
            expected.append((*event, *window_values, last_non_null, row_number))

    timestamp_col = col("moment")
    df = table(spark, "key string, moment long, value int", events)
    timeline = Timeline.of_events(df, ["key"], ["value"], hot and expr(hot))
    result = timeline.running(
        before=Lag(timestamp_col), after=Lead(timestamp_col)
    ).running(
        first=FirstValue(timestamp_col),
        latest=LastNonNull(col("value")),
        number=RunningSum(col("copies")),
    )
    assert to_multiset(result.one_row_per_event("number")) == to_multiset(expected)


def test_hot_key_is_distributed_across_all_tasks(scattered):
    df = create_skewed_rows(scattered)
    timeline = Timeline.of_events(df, ["key"], [], detect_hot_keys(df, ["key"]))
    lagged_df = timeline.running(before=Lag(col("moment"))).rows.where(
        "before IS NOT NULL"
    )
    assert max(rows_per_task(lagged_df)) < 30_000 / 8 * 1.2


def test_heavily_duplicated_event_is_numbered_across_multiple_tasks(scattered):
    df = scattered.range(120_003).selectExpr(
        "1 AS key", "if(id < 2, id * 9000, 5) AS moment"
    )
    timeline = Timeline.of_events(df, ["key"], [], detect_hot_keys(df, ["key"]))
    numbered_df = timeline.running(number=RunningSum(col("copies"))).one_row_per_event(
        "number"
    )
    sorted_result = numbered_df.toArrow().sort_by("number").to_pydict()
    assert sorted_result["number"] == list(range(1, 120_004))
    assert sorted_result["moment"] == [0] + [5] * 120_001 + [9000]
    assert max(rows_per_task(numbered_df)) < 120_003 / 2


@pytest.mark.parametrize("hot", [None, "true"])
def test_long_interval_extends_session_across_time_slices(spark, hot):
    intervals = [
        (0, 5000),
        (0, 10),
        (900, 900),
        (5100, 5100),
        (5201, 5300),
        (5201, 5201),
    ]
    df = table(spark, "moment long, end_moment long", intervals)
    df = df.withColumns({"key": lit(1), "rows": lit(1)})
    sessions = assign_sessions(df, ["key"], ["rows"], 100, hot and expr(hot))
    assert Counter(row.session for row in sessions.rows.collect()) == {0: 4, 5201: 2}


def test_rows_are_numbered_in_order_across_range_partitions(scattered):
    names = [None, "", *sorted(f"n{n}" for n in range(500)), "￮", "😀"]
    df = table(scattered, "name string", [(name,) for name in reversed(names)])
    assert to_multiset(number_rows(df, ["name"], "number")) == to_multiset(
        zip(names, range(1, 600))
    )
    assert number_rows(df.limit(0), ["name"], "number").count() == 0


def test_first_match_sorts_nulls_last(spark):
    rows = [("a", None, 1), ("a", 2, None), ("a", 2, 7), ("a", 3, 0), ("b", None, None)]
    first_match_df = first_match_per_key(
        table(spark, "key string, x int, y int", rows), ["key"], ["x", "y"]
    )
    assert to_multiset(first_match_df) == to_multiset([("a", 2, 7), ("b", None, None)])
