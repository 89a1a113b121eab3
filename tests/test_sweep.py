"""Tests that distributed running aggregates and salted joins match standard windows and joins."""

import pytest
from pyspark.sql.functions import expr

from cellwake.operators.skew import detect_hot_keys, salted_join
from cellwake.operators.sweep import running
from tests.support import to_multiset, table


def test_running_totals_and_forward_fill_span_range_partitions(scattered):
    labels = {3: "early", 4: "next", 450: "late"}
    rows = [(n, n % 3, labels.get(n)) for n in range(500)]
    expected, total, latest_label = [], 0, None
    for position, increment, label in rows:
        total = total + increment
        latest_label = label or latest_label
        expected.append((position, total, latest_label))
    unsorted_df = table(scattered, "place int, step int, mark string", rows[::-1])
    assert to_multiset(
        running(unsorted_df, ["place"], sums=["step"], latest=["mark"])
    ) == to_multiset(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(strained, how):
    join_key = expr(
        "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END"
    )
    facts_df = strained.range(400, numPartitions=8).withColumn("key", join_key)
    dimension_df = table(
        strained, "key long, name string", [(0, "a"), (0, "b"), (7, "c"), (None, "d")]
    )
    assert facts_df.where(detect_hot_keys(facts_df, ["key"])).count() == 300
    assert to_multiset(
        salted_join(facts_df, dimension_df, ["key"], how)
    ) == to_multiset(facts_df.join(dimension_df, "key", how))
