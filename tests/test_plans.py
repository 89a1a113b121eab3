"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from cellwake.plans.mobility import queries as mobility
from cellwake.plans.mobility.calendar import STUDY_CALENDAR
from cellwake.plans.mobility.jobs import build_profile_table
from cellwake.plans.mobility.profile import PROFILE_SCHEMA, build_profiles
from cellwake.plans.quality import queries as quality
from cellwake.plans.subscribers import queries as subscribers
from cellwake.plans.traffic import queries as traffic
from cellwake.plans.traffic.rollup import (
    aggregate_cohort_flows,
    aggregate_totals_by_load,
)
from cellwake.sources import delimited
from cellwake.sources.partitions import in_partitions
from cellwake.sources.schemas import LOAD, read_table, read_tables
from cellwake.sources.targets import FolderTable


def get_formatted_plan(df) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def count_shuffles_on_key(key: str, plan: str) -> int:
    return len(re.findall(rf"hashpartitioning\({key}#", plan))


@pytest.mark.parametrize(
    "query",
    [
        mobility.subscriber_trajectories,
        mobility.daily_move_bounds,
        mobility.signal_place_categories,
        mobility.daily_category_dwell,
        mobility.category_dwell_digits,
        mobility.station_stays,
        mobility.daily_travel_range,
        traffic.browsing_sessions,
    ],
)
def test_ordered_jobs_shuffle_once_by_subscriber(spark, small_warehouse, query):
    assert (
        count_shuffles_on_key("mdn", get_formatted_plan(query(spark, small_warehouse)))
        == 1
    )


def test_profile_scans_four_columns_once_and_shuffles_once(spark, small_warehouse):
    inputs = read_tables(spark, small_warehouse, "signals", "stations", "categories")
    plan = get_formatted_plan(build_profiles(*inputs))
    assert re.findall(r"ReadSchema: struct<(mdn.*)>", plan) == [
        "mdn:string,start_time:string,base_station:string,sector:string"
    ]
    assert count_shuffles_on_key("mdn", plan) == 1


@pytest.mark.parametrize("session, scans", [("spark", 2), ("scattered", 3)])
def test_profile_job_detects_invalid_timestamps_and_hot_keys_in_one_scan(
    request, small_warehouse, tmp_path, session, scans
):
    spark = request.getfixturevalue(session)
    signals, *lookup_tables = read_tables(
        spark, small_warehouse, "signals", "stations", "categories"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    target = FolderTable(spark, f"{tmp_path}/profiles", PROFILE_SCHEMA)
    quarantine = FolderTable(spark, f"{tmp_path}/bad_times", signals.schema)
    instrumented_signals = signals.mapInArrow(count_rows, signals.schema)
    build_profile_table(
        instrumented_signals, *lookup_tables, STUDY_CALENDAR, target, quarantine
    )
    assert rows_read.value == scans * signals.count()


@pytest.mark.parametrize(
    "query",
    [
        mobility.approx_dwell_quantiles,
        mobility.home_work_stations,
        mobility.station_handovers,
        quality.cohort_coverage,
        quality.manifest_audit,
        quality.signal_feed_quality,
        subscribers.population_profile_shift,
        subscribers.subscriber_roster,
        traffic.daily_top_sites,
        traffic.hourly_traffic_load,
        traffic.traffic_by_place_category,
    ],
)
def test_plan_has_no_cross_joins_single_partition_exchanges_or_python_udfs(
    spark, small_warehouse, query
):
    plan = get_formatted_plan(query(spark, small_warehouse))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )


def test_rollup_prunes_unlisted_partitions(spark, small_warehouse, tmp_path):
    flows, cohort = read_tables(spark, small_warehouse, "flows", "cohort")
    two_day_flows = flows.where("datelabel IN ('20160726', '20160727')")
    two_day_flows.write.partitionBy(*LOAD.names).parquet(f"{tmp_path}/flows.parquet")
    # Deliberately corrupt Parquet file: any scan that reads it will fail.
    (
        tmp_path / "flows.parquet/datelabel=20160726/loadstamp=12/broken.parquet"
    ).write_text("x")

    partition_filter = in_partitions([("20160726", "06"), ("20160727", "12")])
    pruned = aggregate_cohort_flows(
        read_table(spark, str(tmp_path), "flows").where(partition_filter), cohort
    )
    assert (
        pruned.count()
        == aggregate_cohort_flows(flows.where(partition_filter), cohort).count()
        > 0
    )


def test_backfill_shuffles_flows_once(spark, small_warehouse):
    plan = get_formatted_plan(
        aggregate_totals_by_load(
            *read_tables(spark, small_warehouse, "flows", "cohort")
        )
    )
    assert len(re.findall(r"\) Exchange\nInput .*destinationurl", plan)) == 1


def test_load_splits_each_record_once_without_shuffling(spark, tmp_path):
    layout = delimited.FLOW_TOTALS
    records = delimited.read_records(spark, [str(tmp_path)], layout)
    plan = get_formatted_plan(delimited.accepted_rows(records, layout))
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan
