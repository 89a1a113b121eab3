"""Feeds bucketed by subscriber, for point lookups and jobs that avoid shuffling fact tables."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, row_number

from cellwake.functions.times import (
    epoch_seconds_to_date,
    is_valid_time,
    to_epoch_seconds,
)
from cellwake.operators.ranking import number_rows
from cellwake.plans.mobility.events import daily_moves, sequence_signals
from cellwake.plans.traffic.rollup import weighted_byte_sums, apply_to_cohort
from cellwake.sources.bucketed import BucketedTable

# Sort order within a subscriber. Columns missing from a feed are skipped.
_SORT_COLUMNS = ("start_time", "starttime", "base_station", "sector", "population")


def store_by_subscriber(
    feed: DataFrame, path: str, **bucket_options: int
) -> BucketedTable:
    """Write a signalling or traffic feed bucketed by ``mdn`` and sorted by time per subscriber.

    ``bucket_options`` are passed to ``BucketedTable.create``.
    """
    return BucketedTable.create(
        feed, path, "mdn", _get_sort_columns(feed.columns), **bucket_options
    )


def fetch_history(history: BucketedTable, *subscribers: str | None) -> DataFrame:
    """Return all raw rows for one or a few subscribers, numbered in time order as ``event_no``.

    Keys and times are compared as strings, nulls first, so rows with invalid times are included.
    Null or unknown keys return no rows. Row numbering for a hot key is distributed across tasks.
    """
    requested_keys = set(subscribers) - {None}
    sort_cols = _get_sort_columns(history.schema.names)
    hot_keys = requested_keys.intersection(history.hot_values)
    # Repartition to avoid launching an empty task per bucket. Only the few matched rows are shuffled.
    non_hot_rows = history.rows_with(sorted(requested_keys - hot_keys)).repartition(1)
    event_no = (
        row_number().over(Window.partitionBy("mdn").orderBy(*sort_cols)).cast("long")
    )
    hot_key_dfs = [
        number_rows(history.rows_with([key]), sort_cols, "event_no")
        for key in sorted(hot_keys)
    ]
    return reduce(
        DataFrame.unionByName,
        hot_key_dfs,
        non_hot_rows.withColumn("event_no", event_no),
    )


def summarise_cohort_days(
    history: BucketedTable, traffic: BucketedTable, cohort: DataFrame
) -> DataFrame:
    """Aggregate events, moves, flows and bytes per cohort subscriber and active day.

    Rows without a valid time are excluded. As in the rollup, bytes count once per cohort entry, and
    a sum is null if all its inputs are null. For non-hot keys, only the daily totals are shuffled.
    """

    def aggregate_movement(signals: DataFrame) -> DataFrame:
        return sequence_signals(signals).per_key(daily_moves)

    def aggregate_usage(flows: DataFrame) -> DataFrame:
        valid_flows = flows.where(is_valid_time("starttime"))
        grouped = valid_flows.groupBy(
            "mdn", epoch_seconds_to_date(to_epoch_seconds("starttime")).alias("date")
        )
        return grouped.agg(count("*").alias("flow_count"), *weighted_byte_sums())

    count_cols = ["event_count", "move_count", "flow_count"]
    moves = apply_to_cohort(history, cohort, aggregate_movement)
    daily_totals = moves.join(
        apply_to_cohort(traffic, cohort, aggregate_usage), ["mdn", "date"], "full"
    )
    day_str = col("date").cast("string").alias("day_str")
    return daily_totals.fillna(0, count_cols).select(
        "mdn", day_str, *count_cols, "download_bytes", "upload_bytes"
    )


def _get_sort_columns(columns: list[str]) -> list[str]:
    return [name for name in _SORT_COLUMNS if name in columns]
