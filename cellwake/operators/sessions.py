"""Gap-based sessionization of overlapping and nearby intervals per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from cellwake.operators.timeline import PrecedingMax, LastNonNull, Timeline


def assign_sessions(
    intervals: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    max_gap: int,
    is_hot: Column | None,
) -> Timeline:
    """Add a ``session`` column holding the start time of each interval's session.

    Intervals run from ``moment`` to ``end_moment``. An interval begins a new session if it starts
    more than ``max_gap`` seconds after all earlier intervals have ended. Rows that differ only in
    ``sum_cols`` may be aggregated by summing those columns.
    """
    start_time = col("moment")
    prev_max_end = col("_reach")
    is_session_start = prev_max_end.isNull() | (start_time > prev_max_end + max_gap)
    return (
        Timeline.of_totals(intervals, keys, [], sum_cols, is_hot)
        .running(_reach=PrecedingMax(col("end_moment")))
        .running(session=LastNonNull(when(is_session_start, start_time)))
    )
