"""Sequence subscriber events and derive moves and dwell times.

Events are ordered by time, then station and sector, so results do not depend on arrival order.
Duplicate events are preserved.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, struct, when

from cellwake.functions.numbers import guard_denominator, null_to_zero, round_ratio
from cellwake.functions.times import (
    epoch_seconds_to_date,
    format_epoch_seconds,
    is_valid_time,
    seconds_of_day,
    to_epoch_seconds,
)
from cellwake.operators.skew import detect_hot_keys
from cellwake.operators.timeline import (
    Lag,
    SliceableWindowFunction,
    Timeline,
    RunningSum,
)
from cellwake.plans.mobility.calendar import OTHER_DAY, Calendar
from cellwake.sources.schemas import TEXT, columns

SUBSCRIBER_KEY = ("mdn",)
# The signalling columns that identify an event's subscriber, time and location.
EVENT_SCHEMA = columns(mdn=TEXT, start_time=TEXT, base_station=TEXT, sector=TEXT)


def is_valid_event() -> Column:
    """Check that a signalling row has a subscriber and a valid time. The result is never null."""
    return isnotnull("mdn") & is_valid_time("start_time")


def filter_valid_events(signals: DataFrame, *extra_cols: str) -> DataFrame:
    """Filter to valid events and select ``mdn``, ``moment`` and ``extra_cols``."""
    return signals.where(is_valid_event()).select(
        "mdn", to_epoch_seconds("start_time").alias("moment"), *extra_cols
    )


def filter_located_events(signals: DataFrame, *extra_cols: str) -> DataFrame:
    """Filter to valid events with a non-null ``base_station``."""
    return filter_valid_events(
        signals.where(isnotnull("base_station")), "base_station", *extra_cols
    )


def detect_hot_subscribers(
    df: DataFrame, sample: DataFrame | None = None
) -> Column | None:
    """Return a predicate for ``mdn`` values with too many rows for one task, if there are any."""
    return detect_hot_keys(df, SUBSCRIBER_KEY, sample)


def sequence_events(
    events: DataFrame,
    is_hot: Column | None,
    keys: Sequence[str] = SUBSCRIBER_KEY,
    **carried: SliceableWindowFunction
) -> Timeline:
    """Order events within each key and compare each with the previous event on the same date.

    Adds ``event_no``, ``date``, ``sec``, ``prev_sec``, ``prev_station``, ``dwell``, ``is_move``
    and one column per window function in ``carried``. The gap between two events is the later
    event's dwell time. A move is a change of station, not of sector. A ``prev_sec`` of 0 means no
    previous event, so an event following one at exactly midnight has zero dwell and is not a move.
    """
    event_time = col("moment")
    return (
        Timeline.of_events(events, keys, ["base_station", "sector"], is_hot)
        .running(
            before=Lag(struct("moment", "base_station")),
            event_no=RunningSum(col("copies")),
            **carried,
        )
        .with_columns(
            date=epoch_seconds_to_date(event_time),
            sec=seconds_of_day(event_time),
            gap=expr("moment - before.moment"),
        )
        .with_columns(
            prev_sec=expr("if(gap <= sec, sec - gap, 0)"),
            prev_station=expr("if(gap <= sec, before.base_station, NULL)"),
        )
        .with_columns(
            dwell=expr("if(prev_sec != 0, gap, 0)"),
            is_move=expr("(prev_sec != 0 AND base_station != prev_station) IS TRUE"),
        )
    )


def sequence_signals(signals: DataFrame) -> Timeline:
    """Apply ``sequence_events`` to the valid events in a signalling table."""
    events = filter_valid_events(signals, "base_station", "sector")
    return sequence_events(events, detect_hot_subscribers(signals))


def build_trajectories(signals: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one numbered row per event, with its day type, predecessor, dwell and move flag."""
    events = sequence_signals(signals).one_row_per_event("event_no")
    return events.select(
        "mdn",
        "event_no",
        format_epoch_seconds(col("moment")).alias("start_time"),
        "base_station",
        "sector",
        calendar.day_type(col("date")).alias("day_type"),
        "sec",
        "prev_sec",
        "prev_station",
        "dwell",
        "is_move",
    )


def daily_moves(events: DataFrame) -> DataFrame:
    """Aggregate sequenced events into event and move counts per subscriber and ``date``.

    ``out_sec`` and ``in_sec`` are the day's first and last move times in seconds since midnight.
    Both are 0 on days without moves.
    """
    move_sec = when(col("is_move"), col("sec"))
    return events.groupBy("mdn", "date").agg(
        F.sum("copies").alias("event_count"),
        count(move_sec).alias("move_count"),
        null_to_zero(F.min(move_sec)).alias("out_sec"),
        null_to_zero(F.max(move_sec)).alias("in_sec"),
    )


def flag_counted_days(
    daily_df: DataFrame, keys: Sequence[str], has_move: Column
) -> DataFrame:
    """Add ``is_last_day`` and ``is_counted``, which marks days included in the profile's means.

    A day is counted if it has a move or is the key's last date across all day types.
    """
    is_last_day = col("date") == F.max("date").over(Window.partitionBy(*keys))
    flagged_df = daily_df.withColumn("is_last_day", is_last_day)
    return flagged_df.withColumn("is_counted", has_move | col("is_last_day"))


def compute_move_bounds(signals: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute first and last move times per subscriber and day, and flag the counted days."""
    return sequence_signals(signals).per_key(
        lambda events: _summarise_daily_moves(events, calendar)
    )


def compute_mean_move_times(signals: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the profile's mean move times per day type, with the underlying counts and totals.

    If ``counted_days`` exceeds ``moving_days``, a last day without moves has biased the means
    towards 0 (midnight).
    """

    def aggregate_means(events: DataFrame) -> DataFrame:
        daily_df = _summarise_daily_moves(events, calendar).where(
            col("day_type") != OTHER_DAY
        )
        counted_days = count_if("is_counted")
        return daily_df.groupBy("mdn", "day_type").agg(
            count("*").alias("active_days"),
            count_if(col("move_count") > 0).alias("moving_days"),
            counted_days.alias("counted_days"),
            F.sum("out_sec").alias("out_total"),
            F.sum("in_sec").alias("in_total"),
            round_ratio(F.sum("out_sec"), guard_denominator(counted_days)).alias(
                "out_time"
            ),
            round_ratio(F.sum("in_sec"), guard_denominator(counted_days)).alias(
                "in_time"
            ),
        )

    return sequence_signals(signals).per_key(aggregate_means)


def _summarise_daily_moves(events: DataFrame, calendar: Calendar) -> DataFrame:
    return flag_counted_days(
        daily_moves(events), SUBSCRIBER_KEY, col("move_count") > 0
    ).select(
        "mdn",
        col("date").cast("string").alias("day_str"),
        calendar.day_type(col("date")).alias("day_type"),
        "move_count",
        "out_sec",
        "in_sec",
        "is_last_day",
        "is_counted",
    )
