"""The mobility profile: six features that describe a subscriber's workdays and rest days.

For each day type, ``*_out_time`` and ``*_in_time`` are the mean times of the first and last move,
in seconds since midnight. ``*_move_loc`` is the place signature: the sum, over the place
categories visited, of the dwell time digit multiplied by the category weight. With powers of ten
as weights, each category occupies its own decimal position. A category without a weight makes the
signature null. Features are zero for a day type on which the subscriber has no events.

Events are shuffled once. Moves and dwell time then share one aggregation chain, because separate
branches would each sort the events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when

from cellwake.functions.collation import Collation, exact
from cellwake.functions.numbers import guard_denominator, null_to_zero, round_ratio
from cellwake.functions.times import (
    epoch_seconds_to_date,
    try_to_epoch_seconds,
    week_start,
)
from cellwake.operators.timeline import Timeline
from cellwake.plans.mobility.calendar import (
    WEEKLY_CALENDAR,
    OTHER_DAY,
    REST_DAY,
    STUDY_CALENDAR,
    WORKDAY,
    Calendar,
)
from cellwake.plans.mobility.events import (
    SUBSCRIBER_KEY,
    detect_hot_subscribers,
    flag_counted_days,
    filter_valid_events,
)
from cellwake.plans.mobility.places import (
    forward_fill_categories,
    forward_fill_weights,
    dwell_aggregates,
    dwell_digit,
)
from cellwake.sources.schemas import BIGINT, TEXT, columns

TIME_FEATURES = ("wday_out_time", "wday_in_time", "eday_out_time", "eday_in_time")
SIGNATURE_FEATURES = ("wd_move_loc", "we_move_loc")
FEATURES = TIME_FEATURES + SIGNATURE_FEATURES
PROFILE_SCHEMA = columns(mdn=TEXT, **dict.fromkeys(FEATURES, BIGINT))


def build_profiles(
    signals: DataFrame,
    stations: DataFrame,
    categories: DataFrame,
    calendar: Calendar = STUDY_CALENDAR,
    keys: Sequence[str] = SUBSCRIBER_KEY,
    sample: DataFrame | None = None,
    collation: Collation = exact,
) -> DataFrame:
    """Build one profile per distinct value of ``keys``, which must include ``mdn``.

    A key without valid events, such as a null subscriber or one with only invalid timestamps, gets
    zeros. Events outside workdays and rest days cannot be filtered out early: their categories are
    forward-filled and they determine a subscriber's last day. Passing a ``sample`` from
    ``extract_and_sample`` saves one scan.

    Subscribers, stations and sectors are compared under ``collation``, both in lookups and in move
    detection. Each profile contains the collated form of its ``mdn``.
    """
    collated_cols = {
        name: collation(col(name)) for name in ("mdn", "base_station", "sector")
    }
    signals = signals.withColumns(collated_cols)
    is_hot_key = detect_hot_subscribers(
        signals, None if sample is None else sample.withColumns(collated_cols)
    )
    # Keep invalid rows as placeholders with a null time and station. They sort first, add nothing to
    # the forward fill and have no date, but preserve their keys in the result without another scan.
    event_time = when(isnotnull("mdn"), try_to_epoch_seconds("start_time"))
    events = signals.withColumn("moment", event_time).select(
        *keys,
        "moment",
        expr("if(moment IS NULL, NULL, base_station) AS base_station"),
        "sector",
    )
    categorised = forward_fill_categories(events, stations, is_hot_key, keys, collation)
    return _aggregate_timeline(forward_fill_weights(categorised, categories), calendar)


def build_weekly_profiles(
    signals: DataFrame,
    stations: DataFrame,
    categories: DataFrame,
    calendar: Calendar = WEEKLY_CALENDAR,
) -> DataFrame:
    """Build one profile per subscriber and Monday-to-Sunday week, using only that week's events."""
    events = filter_valid_events(signals, "base_station", "sector")
    events = events.withColumn(
        "week_start", week_start(epoch_seconds_to_date(col("moment")))
    )
    categorised = forward_fill_categories(
        events, stations, detect_hot_subscribers(signals), ["mdn", "week_start"]
    )
    weekly_profiles = _aggregate_timeline(
        forward_fill_weights(categorised, categories), calendar
    )
    return weekly_profiles.withColumn("week_start", col("week_start").cast("string"))


def aggregate_profiles(
    events: DataFrame,
    keys: Sequence[str],
    calendar: Calendar,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate events that already have move flags, dwell time, category and weight into profiles.

    The columns in ``sum_cols`` are also summed over all events for each key.
    """
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    category_days = _aggregate_category_days(events, keys, calendar, sum_exprs)
    return _pivot_day_types(
        _aggregate_category_totals(category_days, keys, sum_exprs), keys, sum_exprs
    )


def _aggregate_timeline(timeline: Timeline, calendar: Calendar) -> DataFrame:
    return timeline.per_key(lambda df: aggregate_profiles(df, timeline.keys, calendar))


def _aggregate_category_days(
    events: DataFrame,
    keys: Sequence[str],
    calendar: Calendar,
    sum_exprs: Sequence[Column],
) -> DataFrame:
    """Aggregate by key, profiled date and category, collapsing a key's other dates into one row."""
    move_sec = when(col("is_move"), col("sec"))
    is_profiled = col("day_type") != OTHER_DAY
    return (
        events.withColumn("day_type", calendar.day_type(col("date")))
        .groupBy(
            *keys,
            "day_type",
            when(is_profiled, col("date")).alias("profiled_date"),
            when(is_profiled, col("bs_cat_seq")).alias("category"),
        )
        .agg(
            F.max("date").alias("date"),
            F.min(move_sec).alias("out_sec"),
            F.max(move_sec).alias("in_sec"),
            *dwell_aggregates(),
            *sum_exprs,
        )
    )


def _aggregate_category_totals(
    category_days: DataFrame, keys: Sequence[str], sum_exprs: Sequence[Column]
) -> DataFrame:
    """Compute partial signatures and move time totals per key, day type and category.

    Each day's first and last move are attributed to one of its categories to avoid double counting.
    """
    day_window = Window.partitionBy(*keys, "date")
    flagged = flag_counted_days(
        category_days, keys, count("out_sec").over(day_window) > 0
    )
    is_attributed = col("is_counted") & (
        col("category") == F.min("category").over(day_window)
    )
    attributed = flagged.withColumns(
        {
            "out_sec": when(
                is_attributed, null_to_zero(F.min("out_sec").over(day_window))
            ),
            "in_sec": when(
                is_attributed, null_to_zero(F.max("in_sec").over(day_window))
            ),
        }
    )
    return attributed.groupBy(*keys, "day_type", "category").agg(
        (dwell_digit() * F.min("bs_weight_mul")).alias("signature_part"),
        F.sum("out_sec").alias("out_total"),
        F.sum("in_sec").alias("in_total"),
        count("out_sec").alias("counted_days"),
        *sum_exprs,
    )


def _pivot_day_types(
    category_totals: DataFrame, keys: Sequence[str], sum_exprs: Sequence[Column]
) -> DataFrame:
    """Pivot workday and rest day totals into the profile columns."""
    return category_totals.groupBy(*keys).agg(
        _mean_time("out_total", WORKDAY).alias("wday_out_time"),
        _mean_time("in_total", WORKDAY).alias("wday_in_time"),
        _mean_time("out_total", REST_DAY).alias("eday_out_time"),
        _mean_time("in_total", REST_DAY).alias("eday_in_time"),
        _signature(WORKDAY).alias("wd_move_loc"),
        _signature(REST_DAY).alias("we_move_loc"),
        *sum_exprs,
    )


def _mean_time(total_col: str, day_type: int) -> Column:
    day_count = guard_denominator(_sum_for_day_type("counted_days", day_type))
    return round_ratio(_sum_for_day_type(total_col, day_type), day_count)


def _signature(day_type: int) -> Column:
    is_complete = expr(
        f"count_if(day_type = {day_type} AND signature_part IS NULL) = 0"
    )
    return when(is_complete, _sum_for_day_type("signature_part", day_type))


def _sum_for_day_type(column: str, day_type: int) -> Column:
    return expr(f"coalesce(sum({column}) FILTER (WHERE day_type = {day_type}), 0)")
