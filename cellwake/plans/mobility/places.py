"""Place categories for events, and subscriber dwell time per category."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    min_by,
    mode,
    row_number,
    struct,
    when,
)

from cellwake.functions.collation import Collation, exact
from cellwake.functions.numbers import clamp_digit, round_ratio
from cellwake.functions.times import format_epoch_seconds
from cellwake.operators.timeline import LastNonNull, Timeline
from cellwake.plans.mobility.calendar import OTHER_DAY, Calendar
from cellwake.plans.mobility.events import (
    SUBSCRIBER_KEY,
    detect_hot_subscribers,
    sequence_events,
    filter_valid_events,
)
from cellwake.plans.stations.lookup import (
    category_or_unknown,
    match_stations,
    with_station_category,
)

# One unit of a signature digit: a tenth of a day, in seconds.
SECONDS_PER_DIGIT = 8640

_MAX_BROADCAST_WEIGHTS = 100_000


def forward_fill_categories(
    events: DataFrame,
    stations: DataFrame,
    is_hot_key: Column | None,
    keys: Sequence[str] = SUBSCRIBER_KEY,
    collation: Collation = exact,
) -> Timeline:
    """Apply ``sequence_events`` and add each event's ``match_kind`` and ``bs_cat_seq``.

    An event whose station is missing from the dimension inherits the previous event's category,
    even across days. ``is_defaulted`` flags events assigned the unknown category directly: those
    matched to a station without a category, and an unmatched first event.
    """
    events = match_stations(events, stations, collation)
    events = events.withColumnRenamed("bs_cat_seq", "listed_category")
    is_matched = col("match_kind") != "none"
    last_category = LastNonNull(
        when(is_matched, category_or_unknown("listed_category"))
    )
    return sequence_events(
        events, is_hot_key, keys, carried=last_category
    ).with_columns(
        bs_cat_seq=category_or_unknown("carried"),
        is_defaulted=isnull("listed_category") & (is_matched | isnull("before.moment")),
    )


def with_direct_category(
    events: DataFrame, stations: DataFrame, output_col: str
) -> DataFrame:
    """Add the category of each event's own station, or null where it must be forward-filled."""
    direct_category = when(
        col("match_kind") != "none", category_or_unknown("bs_cat_seq")
    )
    return match_stations(events, stations).select(
        *events.columns, direct_category.alias(output_col)
    )


def categorise_signals(signals: DataFrame, stations: DataFrame) -> Timeline:
    """Apply ``forward_fill_categories`` to the valid events of a signalling table."""
    events = filter_valid_events(signals, "base_station", "sector")
    return forward_fill_categories(events, stations, detect_hot_subscribers(signals))


def forward_fill_weights(timeline: Timeline, categories: DataFrame) -> Timeline:
    """Add ``bs_weight_mul``, the positional weight of each event's category in the signature.

    It is 0 for a defaulted event. A category missing from ``categories`` inherits the previous
    event's weight, which is initially null. A weight stored as null is forward-filled like any other.
    """
    return (
        timeline.left_join(get_category_weights(categories), "bs_cat_seq")
        .running(
            weight=LastNonNull(
                when(isnotnull("moment"), direct_weight(col("is_defaulted")))
            )
        )
        .with_columns(bs_weight_mul=col("weight.bs_weight_mul"))
    )


def direct_weight(is_defaulted: Column) -> Column:
    """Return an event's own weight struct: 0 if defaulted, else its nullable ``listed_weight``."""
    zero_weight = struct(lit(0).cast("long").alias("bs_weight_mul"))
    return when(is_defaulted, zero_weight).otherwise(col("listed_weight"))


def get_category_weights(categories: DataFrame) -> DataFrame:
    """Return each category's ``listed_weight``, with a broadcast hint if the row count is small.

    Raises ``ValueError`` on duplicate categories, since their weights could conflict.
    """
    key_stats = count("bs_cat_seq"), count_distinct("bs_cat_seq"), mode("bs_cat_seq")
    key_count, distinct_count, most_frequent_key = categories.agg(*key_stats).first()
    if key_count > distinct_count:
        raise ValueError(f"category {most_frequent_key} is listed more than once")
    weights = categories.select(
        "bs_cat_seq", struct("bs_weight_mul").alias("listed_weight")
    )
    return broadcast(weights) if key_count <= _MAX_BROADCAST_WEIGHTS else weights


def resolve_event_places(
    signals: DataFrame, stations: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return one numbered row per event, with its station match type, category and weight."""
    events = forward_fill_weights(categorise_signals(signals, stations), categories)
    return events.one_row_per_event("event_no").select(
        "mdn",
        "event_no",
        format_epoch_seconds(col("moment")).alias("start_time"),
        "base_station",
        "sector",
        "match_kind",
        "bs_cat_seq",
        "bs_weight_mul",
    )


def dwell_aggregates() -> list[Column]:
    """Return the aggregates for a day and category: the first event's weight and total dwell time."""
    first_weight = min_by("bs_weight_mul", "event_no")
    return [first_weight.alias("bs_weight_mul"), F.sum("dwell").alias("time_sum")]


def compute_daily_dwell(
    signals: DataFrame, stations: DataFrame, categories: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute dwell time in seconds per subscriber, day and place category."""
    events = forward_fill_weights(categorise_signals(signals, stations), categories)
    daily_dwell = events.per_key(
        lambda df: df.groupBy("mdn", "date", "bs_cat_seq").agg(*dwell_aggregates())
    )
    return daily_dwell.select(
        "mdn",
        col("date").cast("string").alias("day_str"),
        "bs_cat_seq",
        calendar.day_type(col("date")).alias("day_type"),
        "bs_weight_mul",
        "time_sum",
    )


def dwell_tenths(total_seconds: Column, day_count: Column) -> Column:
    """Return mean daily dwell time in tenths of a day, rounded half up."""
    return round_ratio(total_seconds, day_count * SECONDS_PER_DIGIT)


def dwell_digit() -> Column:
    """Aggregate a category's daily rows into its signature digit, averaging over the days it occurs."""
    return clamp_digit(dwell_tenths(F.sum("time_sum"), count("*"))).cast("int")


def compute_dwell_digits(
    signals: DataFrame, stations: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute one place signature digit per subscriber, day type and category."""
    return categorise_signals(signals, stations).per_key(
        lambda events: _aggregate_dwell_digits(events, calendar)
    )


def _aggregate_dwell_digits(events: DataFrame, calendar: Calendar) -> DataFrame:
    daily_dwell = (
        events.withColumn("day_type", calendar.day_type(col("date")))
        .where(col("day_type") != OTHER_DAY)
        .groupBy("mdn", "day_type", "bs_cat_seq", "date")
        .agg(F.sum("dwell").alias("time_sum"))
    )
    digits = daily_dwell.groupBy("mdn", "day_type", "bs_cat_seq").agg(
        F.sum("time_sum").alias("time_sum"),
        count("*").alias("day_num"),
        dwell_digit().alias("digit"),
    )
    category_no = row_number().over(
        Window.partitionBy("mdn", "day_type").orderBy("bs_cat_seq")
    )
    return digits.withColumn("category_no", category_no).select(
        "mdn", "day_type", "bs_cat_seq", "category_no", "time_sum", "day_num", "digit"
    )


def compute_dwell_quantiles(
    signals: DataFrame, stations: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles of the time between events, grouped by the later event's station category.

    Dwell time is a whole number of seconds under a day, so a histogram of at most 86,400 bins
    per category is a mergeable, fixed-size summary that yields exact quantiles.
    """
    events = with_station_category(
        filter_valid_events(signals, "base_station", "sector"), stations
    )
    histogram = (
        sequence_events(events, detect_hot_subscribers(signals))
        .rows.where(col("prev_sec") != 0)
        .groupBy("bs_cat_seq", "dwell")
        .agg(F.sum("copies").alias("count"))
    )
    category_window = Window.partitionBy("bs_cat_seq")
    cumulative_share = F.sum("count").over(category_window.orderBy("dwell")) / F.sum(
        "count"
    ).over(category_window)
    quantile_exprs = (
        F.min(when(col("share_so_far") >= probability, col("dwell"))).alias(name)
        for name, probability in quantiles.items()
    )
    return (
        histogram.withColumn("share_so_far", cumulative_share)
        .groupBy("bs_cat_seq")
        .agg(F.sum("count").alias("dwell_count"), *quantile_exprs)
    )
