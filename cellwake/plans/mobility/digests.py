"""Daily per-subscriber digests containing only the events needed to build a profile.

A digest keeps the first and last event per category and day. The first holds the category's total
dwell time and earliest move, and the last holds its latest move. Values inherited from earlier
days are left null, so a digest depends only on that day's events. Forward-filling categories and
weights over the digests gives the same result as forward-filling over all events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from cellwake.functions.times import day_key, to_epoch_seconds
from cellwake.operators.timeline import LastNonNull
from cellwake.plans.mobility.calendar import Calendar
from cellwake.plans.mobility.events import SUBSCRIBER_KEY, detect_hot_subscribers
from cellwake.plans.mobility.places import (
    forward_fill_categories,
    get_category_weights,
    direct_weight,
)
from cellwake.plans.mobility.profile import aggregate_profiles
from cellwake.plans.stations.lookup import category_or_unknown
from cellwake.sources.schemas import BIGINT, TEXT, columns

DIGEST_SCHEMA = columns(
    mdn=TEXT,
    day_str=TEXT,
    category=BIGINT,
    event_no=BIGINT,
    weight=columns(bs_weight_mul=BIGINT),
    move_sec=BIGINT,
    dwell=BIGINT,
)


def build_daily_digests(
    signals: DataFrame, stations: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build daily digests that conform to ``DIGEST_SCHEMA``.

    Input rows must pass ``is_valid_event`` and include every event of each subscriber-day covered.
    """
    event_time = to_epoch_seconds("start_time").alias("moment")
    day = day_key("start_time").alias("day_str")
    events = signals.select("mdn", event_time, "base_station", "sector", day)
    known_weight = when(isnotnull("carried"), direct_weight(col("is_defaulted")))
    return (
        forward_fill_categories(
            events, stations, detect_hot_subscribers(signals), ["mdn", "day_str"]
        )
        .left_join(get_category_weights(categories), "bs_cat_seq")
        .running(weight=LastNonNull(known_weight))
        .per_key(_get_boundary_events)
    )


def build_profiles_from_digests(
    digests: DataFrame,
    subscribers: DataFrame,
    categories: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Build a profile per ``mdn`` in ``digests`` or ``subscribers``, with zeros if it has no digest.

    Digest rows per subscriber are bounded by the date range, so a plain window is safe for hot keys.
    """
    subscriber_window = Window.partitionBy("mdn").orderBy("day_str", "event_no")
    cumulative_window = subscriber_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_df = digests.unionByName(subscribers, allowMissingColumns=True).withColumns(
        {
            "bs_cat_seq": category_or_unknown(
                last("category", True).over(cumulative_window)
            ),
            "is_first": lag("day_str").over(subscriber_window).isNull(),
        }
    )
    inherits_category = isnull("category") & isnotnull("day_str")
    weight = when(inherits_category, direct_weight(col("is_first"))).otherwise(
        col("weight")
    )
    events = filled_df.join(
        get_category_weights(categories), "bs_cat_seq", "left"
    ).withColumns(
        {
            "bs_weight_mul": last(weight, True).over(cumulative_window)[
                "bs_weight_mul"
            ],
            "date": col("day_str").cast("date"),
            "sec": col("move_sec"),
            "is_move": isnotnull("move_sec"),
        }
    )
    return aggregate_profiles(events, SUBSCRIBER_KEY, calendar)


def _get_boundary_events(events: DataFrame) -> DataFrame:
    move_sec = when(col("is_move"), col("sec"))

    def aggregate_boundary(agg_fn, agg_by_fn, dwell: Column) -> Column:
        # Spark uses hash aggregation for primitive values, but would sort all events for a struct.
        has_weight = agg_by_fn(isnotnull("weight"), "event_no")
        weight = agg_by_fn(col("weight.bs_weight_mul"), "event_no").alias(
            "bs_weight_mul"
        )
        return struct(
            agg_fn("event_no").alias("event_no"),
            when(has_weight, struct(weight)).alias("weight"),
            agg_fn(move_sec).alias("move_sec"),
            dwell.alias("dwell"),
        )

    boundaries_df = events.groupBy(
        "mdn", "day_str", col("carried").alias("category")
    ).agg(
        aggregate_boundary(F.min, min_by, F.sum("dwell")).alias("first"),
        aggregate_boundary(F.max, max_by, lit(0).cast("long")).alias("last"),
    )
    dedup_expr = "if(first.event_no = last.event_no, array(first), array(first, last))"
    return boundaries_df.select("mdn", "day_str", "category", inline(expr(dedup_expr)))
