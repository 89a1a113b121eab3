"""Mobility and site affinity metrics by demographic segment (gender and age band)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from cellwake.operators.skew import lookup_join
from cellwake.plans.mobility.calendar import WEEKLY_CALENDAR, Calendar
from cellwake.plans.mobility.events import daily_moves, sequence_signals
from cellwake.plans.subscribers.labels import DEMOGRAPHIC_COLUMNS, resolve_demographics
from cellwake.plans.traffic.flows import has_site
from cellwake.workspace import materialize


def compute_segment_move_times(
    signals: DataFrame, labels: DataFrame, calendar: Calendar = WEEKLY_CALENDAR
) -> DataFrame:
    """Compute mean departure and return times per segment and day type, over days with a move."""

    def aggregate_move_times(events: DataFrame) -> DataFrame:
        days_with_moves = daily_moves(events).where(col("move_count") > 0)
        return days_with_moves.groupBy(
            "mdn", calendar.day_type(col("date")).alias("day_type")
        ).agg(
            count("*").alias("days"),
            F.sum("out_sec").alias("out"),
            F.sum("in_sec").alias("in"),
        )

    return (
        sequence_signals(signals)
        .per_key(aggregate_move_times)
        .join(resolve_demographics(labels), "mdn", "left")
        .groupBy(*DEMOGRAPHIC_COLUMNS, "day_type")
        .agg(
            count("*").alias("subscribers"),
            F.sum("days").alias("subscriber_days"),
            (F.sum("out") / F.sum("days")).alias("mean_out_sec"),
            (F.sum("in") / F.sum("days")).alias("mean_in_sec"),
        )
    )


def compute_site_affinity(flows: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the visitor count, audience share and lift per site and segment.

    ``lift`` is the audience share divided by the segment's share of all visitors. A value above 1
    means the segment is overrepresented on the site. Subscribers with an unknown gender or age
    band are excluded.
    """
    visits = flows.where(has_site()).select("mdn", "site")
    visits = materialize(
        lookup_join(
            visits, resolve_demographics(labels).dropna(), ["mdn"], "inner"
        ).distinct()
    )
    segment_sizes = materialize(
        visits.groupBy(*DEMOGRAPHIC_COLUMNS).agg(count_distinct("mdn").alias("members"))
    )
    total_visitors = segment_sizes.agg(F.sum("members")).scalar()
    audiences = visits.groupBy("site", *DEMOGRAPHIC_COLUMNS).agg(
        count("*").alias("visitors")
    )
    share = col("visitors") / F.sum("visitors").over(Window.partitionBy("site"))
    lift = col("audience_share") / (col("members") / total_visitors)
    return lookup_join(
        audiences.withColumn("audience_share", share),
        segment_sizes,
        DEMOGRAPHIC_COLUMNS,
        "inner",
    ).select(*audiences.columns, "audience_share", lift.alias("lift"))
