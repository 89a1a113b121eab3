"""Mine frequent sequential patterns (routines) in the place categories subscribers visit each day.

A sequence (``diary``) lists one subscriber's categories on one date, with consecutive duplicates
collapsed. It supports a routine if it contains the routine as a subsequence, with or without gaps.
Routines are grown by prefix projection (Pei et al., "PrefixSpan", 2001).

A device fleet's sequence can be huge, so sequences are never collected into a single row. Instead,
each projection stores the position where its prefix match ends. A visit is the next occurrence of
its category for all positions since that category's previous visit, and is matched to the prefixes
ending there with a range join on blocks of positions.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    zeroifnull,
)

from cellwake.functions.times import epoch_seconds_to_date
from cellwake.operators.skew import lookup_join
from cellwake.operators.timeline import FirstValue, Lag, Timeline, RunningSum
from cellwake.plans.mobility.calendar import WEEKLY_CALENDAR, Calendar
from cellwake.plans.mobility.events import detect_hot_subscribers, filter_located_events
from cellwake.plans.stations.lookup import with_station_category
from cellwake.workspace import materialize

_SEQUENCE_KEY = ("mdn", "date")
_ROUTINE_KEY = ("day_type", "routine")
_POSITIONS_PER_BLOCK = 32


def mine_frequent_routines(
    signals: DataFrame,
    stations: DataFrame,
    least_diaries: int = 50,
    min_support_percent: int = 1,
    calendar: Calendar = WEEKLY_CALENDAR,
) -> DataFrame:
    """Return routines of any length that meet both minimum support thresholds within a day type."""
    visits = materialize(_build_visit_sequences(signals, stations, calendar))
    first_visits = visits.where("position = 1")
    count_literals = [
        lit(value)
        for row in first_visits.groupBy("day_type").count().collect()
        for value in row
    ]
    total_sequences = create_map(*count_literals).cast("map<int, long>")[
        col("day_type")
    ]
    support_count = col("diary_count")
    is_frequent = (support_count >= least_diaries) & (
        100 * support_count >= min_support_percent * total_sequences
    )

    blocks = sequence(_block_index(col("since")), _block_index(col("position") - 1))
    visits_by_block = visits.drop("day_type").withColumn("block", explode(blocks))
    projections = first_visits.selectExpr(
        "diary", "day_type", "string(NULL) AS routine", "0L AS reached"
    )
    result = None
    for length in count(1):
        projections_by_block = projections.withColumn(
            "block", _block_index(col("reached"))
        )
        candidates = projections_by_block.join(visits_by_block, ["diary", "block"])
        extensions = candidates.where(
            "since <= reached AND reached < position"
        ).selectExpr(
            "diary",
            "day_type",
            "concat_ws('>', routine, category) routine",
            "position AS reached",
        )
        extensions = materialize(extensions)
        routine_counts = extensions.groupBy(*_ROUTINE_KEY).agg(
            lit(length).alias("place_count"), F.count("*").alias("diary_count")
        )
        frequent_routines = materialize(routine_counts.where(is_frequent))
        result = (
            frequent_routines if result is None else result.union(frequent_routines)
        )
        if frequent_routines.isEmpty():
            return result.withColumn("support", support_count / total_sequences)
        projections = lookup_join(
            extensions, frequent_routines, _ROUTINE_KEY, "left_semi"
        )


def _block_index(position: Column) -> Column:
    return floor(position / _POSITIONS_PER_BLOCK)


def _build_visit_sequences(
    signals: DataFrame, stations: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return one row per visit with its sequence ID (``diary``) and ``position``.

    ``since`` is the position of the previous visit to the same category, or 0 if there is none.
    """
    events = with_station_category(filter_located_events(signals), stations)
    events = events.withColumn("date", epoch_seconds_to_date(col("moment")))
    category = col("bs_cat_seq")
    category_changes = (
        Timeline.of_events(
            events, _SEQUENCE_KEY, ["base_station"], detect_hot_subscribers(signals)
        )
        .running(left=Lag(category))
        .rows.where(~category.eqNullSafe(col("left")))
    )
    visits = category_changes.select(
        *events.columns, monotonically_increasing_id().alias("visit")
    )
    visits = materialize(visits)

    hot_subscribers = detect_hot_subscribers(visits)
    numbered_visits = (
        Timeline.of_events(visits, _SEQUENCE_KEY, ["base_station"], hot_subscribers)
        .running(diary=FirstValue(col("visit")), position=RunningSum(lit(1)))
        .rows.select(
            *_SEQUENCE_KEY, "moment", "diary", "position", category.alias("category")
        )
    )
    return (
        Timeline.of_events(
            numbered_visits, [*_SEQUENCE_KEY, "category"], ["position"], hot_subscribers
        )
        .running(since=Lag(col("position")))
        .rows.select(
            "diary",
            calendar.day_type(col("date")).alias("day_type"),
            "category",
            zeroifnull("since").alias("since"),
            "position",
        )
    )
