"""Subscriber movement between stations: stays, trips, handovers and distances.

Only events that have a station are used, ordered by time and then station.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    row_number,
    struct,
    when,
)

from cellwake.functions.geo import great_circle_km
from cellwake.functions.numbers import max_by_weights, null_to_zero
from cellwake.functions.times import (
    epoch_seconds_to_date,
    format_epoch_seconds,
    hour_of_day,
    to_epoch_seconds,
)
from cellwake.operators.skew import fits_broadcast, lookup_join
from cellwake.operators.timeline import (
    FirstValue,
    Lead,
    LastNonNull,
    Lag,
    Timeline,
    RunningSum,
)
from cellwake.plans.mobility.calendar import WEEKLY_CALENDAR, WORKDAY, Calendar
from cellwake.plans.mobility.events import (
    SUBSCRIBER_KEY,
    detect_hot_subscribers,
    filter_located_events,
)
from cellwake.plans.stations.lookup import get_station_positions, with_station_category
from cellwake.workspace import materialize

HOME_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)
WORK_HOURS = (9, 10, 11, 12, 13, 14, 15, 16)


def detect_stays(signals: DataFrame) -> DataFrame:
    """Return one row per run of consecutive events at a station, spanning midnight and time gaps."""
    station = col("base_station")
    copies = col("copies")
    is_stay_start = ~station.eqNullSafe(col("prev_station"))
    stay_start = struct("moment", (col("event_no") - copies).alias("events_before"))
    last_events = (
        _build_station_timeline(signals)
        .running(
            prev_station=Lag(station),
            next_station=Lead(station),
            event_no=RunningSum(copies),
        )
        .running(
            stay_no=RunningSum(is_stay_start.cast("long")),
            opening=LastNonNull(when(is_stay_start, stay_start)),
        )
        .rows.where(~station.eqNullSafe(col("next_station")))
    )
    return last_events.select(
        "mdn",
        "stay_no",
        "base_station",
        format_epoch_seconds(col("opening.moment")).alias("first_time"),
        format_epoch_seconds(col("moment")).alias("last_time"),
        (col("moment") - col("opening.moment")).alias("duration_sec"),
        (col("event_no") - col("opening.events_before")).alias("event_count"),
        "next_station",
    )


def detect_trips(
    signals: DataFrame,
    stations: DataFrame,
    station_geo: DataFrame,
    min_stop_seconds: int = 1800,
) -> DataFrame:
    """Return one numbered row per trip between a subscriber's consecutive stops at different stations.

    A stop is a stay of at least ``min_stop_seconds``. ``via_count`` counts the intermediate stays,
    and ``route_km`` is measured through those that have a position. Both distances are null unless
    both stops have a position.
    """
    stays = materialize(detect_stays(signals).drop("event_count", "next_station"))
    enriched = lookup_join(stays, get_station_positions(station_geo), ["base_station"])
    is_stop = col("duration_sec") >= min_stop_seconds
    position = col("position")
    enriched = with_station_category(
        enriched.where(is_stop | position.isNotNull()), stations
    )
    enriched = enriched.withColumn("moment", to_epoch_seconds("first_time"))

    # Decimal sums are exact, so a short route loses no precision in a large running total.
    leg_km = null_to_zero(great_circle_km(col("before.position"), position)).cast(
        "decimal(21, 16)"
    )
    stop = struct(
        "stay_no", "base_station", "bs_cat_seq", "last_time", "position", "total_km"
    )
    arrivals = (
        Timeline.of_events(
            enriched, SUBSCRIBER_KEY, ["stay_no"], detect_hot_subscribers(stays)
        )
        .running(before=Lag(struct(position)))
        .running(total_km=RunningSum(leg_km))
        .where(is_stop)
        .running(origin=Lag(stop))
        .where(col("origin.base_station") != col("base_station"))
    )
    # Stops have a minimum duration, so even a hot key has few enough trips for a regular window.
    trip_no = (
        row_number().over(Window.partitionBy("mdn").orderBy("stay_no")).cast("long")
    )
    direct_km = great_circle_km(col("origin.position"), position)
    route_km = when(direct_km.isNotNull(), expr("double(total_km - origin.total_km)"))
    return arrivals.per_key(lambda df: df.withColumn("trip_no", trip_no)).select(
        "mdn",
        "trip_no",
        col("origin.base_station").alias("from_station"),
        col("base_station").alias("to_station"),
        col("origin.bs_cat_seq").alias("from_cat_seq"),
        col("bs_cat_seq").alias("to_cat_seq"),
        col("origin.last_time").alias("depart_time"),
        col("first_time").alias("arrive_time"),
        (col("moment") - to_epoch_seconds("origin.last_time")).alias("travel_sec"),
        expr("stay_no - origin.stay_no - 1 AS via_count"),
        direct_km.alias("direct_km"),
        route_km.alias("route_km"),
    )


def detect_handovers(signals: DataFrame) -> Timeline:
    """Return pairs of consecutive events on the same date at different stations.

    Rows have ``from_station``, ``to_station``, ``gap`` and the ``moment`` of the later event.
    """
    event_time = col("moment")
    prev_event = col("before")
    return (
        _build_station_timeline(signals)
        .running(before=Lag(struct("moment", "base_station")))
        .where(
            epoch_seconds_to_date(prev_event["moment"])
            == epoch_seconds_to_date(event_time)
        )
        .where(prev_event["base_station"] != col("base_station"))
        .with_columns(
            from_station=prev_event["base_station"],
            to_station=col("base_station"),
            gap=event_time - prev_event["moment"],
        )
    )


def build_handover_matrix(
    signals: DataFrame,
    calendar: Calendar = WEEKLY_CALENDAR,
    max_bounce_seconds: int = 300,
) -> DataFrame:
    """Build the origin-destination matrix per day type.

    A bounce (ping-pong handover) is reversed by the next handover within ``max_bounce_seconds``.
    A high bounce count indicates overlapping cells rather than travel.
    """
    event_time = col("moment")
    next_handover = col("after")
    is_bounce = (
        (next_handover["to_station"] == col("from_station"))
        & (next_handover["moment"] - event_time <= max_bounce_seconds)
        & (
            epoch_seconds_to_date(next_handover["moment"])
            == epoch_seconds_to_date(event_time)
        )
    )
    day_type = calendar.day_type(epoch_seconds_to_date(event_time)).alias("day_type")
    return (
        detect_handovers(signals)
        .running(after=Lead(struct("moment", "to_station")))
        .rows.groupBy(day_type, "from_station", "to_station")
        .agg(
            count("*").alias("handovers"),
            count_distinct("mdn").alias("subscribers"),
            avg("gap").alias("mean_gap_sec"),
            count_if(is_bounce).alias("bounces"),
        )
    )


def compute_hops(signals: DataFrame, station_geo: DataFrame) -> Timeline:
    """Compute hops between events at stations with a position, per subscriber and ``date``.

    ``hop_km`` and ``hop_seconds`` are measured from the previous event and are null for the first
    event of the day. ``origin_km`` is the distance from that first event.
    """
    events = filter_located_events(signals).withColumn(
        "date", epoch_seconds_to_date(col("moment"))
    )
    events = lookup_join(
        events, get_station_positions(station_geo), ["base_station"], "inner"
    )
    position = col("position")
    prev_event = col("before")
    return (
        Timeline.of_events(
            events, ["mdn", "date"], ["base_station"], detect_hot_subscribers(signals)
        )
        .running(before=Lag(struct("moment", "position")), origin=FirstValue(position))
        .with_columns(
            hop_km=great_circle_km(prev_event["position"], position),
            hop_seconds=col("moment") - prev_event["moment"],
            origin_km=great_circle_km(col("origin"), position),
        )
    )


def compute_travel_ranges(signals: DataFrame, station_geo: DataFrame) -> DataFrame:
    """Compute total distance, longest hop and maximum distance from the origin per subscriber-day."""
    aggregations = [
        col("date").cast("string").alias("day_str"),
        count_distinct("base_station").alias("station_count"),
        null_to_zero(F.sum("hop_km")).alias("path_km"),
        null_to_zero(F.max("hop_km")).alias("longest_hop_km"),
        F.max("origin_km").alias("range_km"),
    ]
    hops = compute_hops(signals, station_geo)
    return hops.per_key(lambda df: df.groupBy("mdn", "date").agg(*aggregations)).drop(
        "date"
    )


def infer_home_and_work_stations(
    signals: DataFrame, station_geo: DataFrame, calendar: Calendar = WEEKLY_CALENDAR
) -> DataFrame:
    """Infer each subscriber's home and work stations and the distance between them.

    Home is the station seen at night on the most dates, and work is the one seen during office
    hours on the most workdays. Ties are broken by most matching events, then lowest station ID.
    """
    date = epoch_seconds_to_date(col("moment"))
    hour = hour_of_day(col("moment"))
    is_work_time = hour.isin(*WORK_HOURS) & (calendar.day_type(date) == WORKDAY)
    role = when(hour.isin(*HOME_HOURS), "home").when(is_work_time, "work")
    # Events at other hours only keep the subscriber in the output, so they share one group.
    station = when(role.isNotNull(), col("base_station"))
    visits = (
        filter_located_events(signals)
        .groupBy("mdn", role.alias("role"), station.alias("station"))
        .agg(
            count_distinct(when(role.isNotNull(), date)).alias("days"),
            count("*").alias("events"),
        )
    )

    def aggregate_top_station(role_name: str) -> list[Column]:
        has_role = col("role") == role_name
        top_station = max_by_weights(
            when(has_role, col("station")), col("days"), col("events")
        )
        max_days = null_to_zero(F.max(when(has_role, col("days"))))
        return [
            top_station.alias(f"{role_name}_station"),
            max_days.alias(f"{role_name}_days"),
        ]

    top_stations = visits.groupBy("mdn").agg(
        *aggregate_top_station("home"), *aggregate_top_station("work")
    )
    enriched = (
        top_stations if fits_broadcast(station_geo) else materialize(top_stations)
    )
    for role_name in ("home", "work"):
        positions = get_station_positions(station_geo).toDF(
            f"{role_name}_station", role_name
        )
        enriched = lookup_join(enriched, positions, [f"{role_name}_station"])
    commute_km = great_circle_km(col("home"), col("work"))
    return enriched.select(*top_stations.columns, commute_km.alias("commute_km"))


def _build_station_timeline(signals: DataFrame) -> Timeline:
    events = filter_located_events(signals)
    return Timeline.of_events(
        events, SUBSCRIBER_KEY, ["base_station"], detect_hot_subscribers(signals)
    )
