"""Network usage metrics by site, URL type, session, location and hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from cellwake.functions.numbers import max_by_weights
from cellwake.functions.text import empty_to_null
from cellwake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    day_key,
    floor_epoch_seconds,
    format_epoch_seconds,
    is_valid_time,
    to_epoch_seconds,
)
from cellwake.operators.ranking import top_per_key
from cellwake.operators.sessions import assign_sessions
from cellwake.operators.skew import get_shuffle_partitions
from cellwake.operators.timeline import LastNonNull, Timeline
from cellwake.plans.mobility.events import (
    SUBSCRIBER_KEY,
    detect_hot_subscribers,
    filter_located_events,
)
from cellwake.plans.stations.lookup import with_station_category
from cellwake.plans.traffic.flows import (
    flow_end_time,
    flow_bytes,
    has_site,
    is_attributable,
)
from cellwake.plans.traffic.rollup import join_cohort
from cellwake.workspace import materialize


def top_sites(flows: DataFrame, cohort: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top sites per day by cohort bytes. Duplicate cohort entries count only once."""
    visits = join_cohort(flows.where(has_site() & is_valid_time("starttime")), cohort)
    site_totals = materialize(
        visits.groupBy(day_key("starttime").alias("day_str"), "site").agg(
            F.sum(flow_bytes()).alias("total_bytes"),
            count_distinct("mdn").alias("visitors"),
        )
    )
    daily_totals = site_totals.groupBy("day_str").agg(
        F.sum("total_bytes").alias("day_bytes")
    )
    ranked_sites = top_per_key(
        site_totals, ["day_str"], [desc("total_bytes"), "site"], top_n, "site_rank"
    )
    byte_share = try_divide("total_bytes", "day_bytes").alias("byte_share")
    return ranked_sites.join(daily_totals, "day_str").select(
        "day_str", "site_rank", "site", "total_bytes", "visitors", byte_share
    )


def url_type_mix(flows: DataFrame) -> DataFrame:
    """Compute each subscriber's traffic totals, byte share and most visited site per URL type."""
    url_type = coalesce(empty_to_null("url_type"), lit("unknown"))
    site_totals = (
        flows.where(isnotnull("mdn"))
        .groupBy("mdn", url_type.alias("url_type"), empty_to_null("site").alias("site"))
        .agg(count("*").alias("flows"), F.sum(flow_bytes()).alias("bytes"))
    )
    type_totals = site_totals.groupBy("mdn", "url_type").agg(
        F.sum("flows").alias("flow_count"),
        F.sum("bytes").alias("total_bytes"),
        max_by_weights(col("site"), col("flows")).alias("top_site"),
    )
    subscriber_bytes = F.sum("total_bytes").over(Window.partitionBy("mdn"))
    byte_share = try_divide("total_bytes", subscriber_bytes).alias("byte_share")
    return type_totals.select(
        "mdn", "url_type", "flow_count", "total_bytes", byte_share, "top_site"
    )


def sessionize_flows(flows: DataFrame, max_gap: int = 1800) -> DataFrame:
    """Group each subscriber's flows into sessions that end after ``max_gap`` idle seconds."""
    intervals = flows.where(is_attributable()).select(
        "mdn",
        to_epoch_seconds("starttime").alias("moment"),
        flow_end_time().alias("end_moment"),
        empty_to_null("site").alias("site"),
        lit(1).alias("flows"),
        flow_bytes().alias("bytes"),
    )
    aggregations = [
        format_epoch_seconds(col("session")).alias("session_start"),
        format_epoch_seconds(F.max("end_moment")).alias("session_end"),
        F.sum("flows").alias("flow_count"),
        count_distinct("site").alias("site_count"),
        F.sum("bytes").alias("total_bytes"),
    ]
    return (
        assign_sessions(
            intervals,
            SUBSCRIBER_KEY,
            ["flows", "bytes"],
            max_gap,
            detect_hot_subscribers(flows),
        )
        .per_key(lambda df: df.groupBy("mdn", "session").agg(*aggregations))
        .drop("session")
    )


def traffic_by_place(
    flows: DataFrame, signals: DataFrame, stations: DataFrame
) -> DataFrame:
    """Aggregate traffic by URL type and the category of the subscriber's last known station.

    This is an as-of join. Flows and events are unioned into one timeline, with events first on
    timestamp ties, and the category is forward-filled, so each flow matches at most one event.
    The category is null for flows that precede all of their subscriber's events.
    """
    location_events = with_station_category(filter_located_events(signals), stations)
    flow_starts = flows.where(is_attributable()).select(
        "mdn",
        to_epoch_seconds("starttime").alias("moment"),
        "url_type",
        lit(1).alias("flows"),
        flow_bytes().alias("bytes"),
    )
    combined = location_events.withColumn("is_flow", lit(False)).unionByName(
        flow_starts.withColumn("is_flow", lit(True)), allowMissingColumns=True
    )
    hot_keys = detect_hot_subscribers(flows.select("mdn").union(signals.select("mdn")))
    return (
        Timeline.of_totals(
            combined,
            SUBSCRIBER_KEY,
            ["is_flow", "base_station"],
            ["flows", "bytes"],
            hot_keys,
        )
        .running(place=LastNonNull(col("bs_cat_seq")))
        .rows.where("is_flow")
        .groupBy(col("place").alias("bs_cat_seq"), "url_type")
        .agg(
            F.sum("flows").alias("flow_count"),
            count_distinct("mdn").alias("subscribers"),
            F.sum("bytes").alias("total_bytes"),
        )
    )


def hourly_load(flows: DataFrame) -> DataFrame:
    """Compute active flows, peak concurrency and bytes transferred per clock hour and URL type.

    A flow's bytes are prorated evenly over its duration. For each hour it spans, a flow emits +1
    and -1 changes to the active flow count. These are pre-aggregated per second before the
    shuffle, so the running sum that finds the peak sees at most 3,601 rows per window partition,
    regardless of traffic volume. Flows longer than a week, which may have a bad end time, are
    first exploded by day and repartitioned across all tasks.
    """
    start = col("first")
    end = col("last")
    day = col("day")
    hour = col("hour")
    days = sequence(
        floor_epoch_seconds(start, SECONDS_PER_DAY), end, lit(SECONDS_PER_DAY)
    )
    hours_of_day = sequence(
        greatest(day, floor_epoch_seconds(start, SECONDS_PER_HOUR)),
        least(day + SECONDS_PER_DAY - 1, end),
        lit(SECONDS_PER_HOUR),
    )
    overlap_start = greatest(start, hour)
    overlap_end = least(end + 1, hour + SECONDS_PER_HOUR)
    prorated_bytes = col("bytes") * ((overlap_end - overlap_start) / (end - start + 1))
    is_start = col("change") == 1
    intervals = flows.where(is_valid_time("starttime")).select(
        "url_type",
        to_epoch_seconds("starttime").alias("first"),
        flow_end_time().alias("last"),
        flow_bytes().alias("bytes"),
    )
    is_long = end - start > 7 * SECONDS_PER_DAY
    short_flows, long_flows = (
        intervals.where(c).withColumn("day", explode(days)) for c in (~is_long, is_long)
    )
    changes_per_second = (
        short_flows.union(
            long_flows.repartition(get_shuffle_partitions(flows.sparkSession))
        )
        .withColumn("hour", explode(hours_of_day))
        .withColumn("change", explode(lit([1, -1])))
        .groupBy(
            "hour",
            "url_type",
            when(is_start, overlap_start).otherwise(overlap_end).alias("second"),
        )
        .agg(
            F.sum("change").alias("change"),
            count_if(is_start).alias("flows"),
            F.sum(when(is_start, prorated_bytes)).alias("bytes"),
        )
    )
    concurrent_flows = F.sum("change").over(
        Window.partitionBy("hour", "url_type").orderBy("second")
    )
    return (
        changes_per_second.withColumn("active", concurrent_flows)
        .groupBy("hour", "url_type")
        .agg(
            F.sum("flows").alias("active_flows"),
            F.max("active").alias("peak_flows"),
            F.sum("bytes").alias("carried_bytes"),
        )
        .withColumn("hour", format_epoch_seconds(hour))
        .withColumnRenamed("hour", "hour_start")
    )
