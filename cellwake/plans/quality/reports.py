"""Data quality checks for loads, manifests, positions and cohorts, to run before using results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    substring,
    when,
)

from cellwake.functions.geo import great_circle_km, is_valid_coordinate
from cellwake.functions.text import empty_to_null
from cellwake.functions.times import is_valid_time, try_to_epoch_seconds
from cellwake.operators.skew import (
    collapse_hot_key_duplicates,
    lookup_join,
    prefilter_by_keys,
)
from cellwake.plans.stations.lookup import get_station_positions
from cellwake.sources.partitions import date_spine, parse_manifest
from cellwake.sources.schemas import EVENT, LOAD


def audit_manifest(lines: DataFrame, flows: DataFrame) -> DataFrame:
    """Report the referenced load and its backfill status for each ``line_no`` and ``line_text``.

    ``status`` is ``blank``, ``malformed``, ``repeat``, ``no_data`` or ``ok``.
    """
    parsed = parse_manifest(lines)
    flow_counts = flows.groupBy(*LOAD.names).agg(count("*").alias("flow_count"))
    first_lines = parsed.groupBy(*LOAD.names).agg(F.min("line_no").alias("first_line"))
    loads = first_lines.join(flow_counts, LOAD.names, "left").fillna({"flow_count": 0})
    status = (
        when(isnotnull("fault"), col("fault"))
        .when(col("line_no") > col("first_line"), "repeat")
        .when(col("flow_count") == 0, "no_data")
        .otherwise("ok")
    )
    audited = parsed.join(loads, LOAD.names, "left")
    return audited.select("line_no", *LOAD.names, status.alias("status"), "flow_count")


def report_daily_coverage(
    flows: DataFrame, signals: DataFrame, ranges: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count each feed's rows and loads per day in the ``yyyyMMdd`` ranges, with zeros for gaps."""
    in_ranges = lit(False)
    for start_date, end_date in ranges:
        in_ranges |= col("datelabel").between(start_date, end_date)
    coverage = date_spine(flows.sparkSession, ranges)
    for name, feed in (("flow", flows), ("signal", signals)):
        daily_counts = (
            feed.where(in_ranges)
            .groupBy("datelabel")
            .agg(
                count("*").alias(f"{name}_count"),
                count_distinct("loadstamp").alias(f"{name}_loads"),
            )
        )
        coverage = coverage.join(daily_counts, "datelabel", "left")
    return coverage.fillna(0)


def audit_signal_loads(signals: DataFrame) -> DataFrame:
    """Count missing keys, invalid timestamps, late rows and duplicates per signalling load.

    ``repeated`` counts extra copies within the load, and ``resent`` counts distinct events that
    also appear in an earlier load. Both are computed from a single shuffle, partitioned by event.
    """
    copies = col("copies")
    checks = {
        "no_key": empty_to_null("mdn").isNull(),
        "no_station": empty_to_null("base_station").isNull(),
        "bad_time": ~is_valid_time("start_time"),
        "late": _is_late("start_time"),
    }
    event_window = Window.partitionBy(*EVENT.names).orderBy(*LOAD.names)
    row_number = F.row_number().over(event_window)
    rank = F.rank().over(event_window)
    return (
        collapse_hot_key_duplicates(signals, EVENT.names)
        .withColumns(
            {"is_first_in_load": row_number == rank, "was_delivered": rank > 1}
        )
        .groupBy(*LOAD.names)
        .agg(
            F.sum(copies).alias("row_count"),
            *(
                F.sum(when(failed, copies).otherwise(0)).alias(name)
                for name, failed in checks.items()
            ),
            (F.sum(copies) - count_if("is_first_in_load")).alias("repeated"),
            count_if(col("is_first_in_load") & col("was_delivered")).alias("resent"),
        )
    )


def audit_flow_loads(flows: DataFrame) -> DataFrame:
    """Count the rows in each traffic load that the traffic jobs skip or have to repair."""
    checks = {
        "no_key": empty_to_null("mdn").isNull(),
        "no_site": empty_to_null("site").isNull(),
        "no_type": empty_to_null("url_type").isNull(),
        "bad_start": isnull("start"),
        "bad_end": isnull("end") | (col("end") < col("start")),
        "bad_bytes": expr("(download_bytes >= 0 AND upload_bytes >= 0) IS NOT TRUE"),
        "late": _is_late("starttime"),
    }
    failure_counts = (count_if(failed).alias(name) for name, failed in checks.items())
    parsed = flows.withColumns(
        {
            "start": try_to_epoch_seconds("starttime"),
            "end": try_to_epoch_seconds("endtime"),
        }
    )
    return parsed.groupBy(*LOAD.names).agg(
        count("*").alias("row_count"), *failure_counts
    )


def _is_late(time_col: str) -> Column:
    """Check whether a timestamp is valid and earlier than the start hour of the row's load."""
    parts = (
        substring(time_col, pos, length)
        for pos, length in ((1, 4), (6, 2), (9, 2), (12, 2))
    )
    return (concat(*parts) < concat(*LOAD.names)) & is_valid_time(time_col)


def audit_station_positions(
    station_geo: DataFrame, signals: DataFrame, max_km: float = 0.5
) -> DataFrame:
    """Validate the position of each station in the feed and count the events that depend on it.

    ``status`` is the first that applies: ``unmeasured``, ``swapped`` if the coordinates are valid
    only with latitude and longitude exchanged, ``unusable``, ``conflicting`` if a valid measurement
    is more than ``max_km`` from the selected position, and ``ok``. Distance and commute
    calculations depend on these positions.
    """
    longitude = col("longitude")
    latitude = col("latitude")
    measured_position = when(
        is_valid_coordinate(longitude, latitude), struct(longitude, latitude)
    )
    geo = station_geo.withColumnRenamed("bsid", "base_station")
    measurement_stats = (
        lookup_join(geo, get_station_positions(station_geo), ["base_station"])
        .groupBy("base_station")
        .agg(
            bool_or(is_valid_coordinate(latitude, longitude)).alias("fits_swapped"),
            count("*").alias("measurements"),
            F.max(great_circle_km(col("position"), measured_position)).alias(
                "spread_km"
            ),
        )
    )
    status = (
        when(col("measurements") == 0, "unmeasured")
        .when(isnull("spread_km") & col("fits_swapped"), "swapped")
        .when(isnull("spread_km"), "unusable")
        .when(col("spread_km") > max_km, "conflicting")
        .otherwise("ok")
    )
    return (
        signals.where(isnotnull("base_station"))
        .groupBy("base_station")
        .agg(count("*").alias("event_count"))
        .join(measurement_stats, "base_station", "left")
        .fillna({"measurements": 0})
        .select(
            "base_station",
            "event_count",
            "measurements",
            "spread_km",
            status.alias("status"),
        )
    )


def audit_cohort_keys(
    cohort: DataFrame, flows: DataFrame, signals: DataFrame, labels: DataFrame
) -> DataFrame:
    """Report each cohort key's traffic, events, labels and bytes overcounted by duplicate entries.

    Every table is aggregated to one row per key before joining, which avoids join skew.
    """
    grouped = cohort.where(isnotnull("dev_no")).groupBy(col("dev_no").alias("mdn"))
    cohort_keys = grouped.agg(count("*").alias("listings"))
    table_aggregates = [
        (
            flows,
            [count("*").alias("flow_count"), F.sum("download_bytes").alias("bytes")],
        ),
        (signals, [count("*").alias("event_count")]),
        (labels, [count("*").alias("label_count")]),
    ]
    coverage = cohort_keys
    for table, aggregates in table_aggregates:
        cohort_rows = prefilter_by_keys(table, cohort_keys, ["mdn"])
        coverage = coverage.join(
            cohort_rows.groupBy("mdn").agg(*aggregates), "mdn", "left"
        )
    return coverage.fillna(0).select(
        col("mdn").alias("dev_no"),
        "listings",
        "flow_count",
        col("bytes").alias("download_bytes"),
        (col("bytes") * (col("listings") - 1)).alias("excess_bytes"),
        "event_count",
        (col("label_count") > 0).alias("has_label"),
    )
