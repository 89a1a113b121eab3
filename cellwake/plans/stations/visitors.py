"""Approximate distinct visitors per station over a rolling window, from stored daily sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, date_add, explode, lit, sequence

from cellwake.functions.sketches import distinct_sketch, estimate_distinct_count
from cellwake.functions.times import epoch_seconds_to_date
from cellwake.plans.mobility.events import filter_located_events


def build_daily_sketches(signals: DataFrame) -> DataFrame:
    """Build one visitor ``sketch`` per station and ``date``, each at most a few kilobytes."""
    date = epoch_seconds_to_date(col("moment")).alias("date")
    by_station_date = filter_located_events(signals).groupBy("base_station", date)
    return by_station_date.agg(distinct_sketch("mdn").alias("sketch"))


def estimate_rolling_visitors(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Count active days and estimate visitors per station in the window ending on each sketch date."""
    day_offset = explode(sequence(lit(0), lit(window_days - 1)))
    window_end = date_add("date", col("days_later")).cast("string")
    return (
        sketches.withColumn("days_later", day_offset)
        .groupBy("base_station", window_end.alias("day_str"))
        .agg(
            bool_or(col("days_later") == 0).alias("is_active"),
            count("*").alias("active_days"),
            estimate_distinct_count("sketch").alias("visitors"),
        )
        .where("is_active")
        .drop("is_active")
    )
