"""Hourly snapshots of subscriber counts per city grid cell."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    lead,
    least,
    max_by,
    sequence,
    struct,
)

from cellwake.functions.times import SECONDS_PER_HOUR, format_epoch_seconds
from cellwake.operators.skew import lookup_join
from cellwake.plans.mobility.events import filter_located_events
from cellwake.plans.stations.lookup import get_station_positions

INACTIVITY_TIMEOUT_HOURS = 6
CELL_MICRODEGREES = 10_000


def compute_hourly_population(
    signals: DataFrame,
    station_geo: DataFrame,
    timeout_hours: int = INACTIVITY_TIMEOUT_HOURS,
    cell_size: int = CELL_MICRODEGREES,
) -> DataFrame:
    """Count ``present``, ``arrived`` and ``departed`` subscribers per ``snapshot_time`` and grid cell.

    A subscriber is located by their latest event at a station with a position, provided it is less
    than ``timeout_hours`` old; timestamp ties are broken by highest station ID. Cells are squares
    with sides of ``cell_size`` microdegrees. Arrivals and departures are relative to the previous hour.

    Events are first deduplicated to one per subscriber and hour, so even a hot key has at most
    one row per calendar hour to sort.
    """

    def to_grid_index(coordinate_col: str) -> Column:
        return floor(F.round(col(coordinate_col) * 1_000_000) / cell_size).cast("int")

    cell = struct(
        to_grid_index("position.longitude").alias("x"),
        to_grid_index("position.latitude").alias("y"),
    )
    station_cells = get_station_positions(station_geo).select(
        "base_station", cell.alias("cell")
    )
    observations = (
        lookup_join(
            filter_located_events(signals), station_cells, ["base_station"], "inner"
        )
        .groupBy("mdn", ceil(col("moment") / SECONDS_PER_HOUR).alias("since"))
        .agg(max_by("cell", struct("moment", "base_station")).alias("cell"))
    )

    subscriber_window = Window.partitionBy("mdn").orderBy("since")
    start_hour = col("since")

    def is_same_stay(offset: int) -> Column:
        """Return whether the observation at ``offset`` belongs to the same continuous stay."""
        adjacent = lead(struct("since", "cell"), offset).over(subscriber_window)
        is_within_timeout = F.abs(adjacent["since"] - start_hour) <= timeout_hours
        return adjacent["cell"].eqNullSafe(col("cell")) & is_within_timeout

    end_hour = least(
        lead(start_hour).over(subscriber_window), start_hour + timeout_hours
    )
    intervals = observations.select(
        "cell", start_hour, end_hour, ~is_same_stay(-1), ~is_same_stay(1)
    )
    intervals = intervals.toDF("cell", "since", "until", "arrives", "departs")
    interval_counts = intervals.groupBy(*intervals.columns).count()
    interval_counts = interval_counts.withColumn(
        "hour", explode(sequence("since", "until"))
    )
    totals = interval_counts.groupBy("hour", "cell").agg(
        expr("sum(if(hour < until, count, 0)) AS present"),
        expr("sum(if(hour = since AND arrives, count, 0)) AS arrived"),
        expr("sum(if(hour = until AND departs, count, 0)) AS departed"),
    )
    return totals.select(
        format_epoch_seconds(col("hour") * SECONDS_PER_HOUR).alias("snapshot_time"),
        col("cell.x").alias("cell_x"),
        col("cell.y").alias("cell_y"),
        "present",
        "arrived",
        "departed",
    )
