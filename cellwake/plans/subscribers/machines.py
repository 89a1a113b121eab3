"""Rule-based detection of machines and shared numbers, which would distort profiles and models."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    when,
)

from cellwake.functions.times import (
    SECONDS_PER_HOUR,
    epoch_seconds_to_date,
    hour_of_day,
    to_epoch_seconds,
)
from cellwake.plans.mobility.events import filter_valid_events
from cellwake.plans.mobility.journeys import compute_hops
from cellwake.plans.traffic.flows import is_attributable


@dataclass(frozen=True)
class DetectionThresholds:
    """Thresholds for flagging machines and shared numbers.

    The rules use proportions rather than maxima because human records also contain occasional
    long-distance jumps.
    """

    least_rows: int = 50
    """Minimum number of events, hops or flows a key needs for a rule to apply."""
    jump_km: float = 5.0
    jump_kmh: float = 300.0
    jump_share: float = 0.05
    """A number is shared if at least this share of its hops exceeds ``jump_km`` and ``jump_kmh``."""
    busy_hours: float = 18.0
    night_share: float = 0.18
    """A key is always on if it averages at least ``busy_hours`` active hours a day, with at least
    this share of its rows before 06:00. Uniform activity would give 0.25."""
    travel_km: float = 1.0
    travel_share: float = 0.05
    """A key is stationary if less than this share of its hops is longer than ``travel_km``."""


_NIGHT_END_HOUR = 6


def classify_keys(
    signals: DataFrame,
    flows: DataFrame,
    station_geo: DataFrame,
    thresholds: DetectionThresholds = DetectionThresholds(),
) -> DataFrame:
    """Classify each subscriber key in either feed, returning metrics, ``verdict`` and ``is_flagged``.

    The first matching rule sets the verdict: ``shared_number`` for frequent impossible travel,
    ``fixed_machine`` or ``mobile_machine`` for always-on signalling, ``automated_traffic`` for
    always-on browsing, ``too_few_rows`` if there is too little data for any rule, and otherwise
    ``person``. Metrics use only the key's own rows, including duplicates.
    """
    flow_starts = flows.where(is_attributable()).select(
        "mdn", to_epoch_seconds("starttime").alias("moment")
    )
    hop_km = col("hop_km")
    is_jump = (hop_km > thresholds.jump_km) & (
        hop_km * SECONDS_PER_HOUR > col("hop_seconds") * thresholds.jump_kmh
    )
    travel_stats = (
        compute_hops(signals, station_geo)
        .rows.groupBy("mdn")
        .agg(
            F.sum(when(hop_km.isNotNull(), col("copies"))).alias("hop_count"),
            _share_of_hops(hop_km > thresholds.travel_km).alias("travel_share"),
            _share_of_hops(is_jump).alias("jump_share"),
        )
    )
    metrics = (
        _compute_activity_stats(filter_valid_events(signals), "event")
        .join(travel_stats, "mdn", "left")
        .join(_compute_activity_stats(flow_starts, "flow"), "mdn", "full")
        .fillna(0, subset=["event_count", "hop_count", "flow_count"])
    )

    has_always_on_signalling, has_always_on_traffic = (
        (col(f"{prefix}_count") >= thresholds.least_rows)
        & (col(f"{prefix}_hours_per_day") >= thresholds.busy_hours)
        & (col(f"{prefix}_night_share") >= thresholds.night_share)
        for prefix in ("event", "flow")
    )
    is_shared_number = (col("hop_count") >= thresholds.least_rows) & (
        col("jump_share") >= thresholds.jump_share
    )
    flag_reason = (
        when(is_shared_number, "shared_number")
        .when(
            has_always_on_signalling & (col("travel_share") >= thresholds.travel_share),
            "mobile_machine",
        )
        .when(has_always_on_signalling, "fixed_machine")
        .when(has_always_on_traffic, "automated_traffic")
    )
    has_enough_rows = greatest("event_count", "flow_count") >= thresholds.least_rows
    verdict = coalesce(
        flag_reason, when(has_enough_rows, "person").otherwise("too_few_rows")
    )
    return metrics.withColumns(
        {"verdict": verdict, "is_flagged": flag_reason.isNotNull()}
    )


def _share_of_hops(condition: Column) -> Column:
    """Return the share of hops from ``compute_hops`` matching ``condition``, weighted by ``copies``."""
    weight = when(isnotnull("hop_km"), col("copies"))
    return F.sum(condition.cast("int") * weight) / F.sum(weight)


def _compute_activity_stats(events: DataFrame, prefix: str) -> DataFrame:
    """Compute each subscriber's row count, mean active clock hours per active day and night share."""
    hour = hour_of_day(col("moment"))
    daily_stats = events.groupBy("mdn", epoch_seconds_to_date(col("moment"))).agg(
        count("*").alias("rows"),
        count_if(hour < _NIGHT_END_HOUR).alias("night_rows"),
        bit_count(bit_or(call_function("shiftleft", lit(1), hour))).alias("hours"),
    )
    return daily_stats.groupBy("mdn").agg(
        F.sum("rows").alias(f"{prefix}_count"),
        avg("hours").alias(f"{prefix}_hours_per_day"),
        (F.sum("night_rows") / F.sum("rows")).alias(f"{prefix}_night_share"),
    )
