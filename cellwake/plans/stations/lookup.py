"""Look up a station's place category and position in the station tables.

The manually maintained dimension has many duplicate stations with conflicting categories. The row
with the lowest ``dim_seq`` always takes precedence, even if its category is null. Without
``dim_seq``, rows are ranked by lowest ``bs_sector`` and then lowest category, nulls last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    grouping,
    isnotnull,
    lit,
    map_from_entries,
    max_by,
    min_by,
    right,
    struct,
    try_element_at,
    when,
)

from cellwake.functions.collation import Collation, exact
from cellwake.functions.geo import is_valid_coordinate
from cellwake.functions.numbers import null_to_zero
from cellwake.operators.ranking import nulls_last
from cellwake.operators.skew import lookup_join

# Category ID for an unknown place.
UNKNOWN_CATEGORY = 15


def sector_suffix(bs_sector: Column | str) -> Column:
    """Extract a dimension row's sector, which is the last character of ``bs_sector``."""
    return right(bs_sector, lit(1))


def category_or_unknown(category: Column | str) -> Column:
    """Replace a null category with ``UNKNOWN_CATEGORY``."""
    return coalesce(category, lit(UNKNOWN_CATEGORY))


def get_station_categories(stations: DataFrame) -> DataFrame:
    """Return one nullable ``bs_cat_seq`` per ``base_station``, regardless of sector."""
    grouped = stations.where(isnotnull("bs_id")).groupBy(
        col("bs_id").alias("base_station")
    )
    return grouped.agg(_highest_priority_category(stations))


def with_station_category(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the ``bs_cat_seq`` of each row's ``base_station``, defaulting to ``UNKNOWN_CATEGORY``."""
    matched = lookup_join(events, get_station_categories(stations), ["base_station"])
    return matched.withColumn("bs_cat_seq", category_or_unknown("bs_cat_seq"))


def match_stations(
    events: DataFrame,
    stations: DataFrame,
    collation: Collation = exact,
    **aggregates: Column
) -> DataFrame:
    """Look up each row by ``base_station`` and ``sector``, falling back to the station alone.

    Adds ``match_kind`` (``sector``, ``station`` or ``none``), the highest-priority row's
    ``bs_cat_seq`` and any ``aggregates`` over the matching rows. The fallback applies only when no
    sector row matches: a matched sector keeps its category even if null. Stations and sectors are
    compared under ``collation``, and the original key values are preserved in the output.
    """
    agg_cols = (expr.alias(name) for name, expr in aggregates.items())
    match_struct = struct(_highest_priority_category(stations), *agg_cols)
    keyed_stations = stations.withColumn("_key", collation(col("bs_id")))
    # Store the sector- and station-level results in one row per station, so events are joined only
    # once. Sectors are single characters here, which bounds the size of the map.
    sector_entry = when(isnotnull("sector"), struct("sector", "found"))
    station_lookup = (
        keyed_stations.withColumn("sector", collation(sector_suffix("bs_sector")))
        .groupingSets([["_key", "sector"], ["_key"]], "_key", "sector")
        .agg(match_struct.alias("found"), grouping("sector").alias("is_whole_station"))
        .groupBy("_key")
        .agg(
            map_from_entries(collect_list(sector_entry)).alias("_sectors"),
            max_by("found", "is_whole_station").alias("_station"),
        )
    )
    keyed_events = events.withColumn("_key", collation(col("base_station")))
    matched = lookup_join(keyed_events, station_lookup, ["_key"])
    sector_match = try_element_at("_sectors", collation(col("sector")))
    match_kind = when(sector_match.isNotNull(), "sector").when(
        isnotnull("_station"), "station"
    )
    best_match = coalesce(sector_match, "_station")
    return matched.select(
        *events.columns,
        match_kind.otherwise("none").alias("match_kind"),
        *(best_match[name].alias(name) for name in ["bs_cat_seq", *aggregates]),
    )


def audit_lookups(
    signals: DataFrame,
    stations: DataFrame,
    categories: DataFrame,
    collation: Collation = exact,
) -> DataFrame:
    """Report the lookup result and event count for each station and sector in the feed."""
    event_counts = signals.groupBy("base_station", "sector").agg(
        count("*").alias("event_count")
    )
    aggregates = {
        "candidate_count": count("*"),
        "category_count": count_distinct("bs_cat_seq"),
    }
    matched = match_stations(event_counts, stations, collation, **aggregates)
    return lookup_join(
        matched, categories.select("bs_cat_seq", "bs_weight_mul"), ["bs_cat_seq"]
    ).select(
        *event_counts.columns,
        "match_kind",
        null_to_zero("candidate_count").alias("candidate_count"),
        null_to_zero("category_count").alias("category_count"),
        "bs_cat_seq",
        isnotnull("bs_weight_mul").alias("has_weight"),
    )


def get_station_positions(station_geo: DataFrame) -> DataFrame:
    """Return one ``position`` per ``base_station``: its lowest valid (longitude, latitude) pair."""
    is_valid = isnotnull("bsid") & is_valid_coordinate(
        col("longitude"), col("latitude")
    )
    return (
        station_geo.where(is_valid)
        .groupBy(col("bsid").alias("base_station"))
        .agg(F.min(struct("longitude", "latitude")).alias("position"))
    )


def _highest_priority_category(stations: DataFrame) -> Column:
    sort_cols = [
        name
        for name in ("dim_seq", "bs_sector", "bs_cat_seq")
        if name in stations.columns
    ]
    return min_by("bs_cat_seq", nulls_last(sort_cols)).alias("bs_cat_seq")
