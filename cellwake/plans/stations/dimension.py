"""Build and maintain the station dimension from the three staging tables.

The staging tables describe *sites*, keyed by ``bs_seq``: their sectors and coordinates, their
addresses, and their manually assigned category names.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    trim,
    when,
)

from cellwake.functions.numbers import null_to_zero
from cellwake.functions.text import empty_to_null
from cellwake.operators.nearest import find_nearest_neighbours
from cellwake.operators.ranking import first_match_per_key, number_rows
from cellwake.operators.skew import lookup_join
from cellwake.plans.stations.lookup import get_station_categories, get_station_positions
from cellwake.sources.incremental import rewrite_table
from cellwake.sources.schemas import BIGINT, DOUBLE, STATIONS, TEXT, columns
from cellwake.sources.targets import Target
from cellwake.workspace import materialize

SECTOR_SCHEMA = columns(
    bs_id=TEXT,
    sector=TEXT,
    bs_seq=BIGINT,
    longitude=DOUBLE,
    latitude=DOUBLE,
    bs_addr=TEXT,
    bs_cat_seq=BIGINT,
)
UNKNOWN_NAME_SCHEMA = columns(bs_cat_desc=TEXT, row_count=BIGINT)
MERGED_STATION_SCHEMA = columns(STATIONS, old_cat_seq=BIGINT, change_kind=TEXT)

_log = logging.getLogger(__name__)


def resolve_site_categories(
    station_category: DataFrame, categories: DataFrame
) -> DataFrame:
    """Resolve each site's category names to the lowest matching ID, omitting unmatched sites."""
    resolved = _resolve_category_names(station_category, categories).where(
        isnotnull("bs_cat_seq")
    )
    return resolved.groupBy("bs_seq").agg(F.min("bs_cat_seq").alias("bs_cat_seq"))


def build_dimension(
    station_geo: DataFrame,
    station_addr: DataFrame,
    station_category: DataFrame,
    categories: DataFrame,
    target: Target,
    unmatched_target: Target,
) -> None:
    """Overwrite ``target`` with one row per station and sector, including address and category.

    Unmatched category names are written to ``unmatched_target`` and trigger a warning, since each
    leaves a site uncategorised until it is corrected.
    """
    sectors = first_match_per_key(
        station_geo.dropna(subset=["bsid", "sector"]).withColumnRenamed(
            "bsid", "bs_id"
        ),
        keys=["bs_id", "sector"],
        order=["bs_seq", "longitude", "latitude"],
    )
    addresses = station_addr.groupBy("bs_seq").agg(
        F.min(empty_to_null("bs_addr")).alias("bs_addr")
    )
    for lookup_df in (addresses, resolve_site_categories(station_category, categories)):
        sectors = lookup_join(sectors, lookup_df, ["bs_seq"])
    target.replace(sectors.select(*SECTOR_SCHEMA.names))

    category_names = _resolve_category_names(station_category, categories).where(
        isnotnull("bs_cat_desc")
    )
    unmatched_target.replace(
        category_names.where(isnull("bs_cat_seq")).groupBy("bs_cat_desc").count()
    )
    if unmatched_count := unmatched_target.read().count():
        _log.warning("%d category names match no category", unmatched_count)


def merge_categories(
    target: Target,
    station_geo: DataFrame,
    station_category: DataFrame,
    categories: DataFrame,
    checkpoint_dir: str,
) -> None:
    """Rewrite the current dimension in place with the result of ``upsert_stations``.

    All merges into a table must use the same ``checkpoint_dir``, so that an interrupted merge can
    be resumed.
    """
    rewrite_table(
        target,
        checkpoint_dir,
        lambda stations: upsert_stations(
            stations, station_geo, station_category, categories
        ),
    )


def upsert_stations(
    stations: DataFrame,
    station_geo: DataFrame,
    station_category: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Upsert staged categories into the dimension, returning rows in ``MERGED_STATION_SCHEMA``.

    Existing stations are updated with their staged category. New stations are inserted with one row
    per sector, numbered after the highest ``dim_seq``. ``change_kind`` records the action taken on
    each row. Rerunning with the same staging tables updates no categories and inserts no rows.
    """
    sites = lookup_join(
        station_geo,
        resolve_site_categories(station_category, categories),
        ["bs_seq"],
        "inner",
    )
    staged = materialize(
        sites.where(isnotnull("bsid"))
        .groupBy(col("bsid").alias("bs_id"))
        .agg(F.min("bs_cat_seq").alias("staged"))
    )
    is_changed = isnotnull("staged") & ~col("staged").eqNullSafe(col("bs_cat_seq"))
    existing = lookup_join(stations, staged, ["bs_id"]).withColumns(
        {
            "bs_cat_seq": coalesce("staged", "bs_cat_seq"),
            "old_cat_seq": col("bs_cat_seq"),
            "change_kind": when(is_changed, "updated").otherwise("unchanged"),
        }
    )

    sectors = station_geo.where(isnotnull("sector")).select(
        col("bsid").alias("bs_id"), concat_ws("_", "bsid", "sector").alias("bs_sector")
    )
    new_sectors = sectors.distinct().join(
        staged.join(stations, "bs_id", "left_anti"), "bs_id"
    )
    max_dim_seq = stations.agg(null_to_zero(F.max("dim_seq"))).scalar()
    inserted = number_rows(new_sectors, ["bs_id", "bs_sector"], "row_no").withColumns(
        {
            "dim_seq": max_dim_seq + col("row_no"),
            "bs_cat_seq": col("staged"),
            "change_kind": lit("inserted"),
        }
    )
    return existing.unionByName(inserted, allowMissingColumns=True).select(
        *MERGED_STATION_SCHEMA.names
    )


def find_nearest_categories(station_geo: DataFrame, stations: DataFrame) -> DataFrame:
    """Find the nearest categorised neighbour of each station with a position but no category."""
    positions = get_station_positions(station_geo)
    located = positions.join(get_station_categories(stations), "base_station", "left")
    located = materialize(located.withColumnRenamed("base_station", "id"))
    uncategorised = located.where(isnull("bs_cat_seq"))
    categorised = located.where(isnotnull("bs_cat_seq"))
    nearest = uncategorised.select("id").join(
        find_nearest_neighbours(uncategorised, categorised), "id", "left"
    )
    neighbour_categories = categorised.select(
        col("id").alias("nearest_id"), "bs_cat_seq"
    )
    return lookup_join(
        materialize(nearest), neighbour_categories, ["nearest_id"]
    ).select(col("id").alias("bs_id"), "nearest_id", "distance_m", "bs_cat_seq")


def _resolve_category_names(
    station_category: DataFrame, categories: DataFrame
) -> DataFrame:
    category_lookup = categories.groupBy("bs_cat_desc").agg(
        F.min("bs_cat_seq").alias("bs_cat_seq")
    )
    assigned_names = station_category.select(
        "bs_seq", trim("bs_cat_desc").alias("bs_cat_desc")
    )
    return lookup_join(assigned_names, category_lookup, ["bs_cat_desc"])
