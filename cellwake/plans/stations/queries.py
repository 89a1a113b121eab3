"""Entry points for the station jobs, which read from a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from cellwake.plans.stations import dimension, network, visitors
from cellwake.plans.stations.lookup import audit_lookups
from cellwake.sources.schemas import read_table, read_tables
from cellwake.sources.targets import FolderTable, store
from cellwake.workspace import scratch_folder


def station_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension from the coordinate, address and category staging tables."""
    staging_dfs = read_tables(
        spark, data_dir, "station_geo", "station_addr", "station_category"
    )
    categories = read_table(spark, data_dir, "categories")
    target = FolderTable.scratch(spark, "sectors", dimension.SECTOR_SCHEMA)
    unknown_names = FolderTable.scratch(
        spark, "unknown-category-names", dimension.UNKNOWN_NAME_SCHEMA
    )
    dimension.build_dimension(*staging_dfs, categories, target, unknown_names)
    return target.read()


def station_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged categories into a copy of the current station dimension."""
    target = FolderTable.scratch(spark, "stations", dimension.MERGED_STATION_SCHEMA)
    target.append(read_table(spark, data_dir, "stations"))
    staging_dfs = read_tables(
        spark, data_dir, "station_geo", "station_category", "categories"
    )
    dimension.merge_categories(
        target, *staging_dfs, scratch_folder(spark, "merge-progress")
    )
    return target.read()


def station_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many events have a missing or ambiguous match in the station dimension."""
    return audit_lookups(
        *read_tables(spark, data_dir, "signals", "stations", "categories")
    )


def nearest_categorised_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each station without one, from its nearest categorised neighbour."""
    return dimension.find_nearest_categories(
        *read_tables(spark, data_dir, "station_geo", "stations")
    )


def station_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by centrality in the handover graph."""
    return network.compute_station_centrality(read_table(spark, data_dir, "signals"))


def station_category_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing categories by label propagation over the handover graph."""
    return network.propagate_categories(
        *read_tables(spark, data_dir, "signals", "stations")
    )


def mobility_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into zones so that most subscriber movement stays within a zone."""
    return network.detect_zones(read_table(spark, data_dir, "signals"))


def approx_rolling_station_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate rolling 7-day distinct visitors per station."""
    sketches = visitors.build_daily_sketches(read_table(spark, data_dir, "signals"))
    return visitors.estimate_rolling_visitors(
        store(sketches, "visitor-sketches", partition_by=["date"])
    )
