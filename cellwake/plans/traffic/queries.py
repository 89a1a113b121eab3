"""Entry points that run the traffic jobs against a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from cellwake.plans.traffic import audience, usage
from cellwake.plans.traffic.rollup import Backfill, roll_up_load
from cellwake.sources.schemas import (
    FLOW_TOTALS,
    read_all_signals,
    read_table,
    read_tables,
)
from cellwake.sources.targets import CatalogTable
from cellwake.workspace import scratch_folder


def flow_rollup(
    spark: SparkSession,
    data_dir: str,
    datelabel: str = "20160726",
    loadstamp: str = "12",
) -> DataFrame:
    """Aggregate cohort traffic for one load into a catalog table in a scratch database."""
    target = CatalogTable.scratch(spark, "flow_totals", FLOW_TOTALS)
    roll_up_load(
        *read_tables(spark, data_dir, "flows", "cohort"), datelabel, loadstamp, target
    )
    return target.read()


def flow_rollup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cohort traffic for every load listed in the warehouse manifest."""
    flows, cohort, manifest_lines = read_tables(
        spark, data_dir, "flows", "cohort", "manifest_lines"
    )
    scratch_dir = scratch_folder(spark, "backfill")
    manifest_lines.select("line_text").write.text(f"{scratch_dir}/manifest")
    backfill = Backfill(spark, f"{scratch_dir}/totals", f"{scratch_dir}/progress")
    backfill.run(flows, cohort, f"{scratch_dir}/manifest")
    return backfill.read()


def daily_top_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten sites per day by cohort traffic."""
    return usage.top_sites(*read_tables(spark, data_dir, "flows", "cohort"))


def subscriber_url_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each subscriber's traffic by URL type."""
    return usage.url_type_mix(read_table(spark, data_dir, "flows"))


def browsing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each subscriber's overlapping or closely spaced flows into sessions."""
    return usage.sessionize_flows(read_table(spark, data_dir, "flows"))


def traffic_by_place_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute traffic to the category of the subscriber's last known base station."""
    flows, stations = read_tables(spark, data_dir, "flows", "stations")
    return usage.traffic_by_place(flows, read_all_signals(spark, data_dir), stations)


def hourly_traffic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bytes transferred and peak concurrency per hour and URL type."""
    return usage.hourly_load(read_table(spark, data_dir, "flows"))


def approx_site_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's distinct visitors per load date and over the whole period."""
    return audience.estimate_site_reach(read_table(spark, data_dir, "flows"))


def approx_frequent_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which URLs account for at least 0.1% of all flows."""
    return audience.find_frequent_urls(read_table(spark, data_dir, "flows"))
