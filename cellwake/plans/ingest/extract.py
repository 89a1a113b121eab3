"""Extract a cohort's signalling records into daily files for the loader."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellwake.operators.skew import filter_by_membership
from cellwake.sources import delimited
from cellwake.sources.partitions import date_spine

_log = logging.getLogger(__name__)


def extract_cohort_days(
    feed: DataFrame, cohort: DataFrame, start_date: str, end_date: str, folder: str
) -> dict[str, int]:
    """Overwrite the files for a range of ``yyyyMMdd`` load dates and return daily record counts.

    The range is inclusive. Days without records are cleared and reported as 0. Days outside the
    range are untouched, so ranges may overlap and an interrupted run can be retried. Duplicate
    cohort members are extracted once. A feed partitioned by ``datelabel`` is pruned to the range.
    """
    spine = date_spine(feed.sparkSession, [(start_date, end_date)])
    days = sorted(row.datelabel for row in spine.collect())
    members = cohort.select(col("dev_no").alias("mdn")).distinct()
    extract_df = filter_by_membership(
        feed.where(col("datelabel").isin(days)), members, ["mdn"], "left_semi"
    )
    counts = dict(extract_df.groupBy("datelabel").count().collect())
    delimited.export_days(
        extract_df, folder, delimited.SIGNALS, empty_days=days - counts.keys()
    )
    daily_counts = {day: counts.get(day, 0) for day in days}
    _log.info("records extracted to %s: %s", folder, daily_counts)
    return daily_counts


def read_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records for all extracted days. Nulls are read back as empty strings."""
    layout = delimited.SIGNALS.as_exported()
    records = delimited.read_records(spark, [folder], layout)
    return delimited.accepted_rows(records, layout).drop("file_name")
