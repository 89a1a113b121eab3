"""Approximate site and URL audience metrics using fixed-size, mergeable sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
)

from cellwake.functions.sketches import distinct_sketch, estimate_distinct_count
from cellwake.plans.traffic.flows import has_site

# The count error of a frequent-items sketch tracking m items is at most this factor * rows / m.
_FREQUENT_ITEMS_ERROR = 3.5
_SKETCH_GROUPS = 256


def estimate_site_reach(flows: DataFrame) -> DataFrame:
    """Count flows and estimate distinct visitors per site and load date.

    Rows with a null date cover the whole period. They are computed by merging the daily sketches,
    so flows are scanned only once.
    """
    daily_sketches = (
        flows.where(isnotnull("mdn") & has_site())
        .groupBy("site", "datelabel")
        .agg(count("*").alias("flows"), distinct_sketch("mdn").alias("sketch"))
    )
    return (
        daily_sketches.withColumn("datelabel", explode(array("datelabel", lit(None))))
        .groupBy("site", "datelabel")
        .agg(
            F.sum("flows").alias("flow_count"),
            estimate_distinct_count("sketch").alias("visitors"),
        )
    )


def find_frequent_urls(flows: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every URL with at least ``min_share`` of all flows, and none below half that share.

    Most URLs occur once, so an exact count would shuffle the whole column. Each task builds a
    frequent-items sketch instead. The sketches are merged in two stages, and their count error is
    less than ``min_share / 4`` of the total flow count.
    """
    max_items_tracked = lit(math.ceil(4 * _FREQUENT_ITEMS_ERROR / min_share))
    max_results = lit(math.ceil(2 / min_share))
    sketch = call_function(
        "approx_top_k_accumulate", col("destinationurl"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_urls = call_function("approx_top_k_estimate", col("sketch"), max_results)
    return (
        flows.where(col("destinationurl") != "")
        .select(
            "destinationurl", (spark_partition_id() % _SKETCH_GROUPS).alias("group")
        )
        .groupBy("group")
        .agg(sketch.alias("sketch"), count("*").alias("flows"))
        # Group by a constant: a global aggregate would also run on empty partitions and fail.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("flows").alias("total_flows"))
        .select(inline(top_urls), "total_flows")
        .toDF("destinationurl", "flow_count", "total_flows")
        .where(col("flow_count") >= 0.75 * min_share * col("total_flows"))
    )
