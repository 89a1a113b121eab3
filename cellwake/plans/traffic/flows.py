"""Column expressions for flow records, shared by the traffic jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, isnotnull, lit

from cellwake.functions.times import (
    is_valid_time,
    to_epoch_seconds,
    try_to_epoch_seconds,
)


def flow_bytes() -> Column:
    """Return download plus upload bytes, treating null or negative counts as zero."""
    return greatest("download_bytes", lit(0)) + greatest("upload_bytes", lit(0))


def is_attributable() -> Column:
    """Return whether a flow has a subscriber and a valid start time. The result is never null."""
    return isnotnull("mdn") & is_valid_time("starttime")


def has_site() -> Column:
    """Return whether a flow has a non-empty ``site``."""
    return col("site") != ""


def flow_end_time() -> Column:
    """Return the end time, in epoch seconds, of a flow with a valid start time.

    Falls back to the start time if the end time is invalid or precedes it.
    """
    return greatest(to_epoch_seconds("starttime"), try_to_epoch_seconds("endtime"))
