"""Spark session settings that reduce the memory and disk usage of corpus jobs.

Operators never modify the session, and these settings do not affect results. The entry points
(named queries and pipeline stages) apply them. Other programs can call ``configure_session`` once.
"""

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = 2**22
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SETTINGS = {
    # Spark sends 64 MB batches to Python by default, and each task holds several off-heap copies.
    ARROW_BATCH_BYTES_SETTING: str(ARROW_BATCH_BYTES),
    # Every step is materialized as a table, so its shuffle files are never read again.
    SHUFFLE_CLEANUP_SETTING: "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply ``SETTINGS`` without overriding explicitly set values, and return the session."""
    for key, value in SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
