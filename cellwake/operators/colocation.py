"""Bucketed joins of a wide table with several narrow results, shuffling the wide table once."""

import math
import uuid

from pyspark.sql import DataFrame

from cellwake.sources.targets import ensure_scratch_database
from cellwake.workspace import materialize, stage_folder

BYTES_PER_BUCKET = 2**25


def materialize_bucketed(
    df: DataFrame, key: str, bucket_bytes: int = BYTES_PER_BUCKET
) -> DataFrame:
    """Write ``df`` to the shared folder, bucketed by a unique ``key``, and read it back.

    Uses one bucket per ``bucket_bytes`` of source files, rounded up to full task waves. Spark only
    tracks bucketing for catalog tables, so the files are briefly registered in the catalog.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    task_waves = max(1, math.ceil(_estimate_source_bytes(df) / bucket_bytes / cores))
    num_buckets = min(
        task_waves * cores,
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    table_name = f"{ensure_scratch_database(spark)}.settled_{uuid.uuid4().hex}"
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(table_name, format="parquet", path=stage_folder(spark))
    bucketed = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def colocated_join(
    bucketed: DataFrame, results: DataFrame, key: str, how: str
) -> DataFrame:
    """Join ``results`` (at most one row per key) to the output of ``materialize_bucketed``.

    The bucketed side is neither shuffled nor sorted, and each task holds the results for one
    bucket. ``results`` is materialized first: if it were already partitioned by ``key`` into more
    partitions than there are buckets, Spark would shuffle the bucketed side instead.
    """
    return bucketed.join(materialize(results).hint("shuffle_hash"), key, how)


def _estimate_source_bytes(df: DataFrame) -> int:
    """Return the total size of the sources of ``df``, skipping those of unknown size.

    The optimizer's estimate for ``df`` itself would multiply the sizes of both sides of each join.
    """
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    return sum(size for size in sizes if size != default_size)
