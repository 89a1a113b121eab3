import os

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2

from cellwake.operators.colocation import colocated_join, materialize_bucketed
from cellwake.workspace import keeping_only_result, materialize
from tests.support import to_multiset


def create_wide_rows(spark, row_count: int = 2000):
    return materialize(
        spark.range(row_count).select("id", sha2(F.hex("id"), 512).alias("wide"))
    )


def test_colocated_join_shuffles_only_right_side_without_sorting(spark):
    left_df = create_wide_rows(spark)
    right_df = spark.range(0, 3000, 3).withColumn("half", col("id") / 2)
    joined_df = colocated_join(
        materialize_bucketed(left_df, "id"), right_df, "id", "left"
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange") == 1 and "Bucketed: true" in plan and "Sort" not in plan
    )
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "id", "left"))


def test_uses_bucketed_scan_when_right_side_has_more_partitions_than_buckets(spark):
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    right_df = spark.range(500).repartition(num_partitions, "id").groupBy("id").count()
    joined_df = colocated_join(
        materialize_bucketed(create_wide_rows(spark), "id"), right_df, "id", "inner"
    )
    assert "Bucketed: true" in joined_df._jdf.queryExecution().executedPlan().toString()
    assert joined_df.count() == 500


def test_bucket_count_scales_with_source_size(spark):
    df = create_wide_rows(spark)
    parallelism = spark.sparkContext.defaultParallelism
    assert len(materialize_bucketed(df, "id").inputFiles()) == parallelism
    assert (
        len(
            materialize_bucketed(
                df, "id", bucket_bytes=100_000 // parallelism
            ).inputFiles()
        )
        > parallelism
    )
    no_stats_df = spark.createDataFrame(
        spark.sparkContext.range(2000).map(lambda n: (n,)), "id long"
    )
    assert (
        len(materialize_bucketed(df.join(no_stats_df, "id"), "id").inputFiles())
        == parallelism
    )


def test_join_with_empty_left_side_returns_no_rows(spark):
    assert colocated_join(
        materialize_bucketed(create_wide_rows(spark, 0), "id"),
        spark.range(5),
        "id",
        "left",
    ).isEmpty()


def test_intermediate_bucket_files_are_cleaned_up_after_job(spark):
    files = []

    @keeping_only_result
    def run_job():
        bucketed_df = materialize_bucketed(create_wide_rows(spark), "id")
        files.extend(uri.removeprefix("file://") for uri in bucketed_df.inputFiles())
        assert all(map(os.path.exists, files))
        return bucketed_df.select(count("*").alias("rows"))

    assert (
        run_job().first().rows == 2000 and files and not any(map(os.path.exists, files))
    )
