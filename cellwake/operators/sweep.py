"""Global running totals and forward fills without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    last,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from cellwake.workspace import materialize


def running(
    rows: DataFrame,
    order: Sequence[str],
    sums: Sequence[str],
    latest: Sequence[str] = (),
) -> DataFrame:
    """Replace columns with their running values in ascending ``order``.

    Columns in ``sums`` become running totals, and columns in ``latest`` are forward-filled. Each
    range partition is processed independently and combined with the carry-in from the preceding
    ones, so only one row per shuffle partition is gathered and broadcast. The partitions are
    materialized first because their boundaries are sampled and would change on recomputation.
    """
    partitioned = rows.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    partition_summaries = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            max_by(name, when(isnotnull(name), struct(*order))).alias(name)
            for name in latest
        ),
    )
    aggs = {name: F.sum(name) for name in sums} | {
        name: last(name, True) for name in latest
    }
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_in = struct(
        *(agg.over(preceding_window).alias(name) for name, agg in aggs.items())
    )
    carry_ins = broadcast(
        partition_summaries.select("_range", carry_in.alias("_opening"))
    )

    local_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: aggs[name].over(local_window) + zeroifnull(col("_opening")[name])
        for name in sums
    }
    forward_filled = {
        name: coalesce(aggs[name].over(local_window), col("_opening")[name])
        for name in latest
    }
    return (
        partitioned.join(carry_ins, "_range")
        .withColumns(totals | forward_filled)
        .select(*rows.columns)
    )
