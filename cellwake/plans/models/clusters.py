"""Segment subscribers by the place categories they visit."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    sqrt,
)

from cellwake.plans.stations.lookup import with_station_category
from cellwake.sources.targets import FolderTable
from cellwake.workspace import materialize


def segment_subscribers(
    signals: DataFrame, stations: DataFrame, summary_folder: str, num_segments: int = 8
) -> DataFrame:
    """Cluster subscribers by their share of events in each place category, with k-means.

    Returns each subscriber's ``segment`` and ``distance`` from its centroid. Each segment's
    ``size`` and centroid (``mean``), with the ``categories`` that label the centroid's dimensions,
    are written to ``summary_folder``.
    """
    events = signals.where(isnotnull("mdn")).select("mdn", "base_station")
    events = with_station_category(events, stations)
    counts = materialize(events.groupBy("mdn", "bs_cat_seq").count())
    pivoted_counts = counts.groupBy("mdn").pivot("bs_cat_seq").sum("count").fillna(0)
    categories = pivoted_counts.columns[1:]
    if not categories:
        raise ValueError("there are no subscribers to cluster")
    event_count = sum(map(col, categories))
    shares = array(*(col(category) / col("event_count") for category in categories))
    vectors = materialize(
        pivoted_counts.withColumn("event_count", event_count).select(
            "mdn", "event_count", shares.alias("shares")
        )
    ).withColumn("features", array_to_vector("shares"))
    model = KMeans(k=num_segments, seed=0, tol=0.005, predictionCol="segment").fit(
        vectors
    )
    assignments = model.transform(vectors)

    # Recompute the centroids because the model's centres lag its assignments by one iteration.
    centroid = array(*(avg(col("shares")[index]) for index in range(len(categories))))
    summary = assignments.groupBy("segment").agg(
        count("*").alias("size"),
        lit(categories).cast("array<bigint>").alias("categories"),
        centroid.alias("mean"),
    )
    summary_table = FolderTable(signals.sparkSession, summary_folder, summary.schema)
    summary_table.replace(summary)

    deltas = (
        col("shares")[index] - col("mean")[index] for index in range(len(categories))
    )
    distance = sqrt(sum(delta * delta for delta in deltas)).alias("distance")
    broadcast_summary = broadcast(summary_table.read())
    return assignments.join(broadcast_summary, "segment").select(
        "mdn", "event_count", "segment", distance
    )
