"""Build and compare the labelled and unlabelled subscriber populations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from cellwake.functions.numbers import integer_divide
from cellwake.functions.text import empty_to_null
from cellwake.functions.times import (
    SECONDS_PER_HOUR,
    epoch_seconds_to_date,
    format_epoch_seconds,
    try_to_epoch_seconds,
)
from cellwake.operators.ranking import number_rows
from cellwake.operators.similarity import find_similar_sets
from cellwake.operators.skew import lookup_join
from cellwake.plans.mobility.profile import FEATURES, SIGNATURE_FEATURES, TIME_FEATURES
from cellwake.plans.subscribers.labels import DEMOGRAPHIC_COLUMNS, resolve_demographics
from cellwake.plans.traffic.flows import flow_bytes, has_site
from cellwake.sources.schemas import SIGNALS, TEXT, columns
from cellwake.sources.targets import FolderTable
from cellwake.workspace import materialize

SIGNATURE_DIGITS = 13


def build_roster(signals: DataFrame) -> DataFrame:
    """Return activity stats for each distinct subscriber key, including null, numbered in key order."""
    subscribers = (
        signals.select("mdn", try_to_epoch_seconds("start_time").alias("moment"))
        .groupBy("mdn")
        .agg(
            count("*").alias("event_count"),
            format_epoch_seconds(F.min("moment")).alias("first_time"),
            format_epoch_seconds(F.max("moment")).alias("last_time"),
            count_distinct(epoch_seconds_to_date(col("moment"))).alias("active_days"),
        )
    )
    numbered = number_rows(subscribers, ["mdn"], "subscriber_no")
    return numbered.select("mdn", "subscriber_no", *subscribers.columns[1:])


def split_populations(
    signals: DataFrame, labels: DataFrame, output_dir: str
) -> DataFrame:
    """Write all signalling rows partitioned by population and return counts of the written data.

    A single pass writes the Parquet partitions ``population=labelled`` and ``population=unlabelled``
    to ``output_dir``. Rows without a subscriber key are quarantined in ``population=no_key``.
    """
    labelled = labels.dropna(how="all", subset=DEMOGRAPHIC_COLUMNS).select(
        "mdn", lit(True).alias("has_label")
    )
    population = (
        when(empty_to_null("mdn").isNull(), "no_key")
        .when(col("has_label"), "labelled")
        .otherwise("unlabelled")
    )
    routed = lookup_join(signals, labelled.distinct(), ["mdn"]).select(
        *SIGNALS.names, population.alias("population")
    )
    routed.write.partitionBy("population").parquet(output_dir)
    schema = columns(SIGNALS, population=TEXT)
    written = FolderTable(
        signals.sparkSession, output_dir, schema, ["population"]
    ).read()
    return written.groupBy("population", "datelabel").agg(
        count("*").alias("event_count"), count_distinct("mdn").alias("subscribers")
    )


def build_feature_table(
    profiles: DataFrame, flows: DataFrame, labels: DataFrame
) -> DataFrame:
    """Enrich profiles with demographics and traffic totals, per ``population`` and subscriber."""
    traffic = flows.groupBy("mdn").agg(
        count("*").alias("flow_count"),
        count_distinct(empty_to_null("site")).alias("site_count"),
        F.sum(flow_bytes()).alias("total_bytes"),
    )
    traffic_cols = traffic.columns[1:]
    return (
        profiles.where(isnotnull("mdn"))
        .join(resolve_demographics(labels), "mdn", "left")
        .join(traffic, "mdn", "left")
        .fillna(0, subset=traffic_cols)
        .select("population", "mdn", *DEMOGRAPHIC_COLUMNS, *FEATURES, *traffic_cols)
    )


def compute_profile_drift(profiles: DataFrame) -> DataFrame:
    """Compute histograms of each profile feature for the ``known`` and ``guess`` populations.

    Times are bucketed by hour and signatures by digit. Differences between the histograms indicate
    feature drift: a model trained on one population will not generalise to the other.
    """

    def build_bucket_struct(feature: str, digit_place: int, bucket: Column) -> Column:
        return struct(
            lit(feature).alias("feature"),
            lit(digit_place).alias("digit_place"),
            bucket.cast("int").alias("bucket"),
        )

    bucket_structs = [
        build_bucket_struct(name, 0, floor(col(name) / SECONDS_PER_HOUR))
        for name in TIME_FEATURES
    ] + [
        build_bucket_struct(
            name, place + 1, integer_divide(F.abs(name), 10**place) % 10
        )
        for name in SIGNATURE_FEATURES
        for place in range(SIGNATURE_DIGITS)
    ]
    populations = ("known", "guess")
    histogram_window = Window.partitionBy("feature", "digit_place")
    counts = (
        count_if(col("population") == name).alias(f"{name}_count")
        for name in populations
    )
    shares = {
        f"{name}_share": try_divide(
            f"{name}_count", F.sum(f"{name}_count").over(histogram_window)
        )
        for name in populations
    }
    return (
        profiles.where(isnotnull("mdn"))
        .select("population", inline(array(*bucket_structs)))
        .groupBy("feature", "digit_place", "bucket")
        .agg(*counts)
        .withColumns(shares)
    )


def find_lookalikes(
    flows: DataFrame, unlabelled: DataFrame, labels: DataFrame, top_k: int = 5
) -> DataFrame:
    """For each ``unlabelled`` subscriber, find labelled subscribers with similar visited sites.

    The search is approximate, but each ``similarity`` is the pair's exact Jaccard index.
    """
    candidate_flags = (
        labels.select("mdn", lit(True).alias("is_candidate"))
        .union(unlabelled.select("mdn", lit(False)))
        .groupBy("mdn")
        .agg(bool_or("is_candidate").alias("is_candidate"))
    )
    visits = flows.where(has_site()).select("mdn", "site")
    items = lookup_join(visits, materialize(candidate_flags), ["mdn"], "inner")
    matches = find_similar_sets(
        items.withColumnsRenamed({"mdn": "owner", "site": "item"}), top_k
    )
    return matches.withColumnsRenamed({"owner": "mdn", "match": "labelled_mdn"})
