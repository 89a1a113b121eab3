"""Resolve gender, age band and devices from label rows with duplicates and conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnotnull

from cellwake.functions.numbers import unique_value_or_null, null_to_zero
from cellwake.operators.components import connected_components
from cellwake.operators.skew import lookup_join
from cellwake.workspace import materialize

DEMOGRAPHIC_COLUMNS = ("gender", "age_band")


def resolve_demographics(labels: DataFrame) -> DataFrame:
    """Return one row per subscriber. An attribute is null unless all its non-null values agree."""
    by_subscriber = labels.where(isnotnull("mdn")).groupBy("mdn")
    return by_subscriber.agg(
        *(unique_value_or_null(column).alias(column) for column in DEMOGRAPHIC_COLUMNS)
    )


def summarise_labels(labels: DataFrame) -> DataFrame:
    """Return one row per subscriber, flagging conflicting attributes and counting shared devices.

    The shared device count is the subscriber's total devices minus those exclusive to them. This
    avoids a join on ``device_id``, where a placeholder ID would be a hot key.
    """
    valid_labels = labels.where(isnotnull("mdn"))
    gender_differs, age_differs = (
        ~F.min(column).eqNullSafe(F.max(column)) for column in DEMOGRAPHIC_COLUMNS
    )
    summary = valid_labels.groupBy("mdn").agg(
        *(unique_value_or_null(column).alias(column) for column in DEMOGRAPHIC_COLUMNS),
        (gender_differs | age_differs).alias("has_conflict"),
        count("*").alias("label_count"),
        count_distinct("device_id").alias("device_count"),
    )
    exclusive_counts = (
        valid_labels.where(isnotnull("device_id"))
        .groupBy("device_id")
        .agg(unique_value_or_null("mdn").alias("mdn"))
        .groupBy("mdn")
        .agg(count("*").alias("private_devices"))
    )
    shared_count = (col("device_count") - null_to_zero("private_devices")).alias(
        "shared_devices"
    )
    return summary.join(exclusive_counts, "mdn", "left").select(
        *summary.columns, shared_count
    )


def find_device_sharing_groups(labels: DataFrame) -> DataFrame:
    """Find connected components of subscribers sharing devices, identified by their minimum key.

    Each subscriber on a device is linked only to that device's minimum ``mdn``. This gives the same
    components as linking all pairs, with at most one edge per label row.
    """
    valid_labels = labels.where(isnotnull("mdn"))
    subscriber_devices = valid_labels.where(col("device_id") != "").select(
        "mdn", "device_id"
    )
    devices = subscriber_devices.groupBy("device_id").agg(
        F.min("mdn").alias("first_holder")
    )
    edges = (
        lookup_join(subscriber_devices, devices, ["device_id"], "inner")
        .where(col("mdn") != col("first_holder"))
        .select(col("mdn").alias("src"), col("first_holder").alias("dst"))
        .distinct()
    )
    # Attribute each device to its minimum mdn so it is counted only once per group.
    device_counts = devices.groupBy(col("first_holder").alias("mdn")).agg(
        count("*").alias("devices")
    )
    members = materialize(
        valid_labels.select("mdn")
        .distinct()
        .join(device_counts, "mdn", "left")
        .join(
            connected_components(edges).withColumnRenamed("node", "mdn"), "mdn", "left"
        )
        .withColumn("component", coalesce("component", "mdn"))
    )
    groups = members.groupBy("component").agg(
        F.min("mdn").alias("group_id"),
        count("*").alias("group_size"),
        null_to_zero(F.sum("devices")).alias("device_count"),
    )
    return lookup_join(members, groups, ["component"], "inner").drop(
        "component", "devices"
    )
