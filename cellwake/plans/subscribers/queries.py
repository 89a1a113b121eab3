"""Entry points for the subscriber jobs, which read from a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from cellwake.plans.mobility.profile import build_profiles
from cellwake.plans.subscribers import labels, machines, populations, segments
from cellwake.sources.schemas import read_all_signals, read_table, read_tables
from cellwake.sources.targets import store
from cellwake.workspace import scratch_folder


def subscriber_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and number the subscribers in the signalling feed, with their first and last event times."""
    return populations.build_roster(read_table(spark, data_dir, "signals"))


def subscriber_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate labels to one row per subscriber, flagging conflicts and counting shared devices."""
    return labels.summarise_labels(read_table(spark, data_dir, "subscriber_labels"))


def device_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subscribers linked directly or transitively by shared devices."""
    return labels.find_device_sharing_groups(
        read_table(spark, data_dir, "subscriber_labels")
    )


def signal_population_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition all signalling into labelled and unlabelled populations and return daily counts."""
    return populations.split_populations(
        read_all_signals(spark, data_dir),
        read_table(spark, data_dir, "subscriber_labels"),
        scratch_folder(spark, "populations"),
    )


def subscriber_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wide table of label, mobility and traffic features per population and subscriber."""
    inputs = read_tables(spark, data_dir, "flows", "subscriber_labels")
    return store(
        populations.build_feature_table(
            _build_population_profiles(spark, data_dir), *inputs
        ),
        "features",
    )


def population_profile_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of every profile feature between the two populations."""
    return populations.compute_profile_drift(
        _build_population_profiles(spark, data_dir)
    )


def _build_population_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    dimensions = read_tables(spark, data_dir, "stations", "categories")
    return build_profiles(
        read_all_signals(spark, data_dir), *dimensions, keys=["population", "mdn"]
    )


def movement_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare departure and return times by gender and age band."""
    return segments.compute_segment_move_times(
        *read_tables(spark, data_dir, "signals", "subscriber_labels")
    )


def site_demographic_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sites that each gender and age band visits more than other segments do."""
    return segments.compute_site_affinity(
        *read_tables(spark, data_dir, "flows", "subscriber_labels")
    )


def lookalike_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five approximate nearest labelled neighbours of each unlabelled subscriber."""
    inputs = read_tables(spark, data_dir, "flows", "guess_signals", "subscriber_labels")
    return populations.find_lookalikes(*inputs)


def machine_subscriber_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag subscriber keys that behave like machines or shared numbers."""
    return machines.classify_keys(
        *read_tables(spark, data_dir, "signals", "flows", "station_geo")
    )
