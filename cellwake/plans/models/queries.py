"""Entry points that run the models against a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from cellwake.plans.models import guesses
from cellwake.plans.models.clusters import segment_subscribers
from cellwake.plans.models.features import (
    build_station_features,
    build_subscriber_features,
)
from cellwake.plans.models.forecast import forecast_visitors
from cellwake.sources.schemas import read_all_signals, read_table, read_tables
from cellwake.workspace import scratch_folder


def gender_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled subscribers' mobility and traffic features, and predict gender for all."""
    model_dir = scratch_folder(spark, "gender-model")
    return guesses.guess_gender(
        *_load_features_and_labels(spark, data_dir), model_dir
    ).drop("truth")


def age_band_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on mobility and traffic features, and predict the age band of every subscriber."""
    model_dir = scratch_folder(spark, "age-model")
    return guesses.guess_age_band(
        *_load_features_and_labels(spark, data_dir), model_dir
    ).drop("truth")


def _load_features_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    flows, stations, labels = read_tables(
        spark, data_dir, "flows", "stations", "subscriber_labels"
    )
    return (
        build_subscriber_features(read_all_signals(spark, data_dir), flows, stations),
        labels,
    )


def station_category_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on addresses and daily activity patterns, and predict each station's place category."""
    stations, geo, addresses, signals = read_tables(
        spark, data_dir, "stations", "station_geo", "station_addr", "signals"
    )
    station_ids = stations.select("bs_id").union(geo.select("bsid")).dropna().distinct()
    features = build_station_features(station_ids, geo, addresses, signals)
    model_dir = scratch_folder(spark, "station-model")
    return guesses.guess_station_category(features, stations, model_dir).drop("truth")


def url_type_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on URL text, and predict the content type of every URL."""
    model_dir = scratch_folder(spark, "url-model")
    predictions = guesses.predict_url_type(
        read_table(spark, data_dir, "flows"), model_dir
    )
    return predictions.withColumnRenamed("truth", "known_type")


def mobility_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscribers into eight segments by the place categories they visit."""
    inputs = read_tables(spark, data_dir, "signals", "stations")
    return segment_subscribers(*inputs, scratch_folder(spark, "segments"))


def station_visitor_forecast(
    spark: SparkSession, data_dir: str, first_day: str = "2016-07-28"
) -> DataFrame:
    """Forecast each station's hourly visitors for four days, using only earlier events."""
    signals = read_table(spark, data_dir, "signals")
    return forecast_visitors(signals, first_day, scratch_folder(spark, "visitor-model"))
