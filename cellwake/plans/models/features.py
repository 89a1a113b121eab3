"""Hashed behavioural features for the subscriber and station models.

The ``weights`` column maps feature indices to weights. Values are hashed into their feature group's
buckets without a vocabulary (the hashing trick), so the map's size is bounded regardless of
activity, and no information from held-out rows can leak into a model.
"""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    array_union,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    floor,
    from_json,
    isnotnull,
    lit,
    lower,
    map_entries,
    map_from_entries,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sqrt,
    struct,
    substring_index,
    to_json,
    when,
)

from cellwake.functions.text import empty_to_null
from cellwake.functions.times import (
    epoch_seconds_to_date,
    hour_of_day,
    try_to_epoch_seconds,
)
from cellwake.operators.skew import lookup_join
from cellwake.plans.mobility.calendar import WEEKLY_CALENDAR
from cellwake.plans.stations.lookup import with_station_category
from cellwake.sources.schemas import columns

_FEATURE_GROUPS = ("hour", "address", "place", "content", "site")
_BUCKETS_PER_GROUP = 4096
_FULL_WEIGHT = 20.0

NUM_STATION_FEATURES = 2 * _BUCKETS_PER_GROUP
NUM_SUBSCRIBER_FEATURES = len(_FEATURE_GROUPS) * _BUCKETS_PER_GROUP


def build_hashed_features(
    df: DataFrame, key: str, **feature_groups: Column
) -> DataFrame:
    """Build ``weights`` per key, weighting each feature by the square root of its share of its group.

    Shares make heavy and light users comparable, and the square root keeps one frequent value from
    dominating. There is no minimum frequency. A key with only null values gets an empty map.
    """
    indices = explode(
        array(*(_feature_index(name, value) for name, value in feature_groups.items()))
    )
    grouped = (
        df.where(isnotnull(key)).select(key, indices.alias("slot")).groupBy(key, "slot")
    )
    group_window = Window.partitionBy(key, floor(col("slot") / _BUCKETS_PER_GROUP))
    weight = _FULL_WEIGHT * sqrt(col("count") / F.sum("count").over(group_window))
    return _collect_feature_weights(
        grouped.count().repartition(key).withColumn("weight", weight), key
    )


def to_sparse_vector(num_features: int) -> Column:
    """Convert the ``weights`` column to a sparse vector.

    Spark has no built-in function for this, but can parse a vector's serialised form from JSON.
    """
    entries = array_sort(map_entries("weights"))
    fields = {
        "type": 0,
        "size": num_features,
        "indices": entries["key"],
        "values": entries["value"],
    }
    vector_struct = struct(*(lit(value).alias(name) for name, value in fields.items()))
    return from_json(to_json(struct(vector_struct.alias("v"))), columns(v=VectorUDT()))[
        "v"
    ]


def build_subscriber_features(
    signals: DataFrame, flows: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build location, time-of-day and browsing features for every subscriber in ``signals``."""
    events = with_station_category(_with_time_columns(signals), stations)
    mobility_features = build_hashed_features(
        events,
        "mdn",
        place=_cross_with_day_type(col("bs_cat_seq")),
        hour=_cross_with_day_type(col("hour")),
    )
    browsing_features = build_hashed_features(
        flows, "mdn", content=empty_to_null("url_type"), site=empty_to_null("site")
    )
    return _merge_features(mobility_features, browsing_features, "mdn")


def build_station_features(
    station_ids: DataFrame,
    station_geo: DataFrame,
    station_addr: DataFrame,
    signals: DataFrame,
) -> DataFrame:
    """Build address bigram and hourly activity features for every ``bs_id`` in ``station_ids``.

    Character bigrams are used because Chinese has no spaces, and most words for place categories
    are two characters long.
    """
    bigrams = regexp_extract_all("bs_addr", lit(r"(?=(\p{L}{2}))"), 1)
    address_bigrams = station_addr.select("bs_seq", explode(bigrams).alias("pair"))
    indices = collect_set(_feature_index("address", col("pair"))).alias("slots")
    sites = station_geo.select(col("bsid").alias("bs_id"), "bs_seq").distinct()
    # Bigram features are binary: each gets the full weight, regardless of frequency or address count.
    address_features = (
        lookup_join(
            sites, address_bigrams.groupBy("bs_seq").agg(indices), ["bs_seq"], "inner"
        )
        .select(
            "bs_id", explode("slots").alias("slot"), lit(_FULL_WEIGHT).alias("weight")
        )
        .distinct()
    )
    events = _with_time_columns(signals).withColumnRenamed("base_station", "bs_id")
    hourly_features = build_hashed_features(
        events, "bs_id", hour=_cross_with_day_type(col("hour"))
    )
    return _merge_features(
        _collect_feature_weights(
            station_ids.join(address_features, "bs_id", "left"), "bs_id"
        ),
        hourly_features,
        "bs_id",
    )


def tokenise_url(url: Column) -> Column:
    """Split a full URL into distinct lowercase word tokens, plus a domain token."""
    text = lower(url)
    host = regexp_extract(text, r"\A(?:[a-z][a-z0-9+.-]*://)?([^/:?#]*)", 1)
    domain = concat(lit("domain:"), substring_index(host, ".", -2))
    return array_union(regexp_extract_all(text, lit(r"\p{L}+"), 0), array(domain))


def _feature_index(group: str, value: Column) -> Column:
    offset = _FEATURE_GROUPS.index(group) * _BUCKETS_PER_GROUP
    return when(
        value.isNotNull(), offset + pmod(F.hash(value), lit(_BUCKETS_PER_GROUP))
    )


def _collect_feature_weights(features: DataFrame, key: str) -> DataFrame:
    entries = collect_list(when(isnotnull("slot"), struct("slot", "weight")))
    return features.groupBy(key).agg(map_from_entries(entries).alias("weights"))


def _with_time_columns(signals: DataFrame) -> DataFrame:
    events = signals.select(
        "mdn", "base_station", try_to_epoch_seconds("start_time").alias("moment")
    )
    return events.withColumn("hour", hour_of_day(col("moment")))


def _cross_with_day_type(value: Column) -> Column:
    day_type = WEEKLY_CALENDAR.day_type(epoch_seconds_to_date(col("moment")))
    return when(isnotnull("moment"), struct(day_type, value))


def _merge_features(
    base_features: DataFrame, extra_features: DataFrame, key: str
) -> DataFrame:
    joined = base_features.join(
        extra_features.withColumnRenamed("weights", "extra"), key, "left"
    )
    return joined.select(
        key, expr("ifnull(map_concat(weights, extra), weights) AS weights")
    )
