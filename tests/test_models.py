"""Evaluate models on held-out rows, whose labels must not leak into any prediction."""

import statistics
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from cellwake.plans.models import guesses, queries
from cellwake.plans.models.clusters import segment_subscribers
from cellwake.plans.models.features import (
    NUM_SUBSCRIBER_FEATURES,
    to_sparse_vector,
    build_hashed_features,
)
from cellwake.plans.models.forecast import forecast_visitors
from cellwake.plans.sql import (
    ALL_SIGNALS_SQL,
    DEMOGRAPHICS_SQL,
    LOCATED_EVENTS_SQL,
    STATION_CATEGORIES_SQL,
)
from cellwake.sources.schemas import SIGNALS, STATIONS, SUBSCRIBER_LABELS
from tests.support import to_multiset, run_sql, sql_rows, table


def split_train_test(result, labels_sql, folder):
    """Validate split assignments and return (row, label) pairs for the train and test sets."""
    labels = dict(sql_rows(labels_sql, folder))
    rows = [(row, labels.get(row[0])) for row in result.collect()]
    for row, label in rows:
        expected_split = "test" if row[0].endswith(tuple("0123")) else "train"
        assert row.split_name == ("guess" if label is None else expected_split)
        assert None not in tuple(row)
    return (
        [pair for pair in rows if pair[0].split_name == name]
        for name in ("train", "test")
    )


def test_gender_model_has_high_auc_on_test_set(spark, large_warehouse):
    result = queries.gender_guess(spark, large_warehouse)
    _, test = split_train_test(
        result, f"SELECT mdn, gender FROM {DEMOGRAPHICS_SQL}", large_warehouse
    )
    female_scores, male_scores = (
        [row.p_female for row, label in test if label == gender] for gender in "女男"
    )
    assert np.greater.outer(female_scores, male_scores).mean() > 0.82
    assert all(row.predicted_gender == "男女"[row.p_female >= 0.5] for row, _ in test)


def test_age_band_model_beats_median_baseline_on_test_set(spark, large_warehouse):
    result = queries.age_band_guess(spark, large_warehouse)
    train, test = split_train_test(
        result, f"SELECT mdn, age_band FROM {DEMOGRAPHICS_SQL}", large_warehouse
    )
    median = statistics.median(label for _, label in train)
    error = sum(abs(row.predicted_band - label) for row, label in test)
    assert error < 0.65 * sum(abs(median - label) for _, label in test)


def test_station_category_model_beats_majority_class_baseline(spark, small_warehouse):
    result = queries.station_category_guess(spark, small_warehouse)
    train, test = split_train_test(
        result, f"FROM {STATION_CATEGORIES_SQL}", small_warehouse
    )
    majority_class = statistics.mode(label for _, label in train)
    gain = [
        (row.predicted_cat_seq == label) - (majority_class == label)
        for row, label in test
    ]
    assert statistics.mean(gain) > 0.25


def test_url_type_model_has_high_accuracy_on_test_set(spark, warehouse):
    rows = queries.url_type_guess(spark, warehouse).collect()
    is_correct = [
        row.predicted_type == row.known_type for row in rows if row.split_name == "test"
    ]
    assert len(is_correct) > 1000 and statistics.mean(is_correct) > 0.85


def test_urls_are_labelled_by_most_frequent_type_and_split_by_hash(
    spark, awkward_warehouse
):
    expected_sql = """
        SELECT url, sum(flows)::BIGINT,
            first(url_type ORDER BY flows DESC, url_type) FILTER (url_type <> '') AS known,
            CASE WHEN known IS NULL THEN 'guess'
                WHEN md5(url)[-1] < '4' THEN 'test' ELSE 'train' END
        FROM (SELECT destinationurl AS url, url_type, count(*) AS flows FROM flows GROUP BY ALL)
        WHERE url <> '' GROUP BY url"""
    rows = queries.url_type_guess(spark, awkward_warehouse).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        sql_rows(expected_sql, awkward_warehouse)
    )
    train_labels = {row.known_type for row in rows if row.split_name == "train"}
    assert {row.predicted_type for row in rows} <= train_labels


@pytest.mark.parametrize(
    "query, keys",
    [
        (queries.gender_guess, f"SELECT mdn FROM {ALL_SIGNALS_SQL}"),
        (queries.age_band_guess, f"SELECT mdn FROM {ALL_SIGNALS_SQL}"),
        (
            queries.station_category_guess,
            "SELECT bs_id FROM stations UNION SELECT bsid FROM station_geo",
        ),
    ],
    ids=["gender", "age", "station"],
)
def test_every_edge_case_key_gets_one_non_null_prediction(
    spark, awkward_warehouse, query, keys
):
    rows = query(spark, awkward_warehouse).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        set(sql_rows(keys, awkward_warehouse)) - {(None,)}
    )
    assert all(None not in tuple(row) for row in rows)


@pytest.mark.parametrize(
    "guess",
    [guesses.guess_gender, guesses.guess_age_band, guesses.guess_station_category],
)
def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path, guess):
    keys = [f"{n:x}" for n in range(64)]
    is_station_model = guess is guesses.guess_station_category
    features = table(
        spark,
        f"{'bs_id' if is_station_model else 'mdn'} string, weights map<int, double>",
        [(key, {n % 2: 20.0}) for n, key in enumerate(keys)] + [("unseen", {})],
    )

    def run_model(flip_test_labels):
        classes = {
            key: (n + flip_test_labels * (key[-1] < "4")) % 2
            for n, key in enumerate(keys)
        }
        if is_station_model:
            labels = table(
                spark,
                STATIONS,
                [(1, key, None, class_id) for key, class_id in classes.items()],
            )
        else:
            rows = [
                (key, "男女"[class_id], 2 + 3 * class_id, None)
                for key, class_id in classes.items()
            ]
            labels = table(spark, SUBSCRIBER_LABELS, rows)
        result = guess(features, labels, f"{tmp_path}/{flip_test_labels}").drop("truth")
        metrics = (
            spark.read.parquet(f"{tmp_path}/{flip_test_labels}/quality")
            .first()
            .asDict()
        )
        return result.orderBy(result.columns[0]).toPandas(), metrics

    (baseline, baseline_metrics), (flipped, flipped_metrics) = run_model(
        False
    ), run_model(True)
    pd.testing.assert_frame_equal(baseline, flipped)
    assert baseline_metrics["test_rows"] == flipped_metrics["test_rows"] == 16
    if guess is guesses.guess_age_band:
        assert (
            baseline_metrics["mean_absolute_error"],
            flipped_metrics["mean_absolute_error"],
        ) == (0, 3)
    else:
        assert (baseline_metrics["accuracy"], flipped_metrics["accuracy"]) == (1, 0)


def test_training_without_labelled_rows_raises(spark, tmp_path):
    features = table(spark, "mdn string, weights map<int, double>", [("a", {})])
    with pytest.raises(ValueError, match="no labelled rows"):
        guesses.guess_gender(
            features, table(spark, SUBSCRIBER_LABELS, []), str(tmp_path)
        )


@pytest.mark.parametrize("name", ["warehouse", "awkward_warehouse"])
def test_segments_have_low_inertia_and_exact_centroid_distances(spark, request, name):
    folder = request.getfixturevalue(name)
    events_sql = f"""SELECT mdn, coalesce(category, 15) AS category
        FROM signals LEFT JOIN {STATION_CATEGORIES_SQL} USING (base_station) WHERE mdn IS NOT NULL"""
    events = run_sql(events_sql, folder).to_pandas()
    counts = pd.crosstab(events.mdn, events.category)
    vectors = counts.div(counts.sum(axis=1), axis=0)
    result = (
        queries.mobility_segments(spark, folder)
        .toPandas()
        .set_index("mdn")
        .sort_index()
    )

    assert result.event_count.to_dict() == counts.sum(axis=1).to_dict()
    assert set(result.segment) <= set(range(8))
    squared_distances = (
        (vectors - vectors.groupby(result.segment).transform("mean")) ** 2
    ).sum(axis=1)
    np.testing.assert_allclose(result.distance, np.sqrt(squared_distances), atol=1e-9)
    assert squared_distances.sum() < 0.5 * ((vectors - vectors.mean()) ** 2).sum().sum()


def test_identical_vectors_share_a_segment_and_centroids_are_saved(spark, tmp_path):
    visits = {"a": "AB", "b": "AABB", "c": "A"}
    rows = [
        dict(mdn=mdn, base_station=station) for mdn in visits for station in visits[mdn]
    ]
    stations = table(spark, STATIONS, [(1, "A", "A1", 3)])
    result = segment_subscribers(table(spark, SIGNALS, rows), stations, str(tmp_path))
    assert sorted(Counter(row.segment for row in result.collect()).values()) == [1, 2]
    summary = spark.read.parquet(str(tmp_path)).drop("segment").orderBy(col("size"))
    assert list(map(tuple, summary.collect())) == [
        (1, [3, 15], [1, 0]),
        (2, [3, 15], [0.5, 0.5]),
    ]


def test_hashed_features_include_rare_sites(spark):
    flows = spark.range(200_000).withColumn("mdn", lit("crawler"))
    features = build_hashed_features(flows, "mdn", site=col("id"))
    vector = features.select(to_sparse_vector(NUM_SUBSCRIBER_FEATURES)).first()[0]
    assert vector.numNonzeros() == 4096 and vector.norm(2) == pytest.approx(20)


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, large_warehouse):
    hourly_sql = f"""SELECT base_station, date_trunc('hour', ts) AS hour, count(DISTINCT mdn) AS seen
        FROM {LOCATED_EVENTS_SQL} GROUP BY ALL"""
    actuals = (
        run_sql(hourly_sql, large_warehouse)
        .to_pandas()
        .set_index(["base_station", "hour"])
        .seen
    )
    result = (
        queries.station_visitor_forecast(spark, large_warehouse).toArrow().to_pandas()
    )

    def get_lagged_visitors(lag_hours):
        hour = pd.to_datetime(result.hour_start) - pd.Timedelta(hours=lag_hours)
        return actuals.reindex(
            pd.MultiIndex.from_arrays([result.base_station, hour]), fill_value=0
        )

    def sum_squared_errors(predictions):
        return ((predictions.to_numpy() - result.actual_visitors) ** 2).sum()

    train_totals = (
        actuals[actuals.index.get_level_values("hour") < "2016-07-28"]
        .groupby("base_station")
        .sum()
    )
    assert (
        len(result)
        == len(set(zip(result.base_station, result.hour_start)))
        == 96 * len(train_totals)
    )
    assert (
        sum_squared_errors(get_lagged_visitors(0)) == 0
        and (result.predicted_visitors >= 0).all()
    )
    assert sum_squared_errors(result.predicted_visitors) <= 0.75 * sum_squared_errors(
        get_lagged_visitors(168)
    )
    assert sum_squared_errors(result.predicted_visitors) <= 0.85 * sum_squared_errors(
        result.base_station.map(train_totals / 240)
    )


@pytest.mark.parametrize("busy_day", [20, 23], ids=["a Wednesday", "a Saturday"])
def test_forecast_is_robust_to_outlier_day_and_data_gap(spark, tmp_path, busy_day):
    visitors_by_day = {day: 3 if day in (23, 24) else 4 for day in range(18, 28)} | {
        2: 1
    }
    visitors_by_day[busy_day] *= 6
    rows = [
        dict(
            mdn=f"u{n}",
            start_time=f"2016-07-{day:02} {hour:02}:30:00",
            base_station="A",
        )
        for day, count in visitors_by_day.items()
        for hour in ([9] if day == 2 else range(8, 20))
        for n in range(count)
    ]
    forecast = forecast_visitors(
        table(spark, SIGNALS, rows), "2016-07-28", str(tmp_path)
    )
    noon_forecast = (
        forecast.where("hour_start LIKE '% 12:00:00'").orderBy("hour_start").toPandas()
    )
    np.testing.assert_allclose(noon_forecast.predicted_visitors[:2], 4, atol=0.1)
    # With only two weekend days, an outlier on one forces a fallback to the level across all days.
    expected_weekend_level = 3 if busy_day == 20 else 4
    np.testing.assert_allclose(
        noon_forecast.predicted_visitors[2:], expected_weekend_level, rtol=0.05
    )


def test_events_on_or_after_cutoff_do_not_leak_into_forecast(spark, tmp_path):
    def make_events(days, subscribers):
        timestamps = [
            f"2016-07-{day} {hour:02}:30:00" for day in days for hour in (0, 9, 23)
        ]
        return [
            dict(mdn=mdn, start_time=ts, base_station="A")
            for ts in timestamps
            for mdn in subscribers
        ]

    def run_forecast(name, future_events):
        signals = table(
            spark, SIGNALS, make_events(range(18, 28), "ab") + future_events
        )
        result = forecast_visitors(
            signals, "2016-07-28", f"{tmp_path}/{name}", hours=24
        )
        return result.orderBy("hour_start").toPandas()

    baseline = run_forecast("quiet", [])
    with_future_events = run_forecast("busy", make_events([28, 29], "abcdefg"))
    assert (baseline.actual_visitors[9], with_future_events.actual_visitors[9]) == (
        0,
        7,
    )
    np.testing.assert_allclose(
        baseline.predicted_visitors, with_future_events.predicted_visitors, atol=1e-6
    )
    np.testing.assert_allclose(baseline.predicted_visitors[8:11], [0, 2, 0], atol=0.01)
