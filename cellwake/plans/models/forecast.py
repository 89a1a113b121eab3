"""Forecast the number of distinct subscribers per station and hour.

Hourly means are mostly noise for a low-traffic station, while the network's daily seasonality
misses patterns specific to a busy one. Each station and hour therefore gets several estimates, from
fine to coarse, and a linear regression learns how to blend them for each day type. Estimates for a
historical hour exclude its own day (leave-one-day-out), so training mirrors forecasting.

Every historical day contributes to training in proportion to its data volume. A day with unusually
high network-wide traffic is scaled down to the baseline, and a day with a gap in the feed counts as
a fraction of a day.
"""

from bisect import bisect_left
from collections import defaultdict
from itertools import accumulate

from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    flatten,
    greatest,
    ifnull,
    least,
    lit,
    map_from_arrays,
    map_keys,
    sequence,
    transform,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from cellwake.functions.numbers import null_to_zero
from cellwake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_seconds_to_date,
    floor_epoch_seconds,
    format_epoch_seconds,
    hour_of_day,
)
from cellwake.plans.mobility.calendar import (
    WEEKLY_CALENDAR,
    REST_DAY,
    WORKDAY,
    Calendar,
)
from cellwake.plans.mobility.events import filter_located_events
from cellwake.plans.models.training import PREDICTION_COL, ModelArtifactStore
from cellwake.workspace import materialize

# Weight, in hours, of the overall median as a prior in each day type's baseline.
_HOURS_OF_OTHER_DAYS = 23


def forecast_visitors(
    signals: DataFrame,
    start_date: str,
    folder: str,
    hours: int = 96,
    calendar: Calendar = WEEKLY_CALENDAR,
) -> DataFrame:
    """Return ``predicted_visitors`` and ``actual_visitors`` for ``hours`` hours from ``start_date``.

    The model is trained only on earlier events, and only stations with such events are forecast.
    The model, forecast and error metrics are saved to a new ``folder``.
    """
    event_time = col("moment")
    cutoff = unix_date(lit(start_date).cast("date")).cast("long") * SECONDS_PER_DAY
    is_historical = event_time < cutoff
    hourly_visitors = materialize(
        filter_located_events(signals)
        .where(event_time < cutoff + hours * SECONDS_PER_HOUR)
        .groupBy(
            "base_station",
            floor_epoch_seconds(event_time, SECONDS_PER_HOUR).alias("moment"),
        )
        .agg(count_distinct("mdn").alias("truth"))
    )
    history = hourly_visitors.where(is_historical)
    if history.isEmpty():
        return _format_forecast(history.withColumn("predicted_visitors", lit(0.0)))
    forecast_hours = sequence(
        cutoff, cutoff + (hours - 1) * SECONDS_PER_HOUR, lit(SECONDS_PER_HOUR)
    )
    scale_factors = _compute_daily_scale_factors(history, calendar)
    history_hours = transform(
        map_keys(scale_factors),
        lambda t: sequence(t, t + SECONDS_PER_DAY - 1, lit(SECONDS_PER_HOUR)),
    )
    scale_factor = try_element_at(
        scale_factors, floor_epoch_seconds(event_time, SECONDS_PER_DAY)
    )
    grid = (
        history.select("base_station")
        .distinct()
        .withColumn("moment", explode(concat(flatten(history_hours), forecast_hours)))
        .join(hourly_visitors, ["base_station", "moment"], "left")
        .fillna(0, "truth")
        .withColumns(
            {
                "split_name": when(is_historical, "train").otherwise("test"),
                "truth": col("truth") / greatest(scale_factor, lit(1)),
                "exposure": when(is_historical, least(scale_factor, lit(1))),
            }
        )
    )
    examples = _with_estimate_features(
        grid, when(is_historical, col("truth")), history, calendar
    )

    artifact_store = ModelArtifactStore(folder)
    regressor = LinearRegression(labelCol=PREDICTION_COL, regParam=1e-4)
    scored = artifact_store.fit_and_score(Pipeline(stages=[regressor]), examples).where(
        ~is_historical
    )
    scored = scored.withColumn("predicted_visitors", greatest("prediction", lit(0.0)))
    predictions = artifact_store.keep("guesses", scored.drop("features", "prediction"))
    error = col("predicted_visitors") - col("truth")
    artifact_store.report(
        predictions, mean_squared_error=avg(error * error), mean_error=avg(error)
    )
    return _format_forecast(predictions)


def _format_forecast(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        "base_station",
        format_epoch_seconds(col("moment")).alias("hour_start"),
        col("truth").cast("long").alias("actual_visitors"),
        "predicted_visitors",
    )


def _compute_daily_scale_factors(history: DataFrame, calendar: Calendar) -> Column:
    """Map each historical day's start time to the ratio of its visits to its day type's baseline.

    The baseline is a median weighted by each day's number of hours with events, which makes it
    robust to outliers such as a festival or a few spurious dates.
    """
    day_start = floor_epoch_seconds(col("moment"), SECONDS_PER_DAY)
    daily_totals = history.groupBy(
        day_start, calendar.day_type(epoch_seconds_to_date(day_start))
    )
    daily_totals = daily_totals.agg(F.sum("truth"), count_distinct("moment")).collect()
    overall_median = _weighted_median(
        [(visits, hours) for *_, visits, hours in daily_totals]
    )
    samples_by_day_type = defaultdict(lambda: [(overall_median, _HOURS_OF_OTHER_DAYS)])
    for _, day_type, visits, hours in daily_totals:
        samples_by_day_type[day_type].append((visits, hours))
    baselines = {
        day_type: _weighted_median(samples)
        for day_type, samples in samples_by_day_type.items()
    }
    day_starts = lit([start for start, *_ in daily_totals]).cast("array<long>")
    return map_from_arrays(
        day_starts,
        lit([visits / baselines[day_type] for _, day_type, visits, _ in daily_totals]),
    )


def _weighted_median(weighted_values: list[tuple[int, int]]) -> int:
    values, weights = zip(*sorted(weighted_values))
    return values[bisect_left(list(accumulate(weights)), sum(weights) / 2)]


def _with_estimate_features(
    grid: DataFrame, known_visitors: Column, history: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add a ``features`` vector of leave-one-day-out estimates based on ``known_visitors``."""
    date = epoch_seconds_to_date(col("moment"))
    hour = hour_of_day(col("moment"))
    time_columns = {"date": date, "hour": hour, "day_type": calendar.day_type(date)}
    day_window = Window.partitionBy("base_station", "date")

    def leave_one_out_mean(col_name: str, *partition_cols: str) -> Column:
        window = Window.partitionBy("base_station", "hour", *partition_cols)
        total = F.sum(col_name).over(window) - null_to_zero(col_name)
        exposure_days = F.round(
            F.sum("exposure").over(window) - null_to_zero("exposure"), 12
        )
        return try_divide(total, exposure_days) * ifnull("exposure", lit(1))

    def day_type_mean_with_fallback(col_name: str) -> Column:
        return coalesce(
            leave_one_out_mean(col_name, "day_type"), leave_one_out_mean(col_name)
        )

    hourly_share = _compute_hourly_visit_shares(history.withColumns(time_columns))
    estimates = [
        day_type_mean_with_fallback("known"),
        day_type_mean_with_fallback("around"),
        day_type_mean_with_fallback("daily") * hourly_share,
        leave_one_out_mean("around"),
        leave_one_out_mean("daily") * hourly_share,
    ]
    estimates_by_day_type = (
        transform(
            "estimates", lambda x: null_to_zero(when(col("day_type") == day_type, x))
        )
        for day_type in (WORKDAY, REST_DAY)
    )
    moving_average = avg("known").over(day_window.orderBy("hour").rowsBetween(-1, 1))
    return (
        grid.repartition("base_station")
        .withColumns(time_columns | {"known": known_visitors})
        .withColumns(
            {"around": moving_average, "daily": F.sum("known").over(day_window)}
        )
        .withColumn("estimates", array(*estimates))
        .select(
            *grid.columns,
            array_to_vector(concat(*estimates_by_day_type)).alias("features")
        )
    )


def _compute_hourly_visit_shares(history: DataFrame) -> Column:
    """Return the network-wide share of daily visits for each row's ``hour`` and ``day_type``."""
    visits = defaultdict(lambda: [0] * 24)
    for day_type, hour, count in (
        history.groupBy("day_type", "hour").sum("truth").collect()
    ):
        visits[day_type][hour] = count
    workday_shares, rest_day_shares = (
        lit(
            [
                count / (sum(visits[day_type_code]) or 1)
                for count in visits[day_type_code]
            ]
        )
        for day_type_code in (WORKDAY, REST_DAY)
    )
    return when(col("day_type") == WORKDAY, workday_shares).otherwise(rest_day_shares)[
        col("hour")
    ]
