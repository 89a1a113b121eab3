"""Impact analysis for station dimension corrections, using an index of visitors by station."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnotnull, lit

from cellwake.operators.skew import prefilter_by_keys
from cellwake.plans.mobility.events import filter_located_events
from cellwake.plans.stations.lookup import match_stations, sector_suffix
from cellwake.sources.bucketed import BucketedTable
from cellwake.sources.files import Files
from cellwake.workspace import materialize

_CELL_KEY = ("base_station", "sector")
_OUTCOME_COLUMNS = ("was_listed", "old_cat_seq", "is_listed", "new_cat_seq")


def count_station_visits(signals: DataFrame) -> DataFrame:
    """Return the ``event_count`` per ``base_station``, ``sector`` and ``mdn``."""
    visits = filter_located_events(signals, "sector").groupBy(*_CELL_KEY, "mdn")
    return visits.agg(count("*").alias("event_count"))


class VisitorIndex:
    """An inverted index of a signalling table: ``count_station_visits``, bucketed by station."""

    def __init__(self, spark: SparkSession, path: str):
        self.visits = BucketedTable(spark, path)
        initial_row_count = int(Files(spark).read_text(f"{path}/source-rows"))
        self._source_rows = initial_row_count + sum(self.visits.deliveries.values())

    @classmethod
    def build(cls, signals: DataFrame, path: str, **layout: int) -> Self:
        """Index ``signals`` in a new directory, passing ``layout`` to ``BucketedTable.create``."""
        visits = materialize(count_station_visits(signals))
        BucketedTable.create(visits, path, "base_station", ["sector", "mdn"], **layout)
        Files(signals.sparkSession).write_text(
            f"{path}/source-rows", str(signals.count())
        )
        return cls(signals.sparkSession, path)

    def add(self, batch_id: str, signals: DataFrame) -> Self:
        """Append a batch of new ``signals`` and return the reopened index.

        Idempotent per ``batch_id``. Does not read earlier events or existing index entries.
        """
        if batch_id not in self.visits.deliveries:
            self.visits.append(
                batch_id, materialize(count_station_visits(signals)), signals.count()
            )
        return type(self)(self.visits.spark, self.visits.path)

    def visits_at(self, stations: DataFrame) -> DataFrame:
        """Return visit counts across all batches for materialized ``base_station`` keys."""
        entries = self.visits.rows_of(stations)
        if not self.visits.deliveries:
            return entries
        total_events = F.sum("event_count").alias("event_count")
        return materialize(entries.groupBy(*_CELL_KEY, "mdn").agg(total_events))

    def require_current(self, signals: DataFrame) -> None:
        """Raise ``ValueError`` if the table's row count has changed since it was indexed."""
        if (row_count := signals.count()) != self._source_rows:
            raise ValueError(
                f"the index covers {self._source_rows} rows, not {row_count}"
            )


def find_changed_stations(stations: DataFrame, corrected: DataFrame) -> DataFrame:
    """Return each ``base_station`` where a lookup result would change, without reading events."""
    combined = stations.unionByName(corrected, allowMissingColumns=True).where(
        isnotnull("bs_id")
    )
    # A null sector represents sectors missing from both dimensions, which fall back to the station.
    sectors = explode(array(sector_suffix("bs_sector"), lit(None)))
    cells = combined.select("bs_id", sectors).toDF(*_CELL_KEY)
    return (
        _filter_changed_lookups(cells, stations, corrected)
        .select("base_station")
        .distinct()
    )


def find_affected_visits(
    signals: DataFrame,
    stations: DataFrame,
    corrected: DataFrame,
    index: VisitorIndex | None = None,
) -> DataFrame:
    """Return the ``count_station_visits`` rows whose lookup changes, with old and new results.

    With an ``index``, only the entries for changed stations are used. Otherwise the events are
    scanned, and those at unchanged stations are filtered out map-side.
    """
    changed_stations = materialize(find_changed_stations(stations, corrected))
    if index is None:
        visits = materialize(
            count_station_visits(
                prefilter_by_keys(signals, changed_stations, ["base_station"])
            )
        )
    else:
        index.require_current(signals)
        visits = index.visits_at(changed_stations)
    return _filter_changed_lookups(visits, stations, corrected)


def summarise_correction_impact(affected_visits: DataFrame) -> DataFrame:
    """Aggregate ``find_affected_visits`` into visitor and event counts per station and sector."""
    totals = count("*").alias("visitors"), F.sum("event_count").alias("event_count")
    return affected_visits.groupBy(*_CELL_KEY, *_OUTCOME_COLUMNS).agg(*totals)


def _filter_changed_lookups(
    df: DataFrame, stations: DataFrame, corrected: DataFrame
) -> DataFrame:
    """Keep rows whose lookup result differs between the current and corrected dimensions.

    No match, a null category and the unknown category are distinct results, because profiles
    treat them differently.
    """
    for dimension, (matched_col, category_col) in (
        (stations, _OUTCOME_COLUMNS[:2]),
        (corrected, _OUTCOME_COLUMNS[2:]),
    ):
        result_cols = (col("match_kind") != "none").alias(matched_col), col(
            "bs_cat_seq"
        ).alias(category_col)
        df = match_stations(df, dimension).select(*df.columns, *result_cols)
    return df.where(
        "was_listed != is_listed OR old_cat_seq IS DISTINCT FROM new_cat_seq"
    )
