"""Partition manifests and date ranges for selecting which loads to process."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    flatten,
    isnull,
    lit,
    regexp_extract,
    sequence,
    trim,
    when,
)

from cellwake.functions.times import day_label, next_day_label
from cellwake.sources.files import literal_path

# Matches a leading key=value/key=value, ignoring the key names and any trailing path.
_PARTITION_SPEC = r"\A[^/=]*=([^/]*)/[^/=]*=([^/]*)"


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse a manifest with one ``datelabel=.../loadstamp=...`` entry per line."""
    return parse_manifest(spark.read.text(literal_path(path)).toDF("line_text"))


def parse_manifest(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``datelabel`` and ``loadstamp``, recording errors in ``fault``.

    ``fault`` is ``blank`` or ``malformed`` for invalid lines and null otherwise.
    """
    line = trim("line_text")
    is_valid = line.rlike(_PARTITION_SPEC)
    return lines_df.withColumns(
        {
            "datelabel": when(is_valid, regexp_extract(line, _PARTITION_SPEC, 1)),
            "loadstamp": when(is_valid, regexp_extract(line, _PARTITION_SPEC, 2)),
            "fault": when(line == "", "blank").when(~is_valid, "malformed"),
        }
    )


def in_partitions(partitions: Collection[tuple[str, str]]) -> Column:
    """Return a predicate matching rows in the given ``(datelabel, loadstamp)`` partitions.

    The predicate compares against literals, so the scan can prune partitions and row groups.
    """
    datelabels_by_loadstamp: dict[str, list[str]] = {}
    for datelabel, loadstamp in partitions:
        datelabels_by_loadstamp.setdefault(loadstamp, []).append(datelabel)
    predicate = lit(False)
    for loadstamp, datelabels in datelabels_by_loadstamp.items():
        predicate |= (col("loadstamp") == loadstamp) & col("datelabel").isin(datelabels)
    return predicate


def split_by_load_date(feed_df: DataFrame, *datelabels: str) -> list[DataFrame]:
    """Split a feed into consecutive load date ranges, starting a new one at each of ``datelabels``.

    Every row belongs to exactly one split. Rows with a null load date go in the last one.
    """
    splits, remaining_df = [], feed_df
    for datelabel in sorted(datelabels):
        is_earlier = col("datelabel") < datelabel
        splits.append(remaining_df.where(is_earlier))
        remaining_df = feed_df.where(~is_earlier | isnull("datelabel"))
    return [*splits, remaining_df]


def date_spine(spark: SparkSession, ranges: Sequence[tuple[str, str]]) -> DataFrame:
    """Return one row per day in the given ``yyyyMMdd`` ranges, with the next day's label.

    Both bounds are inclusive. A range whose start is after its end produces no rows.
    """
    bounds = [
        [datetime.strptime(label, "%Y%m%d").date() for label in date_range]
        for date_range in ranges
    ]
    date_sequences = [
        sequence(lit(start), lit(end)) for start, end in bounds if start <= end
    ]
    days = array_distinct(flatten(array(*date_sequences).cast("array<array<date>>")))
    day = col("day")
    return (
        spark.range(1, numPartitions=1)
        .select(explode(days).alias("day"))
        .select(
            day_label(day).alias("datelabel"),
            next_day_label(day).alias("next_datelabel"),
        )
    )
