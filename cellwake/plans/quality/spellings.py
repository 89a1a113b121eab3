"""Standardise join keys that differ only in case or trailing spaces, so that equi-joins match."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, when

from cellwake.functions.collation import Collation, case_blind
from cellwake.functions.numbers import max_by_weights, null_to_zero
from cellwake.operators.skew import lookup_join
from cellwake.sources.targets import Target, conform_by_name
from cellwake.workspace import materialize


class KeyColumn(NamedTuple):
    """A column that holds one kind of join key. The master table's spelling takes precedence."""

    kind: str
    table: str
    column: str
    is_master: bool = False


# Process stations first: their corrections are small enough to broadcast, which avoids a shuffle.
KEY_COLUMNS = (
    KeyColumn("station", "stations", "bs_id", is_master=True),
    KeyColumn("station", "signals", "base_station"),
    KeyColumn("station", "guess_signals", "base_station"),
    KeyColumn("subscriber", "subscriber_labels", "mdn", is_master=True),
    KeyColumn("subscriber", "signals", "mdn"),
    KeyColumn("subscriber", "guess_signals", "mdn"),
)
KEYED_TABLES = tuple(dict.fromkeys(key.table for key in KEY_COLUMNS))

_SPELLING_KEY = ["key_kind", "spelling"]


def standardise_keys(
    tables: Mapping[str, DataFrame],
    targets: Mapping[str, Target],
    collation: Collation = case_blind,
) -> DataFrame:
    """Overwrite the target of each table in ``KEYED_TABLES`` with a copy using standardised keys.

    Row counts, null keys and other columns are preserved. Returns the ``build_spelling_map`` result
    plus ``feed_rows_after``, the row count of each spelling in the written feeds.
    """
    spelling_map = materialize(build_spelling_map(tables, collation))
    variants = spelling_map.where("spelling != standard_spelling").select(
        *_SPELLING_KEY, "standard_spelling"
    )
    variants = materialize(variants)
    for name in KEYED_TABLES:
        df = tables[name]
        for kind, _, column, _ in (key for key in KEY_COLUMNS if key.table == name):
            corrections = variants.where(col("key_kind") == kind).drop("key_kind")
            df = lookup_join(df, corrections.toDF(column, "_standard"), [column])
            df = df.withColumn(column, coalesce("_standard", column)).drop("_standard")
        targets[name].replace(conform_by_name(df, targets[name].schema))

    output_counts = _count_spellings(
        {name: target.read() for name, target in targets.items()}
    )
    output_counts = output_counts.select(
        *_SPELLING_KEY, col("feed_rows").alias("feed_rows_after")
    )
    report = spelling_map.join(output_counts, _SPELLING_KEY, "left")
    return report.withColumn("feed_rows_after", null_to_zero("feed_rows_after"))


def build_spelling_map(
    tables: Mapping[str, DataFrame], collation: Collation = case_blind
) -> DataFrame:
    """Map every non-null key ``spelling`` to its ``standard_spelling``, with row counts.

    Among spellings that are equal under ``collation``, the standard is the one with the most
    ``master_rows``, then the most ``feed_rows``, then the first in byte order. ``match_kind``
    indicates whether the master table has an ``exact`` match, only a match under the collation
    (``alike``), or ``none``.
    """
    group_keys = ["key_kind", "collated"]
    counts = _count_spellings(tables).withColumn("collated", collation(col("spelling")))
    counts = materialize(counts)
    standard_spelling = max_by_weights(
        col("spelling"), col("master_rows"), col("feed_rows")
    )
    standard_keys = counts.groupBy(*group_keys).agg(
        standard_spelling.alias("standard_spelling"),
        F.sum("master_rows").alias("alike_rows"),
    )
    match_kind = when(col("master_rows") > 0, "exact").when(
        col("alike_rows") > 0, "alike"
    )
    return lookup_join(counts, standard_keys, group_keys).select(
        *_SPELLING_KEY,
        "standard_spelling",
        match_kind.otherwise("none").alias("match_kind"),
        "master_rows",
        "feed_rows",
    )


def _count_spellings(tables: Mapping[str, DataFrame]) -> DataFrame:
    key_dfs = (
        tables[table]
        .select(lit(kind), column, lit(is_master))
        .toDF(*_SPELLING_KEY, "is_master")
        for kind, table, column, is_master in KEY_COLUMNS
    )
    grouped = (
        reduce(DataFrame.union, key_dfs)
        .where(isnotnull("spelling"))
        .groupBy(*_SPELLING_KEY)
    )
    is_master = col("is_master")
    return grouped.agg(
        count_if(is_master).alias("master_rows"),
        count_if(~is_master).alias("feed_rows"),
    )
