"""Hot key detection and skew-aware joins."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    grouping,
    lit,
    rand,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from cellwake.sizing import get_task_count
from cellwake.workspace import materialize

HOT_KEY_ROWS_SETTING = "spark.cellwake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

_SAMPLED_ROWS_PER_HOT_KEY = 500
_MIN_SAMPLED_ROWS = 20

# A Bloom filter of at most 2**19 rows of 16 bytes. Each key sets three of the 64 bits in its row.
_SIEVE_ROW = "shiftrightunsigned(_hash, 64 - 19)"
_SIEVE_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in (0, 6, 12)
)


def detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], sample: DataFrame | None = None
) -> Column | None:
    """Return a predicate matching the hot values of ``keys``, or ``None`` if there are none.

    A key is hot if it accounts for 20% of all rows, or if it alone would fill half a shuffle
    partition and has at least ``spark.cellwake.hotKeyRows`` rows. Counts are estimated from a
    sample. This yields at most five hot keys, or two per shuffle partition. The predicate only
    affects how work is distributed, so misclassifying a key never changes the result.
    A single string or integer key is compared with literals to allow predicate pushdown.
    If a ``sample`` from ``extract_and_sample`` is provided, ``rows`` is not scanned.
    """
    is_simple_type = isinstance(
        rows.schema[keys[0]].dataType, StringType | IntegralType
    )
    key = col(keys[0]) if is_simple_type and len(keys) == 1 else xxhash64(*keys)
    hot_keys = hot_values(rows, key, sample)
    return null_safe_isin(key, hot_keys) if hot_keys else None


def hot_values(
    rows: DataFrame, key: Column, sample: DataFrame | None = None, partitions: int = 1
) -> list:
    """Return the hot values of ``key``, as defined by ``detect_hot_keys``. May include null.

    The threshold uses the larger of ``partitions`` and the shuffle partition count.
    """
    sample = _sample(rows) if sample is None else sample
    counts = sample.groupBy(key.alias("key")).count()
    shares = counts.withColumn(
        "share", col("count") / counts.agg(F.sum("count")).scalar()
    )
    return [
        row[0]
        for row in shares.where(_is_hot_key(rows.sparkSession, partitions)).collect()
    ]


def detect_hot_keys_and_sizes(
    rows: DataFrame, key: str, parts: Sequence[str]
) -> tuple[Column | None, dict[tuple, int]]:
    """Return the hot key predicate for a string or integer ``key`` and group sizes, in one scan.

    Groups are the distinct values of the ``parts`` columns, which should have low cardinality.
    Sizes are sampled row counts, so they are only relative and very small groups may be missing.
    """
    counts = _sample(rows).groupingSets([[key], list(parts)], key, *parts)
    counts = counts.agg(
        (grouping(key) == 1).alias("is_part"), count("*").alias("count")
    )
    shares = counts.withColumn(
        "share", 2 * col("count") / counts.agg(F.sum("count")).scalar()
    )
    stats = shares.where(col("is_part") | _is_hot_key(rows.sparkSession)).collect()
    hot_keys = [row[key] for row in stats if not row.is_part]
    sizes = {
        tuple(row[name] for name in parts): row["count"] for row in stats if row.is_part
    }
    return null_safe_isin(col(key), hot_keys) if hot_keys else None, sizes


def null_safe_isin(key: Column, values: Collection) -> Column:
    """Test whether ``key`` is in the literal ``values``, matching nulls too. Never returns null."""
    is_match = key.isNotNull() & key.isin(
        [value for value in values if value is not None]
    )
    return is_match | key.isNull() if None in values else is_match


def extract_and_sample(
    rows: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Materialize the rows matching a selective ``condition`` and a sample, in one scan.

    The sample can be passed to ``detect_hot_keys``.
    """
    _, fraction = _get_sampling_params(rows.sparkSession)
    flagged = rows.withColumns(
        {"_is_met": condition, "_is_sampled": rand(0) < fraction}
    )
    extracted = materialize(flagged.where("_is_met OR _is_sampled"))
    flag_cols = ("_is_met", "_is_sampled")
    matched, sample = (extracted.where(flag).drop(*flag_cols) for flag in flag_cols)
    return matched, sample


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``.

    The estimate is based on source file sizes and assumes filters and aggregations remove no rows.
    """
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_in_bytes(rows) <= conf.autoBroadcastJoinThreshold()


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed facts to a dimension with a bounded number of rows per key.

    Spark broadcasts a dimension that fits its threshold. A larger one uses a shuffle join, except
    for the facts' hot keys: their few dimension rows are broadcast, so hot facts are not shuffled.
    This reads ``facts`` up to three times, so it should be a plain scan or materialized.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    on = list(on)
    is_hot = None if fits_broadcast(dimension) else detect_hot_keys(facts, on)
    if is_hot is None:
        return facts.join(dimension, on, how)
    shuffle_joined = facts.where(~is_hot).join(dimension, on, how)
    broadcast_joined = facts.where(is_hot).join(
        broadcast(dimension.where(is_hot)), on, how
    )
    return shuffle_joined.unionByName(broadcast_joined)


def salted_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed facts to a dimension that may have many rows per key.

    Spark broadcasts a dimension that fits its threshold. Otherwise each hot key's facts are salted
    across all shuffle partitions, and its dimension rows are replicated for every salt value.
    Reads ``facts`` twice. ``how`` accepts the same join types as ``lookup_join``.
    """
    on = list(on)
    is_hot = None if fits_broadcast(dimension) else detect_hot_keys(facts, on)
    if is_hot is None:
        return facts.join(dimension, on, how)
    num_salts = when(is_hot, get_shuffle_partitions(facts.sparkSession)).otherwise(1)
    salted = facts.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    facts: DataFrame, filter_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop facts whose key is not in ``filter_keys``, as far as possible without shuffling them.

    A key set too large to broadcast is hashed into a Bloom filter of at most 8 MB. False positives
    (about 5% at five million keys) keep all their facts. This therefore only reduces work ahead of
    an aggregation; a later join must still filter the keys exactly.
    """
    if fits_broadcast(filter_keys):
        return facts.join(filter_keys, list(on), "left_semi")
    key_hash, bloom_filter = _build_bloom_filter(facts, filter_keys, on)
    bloom_filter = broadcast(materialize(bloom_filter))
    might_contain = expr(f"_row = {_SIEVE_ROW} AND _bits = (_bits | {_SIEVE_BITS})")
    return (
        facts.select("*", key_hash)
        .join(bloom_filter, might_contain)
        .drop("_hash", "_row", "_bits")
    )


def split_by_candidate_keys(
    facts: DataFrame, filter_keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split facts, without a shuffle, into possible matches for ``filter_keys`` and non-matches.

    Null is treated as a regular value. Uses the same Bloom filter as ``prefilter_by_keys``. It
    depends only on ``filter_keys``, so tables with the same key types are split consistently.
    """
    key_hash, bloom_filter = _build_bloom_filter(facts, filter_keys, on)
    join_condition = expr(f"_row = {_SIEVE_ROW}")
    probed = facts.select("*", key_hash).join(
        broadcast(bloom_filter), join_condition, "left"
    )
    might_contain = expr(f"coalesce(_bits = (_bits | {_SIEVE_BITS}), false)")
    candidates, unmatched = (
        probed.where(cond).drop("_hash", "_row", "_bits")
        for cond in (might_contain, ~might_contain)
    )
    return candidates, unmatched


def filter_by_membership(
    facts: DataFrame,
    listed: DataFrame,
    on: Sequence[str],
    how: str,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Perform an exact ``left_semi`` or ``left_anti`` join that avoids shuffling the facts.

    If ``listed`` is too large to broadcast, a Bloom filter is broadcast instead. Only distinct keys
    are shuffled to find the few false positives, which are passed to ``store`` and then joined in
    place of the full list.
    """
    if fits_broadcast(listed):
        return lookup_join(facts, listed, on, how)
    listed = listed.dropna(subset=list(on))
    candidates, unmatched = split_by_candidate_keys(facts, listed, on)
    # Spark would push an anti-join below the aggregation and shuffle one key per fact row.
    keys = candidates.select(*on, lit(False).alias("_listed")).union(
        listed.select(*on, lit(True))
    )
    keys = keys.groupBy(*on).agg(bool_or("_listed").alias("_listed"))
    false_positives = store(keys.where("NOT _listed").select(*on))
    has_null_key = expr(" OR ".join(f"`{key}` IS NULL" for key in on))
    if how == "left_semi":
        return lookup_join(
            candidates.where(~has_null_key), false_positives, on, "left_anti"
        )
    if not false_positives.where(has_null_key).isEmpty():
        unmatched = unmatched.union(candidates.where(has_null_key))
    return lookup_join(candidates, false_positives, on, "left_semi").unionByName(
        unmatched
    )


def run_clustered_by_key(
    rows: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    sample_source: DataFrame,
) -> DataFrame:
    """Run ``aggregate``, which groups by ``key`` and other columns, clustering its output by key.

    Clustering lets a long key be stored once in a file or later shuffle rather than once per row.
    Non-hot keys are repartitioned by ``key`` alone, which also satisfies the grouping; hot keys are
    distributed by the grouping's own shuffle. Hot keys are detected in ``sample_source``, a table
    that is cheaper to scan and contains most of the rows.
    """
    spark = rows.sparkSession
    is_hot, sample_counts = detect_hot_keys_and_sizes(sample_source, key, [])
    num_tasks = get_task_count(
        spark,
        sum(sample_counts.values())
        / _get_sampling_params(sample_source.sparkSession)[1],
    )
    repartition_args = (
        (num_tasks, key) if num_tasks > get_shuffle_partitions(spark) else (key,)
    )
    non_hot_rows = rows if is_hot is None else rows.where(~is_hot)
    result = aggregate(
        non_hot_rows.repartition(*repartition_args)
    ).sortWithinPartitions(key)
    return (
        result if is_hot is None else result.unionByName(aggregate(rows.where(is_hot)))
    )


def collapse_hot_key_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate hot key rows and add ``copies``, the number of input rows each row represents.

    Collapsing only hot keys bounds the size of a later window on ``keys`` without an extra shuffle
    of the remaining rows, which have few duplicates.
    """
    with_copies = rows.withColumn("copies", lit(1).cast("long"))
    is_hot = detect_hot_keys(rows, keys)
    if is_hot is None:
        return with_copies
    deduplicated = (
        rows.where(is_hot).groupBy(*rows.columns).agg(count("*").alias("copies"))
    )
    return with_copies.where(~is_hot).unionByName(deduplicated)


def _build_bloom_filter(
    facts: DataFrame, filter_keys: DataFrame, on: Sequence[str]
) -> tuple[Column, DataFrame]:
    """Return a key ``_hash`` expression for both tables and a Bloom filter of ``filter_keys``."""
    key_schema = facts.select(*on).union(filter_keys.select(*on)).schema
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in key_schema)
    ).alias("_hash")
    by_row = filter_keys.select(key_hash).groupBy(expr(f"{_SIEVE_ROW} AS _row"))
    return key_hash, by_row.agg(expr(f"bit_or({_SIEVE_BITS}) AS _bits"))


def _sample(rows: DataFrame) -> DataFrame:
    _, fraction = _get_sampling_params(rows.sparkSession)
    return rows.sample(fraction, seed=0)


def _is_hot_key(spark: SparkSession, partitions: int = 1) -> Column:
    """Build the predicate that classifies a key as hot from its sampled ``count`` and ``share``."""
    min_rows, fraction = _get_sampling_params(spark)
    partitions = max(partitions, get_shuffle_partitions(spark))
    return expr(f"""count >= {_MIN_SAMPLED_ROWS} AND share >= 0.2
        OR count >= {round(min_rows * fraction)} AND share >= 0.5 / {partitions}""")


def _get_sampling_params(spark: SparkSession) -> tuple[int, float]:
    """Return the hot key row threshold and the sampling fraction needed to detect such a key."""
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    return min_rows, min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
