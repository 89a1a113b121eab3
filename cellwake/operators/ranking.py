"""Top-N selection and row numbering without sorting a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from cellwake.sources.schemas import BIGINT, columns
from cellwake.sources.targets import create_local_dataframe
from cellwake.workspace import materialize

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_BITS = 33


def nulls_last(order: Sequence[str]) -> Column:
    """Build a sort key over the ``order`` columns that puts nulls last in each column."""
    return struct(*(field for name in order for field in (isnull(name), col(name))))


def first_match_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, nulls last, using map-side aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    first_row = min_by(struct(*value_cols), nulls_last(order)).alias("_lowest")
    return df.groupBy(*keys).agg(first_row).select(*keys, "_lowest.*")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit in each map task, so large groups are not shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def number_rows(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Assign consecutive row numbers from 1 in ascending ``order``, nulls first.

    Each range partition numbers its own rows and is offset by the sizes of the preceding ones, so
    only one count per shuffle partition is collected and broadcast. The partitions are materialized
    first because their boundaries are sampled and would change on recomputation.
    """
    # Break ties by input partition ID so that many equal rows can span several range partitions.
    sorted_df = df.withColumn("_id", spark_partition_id()).orderBy(*order, "_id")
    partitioned = materialize(
        sorted_df.withColumn("_id", monotonically_increasing_id())
    )
    partitioned = partitioned.withColumn("_range", shiftright("_id", _ROW_BITS))
    partition_sizes = dict(sorted(partitioned.groupBy("_range").count().collect()))
    offsets = create_local_dataframe(
        df.sparkSession,
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0)),
        columns(_range=BIGINT, _offset=BIGINT),
    )
    row_number = col("_offset") + col("_id").bitwiseAND(2**_ROW_BITS - 1) + 1
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns, row_number.alias(output_col)
    )
