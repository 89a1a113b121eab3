"""Skew-tolerant window functions over each key's rows in time order.

A plain window sorts all of a key's rows in one task, which fails when a fleet of machines shares
one subscriber key. A ``Timeline`` uses a plain window for non-skewed keys, costing one shuffle.
Hot keys are pre-aggregated and split into five-minute slices, distributed across the cluster.

Cross-slice state, such as the previous row or a running sum, comes from a table with one summary
row per slice. The number of summary rows per key is bounded by the time range, regardless of the
key's row count. Results are identical to those of a plain window.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    first,
    floor,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    struct,
    when,
)

from cellwake.functions.numbers import null_to_zero
from cellwake.operators.skew import get_shuffle_partitions
from cellwake.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]

SLICE_SECONDS = 300

_PART = "_part"
_SLICE = "_slice"
_COPIES_PER_BLOCK = 1000


@dataclass(frozen=True, eq=False)
class SliceableWindowFunction(ABC):
    """A window function that can be computed per slice and then merged across slices."""

    value: Column

    @abstractmethod
    def inside(self, row_window: WindowSpec) -> Column:
        """Compute the partial result within the current slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Aggregate a slice, whose rows are ordered by ``sort_key``, into one summary value."""

    @abstractmethod
    def outside(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute the partial result from the summaries of the key's other slices."""

    def combine(self, in_slice: Column, cross_slice: Column) -> Column:
        """Merge the in-slice and cross-slice results into the final result."""
        return coalesce(in_slice, cross_slice)


class Lag(SliceableWindowFunction):
    """The value of the previous row. Wrap nullable values in a struct."""

    def inside(self, row_window):
        return lag(self.value).over(row_window)

    def summary(self, sort_key):
        return max_by(self.value, sort_key)

    def outside(self, summary, slice_window):
        return lag(summary).over(slice_window)


class Lead(SliceableWindowFunction):
    """The value of the next row. Wrap nullable values in a struct."""

    def inside(self, row_window):
        return lead(self.value).over(row_window)

    def summary(self, sort_key):
        return min_by(self.value, sort_key)

    def outside(self, summary, slice_window):
        return lead(summary).over(slice_window)


class FirstValue(SliceableWindowFunction):
    """The value of the key's first row. Wrap nullable values in a struct."""

    def inside(self, row_window):
        return first(self.value).over(_cumulative_window(row_window, Window.currentRow))

    def summary(self, sort_key):
        return min_by(self.value, sort_key)

    def outside(self, summary, slice_window):
        return first(summary).over(_cumulative_window(slice_window, Window.currentRow))

    def combine(self, in_slice, cross_slice):
        return coalesce(cross_slice, in_slice)


class LastNonNull(SliceableWindowFunction):
    """The last non-null value up to and including the current row."""

    def inside(self, row_window):
        return last(self.value, ignorenulls=True).over(
            _cumulative_window(row_window, Window.currentRow)
        )

    def summary(self, sort_key):
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def outside(self, summary, slice_window):
        return last(summary, ignorenulls=True).over(
            _cumulative_window(slice_window, -1)
        )


class RunningSum(SliceableWindowFunction):
    """The sum of the values up to and including the current row."""

    def inside(self, row_window):
        return F.sum(self.value).over(_cumulative_window(row_window, Window.currentRow))

    def summary(self, sort_key):
        return F.sum(self.value)

    def outside(self, summary, slice_window):
        return F.sum(summary).over(_cumulative_window(slice_window, -1))

    def combine(self, in_slice, cross_slice):
        return null_to_zero(in_slice) + null_to_zero(cross_slice)


class PrecedingMax(SliceableWindowFunction):
    """The maximum value at any earlier timestamp. Requires a timeline without tie-breakers."""

    def inside(self, row_window):
        return F.max(self.value).over(
            row_window.rangeBetween(Window.unboundedPreceding, -1)
        )

    def summary(self, sort_key):
        return F.max(self.value)

    def outside(self, summary, slice_window):
        return F.max(summary).over(_cumulative_window(slice_window, -1))

    def combine(self, in_slice, cross_slice):
        return greatest(in_slice, cross_slice)


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True, eq=False)
class Timeline:
    """Rows ordered by ``moment`` within each key. A null key requires a null ``moment``.

    ``whole`` holds the non-skewed keys, and ``sliced`` holds the hot keys, if any.
    """

    whole: DataFrame
    sliced: DataFrame | None
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of_events(
        cls,
        events: DataFrame,
        keys: Sequence[str],
        tie_breakers: Sequence[str],
        is_hot: Column | None,
    ) -> Self:
        """Build a timeline that preserves duplicates. Rows with equal sort keys must be identical.

        Each row represents ``copies`` events. A hot key's duplicates are pre-aggregated into up to
        three rows, for the first, middle and last copies, so that all events within a row have
        the same neighbours and produce the same results.
        """

        def pre_aggregate(hot_df: DataFrame) -> DataFrame:
            parts = posexplode(expr("array(1, count - 2, least(count - 1, 1))"))
            counts_df = hot_df.groupBy(*events.columns).count()
            return counts_df.select(
                *events.columns, parts.alias(_PART, "copies")
            ).where("copies > 0")

        single_copy_df = events.withColumns(
            {_PART: lit(0), "copies": lit(1).cast("long")}
        )
        return cls._cut(
            single_copy_df, keys, [*tie_breakers, _PART], is_hot, pre_aggregate
        )

    @classmethod
    def of_totals(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        tie_breakers: Sequence[str],
        sum_cols: Sequence[str],
        is_hot: Column | None,
    ) -> Self:
        """Build a timeline in which rows that differ only in ``sum_cols`` may be summed."""

        def pre_aggregate(hot_df: DataFrame) -> DataFrame:
            group_cols = [name for name in df.columns if name not in sum_cols]
            return hot_df.groupBy(*group_cols).agg(
                *(F.sum(name).alias(name) for name in sum_cols)
            )

        return cls._cut(df, keys, tie_breakers, is_hot, pre_aggregate)

    @classmethod
    def _cut(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        tie_breakers: Sequence[str],
        is_hot: Column | None,
        pre_aggregate: Transform,
    ) -> Self:
        order_cols = ("moment", *tie_breakers)
        if is_hot is None:
            return cls(df, None, tuple(keys), order_cols)
        # Materialize because every running() call reads this for both its window and summaries.
        hot_df = materialize(pre_aggregate(df.where(is_hot)))
        slice_id = null_to_zero(floor(col("moment") / SLICE_SECONDS))
        return cls(
            df.where(~is_hot),
            hot_df.withColumn(_SLICE, slice_id),
            tuple(keys),
            order_cols,
        )

    def where(self, condition: Column) -> Self:
        """Filter the timeline to rows that satisfy ``condition``."""
        return self._each(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> Self:
        """Add columns that depend only on the current row."""
        return self._each(lambda df: df.withColumns(columns))

    def left_join(self, dimension_df: DataFrame, on: str) -> Self:
        """Left join a dimension table that has at most one row per join key."""
        return self._each(lambda df: df.join(dimension_df, on, "left"))

    def running(self, **functions: SliceableWindowFunction) -> Self:
        """Add one column per window function. Successive calls share one shuffle."""
        non_skewed_df = self._inside(self.whole, self.keys, functions)
        if self.sliced is None:
            return replace(self, whole=non_skewed_df)

        slice_key = [*self.keys, _SLICE]
        sort_key = struct(*self.order)
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        cross_slice_cols = {name: f"_outside_{name}" for name in functions}
        cross_slice_df = (
            self.sliced.groupBy(*slice_key)
            .agg(*(f.summary(sort_key).alias(name) for name, f in functions.items()))
            .withColumns(
                {
                    name: f.outside(col(name), slice_window)
                    for name, f in functions.items()
                }
            )
            .withColumnsRenamed(cross_slice_cols)
        )
        sliced_df = (
            self._inside(self.sliced, slice_key, functions)
            .join(cross_slice_df, slice_key, "left")
            .withColumns(
                {
                    n: f.combine(col(n), col(cross_slice_cols[n]))
                    for n, f in functions.items()
                }
            )
            .drop(*cross_slice_cols.values())
        )
        return replace(self, whole=non_skewed_df, sliced=sliced_df)

    @property
    def rows(self) -> DataFrame:
        """All rows, in no particular order."""
        return self.per_key(lambda df: df)

    def per_key(self, transform: Transform) -> DataFrame:
        """Apply ``transform``, which must not combine rows from different keys.

        Non-skewed rows are already partitioned by key, so aggregations and windows over them need
        no further shuffle.
        """
        result = transform(self.whole)
        if self.sliced is None:
            return result
        return result.unionByName(transform(self.sliced.drop(_SLICE)))

    def one_row_per_event(self, row_number_col: str) -> DataFrame:
        """Explode the rows pre-aggregated by ``of_events`` back into one row per event.

        ``row_number_col`` must hold a ``RunningSum`` of ``copies``, and becomes each event's 1-based
        position. Copies of hot-key events are first split into blocks and repartitioned, so that
        no single task writes every copy of an event.
        """
        if self.sliced is None:
            return self.whole.drop("copies", _PART)
        last_position = col(row_number_col)
        copies = col("copies")
        offset = col("_skipped")
        block_size = lit(_COPIES_PER_BLOCK)
        num_partitions = get_shuffle_partitions(self.whole.sparkSession)
        exploded_df = (
            self.sliced.withColumn(
                "_skipped", explode(sequence(lit(0), copies - 1, block_size))
            )
            .withColumns(
                {
                    row_number_col: last_position - offset,
                    "copies": least(copies - offset, block_size),
                }
            )
            .repartition(num_partitions, *self.keys, row_number_col)
            .withColumn(
                row_number_col,
                explode(sequence(last_position - copies + 1, last_position)),
            )
            .drop("_skipped")
        )
        return replace(self, sliced=exploded_df).rows.drop("copies", _PART)

    def _each(self, transform: Transform) -> Self:
        sliced_df = None if self.sliced is None else transform(self.sliced)
        return replace(self, whole=transform(self.whole), sliced=sliced_df)

    def _inside(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        functions: Mapping[str, SliceableWindowFunction],
    ) -> DataFrame:
        row_window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return df.withColumns(
            {name: f.inside(row_window) for name, f in functions.items()}
        )
