"""HyperLogLog sketches for approximate distinct counts, which can be stored and merged later."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
)

# 4,096 registers: at most about 4 KB per sketch, and a standard error of 1.6%.
_REGISTER_BITS = 12


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate a group's non-null values into a HyperLogLog sketch."""
    # Hash first: the sketch would otherwise skip empty strings, which must count as a value.
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), _REGISTER_BITS)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Merge a group's sketches and estimate the number of distinct values."""
    return hll_sketch_estimate(hll_union_agg(sketch))
