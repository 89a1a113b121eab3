"""Exact integer arithmetic and aggregation helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    struct,
    when,
)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the precision loss of doubles."""
    return call_function("div", dividend, lit(divisor))


def round_ratio(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half up. Requires ``total >= 0`` and ``count > 0``."""
    return integer_divide(2 * total + count, 2 * count)


def guard_denominator(count: Column) -> Column:
    """Replace a zero or null count with 1 so that it is safe to divide by."""
    return greatest(count, lit(1))


def clamp_digit(value: Column) -> Column:
    """Clamp a value to the range 1 to 9."""
    return least(lit(9), greatest(lit(1), value))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def unique_value_or_null(column: Column | str) -> Column:
    """Aggregate a group to its only distinct non-null value, or null if it has none or several."""
    return when(F.min(column) == F.max(column), F.min(column))


def max_by_weights(value: Column, *weights: Column) -> Column:
    """Aggregate to the non-null value with the highest weights; ties go to the smallest value."""
    sort_key = struct(*(-weight for weight in weights), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]
