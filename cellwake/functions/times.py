"""Timezone-naive timestamp helpers.

The feeds carry wall-clock timestamp strings. Jobs represent them as *epoch seconds*: whole seconds
since 1970-01-01 00:00:00 on that same wall clock. Epoch seconds are cheap to sort and shuffle, and
are unaffected by the session time zone or daylight saving.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    pmod,
    replace,
    substring,
    weekday,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Spark's cast validates month lengths, but is lenient about format and slow on invalid input.
# Prefiltering with this pattern leaves it to reject only values such as February 30th.
_TIMESTAMP_PATTERN = r"\A\d{4}-(?:0[1-9]|1[0-2])-[0-3]\d [0-2]\d:[0-5]\d:[0-5]\d\z"
_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def day_key(timestamp: Column | str) -> Column:
    """Extract the ``yyyy-MM-dd`` part of a timestamp string."""
    return substring(timestamp, 1, 10)


def is_valid_time(column: str) -> Column:
    """Check for a valid timestamp in exact ``yyyy-MM-dd HH:mm:ss`` format. Never returns null."""
    timestamp = col(column)
    return (
        timestamp.rlike(_TIMESTAMP_PATTERN)
        & timestamp.try_cast("timestamp_ntz").isNotNull()
    )


def to_epoch_seconds(column: str) -> Column:
    """Convert a timestamp string to epoch seconds. The input must pass ``is_valid_time``."""
    elapsed = col(column).try_cast("timestamp_ntz") - expr(_EPOCH_SQL)
    return elapsed.cast("interval second").cast("long")


def try_to_epoch_seconds(column: str) -> Column:
    """Convert a timestamp string to epoch seconds, returning null if it is invalid."""
    return when(col(column).rlike(_TIMESTAMP_PATTERN), to_epoch_seconds(column))


def format_epoch_seconds(epoch_seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return (expr(_EPOCH_SQL) + expr("INTERVAL 1 SECOND") * epoch_seconds).cast("string")


def floor_epoch_seconds(epoch_seconds: Column, interval_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of ``interval_seconds``."""
    return epoch_seconds - pmod(epoch_seconds, lit(interval_seconds))


def seconds_of_day(epoch_seconds: Column) -> Column:
    """Return the seconds since midnight, from 0 to 86399."""
    return pmod(epoch_seconds, lit(SECONDS_PER_DAY))


def hour_of_day(epoch_seconds: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return (seconds_of_day(epoch_seconds) / SECONDS_PER_HOUR).cast("int")


def epoch_seconds_to_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a calendar date."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def week_start(date: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return date_sub(date, weekday(date))


def day_label(date: Column) -> Column:
    """Format a date as ``yyyyMMdd``, the format used to label loads."""
    return replace(date.cast("string"), lit("-"))


def next_day_label(date: Column) -> Column:
    """Return the ``yyyyMMdd`` label of the day after ``date``."""
    return day_label(date_add(date, 1))
