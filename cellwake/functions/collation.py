"""Key collations. A collation normalises keys so that they are equal if and only if they match.

Normalised keys are ordinary strings for joining, grouping, hashing and bucketing, so hot keys are
detected and split the same way with or without a collation.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, octet_length, rtrim, translate, when

Collation = Callable[[Column], Column]


def exact(key: Column) -> Column:
    """Return the key unchanged, so keys compare byte for byte (binary collation)."""
    return key


def case_blind(key: Column) -> Column:
    """Normalise a key to ignore trailing spaces and ASCII case, as many databases do."""
    return lower_ascii(rtrim(key))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # Fast path: most keys are pure ASCII, where lower() is correct and many times faster.
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)
