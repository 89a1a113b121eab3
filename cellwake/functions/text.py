"""Parsing of raw feed text: splitting delimited records and strictly casting numbers."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into an array of fields, preserving empty and extra fields.

    A field that starts with a double quote extends to its closing quote, and quotes inside it are
    escaped by doubling. Other quotes and all backslashes are literal. If the closing quote is
    missing, the field takes the rest of the record, and a trailing null marks it as truncated.
    """
    sep_regex = re.escape(separator)
    pattern = f'(?s)("{_QUOTED_CONTENT_PATTERN}"[^{sep_regex}]*+|".*|[^{sep_regex}]*+){sep_regex}'
    raw_fields = regexp_extract_all(concat(record, lit(separator)), lit(pattern), 1)
    unquoted_fields = flatten(transform(raw_fields, _unquote))
    return when(record.contains('"'), unquoted_fields).otherwise(
        split(record, sep_regex)
    )


def _unquote(field: Column) -> Column:
    pattern = f'(?s)\\A"({_QUOTED_CONTENT_PATTERN})"(.*)'
    content = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return (
        when(~field.startswith('"'), array(field))
        .when(
            field.rlike(pattern),
            array(concat(content, regexp_extract(field, pattern, 2))),
        )
        .otherwise(array(field, lit(None)))
    )


def convert_field(field: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is invalid.

    Numbers must use plain decimal notation. Spark's own cast also accepts padding, exponents and
    ``NaN``, which in these files indicate a misaligned or corrupt record.
    """
    if isinstance(data_type, StringType):
        return field
    if isinstance(data_type, IntegralType):
        return when(field.rlike(_INTEGER_PATTERN), field.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return when(field.rlike(_DECIMAL_PATTERN), field.try_cast(data_type))
    return field.try_cast(data_type)
