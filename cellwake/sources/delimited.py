"""Layouts, readers, validation and export for headerless delimited files.

Reading has two steps. ``read_records`` returns each record's ``file_name`` and its ``fields`` as
strings. ``accepted_rows`` and ``rejected_rows`` then split the records into valid and invalid
rows, so every record is accounted for.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    element_at,
    explode,
    get,
    lit,
    nullif,
    size,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructType

from cellwake.functions.text import convert_field, empty_to_null, split_fields
from cellwake.sources import schemas
from cellwake.sizing import limit_task_size
from cellwake.sources.files import UNLIMITED_FILE_AGE_OPTIONS, Files, literal_path
from cellwake.sources.schemas import INT, TEXT, columns

# A large file may arrive as a directory of part files, named with this prefix.
PARTS_PREFIX = "file_name="

REJECTS_SCHEMA = columns(
    layout=TEXT,
    file_name=TEXT,
    first_field=TEXT,
    second_field=TEXT,
    reason=TEXT,
    field_no=INT,
    fields=schemas.TEXT_LIST,
)

_RECORDS_PER_EXPORTED_FILE = 1_000_000
_SURPLUS_COLUMNS = 16


@dataclass(frozen=True)
class Layout:
    """The schema and format options for one type of delimited file.

    ``multiline`` allows line breaks in quoted fields. Such files are not splittable, so it is best
    for small files or directories of many part files. ``line_end`` is auto-detected unless set.
    ``null_text`` is an optional string that represents null. ``exported`` marks files written by
    this module, whose quoting is known to be well formed.
    """

    name: str
    schema: StructType
    separator: str
    multiline: bool = False
    line_end: str | None = None
    null_text: str | None = None
    exported: bool = False

    def as_exported(self) -> Self:
        """Return the layout for reading files exported with this layout."""
        return replace(
            self, multiline=True, line_end="\n", null_text=None, exported=True
        )

    def typed_like(self, table: StructType) -> Self:
        """Return a copy using the data types in ``table`` for matching names, ignoring case."""
        table_types = {field.name.lower(): field.dataType for field in table}
        types = {
            field.name: table_types.get(field.name.lower(), field.dataType)
            for field in self.schema
        }
        return replace(self, schema=columns(**types))


FLOW_TOTALS = Layout("flow_totals", schemas.FLOW_TOTALS, "\t")
SIGNALS = Layout("signals", schemas.SIGNALS, "\t")
SUBSCRIBER_LABELS = Layout(
    "subscriber_labels", schemas.SUBSCRIBER_LABELS, "\t", null_text="NULL"
)
STATION_GEO = Layout("station_geo", schemas.STATION_GEO, ",", multiline=True)
STATION_ADDR = Layout("station_addr", schemas.STATION_ADDR, ",", multiline=True)
STATION_CATEGORY = Layout(
    "station_category", schemas.STATION_CATEGORY, ",", multiline=True
)

NETWORK_LAYOUTS = (FLOW_TOTALS, SIGNALS, STATION_GEO, STATION_ADDR, STATION_CATEGORY)
LAYOUTS = {layout.name: layout for layout in (*NETWORK_LAYOUTS, SUBSCRIBER_LABELS)}


def list_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, str]]:
    """Return ``(file_name, path)`` for each file in ``folder``, named as in ``read_records``."""

    def parse_file_name(entry: str) -> str:
        is_parts_dir = entry.startswith(PARTS_PREFIX)
        return unquote(entry.removeprefix(PARTS_PREFIX)) if is_parts_dir else entry

    fs = Files(spark)
    if not fs.exists(folder):
        raise FileNotFoundError(folder)
    return (
        (parse_file_name(entry), f"{folder}/{entry}") for entry in fs.walk_names(folder)
    )


def read_records(
    spark: SparkSession, paths: Sequence[str], layout: Layout
) -> DataFrame:
    """Recursively read all non-empty records from ``paths``, keeping duplicates."""
    reader = spark.read.option("recursiveFileLookup", True)
    paths = [literal_path(path) for path in paths]
    if not layout.multiline:
        return _split_lines(reader.text(paths, lineSep=layout.line_end), layout)

    # Spark's CSV reader conflates empty and missing fields and handles stray quotes differently
    # from split_fields. However, it exposes the raw text of any record with the wrong field count.
    # An oversized schema sends records to the corrupt record column, so the reader only detects
    # record boundaries and the fields are split the same way as for single-line records.
    num_columns = len(layout.schema) + (0 if layout.exported else _SURPLUS_COLUMNS)
    column_names = [f"field_{index}" for index in range(num_columns)]
    raw_df = reader.csv(
        paths,
        schema=columns(**dict.fromkeys([*column_names, "uneven"], TEXT)),
        sep=layout.separator,
        escape='"',
        multiLine=True,
        lineSep=layout.line_end,
        columnNameOfCorruptRecord="uneven",
    )
    parsed_fields = array(*(coalesce(name, lit("")) for name in column_names))
    corrupt_record_fields = split_fields(btrim("uneven", lit("\r\n")), layout.separator)
    return _to_records(
        raw_df, _file_name(), coalesce(corrupt_record_fields, parsed_fields)
    )


def stream_records(
    spark: SparkSession, folder: str, layout: Layout, **options: str
) -> DataFrame:
    """Stream single-line records from files arriving in ``folder``, like ``read_records``."""
    if layout.multiline:
        raise ValueError(
            f"layout {layout.name} has records of several lines and cannot stream"
        )
    reader = spark.readStream.options(
        recursiveFileLookup=True, **UNLIMITED_FILE_AGE_OPTIONS | options
    )
    return _split_lines(
        reader.text(literal_path(folder), lineSep=layout.line_end), layout
    )


def split_records(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse ``file_name`` and ``raw_text`` rows into the format returned by ``read_records``."""
    fields = split_fields(col("raw_text"), layout.separator)
    return _to_records(raw_df.where(col("raw_text") != ""), col("file_name"), fields)


def is_rejected(layout: Layout) -> Column:
    """Return a predicate matching records that fail validation."""
    return _first_validation_error(layout).isNotNull()


def accepted_rows(records: DataFrame, layout: Layout) -> DataFrame:
    """Return valid records as typed rows with their ``file_name``. Missing fields are null."""
    typed_columns = (
        convert_field(_field(layout, index), field.dataType).alias(field.name)
        for index, field in enumerate(layout.schema)
    )
    return records.where(~is_rejected(layout)).select("file_name", *typed_columns)


def rejected_rows(records: DataFrame, layout: Layout) -> DataFrame:
    """Return invalid records with their file name, first two fields and first validation error.

    ``reason`` is ``too_many_fields``, ``bad_number``, ``bad_value`` (a failed non-numeric cast) or
    ``unclosed_quote``, which usually means that the file needs a ``multiline`` layout.
    ``fields`` retains the full record so that it can be repaired.
    """
    error = _first_validation_error(layout)
    return records.where(error.isNotNull()).select(
        lit(layout.name).alias("layout"),
        "file_name",
        get("fields", 0).alias("first_field"),
        get("fields", 1).alias("second_field"),
        error["reason"].alias("reason"),
        error["field_no"].alias("field_no"),
        "fields",
    )


def export_rows(rows: DataFrame, folder: str, layout: Layout) -> Layout:
    """Export rows to a new directory and return the layout for reading them back.

    Nulls are written as empty fields and all other values are unchanged. Values may contain line
    breaks, so each file is kept small enough for a single task to read.
    """
    _build_writer(rows.select(*layout.schema.names), layout).csv(folder)
    return layout.as_exported()


def export_days(
    rows: DataFrame, folder: str, layout: Layout, empty_days: Collection[str]
) -> None:
    """Export like ``export_rows``, overwriting only the ``datelabel`` partitions in ``rows``.

    Existing partitions listed in ``empty_days`` are truncated.
    """
    rows = rows.select(*layout.schema.names)
    writer = _build_writer(
        rows.withColumn("day", col("datelabel")), layout
    ).partitionBy("day")
    with limit_task_size(rows.sparkSession):
        writer.option("partitionOverwriteMode", "dynamic").csv(folder, mode="overwrite")
    for name in {f"day={day}" for day in empty_days} & set(
        Files(rows.sparkSession).names(folder)
    ):
        _build_writer(rows.limit(0), layout).csv(f"{folder}/{name}", mode="overwrite")


def _build_writer(rows: DataFrame, layout: Layout) -> DataFrameWriter:
    return rows.write.options(
        maxRecordsPerFile=_RECORDS_PER_EXPORTED_FILE,
        sep=layout.separator,
        escape='"',
        quoteAll=True,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _split_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    raw_df = lines_df.select(
        _file_name().alias("file_name"), col("value").alias("raw_text")
    )
    return split_records(raw_df, layout)


def _to_records(rows: DataFrame, file_name: Column, fields: Column) -> DataFrame:
    # explode blocks predicate pushdown, so each record is split once rather than once per check.
    return rows.select(
        file_name.alias("file_name"), explode(array(fields)).alias("fields")
    )


def _file_name() -> Column:
    def percent_decode(text: Column) -> Column:
        return url_decode(F.replace(text, lit("+"), lit("%2B")))

    path = col("_metadata.file_path")
    parent = substring_index(substring_index(path, "/", -2), "/", 1)
    # A part-file directory name is escaped twice: as a partition value and as part of a URI.
    original_name = percent_decode(
        percent_decode(substr(parent, lit(len(PARTS_PREFIX) + 1)))
    )
    base_name = percent_decode(substring_index(path, "/", -1))
    return when(parent.startswith(PARTS_PREFIX), original_name).otherwise(base_name)


def _field(layout: Layout, index: int) -> Column:
    text = get("fields", index)
    return text if layout.null_text is None else nullif(text, lit(layout.null_text))


def _first_validation_error(layout: Layout) -> Column:
    def build_error(reason: str, field_no: Column | int) -> Column:
        return struct(lit(reason).alias("reason"), lit(field_no).alias("field_no"))

    num_columns = len(layout.schema)
    has_unclosed_quote = element_at("fields", -1).isNull()
    error = when(has_unclosed_quote, build_error("unclosed_quote", size("fields") - 1))
    error = error.when(
        size("fields") > num_columns, build_error("too_many_fields", num_columns + 1)
    )
    for index, field in enumerate(layout.schema):
        if not isinstance(field.dataType, StringType):
            text = _field(layout, index)
            is_invalid = (
                empty_to_null(text).isNotNull()
                & convert_field(text, field.dataType).isNull()
            )
            reason = (
                "bad_number" if isinstance(field.dataType, NumericType) else "bad_value"
            )
            error = error.when(is_invalid, build_error(reason, index + 1))
    return error
