"""Warehouse table schemas and readers. Schemas are declared, never inferred.

``mdn`` is the subscriber key and ``bs`` stands for base station. ``datelabel`` and ``loadstamp``
identify the six-hour load that ingested a row. They are strings to preserve leading zeros, as in
``06``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT_LIST = ArrayType(TEXT)


def columns(*base_schemas: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by new nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in types.items()]
    )


def merge_schemas(schema: StructType, other: StructType) -> StructType:
    """Return ``schema`` plus the columns found only in ``other``, made nullable.

    Column names are compared case-insensitively.
    """
    existing_names = {name.lower() for name in schema.names}
    new_fields = (
        field
        for field in other.toNullable()
        if field.name.lower() not in existing_names
    )
    return StructType([*schema, *new_fields])


LOAD = columns(datelabel=TEXT, loadstamp=TEXT)
EVENT = columns(
    mdn=TEXT, start_time=TEXT, base_station=TEXT, sector=TEXT, power_flag=TEXT
)
SIGNALS = columns(EVENT, LOAD)
FLOW_TOTALS = columns(
    mdn=TEXT,
    starttime=TEXT,
    endtime=TEXT,
    destinationurl=TEXT,
    url_type=TEXT,
    host=TEXT,
    site=TEXT,
    download_bytes=BIGINT,
    upload_bytes=BIGINT,
)
FLOWS = columns(FLOW_TOTALS, LOAD)
COHORT = columns(dev_no=TEXT)
SUBSCRIBER_LABELS = columns(mdn=TEXT, gender=TEXT, age_band=INT, device_id=TEXT)
STATIONS = columns(dim_seq=BIGINT, bs_id=TEXT, bs_sector=TEXT, bs_cat_seq=BIGINT)
CATEGORIES = columns(bs_cat_seq=BIGINT, bs_weight_mul=BIGINT, bs_cat_desc=TEXT)
STATION_GEO = columns(
    bs_seq=BIGINT, sector=TEXT, bsid=TEXT, longitude=DOUBLE, latitude=DOUBLE
)
STATION_ADDR = columns(bs_seq=BIGINT, bs_addr=TEXT)
STATION_CATEGORY = columns(
    bs_seq=BIGINT, nouse1=TEXT, nouse2=TEXT, nouse3=TEXT, bs_addr=TEXT, bs_cat_desc=TEXT
)
INBOX_RECORDS = columns(record_id=BIGINT, layout=TEXT, file_name=TEXT, raw_text=TEXT)
MANIFEST_LINES = columns(line_no=BIGINT, line_text=TEXT)

TABLES = {
    "signals": SIGNALS,
    "guess_signals": SIGNALS,
    "flows": FLOWS,
    "cohort": COHORT,
    "subscriber_labels": SUBSCRIBER_LABELS,
    "stations": STATIONS,
    "categories": CATEGORIES,
    "station_geo": STATION_GEO,
    "station_addr": STATION_ADDR,
    "station_category": STATION_CATEGORY,
    "inbox_records": INBOX_RECORDS,
    "manifest_lines": MANIFEST_LINES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a partitioned directory."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a warehouse directory, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_all_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union both signalling tables, tagging each row with its ``population``."""
    known_df, guess_df = read_tables(spark, data_dir, "signals", "guess_signals")
    return known_df.withColumn("population", lit("known")).unionByName(
        guess_df.withColumn("population", lit("guess"))
    )
