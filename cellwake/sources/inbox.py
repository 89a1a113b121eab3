"""The inbox: a landing table for newly delivered files, with one row per record."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellwake.sources.delimited import Layout


def inbox_records(inbox_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the inbox records for the given layout."""
    return inbox_df.where(col("layout") == layout.name)


def unpack_inbox(inbox_df: DataFrame, layout: Layout, folder: str) -> Layout:
    """Append one layout's inbox files to ``folder`` and return the layout for reading them.

    Each file becomes a ``file_name=<name>`` directory with one part file per task that holds any
    of its records. This avoids a shuffle and lets many tasks write a very large file in parallel.
    """
    records_df = inbox_records(inbox_df, layout).sortWithinPartitions(
        "file_name", "record_id"
    )
    writer = records_df.select("file_name", "raw_text").write.partitionBy("file_name")
    writer.mode("append").text(folder, lineSep="\n")
    return replace(layout, line_end="\n")
