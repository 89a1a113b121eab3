"""Run streaming queries that update maintained tables, and replay historical data through them."""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cellwake.sources.files import COMPACT_PARQUET_OPTIONS, UNLIMITED_FILE_AGE_OPTIONS
from cellwake.sources.partitions import split_by_load_date


class MaintainedTable(Protocol):
    """An incrementally updated table that applies each batch exactly once, keyed by delivery ID."""

    folder: str

    def apply(self, delivery: str, batch_df: DataFrame, /) -> None:
        """Apply a batch to the table."""

    def read(self) -> DataFrame:
        """Return the current contents of the table."""


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream Parquet files from a directory, regardless of file age.

    ``options`` are passed to the file source. ``maxBytesPerTrigger`` caps batch size after an outage.
    """
    return (
        spark.readStream.schema(schema)
        .options(**UNLIMITED_FILE_AGE_OPTIONS | options)
        .parquet(path)
    )


def start(
    stream: DataFrame, table: MaintainedTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that writes ``stream`` to ``table``, resuming from any existing checkpoint.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs indefinitely; otherwise it
    stops after processing all available data. The checkpoint is stored with the table because
    batch IDs are only meaningful relative to that checkpoint.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: table.apply(f"batch-{batch_id}", batch_df)
        )
        .option("checkpointLocation", f"{table.folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def run_available_now(stream: DataFrame, table: MaintainedTable) -> None:
    """Process all data that has arrived since the last run, then stop."""
    start(stream, table).awaitTermination()


def replay(
    feeds: Sequence[DataFrame],
    table: MaintainedTable,
    combine: Callable[..., DataFrame] = lambda stream: stream,
    waves: int = 3,
) -> DataFrame:
    """Replay historical feeds as streams into ``table`` and return its contents.

    Feeds are split into ``waves`` of consecutive load dates to reproduce the original arrival order,
    and the query restarts from its checkpoint for each. ``combine`` merges the feeds into one stream.
    """
    load_dates = (
        feeds[0].select(col("datelabel").try_cast("int").alias("date")).distinct()
    )
    quantiles = load_dates.approxQuantile(
        "date", [wave / waves for wave in range(1, waves)], 0.01
    )
    boundaries = [str(int(date) + 1) for date in quantiles]
    landing_dirs = [f"{table.folder}/landing-{index}" for index in range(len(feeds))]
    for wave in zip(*(split_by_load_date(feed, *boundaries) for feed in feeds)):
        streams = []
        for df, landing_dir in zip(wave, landing_dirs):
            df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(
                landing_dir, mode="append"
            )
            streams.append(read_parquet_stream(df.sparkSession, landing_dir, df.schema))
        run_available_now(combine(*streams), table)
    return table.read()
