"""Entry points for the storage jobs, which run on copies of a warehouse directory's tables."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit

from cellwake.functions.numbers import max_by_weights
from cellwake.plans.storage.days import DailySignalStore
from cellwake.plans.storage.erasure import ErasureRequest
from cellwake.plans.storage.history import (
    summarise_cohort_days,
    fetch_history,
    store_by_subscriber,
)
from cellwake.plans.traffic.rollup import join_cohort
from cellwake.sources.compaction import compact, plan_compaction
from cellwake.sources.partitions import split_by_load_date
from cellwake.sources.schemas import (
    FLOW_TOTALS,
    LOAD,
    read_all_signals,
    read_table,
    read_tables,
)
from cellwake.sources.targets import FolderTable
from cellwake.sources.versions import VersionedTable
from cellwake.workspace import scratch_folder

_log = logging.getLogger(__name__)


def subscriber_event_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket both signalling feeds by subscriber, then look up low-volume, busiest and unknown keys."""
    signals = read_all_signals(spark, data_dir)
    history = store_by_subscriber(signals, scratch_folder(spark, "history"))

    labels = read_table(spark, data_dir, "subscriber_labels").where(
        isnotnull("age_band")
    )
    sample_keys = labels.groupBy("age_band").agg(F.min("mdn"))
    counts = signals.groupBy("population", "mdn").count().groupBy("population")
    busiest_keys = counts.agg(max_by_weights(col("mdn"), col("count")))
    lookup_keys = [mdn for _, mdn in (*sample_keys.collect(), *busiest_keys.collect())]
    return fetch_history(history, *lookup_keys, "no-such-key").select(
        "mdn", "event_no", "population", "start_time", "base_station", "sector"
    )


def cohort_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the feeds by subscriber and total the cohort's daily moves and traffic within buckets."""
    flows, cohort = read_tables(spark, data_dir, "flows", "cohort")
    signals = read_all_signals(spark, data_dir)
    history = store_by_subscriber(signals, scratch_folder(spark, "history"))
    traffic = store_by_subscriber(flows, scratch_folder(spark, "traffic"))
    return summarise_cohort_days(history, traffic, cohort)


def signal_store_compaction(
    spark: SparkSession, data_dir: str, second_delivery_from: str = "20160728"
) -> DataFrame:
    """Load two deliveries by event date, compacting after each; interrupt and resume the second run."""
    store = DailySignalStore(spark, scratch_folder(spark, "signal-days"))
    earlier, later = split_by_load_date(
        read_table(spark, data_dir, "signals"), second_delivery_from
    )
    store.deliver(f"before-{second_delivery_from}", earlier)
    compact(store)
    store.deliver(f"from-{second_delivery_from}", later)

    # Simulate an interrupted run: compact two partitions, then write a third without committing it.
    compact(store, most_partitions=2)
    for partition_plan in plan_compaction(store)[:1]:
        partition_plan.write(store)

    for partition_stats in compact(store).collect():
        _log.info("compacted %s", partition_stats.asDict())
    return store.read()


def flow_table_versions(
    spark: SparkSession, data_dir: str, load_columns_from: str = "20160726"
) -> DataFrame:
    """Evolve a traffic table's schema, overwrite it and roll it back, then summarise each version."""
    flows, cohort = read_tables(spark, data_dir, "flows", "cohort")
    table = VersionedTable(spark, scratch_folder(spark, "flow-versions"), FLOW_TOTALS)
    earlier, later = split_by_load_date(flows, load_columns_from)
    table.append(earlier.drop(*LOAD.names))
    table.append(later, add_columns=True)

    cohort_flows = join_cohort(table.read(), cohort).select(*table.schema.names)
    # Simulate a failed overwrite that stages about half of the rows and never commits.
    table.stage(cohort_flows.sample(0.5, seed=0), table.schema)
    table.replace(cohort_flows)
    table.roll_back(2)
    table.sweep()

    snapshots = (
        table.read(n).withColumn("version_no", lit(n)) for n in table.numbers()
    )
    all_versions = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), snapshots
    )
    return all_versions.groupBy("version_no", "datelabel", "url_type").agg(
        count("*").alias("flow_count"),
        count_distinct("mdn").alias("subscribers"),
        F.sum("download_bytes").alias("download_bytes"),
        F.sum("upload_bytes").alias("upload_bytes"),
    )


def subscriber_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the cohort from four tables, resuming after an interruption, and return the audit report."""
    table_names = ("signals", "guess_signals", "flows", "subscriber_labels")
    tables = {
        name: _store_copy(read_table(spark, data_dir, name), name)
        for name in table_names
    }
    erasure = ErasureRequest(tables, scratch_folder(spark, "erasure"))
    cohort = read_table(spark, data_dir, "cohort")
    for max_steps in (1, None, None):
        erasure.run(cohort, max_steps)
    return erasure.report()


def _store_copy(rows: DataFrame, name: str) -> FolderTable:
    """Copy ``rows`` to a scratch table, partitioned by a copy of ``datelabel`` if present.

    Partition paths cannot distinguish empty strings from null, so ``datelabel`` stays in the files.
    """
    partition_cols = (
        {"load_day": col("datelabel")} if "datelabel" in rows.columns else {}
    )
    rows = rows.withColumns(partition_cols)
    table = FolderTable.scratch(
        rows.sparkSession, name, rows.schema, list(partition_cols)
    )
    table.append(rows)
    return table
