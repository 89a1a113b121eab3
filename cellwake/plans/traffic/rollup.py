"""Cohort traffic rollups for a single load or for all loads listed in a manifest."""

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnull, lit, pmod, when

from cellwake.operators.skew import (
    detect_hot_keys_and_sizes,
    lookup_join,
    get_shuffle_partitions,
)
from cellwake.sources.bucketed import BucketedTable, per_key
from cellwake.sources.partitions import in_partitions, read_manifest
from cellwake.sources.schemas import FLOW_TOTALS, LOAD, TEXT, columns
from cellwake.sources.targets import FolderTable, Target, create_local_dataframe
from cellwake.workspace import materialize

FLOW_KEY = ("mdn", "starttime", "endtime", "destinationurl", "url_type", "host", "site")
_BYTE_COLUMNS = ("download_bytes", "upload_bytes")

_log = logging.getLogger(__name__)


def join_cohort(flows: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter flows to cohort subscribers and add ``listings``, their row count in the cohort.

    A subscriber listed n times has weight n in the totals. Pre-aggregating the cohort preserves
    that weighting without join fan-out.
    """
    return apply_to_cohort(flows, cohort, lambda df: df)


def apply_to_cohort(
    source: DataFrame | BucketedTable,
    cohort: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join ``source`` to the cohort as in ``join_cohort``, then apply ``transform``.

    ``transform`` must not combine rows from different subscribers. If the source is bucketed by
    subscriber, the cohort is shuffled to match its buckets and the source is not shuffled.
    """
    listing_counts = _count_listings(cohort)
    if isinstance(source, BucketedTable):
        # Materialize, or Spark may reuse the aggregate's partitioning and shuffle the source.
        listing_counts = materialize(listing_counts)
    return per_key(
        source, lambda df: transform(lookup_join(df, listing_counts, ["mdn"], "inner"))
    )


def _count_listings(cohort: DataFrame) -> DataFrame:
    return cohort.groupBy(col("dev_no").alias("mdn")).agg(count("*").alias("listings"))


def weighted_byte_sums() -> list[Column]:
    """Return download and upload byte sums, weighted by ``listings`` from ``join_cohort``.

    A sum is null if all of its inputs are null.
    """
    return [F.sum(col(name) * col("listings")).alias(name) for name in _BYTE_COLUMNS]


def aggregate_cohort_flows(
    flows: DataFrame | BucketedTable, cohort: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum the cohort's weighted bytes, grouped by ``group_cols`` and ``FLOW_KEY``."""
    return apply_to_cohort(
        flows, cohort, lambda df: _aggregate_flow_totals(df, group_cols)
    )


def _aggregate_flow_totals(
    cohort_flows: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    return cohort_flows.groupBy(*group_cols, *FLOW_KEY).agg(*weighted_byte_sums())


def aggregate_totals_by_load(flows: DataFrame, cohort: DataFrame) -> DataFrame:
    """Compute ``aggregate_cohort_flows`` for a few loads, partitioned to write few files per load.

    A single shuffle handles both aggregation and output partitioning: it co-locates a small load
    and splits a large one in proportion to its row count. Only hot subscribers' records are
    pre-aggregated. Load sizes and hot keys are estimated from one sample, which affects only the
    partitioning, not the results.
    """
    num_partitions = get_shuffle_partitions(flows.sparkSession)
    is_hot, load_sizes = detect_hot_keys_and_sizes(flows, "mdn", LOAD.names)
    rows_per_task = sum(load_sizes.values()) / num_partitions
    partition_id = when(lit(False), 0)
    row_offset = 0
    for load, size in sorted(load_sizes.items()):
        first_partition = int(row_offset / rows_per_task)
        num_load_partitions = math.ceil(size / rows_per_task)
        partition_id = partition_id.when(
            in_partitions([load]), first_partition + pmod("spread", num_load_partitions)
        )
        row_offset += size
    partition_id = partition_id.otherwise(pmod(F.hash(*LOAD.names), num_partitions))

    listing_counts = _count_listings(cohort)
    cohort_flows = (flows if is_hot is None else flows.where(~is_hot)).join(
        listing_counts, "mdn"
    )
    if is_hot is not None:
        hot_flows = flows.where(is_hot).join(
            broadcast(listing_counts.where(is_hot)), "mdn"
        )
        hot_totals = _aggregate_flow_totals(hot_flows, LOAD.names)
        cohort_flows = cohort_flows.unionByName(
            hot_totals.withColumn("listings", lit(1)), True
        )
    with_partition_id = cohort_flows.withColumn("spread", F.hash(*FLOW_KEY)).withColumn(
        "task", partition_id
    )
    grouped = with_partition_id.repartitionById(num_partitions, "task").groupBy(
        *LOAD.names, "task", *FLOW_KEY
    )
    return grouped.agg(*weighted_byte_sums()).drop("task")


def roll_up_load(
    flows: DataFrame | BucketedTable,
    cohort: DataFrame,
    datelabel: str,
    loadstamp: str,
    target: Target,
) -> None:
    """Overwrite all of ``target`` with the cohort totals for one load."""
    load_filter = in_partitions([(datelabel, loadstamp)])
    target.replace(
        apply_to_cohort(
            flows, cohort, lambda df: _aggregate_flow_totals(df.where(load_filter))
        )
    )


class Backfill:
    """Resumable backfill of cohort totals, with one partition per load under ``target``.

    The ``progress`` directory tracks a single backfill. Reuse it to resume an interrupted run, or
    use a new one to recompute all listed loads.
    """

    def __init__(self, spark: SparkSession, target: str, progress: str):
        self.spark = spark
        self.totals = FolderTable(spark, target, columns(LOAD, FLOW_TOTALS), LOAD.names)
        self.finished = FolderTable(spark, f"{progress}/finished", LOAD)
        self.malformed = FolderTable(
            spark, f"{progress}/malformed", columns(line_text=TEXT)
        )

    def run(
        self,
        flows: DataFrame,
        cohort: DataFrame,
        manifest: str,
        loads_per_step: int = 128,
    ) -> None:
        """Overwrite only the partitions listed in the ``manifest`` file.

        Each step processes its loads in one Spark job, so an interruption loses at most one step.
        Malformed lines are skipped, logged and saved to the ``malformed`` table.
        """
        manifest_lines = read_manifest(self.spark, manifest)
        self.malformed.replace(
            manifest_lines.where(col("fault") == "malformed").select("line_text")
        )
        if malformed_count := self.malformed.read().count():
            _log.warning(
                "skipped %d malformed manifest lines: %s",
                malformed_count,
                self.malformed.path,
            )

        manifest_loads = (
            manifest_lines.where(isnull("fault")).select(*LOAD.names).distinct()
        )
        while True:
            pending = manifest_loads.join(self.finished.read(), LOAD.names, "left_anti")
            loads = [
                tuple(row) for row in pending.orderBy(*LOAD.names).take(loads_per_step)
            ]
            if loads:
                totals = aggregate_totals_by_load(
                    flows.where(in_partitions(loads)), cohort
                )
                self.totals.replace_partitions(totals, listed=loads)
                self.finished.append(
                    create_local_dataframe(self.spark, loads, LOAD).coalesce(1)
                )
            if len(loads) < loads_per_step:
                return

    def read(self) -> DataFrame:
        """Return all stored totals."""
        # Load labels are never null, but empty-string partition values are read back as null.
        return self.totals.read().fillna("", subset=LOAD.names)
