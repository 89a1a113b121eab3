"""Small-file compaction for versioned tables. Tables stay readable during compaction."""

import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from cellwake.sources.schemas import BIGINT, TEXT, columns
from cellwake.sources.targets import create_local_dataframe
from cellwake.sources.versions import Part, Version, VersionedTable

TARGET_BYTES = 128 * 2**20

REPORT_SCHEMA = columns(
    partition=TEXT,
    files_before=BIGINT,
    rows_before=BIGINT,
    files_after=BIGINT,
    rows_after=BIGINT,
)

_log = logging.getLogger(__name__)


class CompactionGroup(NamedTuple):
    """Parts of one partition to compact together, and the maximum number of output files."""

    parts: Sequence[Part]
    files: int

    def write(self, table: VersionedTable) -> list[Part]:
        """Stage the compacted files, coalescing the input to avoid a shuffle."""
        df = table.read_parts(self.parts, table.schema).coalesce(self.files)
        compacted_parts = table.stage(df, table.schema)
        if (
            _count_files_and_rows(compacted_parts)[1]
            != _count_files_and_rows(self.parts)[1]
        ):
            raise OSError(
                f"the files of {self.parts[0].partition} do not hold the rows they did"
            )
        return [part._replace(is_packed=True) for part in compacted_parts]


def compact(
    table: VersionedTable,
    target_bytes: int = TARGET_BYTES,
    keep_versions: int = 1,
    partitions_per_step: int = 16,
    most_partitions: int | None = None,
) -> DataFrame:
    """Compact a table and return each partition's file and row counts before and after.

    Partitions selected by ``plan_compaction`` are processed in batches. Each batch is written in
    parallel and published as one version, so an interruption loses at most one batch of work and a
    rerun resumes from there. ``most_partitions`` limits a run to fit a maintenance window. The
    table is vacuumed afterwards, so increase ``keep_versions`` for long-running readers.
    """
    before = _group_by_partition(table.version())
    with ThreadPoolExecutor(partitions_per_step) as pool:
        for batch in batched(
            plan_compaction(table, target_bytes)[:most_partitions], partitions_per_step
        ):
            compacted_parts = pool.map(lambda group: group.write(table), batch)
            replaced_parts = [part for group in batch for part in group.parts]
            table.publish("compact", list(chain(*compacted_parts)), replaced_parts)
    for path in table.sweep(keep_versions):
        _log.warning("an earlier run wrote %s, which is no longer needed", path)

    after = _group_by_partition(table.version())
    rows = (
        (name, *_count_files_and_rows(parts), *_count_files_and_rows(after[name]))
        for name, parts in before.items()
    )
    return create_local_dataframe(table.spark, sorted(rows), REPORT_SCHEMA)


def plan_compaction(
    table: VersionedTable, target_bytes: int = TARGET_BYTES
) -> list[CompactionGroup]:
    """Plan a compaction to at most ``ceil(size / target_bytes)`` files per partition.

    Only partitions with uncompacted files are considered. Parts closest to their target size are
    left in place while the limit allows, so a few late-arriving rows do not trigger a rewrite of a
    large daily partition.
    """
    version, groups = table.version(), []
    if any(part.keys for part in version.parts):
        raise ValueError("a table with upserts is packed by replacing it with itself")

    def target_file_count(parts: Sequence[Part]) -> int:
        return math.ceil(sum(part.size for part in parts) / target_bytes)

    for _, parts in sorted(_group_by_partition(version).items()):
        max_files = target_file_count(parts)
        if _count_files_and_rows(parts)[0] <= max_files or all(
            part.is_packed for part in parts
        ):
            continue
        parts.sort(key=lambda part: part.size - part.files * target_bytes)
        while parts[-1].files + target_file_count(parts[:-1]) <= max_files:
            max_files -= parts.pop().files
        groups.append(CompactionGroup(parts, target_file_count(parts)))
    return groups


def _group_by_partition(version: Version) -> dict[str, list[Part]]:
    partitions = defaultdict(list)
    for part in version.parts:
        partitions[part.partition].append(part)
    return partitions


def _count_files_and_rows(parts: Sequence[Part]) -> tuple[int, int]:
    """Return the total file count and row count of ``parts``."""
    return sum(part.files for part in parts), sum(part.rows for part in parts)
