"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from functools import wraps
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from cellwake.sources.files import Files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN_ID = uuid.uuid4()
_reused_paths: ContextVar[Iterator[str] | None] = ContextVar(
    "reused_paths", default=None
)
_intermediate_paths: ContextVar[list[str] | None] = ContextVar(
    "interim_paths", default=None
)


def scratch_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory.

    If none is configured, a local session gets a temporary directory that is deleted on exit.
    A cluster needs shared storage rather than local disk, so a missing setting is an error.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="cellwake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the scratch root."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage_folder(spark: SparkSession) -> str:
    """Return a new staging path. Inside ``keeping_only_result``, also register it for cleanup."""
    tracked_paths = _intermediate_paths.get()
    if tracked_paths is None:
        return scratch_folder(spark, "stage")
    tracked_paths.append(Files(spark).new_folder(scratch_root(spark), "interim-"))
    return tracked_paths[-1]


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins the
    table's actual size instead of an estimate. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    reusable_paths = _reused_paths.get() if _intermediate_paths.get() is None else None
    path = next(reusable_paths) if reusable_paths else stage_folder(spark)
    rows.write.options(**options).parquet(
        path, mode="overwrite" if reusable_paths else "error"
    )
    return spark.read.schema(rows.schema).parquet(path)


def keeping_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to ``materialize`` its result and then delete its intermediate tables.

    Useful when the result is small but the intermediate tables are as large as the input.
    """

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        token = _intermediate_paths.set(paths := [])
        try:
            df = job(*args, **kwargs)
        finally:
            _intermediate_paths.reset(token)
        result = materialize(df)
        fs = Files(df.sparkSession)
        for path in paths:
            fs.discard(path)
        return result

    return wrapper


def reusing_scratch(apply: Callable[..., None]) -> Callable[..., None]:
    """Decorate a table method so that ``materialize`` reuses the same paths on every call.

    This lets a stream run indefinitely in constant scratch space. The paths are scoped to this
    process and the table's ``folder``, so no other run's files are overwritten. Data written by
    one call is only valid until the next call.
    """

    @wraps(apply)
    def wrapper(table, batch_id: str, rows: DataFrame) -> None:
        scratch_id = uuid.uuid5(_RUN_ID, table.folder).hex
        scratch_dir = f"{scratch_root(rows.sparkSession)}/upkeep-{scratch_id}"
        token = _reused_paths.set(f"{scratch_dir}/{index}" for index in count())
        try:
            apply(table, batch_id, rows)
        finally:
            _reused_paths.reset(token)

    return wrapper
