"""Intermediate results, stored in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stockwright.session import clone_session
from stockwright.sources.files import ScratchFolder
from stockwright.sources.sizes import scanned_bytes

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_AQE_COALESCE_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_READ_BYTES_PER_FILE = 8 << 20
_SCOPED_SCRATCH_FOLDERS: ContextVar[list[ScratchFolder]] = ContextVar(
    "scratch folders of the innermost block"
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session, whose tasks all see one disk, may name none. Its settings are left as they are.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _local_fallback_dir()


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this run under the shared folder."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{shared_folder(spark)}/{job_name}-{uuid4().hex}"
    )


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared one, removed when the application or ``own_scratch`` block ends."""
    folder = ScratchFolder(spark, shared_folder(spark))
    _SCOPED_SCRATCH_FOLDERS.get([]).append(folder)
    return folder.uri


def materialize(df: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so several steps can reuse it without recomputation.

    Like a checkpoint, this truncates the lineage. Unlike a checkpoint, it supports column pruning and
    gives the planner accurate size statistics.

    Spark splits input by size on disk, so highly compressed data produces partitions that are far larger
    in memory. ``rows_per_task`` caps the number of rows in each task that reads the table.
    """
    folder = scratch_folder(df.sparkSession)
    return (
        _written(df, folder)
        if rows_per_task is None
        else _materialize_in_chunks(df, folder, rows_per_task)
    )


@contextmanager
def own_scratch() -> Iterator[None]:
    """Delete the block's scratch tables on exit. DataFrames that read them must not be used afterwards."""
    folders: list[ScratchFolder] = []
    token = _SCOPED_SCRATCH_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_FOLDERS.reset(token)
        for folder in folders:
            folder.discard()


def leaves_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and delete its intermediate scratch tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        folder = scratch_folder(df.sparkSession)
        with own_scratch():
            return _written(operator(df, *args, **kwargs), folder)

    return wrapper


def _written(df: DataFrame, folder: str) -> DataFrame:
    _repartition_small_input(df).write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def _materialize_in_chunks(df: DataFrame, folder: str, rows_per_task: int) -> DataFrame:
    _repartition_small_input(df).write.option(
        "maxRecordsPerFile", rows_per_task
    ).parquet(f"{folder}/rows")
    # An open cost of a full partition gives each file its own task. Cloning keeps the caller's config unchanged.
    read_session = clone_session(df.sparkSession)
    read_session.conf.set(
        "spark.sql.files.openCostInBytes",
        read_session.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    return read_session.read.schema(df.schema).parquet(f"{folder}/rows")


def _repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition the result of a small input to avoid many small files when AQE coalescing is disabled.

    This adds a separate shuffle, so the upstream stage keeps its full parallelism.
    """
    spark = df.sparkSession
    if all(spark.conf.get(key).lower() == "true" for key in _AQE_COALESCE_KEYS):
        return df
    size = scanned_bytes(df)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_files = (
        partitions
        if size is None
        else max(spark.sparkContext.defaultParallelism, size // _READ_BYTES_PER_FILE)
    )
    return df.repartition(num_files) if num_files < partitions else df


@cache
def _local_fallback_dir() -> str:
    return tempfile.mkdtemp(prefix="stockwright-")
