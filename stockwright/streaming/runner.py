"""Read source files as streams and apply each micro-batch to stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from stockwright.sources.files import Folder
from stockwright.sources.schemas import SCHEMAS
from stockwright.sources.store import Load, TableStore
from stockwright.sources.workspace import own_scratch


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a Parquet file stream using its declared schema."""
    if not isinstance(data_dir, (str, PathLike)):
        raise ValueError(
            "a stream follows arriving files, so it needs a folder of Parquet tables"
        )
    # The default maxFileAge would skip files modified more than a week before the newest file.
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder = Folder(spark, data_dir)
    name = f"{table}.parquet"
    # A streaming source path must be a directory or a glob, so use a glob for single-file tables.
    return reader.parquet(folder.path(f"{{{name}}}" if folder.is_file(name) else name))


def process_available(
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all available data in micro-batches, checkpointing alongside the store's tables."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with own_scratch():
            process_batch(batch_df, batch_id)

    query = (
        stream.writeStream.foreachBatch(process_with_cleanup)
        .option("checkpointLocation", store.folder.path("_progress"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def load_available(
    stream: DataFrame, store: TableStore, apply_batch: Callable[[DataFrame, Load], None]
) -> None:
    """Commit each micro-batch as one load, skipping already committed batches replayed after a restart."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        load = store.begin()
        if load.position is None or batch_id > load.position:
            apply_batch(batch_df, load)
            load.position = batch_id
            load.commit()

    process_available(stream, store, commit_batch)
