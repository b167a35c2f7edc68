"""Output writers. Each output has a fixed name in the job's output folder and is replaced on rerun.

The replaced version is not deleted: it is archived under ``_earlier`` in the output folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from stockwright.sources.files import Folder

CSV_BOM_CONF_KEY = "spark.stockwright.csv.byteOrderMark"


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write UTF-8 CSV files with a header and RFC 4180 quoting, and return the output path.

    Sort order is preserved when the files are read in name order. If the session sets ``CSV_BOM_CONF_KEY``
    to true, each file starts with a byte-order mark, which Excel needs to display Chinese text correctly.
    """
    if df.sparkSession.conf.get(CSV_BOM_CONF_KEY, "false").lower() == "true":
        df = df.toDF(f"\ufeff{df.columns[0]}", *df.columns[1:])
    writer = df.write.format("csv").options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return _save(writer, Folder(df.sparkSession, folder), name)


def write_parquet(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Write a Parquet table and return its path. Large partitions are split across tasks."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format("parquet").partitionBy(*partition_by)
    return _save(writer, Folder(df.sparkSession, folder), name)


def write_text(spark: SparkSession, text: str, folder: str, name: str) -> str:
    """Write a single small UTF-8 file and return its path."""
    output_folder = Folder(spark, folder)
    return _publish_output(
        lambda target: output_folder.write_text(target, text), output_folder, name
    )


def _save(writer: DataFrameWriter, folder: Folder, name: str) -> str:
    return _publish_output(
        lambda target: writer.save(folder.path(target)), folder, name
    )


def _publish_output(write_fn: Callable[[str], None], folder: Folder, name: str) -> str:
    if folder.exists(name):
        # Stage the new version in full first, so a failed rerun leaves the previous output in place.
        staging_path = f"_drafts/{name}-{uuid4().hex}"
        write_fn(staging_path)
        archive_dir = f"_earlier/{name}"
        folder.rename(
            name, f"{archive_dir}/{folder.last_number_in(archive_dir) + 1:06d}"
        )
        folder.rename(staging_path, name)
    else:
        write_fn(name)
    return folder.path(name)
