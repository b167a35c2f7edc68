"""Current inventory aging, updated incrementally as snapshots and backfills arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.columns import sum_columns
from stockwright.operators.measures import (
    AGED_QTY_COLUMNS,
    WAREHOUSE_KEY,
    drop_null_keys,
    latest_snapshot,
)
from stockwright.sources.partitions import BY_SKU
from stockwright.sources.store import Load, TableStore
from stockwright.sources.workspace import output_folder
from stockwright.streaming.runner import read_table_stream, load_available

CURRENT_AGING_TABLE = "current_aging"


def stream_latest_aging(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest aging snapshot for each SKU and warehouse.

    Rows with a newer date replace the totals, rows with the same date add to them, and older rows are ignored.
    Each batch rewrites only the partitions that contain its SKUs.
    """
    store = TableStore(spark, output_folder(spark, state_dir, "aging"))
    snapshot_key = (*WAREHOUSE_KEY, "snapshot_date")
    df = drop_null_keys(
        read_table_stream(
            spark, data_dir, "inventory_aging_snapshot_info", files_per_batch
        ),
        *snapshot_key,
    )
    aged_qty_exprs = [
        f"{column} AS {name}" for name, column in AGED_QTY_COLUMNS.items()
    ]
    snapshots_df = df.selectExpr(
        *snapshot_key, "1L AS row_count", "inventory_qty", *aged_qty_exprs
    )

    def upsert(batch_df: DataFrame, load: Load) -> None:
        combined_df = BY_SKU.stored(load, CURRENT_AGING_TABLE, batch_df).unionByName(
            batch_df
        )
        daily_df = combined_df.groupBy(*snapshot_key).agg(
            *sum_columns("row_count", "inventory_qty", *AGED_QTY_COLUMNS)
        )
        BY_SKU.replace(
            load, CURRENT_AGING_TABLE, latest_snapshot(daily_df, WAREHOUSE_KEY)
        )

    load_available(snapshots_df, store, upsert)
    return store.read(CURRENT_AGING_TABLE, snapshots_df.schema)
