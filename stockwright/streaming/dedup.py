"""Streaming deduplication of re-imported sales order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators.measures import drop_null_keys
from stockwright.sources.partitions import by_month
from stockwright.sources.store import Load, TableStore
from stockwright.sources.workspace import output_folder
from stockwright.streaming.runner import read_table_stream, load_available

DISTINCT_LINES_TABLE = "distinct_sales"
NO_ORDER_TABLE = "sales_without_order"

_MONTH_PARTITIONING = by_month("sales_date")

# Deduplication key. Excludes id and synced_at because a re-import assigns new values to both.
_LINE_CONTENT_COLUMNS = (
    "platform_order_no",
    "sales_date",
    "sku_no",
    "marketplace",
    "store_name",
    "country",
    "currency",
    "sales_qty",
    "sales_amount",
)


def stream_sales_dedup(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate and store order lines. Lines without an order number are quarantined."""
    store = TableStore(spark, output_folder(spark, state_dir, "distinct-sales"))
    sales_df = read_table_stream(spark, data_dir, "sales_info", files_per_batch)

    def deduplicate_batch(batch_df: DataFrame, load: Load) -> None:
        valid_df = drop_null_keys(batch_df, "platform_order_no").select(
            *_LINE_CONTENT_COLUMNS
        )
        existing_df = _MONTH_PARTITIONING.stored(load, DISTINCT_LINES_TABLE, valid_df)
        # A struct join key is null-safe, and duplicates within the batch are merged before the shuffle.
        batch_keys_df, existing_keys_df = (
            df.selectExpr("struct(*) AS line")
            for df in (valid_df.distinct(), existing_df)
        )
        new_df = batch_keys_df.join(existing_keys_df, "line", "left_anti").select(
            "line.*"
        )
        _MONTH_PARTITIONING.append(load, DISTINCT_LINES_TABLE, new_df)
        quarantine_df = batch_df.filter("platform_order_no IS NULL").distinct()
        load.append(
            NO_ORDER_TABLE,
            quarantine_df.join(
                store.read(NO_ORDER_TABLE, sales_df.schema), "id", "left_anti"
            ),
        )

    load_available(sales_df, store, deduplicate_batch)
    return store.read(
        DISTINCT_LINES_TABLE, sales_df.select(*_LINE_CONTENT_COLUMNS).schema
    )
