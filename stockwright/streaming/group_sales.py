"""Daily sales per sales group, aggregated incrementally as order lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.operators.masters import STORE_KEY, with_sales_group
from stockwright.operators.measures import drop_null_keys
from stockwright.sources.partitions import by_month
from stockwright.sources.store import Load, TableStore
from stockwright.sources.tables import open_tables
from stockwright.sources.workspace import materialize, output_folder
from stockwright.streaming.runner import read_table_stream, load_available

GROUP_SALES_TABLE = "daily_group_sales"

_MONTH_PARTITIONING = by_month("sales_date")
_GROUP_SALES_SCHEMA = "sales_group STRING, sales_date DATE, line_count BIGINT, sold_qty BIGINT, returned_qty BIGINT"


def stream_daily_group_sales(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the line count, units sold and units returned per sales group and day.

    Each batch is added to the stored totals, rewriting only the affected month partitions.
    """
    store = TableStore(spark, output_folder(spark, state_dir, "group-sales"))
    stores_df = open_tables(spark, data_dir).stores
    sales_df = drop_null_keys(
        read_table_stream(spark, data_dir, "sales_info", files_per_batch), "sales_date"
    )

    def upsert_totals(batch_df: DataFrame, load: Load) -> None:
        per_store_df = batch_df.groupBy(*STORE_KEY, "sales_date").agg(
            *named_exprs(line_count="count(*)"),
            *sum_columns(
                sold_qty="greatest(sales_qty, 0)",
                returned_qty="greatest(-sales_qty, 0)",
            ),
        )
        keys = ("sales_group", "sales_date")
        measures = ("line_count", "sold_qty", "returned_qty")
        new_df = materialize(
            with_sales_group(per_store_df, stores_df, spread_by="sales_date").select(
                *keys, *measures
            )
        )
        combined_df = new_df.union(
            _MONTH_PARTITIONING.stored(load, GROUP_SALES_TABLE, new_df)
        )
        _MONTH_PARTITIONING.replace(
            load,
            GROUP_SALES_TABLE,
            combined_df.groupBy(*keys).agg(*sum_columns(*measures)),
        )

    load_available(
        sales_df.select(*STORE_KEY, "sales_date", "sales_qty"), store, upsert_totals
    )
    return store.read(GROUP_SALES_TABLE, _GROUP_SALES_SCHEMA)
