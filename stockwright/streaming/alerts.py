"""Alerts for SKUs with low stock coverage, refreshed as new sales advance the lookback window."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.arithmetic import ratio
from stockwright.functions.columns import sum_columns
from stockwright.functions.dates import day, in_trailing_days
from stockwright.operators.measures import drop_null_keys
from stockwright.params import DEFAULTS, PlanParams
from stockwright.plans.run import PlanningRun
from stockwright.sources.partitions import BY_SKU
from stockwright.sources.store import Load, TableStore
from stockwright.sources.tables import empty_frame
from stockwright.sources.workspace import output_folder
from stockwright.streaming.runner import read_table_stream, load_available

ALERTS_TABLE = "cover_alerts"

_WINDOW_TABLE = "window_demand"
_WINDOW_END_TABLE = "window_end"


def stream_cover_alerts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
    params: PlanParams = DEFAULTS,
) -> DataFrame:
    """Maintain a table of SKUs that are out of stock or will run out within their lead time.

    The lookback window never moves backwards, so only the daily totals inside it are kept as state.
    A batch with a later date advances it for all SKUs. Other batches rewrite only their SKUs' partitions.
    """
    if params.as_of_date:
        raise ValueError("alerts follow the latest sale, so they take no as_of_date")
    store = TableStore(spark, output_folder(spark, state_dir, "cover-alerts"))
    run = PlanningRun(spark, data_dir, params)
    sales_df = run.in_market(
        read_table_stream(spark, data_dir, "sales_info", files_per_batch)
    )
    demand_df = drop_null_keys(sales_df, "sales_date").select(
        "sku_no", "sales_date", "sales_qty"
    )

    def refresh_alerts(batch_df: DataFrame, load: Load) -> None:
        max_date, affected_partitions = batch_df.selectExpr(
            "max(sales_date)", f"collect_set({BY_SKU.key})"
        ).first()
        if max_date is None:
            return
        (previous_as_of,) = store.read(_WINDOW_END_TABLE, "as_of DATE").first() or [
            date.min
        ]
        as_of, partitions = (
            (max_date, None)
            if max_date > previous_as_of
            else (previous_as_of, affected_partitions)
        )
        combined_df = store.read(
            _WINDOW_TABLE, demand_df.schema, partitions
        ).unionByName(batch_df)
        window_df = combined_df.filter(
            in_trailing_days("sales_date", as_of, params.lookback_days)
        )
        for table in (_WINDOW_TABLE, ALERTS_TABLE):
            load.clear(table, partitions)
        BY_SKU.replace(
            load,
            _WINDOW_TABLE,
            window_df.groupBy("sku_no", "sales_date").agg(*sum_columns("sales_qty")),
        )
        BY_SKU.replace(
            load,
            ALERTS_TABLE,
            _build_alerts(run, load.written_rows(_WINDOW_TABLE), as_of),
        )
        load.replace(_WINDOW_END_TABLE, spark.sql(f"SELECT {day(as_of)} AS as_of"))

    load_available(demand_df, store, refresh_alerts)
    return store.read(
        ALERTS_TABLE,
        _build_alerts(run, empty_frame(spark, demand_df.schema), date.today()).schema,
    )


def _build_alerts(run: PlanningRun, window: DataFrame, as_of: date) -> DataFrame:
    scaled_stock_expr = f"stock_position_qty * {run.params.lookback_days}"
    demand_df = (
        drop_null_keys(window, "sku_no")
        .groupBy("sku_no")
        .agg(*sum_columns("sales_qty"))
        .filter("sales_qty > 0")
    )
    return (
        run.with_measures(demand_df, run.stock, run.terms)
        .filter(
            f"saleable_qty <= 0 OR {scaled_stock_expr} < sales_qty * lead_time_days"
        )
        .selectExpr(
            "sku_no",
            f"{day(as_of)} AS as_of_date",
            "if(saleable_qty <= 0, 'stockout', 'critical_before_lead_time') AS alert",
            "sales_qty",
            "stock_position_qty",
            "lead_time_days",
            f"{ratio(scaled_stock_expr, 'sales_qty')} AS coverage_days",
        )
    )
