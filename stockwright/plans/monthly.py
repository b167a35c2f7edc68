"""Forecasts and order plans per sales group, SKU and month."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.labels import to_planner_sheet
from stockwright.ledger.intake import BatchOptions
from stockwright.ledger.jobs import open_ledger, sync_ledger
from stockwright.ledger.layout import select_standard_columns
from stockwright.ledger.ledger import LATEST_VIEW, Receipt, UploadRefused
from stockwright.operators import measures, monthly
from stockwright.operators.masters import (
    get_sku_attributes,
    get_stock_grades,
    with_sales_group,
)
from stockwright.operators.monthly import GROUP_KEY
from stockwright.params import DEFAULTS, PlanParams
from stockwright.plans.run import PlanningRun
from stockwright.sources.sinks import write_csv
from stockwright.sources.tables import Source
from stockwright.sources.workspace import materialize, output_folder

log = logging.getLogger(__name__)

PLAN_NAME = "monthly_plan"
FORECAST_NAME = "monthly_forecast"
LEDGER_NAME = "forecast_ledger"
FORECAST_COLUMNS = (*GROUP_KEY, "month", "sku_name", "category_name", "forecast_qty")


def sales_group_velocity(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Return recent demand per sales group and SKU. Each sales line is counted in exactly one group."""
    velocity = _group_velocity(PlanningRun(spark, source, params))
    return velocity.select(*GROUP_KEY, "sales_qty", "order_count", "daily_sales")


def group_stock_split(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Allocate each SKU's stock position to its sales groups in whole units, in proportion to their sales."""
    allocated = _allocate_group_stock(PlanningRun(spark, source, params))
    return allocated.select(
        *GROUP_KEY, "sales_qty", "stock_position_qty", "allocated_qty"
    )


def monthly_replenishment_plan(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    params: PlanParams = DEFAULTS,
) -> DataFrame:
    """Build the order plan per sales group, SKU and planning month, and write it as CSV with Chinese headers."""
    plan = materialize(build_plan(PlanningRun(spark, source, params)))
    write_planner_csv(plan, output_folder(spark, output_dir, "plan"), PLAN_NAME)
    return plan


def monthly_sales_forecast(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    ledger_dir: str | None = None,
    params: PlanParams = DEFAULTS,
) -> DataFrame:
    """Forecast sales per sales group, SKU and month; write the forecast and append it to the ledger."""
    run = PlanningRun(spark, source, params)
    sku_names = get_sku_attributes(run.tables.skus, "sku_name", "category_name")
    monthly_rows = monthly.flat_forecast(
        _groups_with_sales(run).join(sku_names, "sku_no", "left"),
        run.months,
        params.lookback_days,
    )
    forecast = materialize(monthly_rows.select(*FORECAST_COLUMNS))
    publish_plan(
        forecast,
        output_folder(spark, output_dir, "forecast"),
        FORECAST_NAME,
        ledger_dir,
    )
    return forecast


def monthly_plan_publish(
    spark: SparkSession,
    source: Source,
    ledger_dir: str | None = None,
    params: PlanParams = DEFAULTS,
    published_at: datetime | None = None,
) -> DataFrame:
    """Append a new plan to the ledger after the uploaded forecasts, and read it back as the latest batch.

    ``published_at`` defaults to one hour after the last upload, which makes reruns idempotent: the batch ID
    already exists, so no duplicate is published. Returns an empty DataFrame if the plan is rejected.
    """
    run = PlanningRun(spark, source, params)
    ledger = sync_ledger(spark, run.tables, ledger_dir, with_views=True)
    if published_at is None:
        last_upload_at = run.tables.uploads.selectExpr("max(submitted_at)").first()[0]
        published_at = last_upload_at and last_upload_at + timedelta(hours=1)
    plan = materialize(
        build_plan(run).select(*GROUP_KEY, "month", "forecast_qty", "order_qty")
    )
    latest_batch = ledger.by_name(LATEST_VIEW).limit(0)
    total_batches = 0
    try:
        options = BatchOptions(submitted_at=published_at)
        receipt = ledger.load_sheet(
            to_planner_sheet(plan), PLAN_NAME, options, verbatim=True
        )
        latest_batch, total_batches = ledger.by_name(LATEST_VIEW), receipt.total_batches
    except UploadRefused as exc:
        log.warning("%s", exc)
    return select_standard_columns(latest_batch).selectExpr(
        *GROUP_KEY,
        "month",
        "batch_id",
        "ingested_at",
        "forecast_qty",
        "order_qty",
        f"{total_batches}L AS total_batches",
    )


def stock_grade_forecast(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Forecast monthly sales per stock grade and sales group. SKUs without a grade default to 'UNGRADED'."""
    run = PlanningRun(spark, source, params)
    demand = (
        _groups_with_sales(run)
        .join(get_stock_grades(run.tables.skus), "sku_no", "left")
        .fillna("UNGRADED", ["grade"])
        .groupBy("grade", "sales_group")
        .agg(*named_exprs(sku_count="count(*)"), *sum_columns("sales_qty"))
    )
    forecast = monthly.flat_forecast(demand, run.months, params.lookback_days)
    return forecast.select("grade", "sales_group", "month", "sku_count", "forecast_qty")


def build_plan(run: PlanningRun, assessed: DataFrame | None = None) -> DataFrame:
    """Build the monthly order plan without writing it, reusing the supply columns of ``assessed`` if provided."""
    lookback_days = run.params.lookback_days
    forecast = monthly.flat_forecast(
        _allocate_group_stock(run, assessed), run.months, lookback_days
    )
    return monthly.monthly_orders(forecast, run.as_of, lookback_days).select(
        *GROUP_KEY,
        "month",
        "forecast_qty",
        "order_qty",
        "cumulative_order_qty",
        "order_by_date",
    )


def write_planner_csv(plan: DataFrame, folder: str, name: str) -> str:
    """Write a plan or forecast as CSV files with Chinese headers and return their path."""
    path = write_csv(to_planner_sheet(plan), folder, name)
    log.info("%s: %s", name, path)
    return path


def publish_plan(
    plan: DataFrame, folder: str, name: str, ledger_dir: str | None
) -> Receipt | None:
    """Write a plan or forecast as CSV and, unless it is empty, append it to the ledger as a new batch."""
    path = write_planner_csv(plan, folder, name)
    ledger = open_ledger(
        plan.sparkSession, ledger_dir, otherwise=f"{folder}/{LEDGER_NAME}"
    )
    try:
        receipt = ledger.load_sheet(
            to_planner_sheet(plan), source_file=path, verbatim=True
        )
    except UploadRefused as exc:
        if exc.status != "empty":
            raise
        log.warning("%s", exc)
        return None
    log.info("%s", receipt)
    return receipt


def _group_velocity(run: PlanningRun) -> DataFrame:
    sales_lines = with_sales_group(run.recent_sales, run.tables.stores)
    return measures.sales_velocity(sales_lines, run.params.lookback_days, GROUP_KEY)


def _groups_with_sales(run: PlanningRun) -> DataFrame:
    return _group_velocity(run).filter("sales_qty > 0").select(*GROUP_KEY, "sales_qty")


def _allocate_group_stock(
    run: PlanningRun, assessed: DataFrame | None = None
) -> DataFrame:
    supply_cols = (
        "sku_no",
        "stock_position_qty",
        "safety_days",
        "supplier_moq",
        "lead_time_days",
    )
    supply = (
        [run.stock, run.terms] if assessed is None else [assessed.select(*supply_cols)]
    )
    sales_with_supply = run.with_measures(_groups_with_sales(run), *supply)
    return monthly.allocate_proportionally(
        sales_with_supply,
        "stock_position_qty",
        "sales_qty",
        "sales_group",
        "allocated_qty",
    )
