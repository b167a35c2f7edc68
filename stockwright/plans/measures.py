"""Per-SKU input measures, exposed individually so planners can trace a recommendation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators.measures import PROFIT_AMOUNTS, PROFIT_RATES
from stockwright.params import DEFAULTS, PlanParams
from stockwright.plans.run import PlanningRun
from stockwright.sources.tables import Source


def sku_sales_velocity(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Return sales quantity, amount, order count and daily rate for each SKU sold in the lookback window."""
    return PlanningRun(spark, source, params).velocity


def sku_stock_position(spark: SparkSession, source: Source) -> DataFrame:
    """Return stock quantities, stock value, policy days and warehouses for each stocked SKU."""
    return PlanningRun(spark, source).stock.drop("stock_negative")


def sku_purchase_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Return supplier, minimum order quantity, production cycle and purchase history for each SKU ever ordered."""
    return PlanningRun(spark, source).terms.drop(
        "lead_time_known", "production_capacity"
    )


def sku_active_promotions(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Return planned units per SKU for promotions that are active or start within the planning horizon."""
    return PlanningRun(spark, source, params).promotions


def sku_latest_aging(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Return stock older than 90, 120 and 365 days from each SKU's latest snapshot."""
    return PlanningRun(spark, source, params).aging


def sku_window_profit(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Return profit and average margins per SKU for orders in the lookback window."""
    avg_rate_cols = [f"avg_{rate}" for rate in PROFIT_RATES]
    return PlanningRun(spark, source, params).profit.select(
        "sku_no", *PROFIT_AMOUNTS, *avg_rate_cols
    )
