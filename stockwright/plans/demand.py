"""Demand analysis: seasonality, outliers, lost sales, sales velocity and smoothed forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.arithmetic import ratio
from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.functions.dates import day, in_trailing_days
from stockwright.operators import day_sets, demand, smoothing
from stockwright.operators.measures import daily_sales
from stockwright.params import DEFAULTS, PlanParams
from stockwright.plans.run import PlanningRun
from stockwright.sources.tables import Source
from stockwright.sources.workspace import materialize


def seasonal_demand_index(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Return the seasonal index (sales rate relative to the average) per category and calendar month."""
    run = PlanningRun(spark, source, params)
    return demand.season_index(run.sales, run.tables.skus, run.as_of)


def abnormal_order_correction(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Return recent demand per SKU with bulk orders capped, so that one outlier does not drive replenishment."""
    run = PlanningRun(spark, source, params)
    capped_demand = demand.compute_capped_demand(run.sales, run.in_lookback)
    return capped_demand.selectExpr(
        "*", f"corrected_qty / {params.lookback_days} AS corrected_daily_sales"
    )


def stockout_lost_sales(
    spark: SparkSession,
    source: Source,
    params: PlanParams = DEFAULTS,
    period_days: int = 180,
) -> DataFrame:
    """Estimate each SKU's lost sales during stockouts from its sales rate on in-stock days."""
    run = PlanningRun(spark, source, params)
    as_of = run.as_of
    all_stockouts = demand.find_stockout_periods(run.tables.aging, as_of)
    recent_stockouts = materialize(
        all_stockouts.filter(in_trailing_days("final_day", as_of, period_days))
    )
    duration_expr = f"least(datediff({day(as_of)}, first_day) + 1, {period_days}) - datediff({day(as_of)}, final_day)"
    stockout_stats = recent_stockouts.groupBy("sku_no").agg(
        *named_exprs(out_days=f"int(sum({duration_expr}))", spells="int(count(*))")
    )
    in_stock_sales = (
        daily_sales(
            run.sales.filter(in_trailing_days("sales_date", as_of, period_days))
        )
        .selectExpr("*", f"{day_sets.block_index('sales_date', as_of)} AS block")
        .join(
            day_sets.from_spans(recent_stockouts, as_of, period_days),
            ["sku_no", "block"],
            "left",
        )
        .filter(f"NOT {day_sets.contains('sales_date', as_of)}")
        .groupBy("sku_no")
        .agg(*sum_columns(qty="day_qty"))
    )
    lost_qty_expr = ratio(
        "greatest(0, in_stock_qty) * out_days", f"{period_days} - out_days"
    )
    return (
        stockout_stats.join(in_stock_sales, "sku_no", "left")
        .selectExpr("* EXCEPT (qty)", "coalesce(qty, 0) AS in_stock_qty")
        .selectExpr("*", f"{lost_qty_expr} AS lost_qty")
    )


def rolling_sales_velocity(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Return rolling 7-, 30- and 60-day sales and momentum for each SKU and date with sales."""
    window_spec = "PARTITION BY sku_no ORDER BY day_number"
    rolling_sum_exprs = {
        f"qty_{days}": f"sum(day_qty) OVER ({window_spec} RANGE {days - 1} PRECEDING)"
        for days in (7, 30, 60)
    }
    return (
        daily_sales(PlanningRun(spark, source, params).sales)
        .selectExpr("*", "unix_date(sales_date) AS day_number")
        .select("sku_no", "sales_date", "day_qty", *named_exprs(**rolling_sum_exprs))
        .select(
            "*",
            *named_exprs(
                daily_sales="qty_60 / 60", momentum=ratio("qty_7 * 60", "qty_60 * 7")
            ),
        )
    )


def smoothed_demand_forecast(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Forecast each SKU's next 13 weeks using damped-trend exponential smoothing over its full history."""
    run = PlanningRun(spark, source, params)
    return smoothing.damped_trend(
        run.sales, run.tables.sales_dates.first or run.as_of, run.as_of
    )


def intermittent_demand_forecast(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Forecast daily demand with Croston's method, which suits SKUs whose 60-day average is mostly noise."""
    run = PlanningRun(spark, source, params)
    return smoothing.croston(run.sales, run.as_of)
