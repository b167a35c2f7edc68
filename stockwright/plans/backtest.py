"""Backtest of the replenishment policy against historical sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.arithmetic import ratio
from stockwright.functions.columns import named_exprs
from stockwright.functions.dates import day
from stockwright.operators import measures
from stockwright.operators.replay import replay_stock
from stockwright.params import DEFAULTS, PlanParams
from stockwright.plans.run import PlanningRun
from stockwright.sources.tables import Source


def replenishment_policy_backtest(
    spark: SparkSession,
    source: Source,
    params: PlanParams = DEFAULTS,
    review_days: int = 7,
) -> DataFrame:
    """Simulate each SKU's fill rate and stock levels under its policy, reordering every ``review_days`` days.

    The simulation starts after the first full lookback window, at the policy's target stock level, and runs to
    the planning date. Unmet demand is treated as lost sales. Promotions are not modelled.
    """
    if review_days < 1:
        raise ValueError(f"review_days must be at least 1, not {review_days!r}")
    run = PlanningRun(spark, source, params)
    first_sales_date = run.tables.sales_dates.first or date.max
    sales_history = (
        measures.daily_sales(run.sales)
        .groupBy("sku_no")
        .agg(
            *named_exprs(
                sold=f"collect_list(struct(datediff(sales_date, {day(first_sales_date)}) AS day, day_qty AS qty))"
            )
        )
    )
    policies = run.with_measures(sales_history, run.stock, run.terms).selectExpr(
        "sku_no",
        "sold",
        "greatest(lead_time_days, 1) AS lead_days",
        "lead_days + target_days + safety_days AS cover_days",
        "greatest(supplier_moq, 1) AS pack_qty",
    )
    results = replay_stock(
        policies,
        (run.as_of - first_sales_date).days + 1,
        params.lookback_days,
        review_days,
    )
    return results.selectExpr(
        "*", f"{ratio('demand_qty - lost_qty', 'demand_qty')} AS fill_rate"
    )
