"""Promotion demand prediction from the planned and actual sales of past promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.arithmetic import ratio
from stockwright.functions.columns import named_exprs
from stockwright.functions.dates import day
from stockwright.learning.regression import TOLERANCE, fit_median_regression
from stockwright.operators.promotions import END, DURATION_DAYS, START, promotion_sales
from stockwright.params import DEFAULTS, PlanParams
from stockwright.plans.run import PlanningRun
from stockwright.sources.tables import Source
from stockwright.sources.workspace import materialize

_FEATURES = ("normal_qty", "planned_qty", "hoped_extra_qty")


def learned_promotion_demand(
    spark: SparkSession,
    source: Source,
    params: PlanParams = DEFAULTS,
    held_out_days: int = 180,
    days_before: int = 90,
    min_normal_days: int = 7,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Predict unit sales for recent and future promotions, training on those that ended before the holdout period.

    Features are the planner's quantity and uplift estimates, and the SKU's baseline sales on non-promotion days
    in the ``days_before`` days before the start. A SKU with fewer than ``min_normal_days`` such days is treated as
    always on promotion and forecast at its historical run rate; pass 0 to use the model for these SKUs too.
    ``actual_qty`` is null until the promotion has ended.
    """
    run = PlanningRun(spark, source, params)
    plans = run.tables.promotions
    cutoff = f"date_sub({day(run.as_of)}, {held_out_days - 1:d})"
    normal_qty = (
        f"greatest(0, {ratio(f'baseline_qty * {DURATION_DAYS}', 'baseline_days')})"
    )
    run_rate_qty = f"if(baseline_days < {min_normal_days:d}, earlier_qty * {DURATION_DAYS} / {days_before:d}, NULL)"
    # Impute a missing planner estimate from the other one; if both are missing, assume that sales double.
    planned_qty = "greatest(0, coalesce(plan_discount_count, normal_qty + estimated_increment, 2 * normal_qty))"
    samples = materialize(
        plans.join(promotion_sales(plans, run.sales, run.as_of, days_before), "id")
        .select("*", *named_exprs(normal_qty=normal_qty))
        .select("*", *named_exprs(planned_qty=planned_qty))
        .select(
            "*",
            *named_exprs(
                hoped_extra_qty="greatest(0, coalesce(estimated_increment, planned_qty / 2))"
            ),
        )
        .select(
            "id",
            "sku_no",
            START,
            END,
            "promo_qty",
            *_FEATURES,
            *named_exprs(ongoing_qty=run_rate_qty),
        )
    )
    train_df = samples.filter(f"{END} < {cutoff} AND ongoing_qty IS NULL")
    prediction = fit_median_regression(
        train_df, _FEATURES, "promo_qty", "((normal_qty + planned_qty) / 2)", tolerance
    )
    return samples.filter(f"{START} >= {cutoff}").select(
        "id",
        "sku_no",
        *named_exprs(
            actual_qty=f"if({END} <= {day(run.as_of)}, promo_qty, NULL)",
            predicted_qty=f"greatest(0D, coalesce(ongoing_qty, {prediction}))",
        ),
    )
