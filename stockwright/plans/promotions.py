"""Promotion plan validation, monthly promotional demand and measured sales uplift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.arithmetic import ratio
from stockwright.functions.columns import named_exprs
from stockwright.functions.dates import day
from stockwright.operators import promotions
from stockwright.operators.joins import lookup_join
from stockwright.operators.masters import get_known_skus
from stockwright.operators.promotions import END, DURATION_DAYS, START, IS_VALID
from stockwright.params import DEFAULTS, PlanParams
from stockwright.plans.run import PlanningRun
from stockwright.sources.tables import Source


def promotion_validity(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Return each promotion's status on the planning date, whether its SKU is known, and its overlap count."""
    run = PlanningRun(spark, source, params)
    plans = run.tables.promotions
    as_of = day(run.as_of)
    status = f"""
        CASE
            WHEN {IS_VALID} IS NOT TRUE THEN 'invalid'
            WHEN {END} < {as_of} THEN 'expired'
            WHEN {START} <= {as_of} THEN 'active'
            WHEN {START} <= date_add({as_of}, {params.horizon_days}) THEN 'upcoming'
            ELSE 'beyond_horizon'
        END"""
    return (
        lookup_join(
            plans,
            get_known_skus(run.tables.skus).selectExpr("sku_no", "true AS listed"),
            ["sku_no"],
        )
        .join(promotions.overlap_counts(plans), "id", "left")
        .select(
            "id",
            "sku_no",
            *named_exprs(
                status=status,
                sku_known="listed IS TRUE",
                overlap_count="coalesce(overlap_count, 0)",
                increment_gap="plan_discount_count - estimated_increment",
            ),
        )
    )


def promotion_monthly_demand(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Return planned promotion units and promotion days per SKU and planning month."""
    run = PlanningRun(spark, source, params)
    return promotions.monthly_demand(run.tables.promotions, run.months)


def promotion_measured_uplift(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Measure each completed promotion's uplift over the SKU's non-promotion days in the preceding lookback window."""
    run = PlanningRun(spark, source, params)
    plans = run.tables.promotions
    promo_sales = promotions.promotion_sales(
        plans, run.sales, run.as_of, params.lookback_days
    )
    return (
        plans.filter(f"{END} <= {day(run.as_of)}")
        .join(promo_sales, "id")
        .selectExpr(
            "id",
            "sku_no",
            "plan_discount_count",
            "promo_qty",
            "baseline_days",
            "baseline_qty",
            f"{ratio(f'baseline_qty * {DURATION_DAYS}', 'baseline_days')} AS expected_qty",
        )
        .selectExpr("*", f"{ratio('promo_qty', 'expected_qty')} AS lift")
    )
