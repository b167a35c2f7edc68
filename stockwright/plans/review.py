"""Review checks that run on the recommendations before they become purchase orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import ratio
from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.functions.dates import day
from stockwright.operators import review
from stockwright.operators.masters import get_stock_grades
from stockwright.operators.measures import (
    FEE_COLUMNS,
    first_activity_dates,
    drop_null_keys,
)
from stockwright.operators.policy import MOQ_DRIVEN, URGENCY
from stockwright.operators.ranking import running_totals
from stockwright.params import DEFAULTS, PlanParams
from stockwright.plans.run import PlanningRun
from stockwright.sources.tables import Source
from stockwright.sources.workspace import materialize

_POSITIVE_SIGNALS = {
    "profitable_low_cover": """
        marketplace_profit > 0 AND sales_qty > 0 AND stock_position_qty * {lookback} < sales_qty * lead_time_days""",
    "promotion_ahead": "next_promotion_start_date IS NOT NULL",
    "late_logistics": "(delay_days > 0) IS TRUE",
}
_NEGATIVE_SIGNALS = {
    "aged_stock": "aged_90_qty > 0",
    "loss_making": "marketplace_profit < 0",
    "thin_demand": "order_count <= 1",
    "moq_driven": MOQ_DRIVEN,
}


def review_exception_flags(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Return one row per SKU and exception: no demand, suspect stock, aged stock, a loss or an inflated order."""
    return review.exception_flags(PlanningRun(spark, source, params).assessed)


def moq_inflation(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Return orders inflated by the minimum order quantity (MOQ), with the excess in units and days of sales."""
    excess_expr = "(recommended_qty - raw_replenishment_qty)"
    inflated_df = PlanningRun(spark, source, params).recommendations.filter(
        f"{excess_expr} > 0"
    )
    return inflated_df.select(
        "sku_no",
        "raw_replenishment_qty",
        "supplier_moq",
        "recommended_qty",
        *named_exprs(
            excess_qty=excess_expr,
            inflation_ratio=ratio("recommended_qty", "raw_replenishment_qty"),
            moq_driven=MOQ_DRIVEN,
            excess_days=ratio(f"{excess_expr} * {params.lookback_days}", "sales_qty"),
        ),
    )


def supplier_capacity_check(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Check each recommended order and its MOQ against the supplier's monthly production capacity."""
    orders_df = PlanningRun(spark, source, params).recommendations.filter(
        "recommended_qty > 0"
    )
    status_expr = """
        CASE
            WHEN production_capacity IS NULL THEN 'unknown'
            WHEN recommended_qty > production_capacity THEN 'over'
            ELSE 'within'
        END"""
    return orders_df.select(
        "sku_no",
        "recommended_qty",
        "supplier_moq",
        "production_capacity",
        *named_exprs(
            status=status_expr,
            shortfall_qty="greatest(recommended_qty, production_capacity) - production_capacity",
            moq_exceeds_capacity="(supplier_moq > production_capacity) IS TRUE",
        ),
    )


def inbound_heavy_stock(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Return SKUs whose cover relies on inbound stock: in-transit and on-order units exceed saleable units."""
    run = PlanningRun(spark, source, params)
    inbound_heavy_df = run.stock.selectExpr(
        "*", "in_transit_qty + po_qty AS inbound_qty"
    ).filter("inbound_qty > greatest(saleable_qty, 0)")
    return run.with_measures(inbound_heavy_df, run.demand).select(
        "sku_no",
        "saleable_qty",
        "inbound_qty",
        "sales_qty",
        *named_exprs(
            saleable_cover_days=ratio(
                f"saleable_qty * {params.lookback_days}", "sales_qty"
            ),
            total_cover_days=ratio(
                f"stock_position_qty * {params.lookback_days}", "sales_qty"
            ),
        ),
    )


def priority_adjustment_signals(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Return the signals that raise or lower each SKU's priority, and their net score."""
    return _score_skus(PlanningRun(spark, source, params)).select(
        "sku_no", "priority", *_POSITIVE_SIGNALS, *_NEGATIVE_SIGNALS, "score"
    )


def reviewed_order_queue(
    spark: SparkSession,
    source: Source,
    params: PlanParams = DEFAULTS,
    launch_days: int = 180,
) -> DataFrame:
    """Rank the SKUs to order now in a single purchasing queue, promoting strategic SKUs and launches.

    Grade A SKUs are strategic. A launch is a SKU in the SKU master with no sales or stock before the last
    ``launch_days`` days. Either flag, or a positive signal score, makes a SKU one level more urgent than
    its base priority; otherwise a negative score makes it one level less urgent.
    """
    run = PlanningRun(spark, source, params)
    grades_df = get_stock_grades(run.tables.skus).selectExpr("*", "true AS is_listed")
    launch_cutoff_expr = f"date_sub({day(run.as_of)}, {launch_days - 1:d})"
    orders_df = materialize(
        _score_skus(run)
        .filter(f"{review.ACTION} = 'order_now'")
        .join(grades_df, "sku_no", "left")
        .join(first_activity_dates(run.sales, run.tables.aging), "sku_no", "left")
        .selectExpr(
            "sku_no",
            "priority",
            "recommended_qty",
            "grade <=> 'A' AS strategic",
            f"is_listed IS TRUE AND (least(first_sold, first_stocked) < {launch_cutoff_expr}) IS NOT TRUE AS launch",
            "score",
            f"int({URGENCY}) + if(strategic OR launch OR score > 0, -1, int(score < 0)) AS urgency",
            "marketplace_profit",
        )
    )
    sort_keys = [
        "urgency",
        F.expr("strategic OR launch").desc(),
        F.desc("score"),
        F.desc("marketplace_profit"),
        "sku_no",
    ]
    return running_totals(orders_df, [], sort_keys, queue_rank="1").drop(
        "marketplace_profit"
    )


def loss_making_reorders(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Return SKUs recommended for reorder despite a recent loss, with their purchase cost and largest fee.

    Each profit row is counted once, regardless of how many sales lines it joins to.
    """
    run = PlanningRun(spark, source, params)
    losses_df = run.earnings.filter("marketplace_profit < 0").selectExpr(
        "*", f"greatest({', '.join(FEE_COLUMNS)}) AS largest_fee_amount"
    )
    when_clauses = " ".join(f"WHEN {fee} THEN '{fee}'" for fee in FEE_COLUMNS)
    orders_df = run.recommendations.filter("recommended_qty > 0").select(
        "sku_no", "recommended_qty"
    )
    return orders_df.join(losses_df, "sku_no").selectExpr(
        "sku_no",
        "recommended_qty",
        "net_sales_amount",
        "marketplace_profit",
        "purchase_cost",
        f"CASE largest_fee_amount {when_clauses} END AS largest_fee",
        "largest_fee_amount",
    )


def _score_skus(run: PlanningRun) -> DataFrame:
    delays_df = (
        drop_null_keys(run.tables.shipments, "sku_no")
        .groupBy("sku_no")
        .agg(*sum_columns("delay_days"))
    )
    signal_exprs = {
        name: condition.format(lookback=run.params.lookback_days)
        for name, condition in (_POSITIVE_SIGNALS | _NEGATIVE_SIGNALS).items()
    }
    score_expr = " + ".join(f"int({name})" for name in _POSITIVE_SIGNALS) + "".join(
        f" - int({name})" for name in _NEGATIVE_SIGNALS
    )
    return (
        run.assessed.join(delays_df, "sku_no", "left")
        .select("*", *named_exprs(**signal_exprs))
        .select("*", *named_exprs(score=score_expr))
    )
