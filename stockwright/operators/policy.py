"""Replenishment policy: recommended order quantity and priority for each SKU."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockwright.functions.arithmetic import ceil_div, ratio, ceil_to_multiple
from stockwright.params import PlanParams

# Priority labels in report sort order, from most to least urgent.
PRIORITIES = (
    "stockout",
    "critical_before_lead_time",
    "below_safety",
    "replenish",
    "overstock_aging",
    "no_recent_sales",
    "no_signal",
    "healthy",
)
URGENCY = f"array_position(array{PRIORITIES}, priority)"
MOQ_DRIVEN = (
    "(raw_replenishment_qty > 0 AND recommended_qty >= 2 * raw_replenishment_qty)"
)
# The columns that ``recommend`` adds.
RECOMMENDATION_COLUMNS = (
    "demand_days",
    "raw_replenishment_qty",
    "coverage_days",
    "recommended_qty",
    "priority",
)

_ZERO_FILL_COLUMNS = (
    "sales_qty",
    "sales_amount",
    "order_count",
    "inventory_qty",
    "saleable_qty",
    "unsellable_qty",
    "in_transit_qty",
    "po_qty",
    "inventory_amount",
    "stock_position_qty",
    "supplier_moq",
    "promo_planned_qty",
    "aged_90_qty",
    "aged_120_qty",
    "aged_365_qty",
    "net_sales_amount",
    "gross_profit_amount",
    "marketplace_profit",
)


def with_measures(df: DataFrame, *measures: DataFrame, params: PlanParams) -> DataFrame:
    """Left-join per-SKU measures to ``df`` and fill nulls with defaults.

    Quantities and amounts default to 0. Policy days fall back to the defaults in ``params`` and are
    renamed to ``lead_time_days``, ``target_days`` and ``safety_days``.
    """
    for measure in measures:
        # The measures are already co-partitioned, so broadcasting a small one would only add a job.
        df = df.join(measure.hint("merge"), "sku_no", "left")
    fill_exprs = {
        **{name: f"coalesce({name}, 0) AS {name}" for name in _ZERO_FILL_COLUMNS},
        "production_cycle": f"coalesce(production_cycle, {params.lead_time_days}) AS lead_time_days",
        "target_stock_days": f"coalesce(target_stock_days, {params.target_days}) AS target_days",
        "safe_stock_days": f"coalesce(safe_stock_days, {params.safety_days}) AS safety_days",
        "max_stock_days": f"coalesce(max_stock_days, {params.horizon_days}) AS max_stock_days",
    }
    return df.selectExpr(*[fill_exprs.get(name, name) for name in df.columns])


def recommend(df: DataFrame, lookback: int | str) -> DataFrame:
    """Add coverage days, order quantity and priority to rows with ``sales_qty`` and the supply measures.

    Target stock is the demand over the lead time, target days and safety days, plus planned promotion
    units. The order quantity is the shortfall of the stock position against that target, rounded up to
    a multiple of the supplier's minimum order quantity (MOQ).

    ``lookback`` is the length in days of the ``sales_qty`` window, as an integer or a SQL expression.
    Both sides of each comparison are multiplied by it to avoid rounding the daily sales rate.
    """
    scaled_position = f"stock_position_qty * {lookback}"
    scaled_shortfall = f"sales_qty * demand_days + (promo_planned_qty - stock_position_qty) * {lookback}"
    # Evaluation order differs from urgency order: overstock_aging takes precedence over replenish.
    priority = f"""
        CASE
            WHEN sales_qty > 0 AND saleable_qty <= 0 THEN 'stockout'
            WHEN sales_qty > 0 AND {scaled_position} < sales_qty * lead_time_days
                THEN 'critical_before_lead_time'
            WHEN sales_qty > 0 AND {scaled_position} < sales_qty * (lead_time_days + safety_days)
                THEN 'below_safety'
            WHEN sales_qty > 0 AND {scaled_position} > sales_qty * max_stock_days AND aged_365_qty > 0
                THEN 'overstock_aging'
            WHEN raw_replenishment_qty > 0 THEN 'replenish'
            WHEN sales_qty = 0 THEN if(inventory_qty > 0, 'no_recent_sales', 'no_signal')
            ELSE 'healthy'
        END"""
    return (
        df.selectExpr("*", "lead_time_days + target_days + safety_days AS demand_days")
        .selectExpr(
            "*",
            f"greatest(0, {ceil_div(scaled_shortfall, lookback)}) AS raw_replenishment_qty",
        )
        .selectExpr(
            "*",
            f"{ratio(scaled_position, 'sales_qty')} AS coverage_days",
            f"{ceil_to_multiple('raw_replenishment_qty', 'supplier_moq')} AS recommended_qty",
            f"{priority} AS priority",
        )
    )
