"""Sales, profit and purchases by market and sales group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import ceil_div, ratio, ceil_to_multiple
from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.functions.dates import day
from stockwright.operators.joins import split_hot_keys
from stockwright.operators.masters import with_sales_group
from stockwright.operators.measures import PROFIT_AMOUNTS, drop_null_keys
from stockwright.operators.monthly import allocate_proportionally
from stockwright.params import DEFAULTS, MarketPolicy, PlanParams
from stockwright.plans.run import PlanningRun
from stockwright.sources.tables import Source, open_tables

MARKET_POLICIES = (
    MarketPolicy("Zelvo", "US", target_days=60, safety_days=21),
    MarketPolicy(None, "JP", target_days=30, safety_days=21),
    MarketPolicy("Webshop", None, target_days=30, safety_days=7),
)


def market_policy_purchase_plan(
    spark: SparkSession,
    source: Source,
    params: PlanParams = DEFAULTS,
    policies: Sequence[MarketPolicy] = MARKET_POLICIES,
) -> DataFrame:
    """Compute one consolidated order per SKU with sales and allocate it across markets in proportion to need.

    Each market takes its target and safety days from the first match in ``policies``, falling back to the SKU's
    own values. Stock, promotions and the supplier's minimum order quantity (MOQ) are applied once per SKU.
    """
    run = PlanningRun(spark, source, params)
    lookback_days = params.lookback_days
    sku_window = "OVER (PARTITION BY sku_no)"
    shortfall = f"sku_need + (promo_planned_qty - stock_position_qty) * {lookback_days}"
    order_qty_expr = ceil_to_multiple(
        f"greatest(0, {ceil_div(shortfall, lookback_days)})", "supplier_moq"
    )
    market_sales = (
        drop_null_keys(run.recent_sales, "sku_no")
        .groupBy("sku_no", "marketplace", "country")
        .agg(*sum_columns("sales_qty"))
    )
    orders = (
        run.with_measures(market_sales, run.stock, run.terms, run.promotions)
        .withColumns(
            {
                name: _resolve_policy_days(policies, name)
                for name in ("target_days", "safety_days")
            }
        )
        .selectExpr(
            "*", "sales_qty * (lead_time_days + target_days + safety_days) AS need"
        )
        .selectExpr(
            "*",
            f"sum(need) {sku_window} AS sku_need",
            f"sum(sales_qty) {sku_window} AS sku_sales_qty",
        )
        .filter("sku_sales_qty > 0")
        .selectExpr("*", f"{order_qty_expr} AS sku_order_qty")
    )
    allocated = allocate_proportionally(
        orders,
        "sku_order_qty",
        "greatest(need, 0)",
        "marketplace, country",
        "order_qty",
    )
    return allocated.select(
        *market_sales.columns,
        "target_days",
        "safety_days",
        "sku_order_qty",
        "order_qty",
    )


def profit_by_market(spark: SparkSession, source: Source) -> DataFrame:
    """Return profit and margin per SKU, marketplace and country, ranking each SKU's markets by profit.

    A distinct count shuffles by order number and then shuffles the partial aggregates again, which is only worthwhile
    for hot keys. Other SKUs are partitioned by SKU and market, and the last order's dense rank gives the order count.
    """
    group_keys = ("sku_no", "marketplace", "country")

    def aggregate_profit(df: DataFrame, order_count_expr: str) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            *named_exprs(profit_rows="count(*)", order_count=order_count_expr),
            *sum_columns("sales_income_gmv", *PROFIT_AMOUNTS),
        )

    regular_rows, hot_rows = split_hot_keys(
        drop_null_keys(open_tables(spark, source).profit, "sku_no"), ["sku_no"]
    )
    order_window = f"OVER (PARTITION BY {', '.join(group_keys)} ORDER BY platform_order_no NULLS LAST)"
    ranked = regular_rows.selectExpr(
        "*", f"bigint(dense_rank() {order_window}) AS order_rank"
    )
    # max_by on a string column uses sort-based aggregation, so it reuses the window's sort and needs no hash table.
    return (
        aggregate_profit(ranked, "coalesce(max_by(order_rank, platform_order_no), 0)")
        .unionByName(aggregate_profit(hot_rows, "count(DISTINCT platform_order_no)"))
        .select(
            "*",
            *named_exprs(
                margin=ratio("marketplace_profit", "net_sales_amount"),
                market_rank="rank() OVER (PARTITION BY sku_no ORDER BY marketplace_profit DESC)",
            ),
        )
    )


def weekly_review_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return weekly demand per sales group with prior-week and prior-year quantities, zero-filling missing weeks."""
    run = PlanningRun(spark, source)
    first_week, last_week = (
        f"trunc({day(bound or run.as_of)}, 'week')" for bound in run.tables.sales_dates
    )
    week_window = "OVER (PARTITION BY sales_group ORDER BY week_start)"
    metrics = ("sales_qty", "order_count", "active_skus")
    # Fill gaps: each week with sales generates the missing weeks after it; a group's first also generates those before.
    start_offset = f"if(lag(week_start) {week_window} IS NULL, datediff({first_week}, week_start), 0)"
    end_offset = f"datediff(coalesce(date_sub(lead(week_start) {week_window}, 7), {last_week}), week_start)"
    return (
        with_sales_group(drop_null_keys(run.sales, "sales_date"), run.tables.stores)
        .groupBy("sales_group", *named_exprs(week_start="trunc(sales_date, 'week')"))
        .agg(
            *sum_columns("sales_qty"),
            *named_exprs(
                order_count="count(DISTINCT platform_order_no)",
                active_skus="count(DISTINCT sku_no)",
            ),
        )
        .selectExpr("*", f"sequence({start_offset}, {end_offset}, 7) AS shifts")
        .selectExpr("*", "explode(shifts) AS shift")
        .selectExpr(
            "sales_group",
            "date_add(week_start, shift) AS week_start",
            *[f"if(shift = 0, {metric}, 0) AS {metric}" for metric in metrics],
        )
        .selectExpr(
            "*",
            f"lag(sales_qty, 1) {week_window} AS previous_week_qty",
            f"lag(sales_qty, 52) {week_window} AS previous_year_qty",
        )
    )


def _resolve_policy_days(policies: Sequence[MarketPolicy], days_col: str) -> Column:
    def matches(column: str, value: str | None) -> Column:
        return F.lit(True) if value is None else F.col(column) == value

    overrides = [
        F.when(
            matches("marketplace", policy.marketplace)
            & matches("country", policy.country),
            getattr(policy, days_col),
        )
        for policy in policies
    ]
    return F.coalesce(*overrides, days_col)
