"""Convert recommendations into purchase orders under capacity and cash constraints."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import (
    ceil_div,
    floor_to_multiple,
    ceil_to_multiple,
)
from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.functions.dates import date_array, day, days_in_month
from stockwright.operators.joins import lookup_join
from stockwright.operators.masters import with_sourcing
from stockwright.operators.measures import drop_null_keys, supplier_capacities
from stockwright.operators.policy import URGENCY
from stockwright.operators.ranking import running_totals
from stockwright.operators.review import ACTION
from stockwright.params import DEFAULTS, PlanParams
from stockwright.plans.run import PlanningRun
from stockwright.sources.sinks import write_csv
from stockwright.sources.tables import Source
from stockwright.sources.workspace import materialize, output_folder

log = logging.getLogger(__name__)

_ORDER_COST = "CAST(recommended_qty * purchase_price AS DECIMAL(38,2))"


def capacity_constrained_ranking(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Rank each supplier's recommended orders by urgency and profit, and flag those within its capacity."""
    run = PlanningRun(spark, source, params)
    orders = _ranking_input(run, "supplier_name IS NOT NULL", "supplier_name")
    ranked = running_totals(
        orders,
        ["supplier_name"],
        _ranking_order(),
        supplier_rank="1",
        cumulative_qty="recommended_qty",
    )
    capacities = supplier_capacities(run.tables.purchases)
    return lookup_join(
        ranked, capacities, ["supplier_name"], spread_by="sku_no"
    ).selectExpr(
        "sku_no",
        "supplier_name",
        "supplier_rank",
        "recommended_qty",
        "cumulative_qty",
        "capacity",
        "(cumulative_qty > capacity) IS NOT TRUE AS within_capacity",
    )


def cash_constrained_ranking(
    spark: SparkSession,
    source: Source,
    params: PlanParams = DEFAULTS,
    budgets: Mapping[str, Decimal] | None = None,
) -> DataFrame:
    """Rank each currency's priced orders by urgency and profit, and flag those within its budget.

    For a currency missing from ``budgets``, the budget defaults to half of its total order cost.
    """
    run = PlanningRun(spark, source, params)
    is_priced = "purchase_price > 0 AND currency IS NOT NULL"
    orders = _ranking_input(run, is_priced, "currency", f"{_ORDER_COST} AS order_cost")
    ranked = running_totals(
        orders,
        ["currency"],
        _ranking_order(),
        spend_rank="1",
        cumulative_cost="order_cost",
    )
    total_costs = orders.groupBy("currency").agg(*sum_columns(full_cost="order_cost"))
    is_funded = F.expr("cumulative_cost <= full_cost - cumulative_cost")
    for currency, budget in (budgets or {}).items():
        is_funded = F.when(
            F.col("currency") == currency, F.col("cumulative_cost") <= budget
        ).otherwise(is_funded)
    return lookup_join(
        ranked, total_costs, ["currency"], "inner", spread_by="sku_no"
    ).select(
        "sku_no",
        "currency",
        "spend_rank",
        "recommended_qty",
        "order_cost",
        "cumulative_cost",
        is_funded.alias("funded"),
    )


def scarce_capacity_fair_share(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Allocate each supplier's capacity across its SKUs using max-min fairness (water-filling).

    The smallest requirements are met in full and the rest is split evenly; the highest such share is the per-SKU cap.
    The cap is computed from a histogram of requirements to avoid sorting a large supplier's SKUs in one task.
    """
    run = PlanningRun(spark, source, params)
    requirements = materialize(
        with_sourcing(
            run.recommendations.filter("recommended_qty > 0"), run.tables.skus
        )
        .filter("supplier_name IS NOT NULL")
        .selectExpr("sku_no", "supplier_name", "raw_replenishment_qty AS need_qty")
    )
    preceding_window = "OVER (PARTITION BY supplier_name ORDER BY need_qty ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    remaining_window = "OVER (PARTITION BY supplier_name ORDER BY need_qty DESC ROWS UNBOUNDED PRECEDING)"
    even_share = f"(capacity - coalesce(sum(skus * need_qty) {preceding_window}, 0)) / sum(skus) {remaining_window}"
    share_levels = (
        requirements.groupBy("supplier_name", "need_qty")
        .agg(*named_exprs(skus="count(*)"))
        .join(
            drop_null_keys(supplier_capacities(run.tables.purchases), "capacity"),
            "supplier_name",
        )
        .selectExpr("*", f"{even_share} AS even_share")
        .groupBy("supplier_name")
        .agg(
            *named_exprs(
                share_level="if(sum(skus * need_qty) > max(capacity), max(even_share), NULL)"
            )
        )
    )
    return lookup_join(
        requirements, share_levels, ["supplier_name"], "inner", spread_by="sku_no"
    ).selectExpr(
        "sku_no",
        "supplier_name",
        "need_qty",
        "least(double(need_qty), share_level) AS granted_qty",
        "share_level",
    )


def purchase_execution_list(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    params: PlanParams = DEFAULTS,
) -> DataFrame:
    """Write draft order lines for the SKUs to order now as CSV, and return totals per supplier and currency."""
    run = PlanningRun(spark, source, params)
    order_lines = materialize(
        with_sourcing(
            run.recommendations.filter(f"{ACTION} = 'order_now'"), run.tables.skus
        ).selectExpr(
            "supplier_name",
            "currency",
            "sku_no",
            "priority",
            "recommended_qty AS order_qty",
            "purchase_price",
            f"if(purchase_price > 0, {_ORDER_COST}, NULL) AS order_cost",
            f"date_add({day(run.as_of)}, int(lead_time_days)) AS ready_date",
        )
    )
    sorted_lines = order_lines.orderBy("supplier_name", "currency", "sku_no")
    log.info(
        "draft orders: %s",
        write_csv(
            sorted_lines, output_folder(spark, output_dir, "orders"), "draft_orders"
        ),
    )
    return order_lines.groupBy("supplier_name", "currency").agg(
        *named_exprs(
            sku_count="count(*)",
            urgent_skus="count_if(priority IN ('stockout', 'critical_before_lead_time'))",
        ),
        *sum_columns("order_qty", "order_cost"),
        *named_exprs(
            unpriced_skus="count_if(order_cost IS NULL)", ready_date="max(ready_date)"
        ),
    )


def capacity_limited_roll_forward(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Project monthly stock and lost sales for each SKU with sales, capping orders at its production capacity.

    Each month depends on the previous one, so balances are accumulated in an array per SKU, then exploded by month.
    """
    run = PlanningRun(spark, source, params)
    months = date_array(run.months)

    def build_demand_expr(month: str) -> str:
        return ceil_div(f"sales_qty * {days_in_month(month)}", params.lookback_days)

    def build_order_expr(opening_qty: str, demand_qty: str) -> str:
        required_qty = ceil_to_multiple(
            f"greatest(0, {demand_qty} + buffer_qty - {opening_qty})", "supplier_moq"
        )
        return f"least({required_qty}, order_limit)"

    opening_qty = "element_at(stocks, -1)"
    demand_qty = build_demand_expr("next_month")
    stock_balances = f"""aggregate(
        {months},
        array_append(CAST(array() AS ARRAY<BIGINT>), greatest(0, stock_position_qty)),
        (stocks, next_month) -> array_append(stocks, greatest(0, {opening_qty} + {build_order_expr(opening_qty, demand_qty)} - {demand_qty}))
    )"""
    return (
        run.with_measures(run.demand.filter("sales_qty > 0"), run.stock, run.terms)
        .selectExpr(
            "*",
            f"{ceil_div('sales_qty * safety_days', params.lookback_days)} AS buffer_qty",
            f"{floor_to_multiple('production_capacity', 'supplier_moq')} AS order_limit",
        )
        .selectExpr("*", f"{stock_balances} AS stocks")
        .selectExpr("*", f"posexplode({months}) AS (step, month)")
        .selectExpr(
            "*",
            "stocks[step] AS opening_qty",
            f"{build_demand_expr('month')} AS demand_qty",
        )
        .selectExpr(
            "*", f"{build_order_expr('opening_qty', 'demand_qty')} AS order_qty"
        )
        .selectExpr(
            "sku_no",
            "month",
            "opening_qty",
            "demand_qty",
            "order_qty",
            "greatest(0, demand_qty - opening_qty - order_qty) AS lost_qty",
            "stocks[step + 1] AS closing_qty",
        )
    )


def _ranking_input(run: PlanningRun, condition: str, *columns: str) -> DataFrame:
    orders = with_sourcing(
        run.assessed.filter("recommended_qty > 0"), run.tables.skus
    ).filter(condition)
    return materialize(
        orders.selectExpr(
            "sku_no",
            "recommended_qty",
            f"{URGENCY} AS urgency",
            "marketplace_profit",
            *columns,
        )
    )


def _ranking_order() -> list[Column]:
    return [F.col("urgency"), F.desc("marketplace_profit"), F.col("sku_no")]
