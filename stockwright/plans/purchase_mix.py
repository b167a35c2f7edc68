"""Purchase mix optimisation: maximise the profit of monthly orders under capacity and cash constraints."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import ceil_div, ratio, ceil_to_multiple
from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.functions.dates import day
from stockwright.operators import monthly, promotions
from stockwright.operators.allocation import allocate_packs
from stockwright.operators.joins import lookup_join
from stockwright.operators.masters import with_sourcing
from stockwright.operators.measures import drop_null_keys, supplier_capacities
from stockwright.params import DEFAULTS, PlanParams
from stockwright.plans.run import PlanningRun
from stockwright.sources.tables import Source
from stockwright.sources.workspace import materialize


def purchase_mix_optimisation(
    spark: SparkSession,
    source: Source,
    params: PlanParams = DEFAULTS,
    cash_limit: Decimal | None = None,
    tolerance: float = 0.002,
) -> DataFrame:
    """Return the required quantity and the optimised order quantity for each SKU and month that needs an order.

    Orders are multiples of the minimum order quantity. A supplier's orders share its monthly capacity and may be
    produced early in months with spare capacity; ``make_from`` is the month production must start. Total cost is
    capped at ``cash_limit``, in the reporting currency. It defaults to the approved budget for the planning
    months or, if there is none, half of the spend that capacity alone would allow.

    A unit earns the SKU's recent margin if it sells within the planning months. Demand before an order can
    arrive is treated as lost sales. SKUs without a positive margin or a known cost, and those with aged overstock,
    are listed but not ordered. ``profit_bound`` is an upper bound on total profit for any selection of these orders.
    The search stops when the relative gap to that bound is within ``tolerance`` or no improvement is found.
    """
    if cash_limit is not None and cash_limit < 0:
        raise ValueError(f"cash_limit must be 0 or more, not {cash_limit}")
    run = PlanningRun(spark, source, params)
    period = f"int(months_between(month, {day(run.months[0])})) + 1"
    requirements = materialize(
        _monthly_requirements(run).selectExpr("*", f"{period} AS period")
    )
    candidates = lookup_join(
        requirements,
        supplier_capacities(run.tables.purchases),
        ["supplier_name"],
        spread_by="sku_no",
    )
    allocation = allocate_packs(
        _split_into_lots(candidates),
        _approved_budget(run) if cash_limit is None else cash_limit,
        tolerance,
    )
    order_totals = allocation.lots.groupBy("lot.sku_no", "lot.month").agg(
        *sum_columns(
            order_qty="taken * pack_qty", expected_profit="taken * pack_profit"
        )
    )
    orders = candidates.join(order_totals, ["sku_no", "month"], "left").fillna(
        0, ["order_qty", "expected_profit"]
    )
    return _with_production_start(materialize(orders)).select(
        "sku_no",
        "month",
        "supplier_name",
        "capacity",
        "pack_qty",
        "unit_cost",
        "unit_margin",
        "wanted_qty",
        "order_qty",
        *named_exprs(
            order_cost="CAST(coalesce(order_qty * unit_cost, 0) AS DECIMAL(38,2))"
        ),
        "expected_profit",
        "make_from",
        *named_exprs(order_by_date="date_sub(make_from, int(lead_time_days))"),
        F.lit(allocation.cash_limit).cast("decimal(38,2)").alias("cash_limit"),
        F.lit(round(allocation.profit_bound, 2)).alias("profit_bound"),
    )


def _approved_budget(run: PlanningRun) -> Decimal | None:
    """Return the approved budget for the planning months, net of cuts, or None if no budget is approved."""
    in_horizon = (
        f"budget_month BETWEEN {day(run.months[0])} AND last_day({day(run.months[-1])})"
    )
    approved_budgets = run.tables.budgets.filter(
        f"budget_status = 'APPROVED' AND {in_horizon}"
    )
    total_budget = approved_budgets.selectExpr("sum(budget_amount)").first()[0]
    return total_budget and max(total_budget, Decimal(0))


def _with_production_start(orders: DataFrame) -> DataFrame:
    """Add ``make_from``, the latest month a supplier can start producing a month's orders and finish on time.

    The quantity to produce early is the maximum cumulative excess of orders over capacity from that month onward.
    """
    remaining_window = "OVER (PARTITION BY supplier_name ORDER BY period DESC)"
    start_offsets = (
        drop_null_keys(orders, "capacity")
        .groupBy("supplier_name", "capacity", "period")
        .agg(*sum_columns(due="order_qty"))
        .selectExpr("*", f"sum(due) {remaining_window} AS due_from_now")
        .selectExpr("*", "due_from_now + (period - 1) * capacity AS level")
        .selectExpr(
            "*", f"level - min(level - due + capacity) {remaining_window} AS made_ahead"
        )
        .selectExpr(
            "supplier_name",
            "period",
            f"int({ceil_div('made_ahead', 'capacity')}) AS months_ahead",
        )
    )
    make_from = "if(order_qty > 0, add_months(month, -greatest(months_ahead, 0)), NULL) AS make_from"
    return lookup_join(
        orders, start_offsets, ["supplier_name", "period"], spread_by="sku_no"
    ).selectExpr("*", make_from)


def _unit_economics(run: PlanningRun) -> DataFrame:
    """Return supplier, pack size, unit cost, unit margin and lead time plus average delay for each SKU with sales.

    SKU master prices are in mixed currencies, so unit cost comes from purchase history, falling back to inventory
    valuation and then to cost of goods sold. All three are in the reporting currency.
    """
    profit = run.earnings.select("sku_no", "marketplace_profit", "purchase_cost")
    delays = (
        drop_null_keys(run.tables.shipments, "sku_no")
        .groupBy("sku_no")
        .agg(*named_exprs(delay="ceil(avg(delay_days))"))
    )
    cost_sources = {
        "historical_purchase_amount": "historical_purchase_qty",
        "inventory_amount": "inventory_qty",
        "purchase_cost": "sales_qty",
    }
    unit_costs = ", ".join(
        ratio(f"if({amount} > 0, {amount}, NULL)", qty)
        for amount, qty in cost_sources.items()
    )
    active_skus = (
        run.recommendations.filter("sales_qty > 0")
        .join(profit, "sku_no", "left")
        .join(delays, "sku_no", "left")
    )
    return with_sourcing(active_skus, run.tables.skus).selectExpr(
        "sku_no",
        "supplier_name",
        "priority",
        "sales_qty",
        "stock_position_qty",
        "greatest(supplier_moq, 1) AS pack_qty",
        f"try_cast(coalesce({unit_costs}) AS DECIMAL(18,2)) AS unit_cost",
        f"{ratio('marketplace_profit', 'sales_qty')} AS unit_margin",
        "greatest(0, lead_time_days) + greatest(0, delay) AS lead_time_days",
    )


def _monthly_requirements(run: PlanningRun) -> DataFrame:
    """Return ``wanted_qty``, the monthly order that meets demand, and ``selling_qty``, the part sold within the horizon.

    Demand is counted from the arrival of an order placed on the planning date, so the first month may be partial.
    """
    as_of = day(run.as_of)
    lookback_days = run.params.lookback_days
    promo_demand = promotions.monthly_demand(run.tables.promotions, run.months).select(
        "sku_no", "month", "planned_qty"
    )
    month_window = "OVER (PARTITION BY sku_no ORDER BY month)"
    stock_at_arrival = f"greatest(0, stock_position_qty - sales_qty * lead_time_days / {lookback_days})"
    cumulative_demand = f"sales_qty * days_served / {lookback_days} + sum(greatest(0, planned_qty)) {month_window}"
    return (
        monthly.expand_by_month(_unit_economics(run), run.months)
        .selectExpr(
            "*", f"datediff(last_day(month), {as_of}) - lead_time_days AS days_served"
        )
        .filter("days_served > 0")
        .join(promo_demand, ["sku_no", "month"], "left")
        .selectExpr(
            "*",
            f"greatest(0, ceil(round({cumulative_demand} - {stock_at_arrival}, 6))) AS short_qty",
        )
        .selectExpr("*", f"{ceil_to_multiple('short_qty', 'pack_qty')} AS ordered")
        .selectExpr(
            "*",
            f"ordered - lag(ordered, 1, 0) {month_window} AS wanted_qty",
            "greatest(0, ordered - max(short_qty) OVER (PARTITION BY sku_no)) AS unsold_qty",
        )
        .filter("wanted_qty > 0")
        .selectExpr(
            "* EXCEPT (days_served, short_qty, ordered, unsold_qty)",
            "wanted_qty - unsold_qty AS selling_qty",
        )
    )


def _split_into_lots(requirements: DataFrame) -> DataFrame:
    """Split each eligible order into up to two lots: the fully sold packs and a final, partially sold pack."""
    stack_expr = """stack(
        2,
        1, selling_qty div pack_qty, pack_qty,
        2, least(1L, selling_qty % pack_qty), selling_qty % pack_qty
    ) AS (part, packs, sold_per_pack)"""
    return (
        requirements.filter(
            "unit_margin > 0 AND unit_cost > 0 AND priority <> 'overstock_aging'"
        )
        .selectExpr("*", stack_expr)
        .filter("packs > 0")
        .selectExpr(
            "struct(month, sku_no, part) AS lot",
            "struct(supplier_name) AS pool",
            "period",
            "capacity",
            "packs",
            "pack_qty",
            "CAST(pack_qty * unit_cost AS DECIMAL(28,2)) AS pack_cost",
            "sold_per_pack * unit_margin AS pack_profit",
        )
    )
