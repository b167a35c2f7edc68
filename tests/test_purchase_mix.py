"""Purchase mix optimisation satisfies all constraints and achieves near-optimal profit."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import compress, product

import numpy as np
import pytest

from stockwright import PlanParams
from stockwright.operators.allocation import allocate_packs
from stockwright.plans.purchase_mix import purchase_mix_optimisation
from stockwright.plans.purchasing import cash_constrained_ranking
from tests.support import collect_by_key, sale

LOTS = "lot INT, pool INT, capacity BIGINT, packs BIGINT, pack_qty BIGINT, pack_cost DECIMAL(28,2), pack_profit DOUBLE"


def optimal_profit(lots: list, cash: int) -> float:
    """Compute the exact optimal profit by dynamic programming over cash and pool capacity."""
    profit_by_cash = np.zeros(cash + 1)
    for pool, capacity in {(lot.pool, lot.capacity) for lot in lots}:
        dp = np.tile(profit_by_cash, (capacity + 1, 1))
        for lot in (lot for lot in lots if lot.pool == pool):
            qty, cost = lot.pack_qty, int(lot.pack_cost)
            for _ in range(lot.packs):
                dp[qty:, cost:] = np.maximum(
                    dp[qty:, cost:], dp[:-qty, :-cost] + lot.pack_profit
                )
        profit_by_cash = dp[-1]
    return profit_by_cash[-1]


@pytest.mark.parametrize("cash", [600, 2500, 9000])
def test_allocation_is_feasible_and_near_optimal(spark, cash):
    rng = random.Random(cash)
    capacities = [rng.randint(5, 120) for _ in range(10)]
    rows = []
    for lot_id in range(150):
        pool, qty = rng.choice([0, 0, 0, 0, *range(10)]), rng.choice([1, 1, 2, 5, 10])
        cost = Decimal(qty * rng.randint(1, 20))
        profit = qty * rng.uniform(0.5, 8)
        rows.append(
            (lot_id, pool, capacities[pool], rng.randint(1, 6), qty, cost, profit)
        )
    allocation = allocate_packs(
        spark.createDataFrame(rows, LOTS).selectExpr("*", "1 AS period"), Decimal(cash)
    )
    lots = allocation.lots.collect()

    assert len(lots) == len(rows) and all(0 <= lot.taken <= lot.packs for lot in lots)
    assert sum(lot.taken * lot.pack_cost for lot in lots) <= cash
    for pool, capacity in enumerate(capacities):
        assert (
            sum(lot.taken * lot.pack_qty for lot in lots if lot.pool == pool)
            <= capacity
        )
    assert sum(lot.taken * lot.pack_profit for lot in lots) >= 0.97 * optimal_profit(
        lots, cash
    )
    assert allocation.profit_bound >= optimal_profit(lots, cash)


def test_prefers_more_profitable_large_pack_over_greedy_choice(spark):
    rows = [
        (1, 1, None, 1, 1, Decimal(2), 4.0, 1),
        (2, 2, None, 1, 50, Decimal(100), 150.0, 1),
    ]
    allocation = allocate_packs(
        spark.createDataFrame(rows, f"{LOTS}, period INT"), Decimal(100)
    )
    assert {lot.lot: lot.taken for lot in allocation.lots.collect()} == {1: 0, 2: 1}


@pytest.mark.parametrize("seed", range(3))
def test_large_pack_allocation_is_near_brute_force_optimum(spark, seed):
    rng = random.Random(seed)
    rows = [
        (
            lot,
            lot % 2,
            20,
            1,
            rng.randint(1, 40),
            Decimal(cost),
            cost * rng.uniform(1, 2),
            rng.randint(1, 2),
        )
        for lot, cost in enumerate(rng.choices(range(1, 101), k=12))
    ]
    allocation = allocate_packs(
        spark.createDataFrame(rows, f"{LOTS}, period INT"), Decimal(100)
    )
    lots = allocation.lots.collect()

    def compute_profit(selection) -> float:
        selected_lots = list(compress(lots, selection))
        within_capacity = all(
            sum(
                lot.pack_qty
                for lot in selected_lots
                if lot.pool == pool and lot.period <= period
            )
            <= 20 * period
            for pool, period in product((0, 1), (1, 2))
        )
        return sum(lot.pack_profit for lot in selected_lots) * (
            within_capacity and sum(lot.pack_cost for lot in selected_lots) <= 100
        )

    max_profit = max(map(compute_profit, product((0, 1), repeat=len(lots))))
    assert (
        0.85 * max_profit
        <= compute_profit([lot.taken for lot in lots])
        <= max_profit
        <= allocation.profit_bound
    )


def test_order_exceeding_monthly_capacity_uses_earlier_idle_months(spark, make_tables):
    terms = dict(
        supplier_name="S",
        production_capacity=20,
        supplier_moq=50,
        purchase_qty=1,
        purchase_amount=2,
    )
    budgets = [
        (4, 130, "APPROVED"),
        (6, -30, "APPROVED"),
        (5, 9, "DRAFT"),
        (7, 9, "APPROVED"),
    ]
    tables = make_tables(
        sales_info=[sale("A", 60, platform_order_no="O1")],
        profit_info=[dict(sku_no="A", platform_order_no="O1", marketplace_profit=60)],
        sku_inventory_info=[dict(sku_no="A", saleable_qty=13 + 30 + 31)],
        purchase_order_info=[dict(terms, sku_no="A", production_cycle=3)],
        purchase_budget_info=[
            dict(
                budget_month=date(2026, month, 1),
                budget_amount=amount,
                budget_status=status,
            )
            for month, amount, status in budgets
        ],
    )
    (order,) = purchase_mix_optimisation(spark, tables, PlanParams(months=3)).collect()
    assert (order.month, order.order_qty, order.cash_limit) == (
        date(2026, 6, 1),
        50,
        100,
    )
    assert (order.make_from, order.order_by_date) == (
        date(2026, 4, 1),
        date(2026, 3, 29),
    )


def test_shared_capacity_prioritises_higher_margin(spark, make_tables):
    margins = {"rich": 5, "poor": 1, "loss": -1}
    terms = dict(
        supplier_name="S",
        production_capacity=50,
        supplier_moq=10,
        purchase_qty=1,
        purchase_amount=2,
    )
    tables = make_tables(
        sales_info=[sale(sku, 60, platform_order_no=sku) for sku in margins],
        profit_info=[
            dict(
                sku_no=sku, platform_order_no=sku, marketplace_profit=60 * margins[sku]
            )
            for sku in margins
        ],
        purchase_order_info=[
            dict(terms, sku_no=sku, production_cycle=3) for sku in margins
        ],
    )
    orders_by_sku = collect_by_key(
        purchase_mix_optimisation(
            spark, tables, PlanParams(months=1), cash_limit=Decimal(1000)
        ),
        "sku_no",
    )
    assert {
        sku: (row.month, row.wanted_qty, row.order_qty, row.expected_profit)
        for sku, row in orders_by_sku.items()
    } == {
        "rich": (date(2026, 4, 1), 40, 40, 200),
        "poor": (date(2026, 4, 1), 40, 10, 10),
        "loss": (date(2026, 4, 1), 40, 0, 0),
    }


def test_unit_cost_falls_back_to_cost_of_sales_without_stock_or_orders(
    spark, make_tables
):
    tables = make_tables(
        sales_info=[sale("A", 60, platform_order_no="O1")],
        profit_info=[
            dict(
                sku_no="A",
                platform_order_no="O1",
                marketplace_profit=60,
                purchase_cost_price=150,
            )
        ],
    )
    (order,) = purchase_mix_optimisation(
        spark, tables, PlanParams(months=1), cash_limit=Decimal(11)
    ).collect()
    assert (order.unit_cost, order.wanted_qty, order.order_qty) == (
        Decimal("2.50"),
        13,
        4,
    )


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_orders_respect_moq_capacity_and_cash_limit(spark, request, tables):
    orders = collect_by_key(
        purchase_mix_optimisation(spark, request.getfixturevalue(tables)),
        "sku_no",
        "month",
    ).values()
    cumulative_qty = Counter()
    for order in sorted(orders, key=lambda order: order.month):
        cumulative_qty[order.supplier_name] += order.order_qty
        assert (
            0 <= order.order_qty <= order.wanted_qty
            and order.order_qty % order.pack_qty == 0
        )
        assert order.capacity is None or cumulative_qty[
            order.supplier_name
        ] <= order.capacity * (order.month.month - 3)
        assert (order.expected_profit > 0) == (order.order_qty > 0)
    (cash_limit,) = {order.cash_limit for order in orders}
    assert (
        cash_limit * Decimal("0.9")
        < sum(order.order_cost for order in orders)
        <= cash_limit
    )


def test_missing_currency_budget_defaults_to_half_of_total_cost(spark, make_tables):
    skus = [
        dict(sku_no=f"{currency}{rank}", currency=currency, purchase_price=1)
        for currency in ("EUR", "USD")
        for rank in "1234"
    ]
    tables = make_tables(
        sku_info=skus, sales_info=[sale(sku["sku_no"], 60) for sku in skus]
    )
    ranking_df = cash_constrained_ranking(
        spark, tables, budgets={"EUR": Decimal(3 * 89)}
    )
    assert {row.sku_no for row in ranking_df.collect() if row.funded} == {
        "EUR1",
        "EUR2",
        "EUR3",
        "USD1",
        "USD2",
    }


def test_empty_tables_produce_no_orders(spark, empty):
    assert purchase_mix_optimisation(spark, empty).isEmpty()
