"""Tests comparing the policy backtest with a day-by-day reference simulation of each SKU."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction

import pytest

from stockwright.definitions import build_definition_query
from stockwright.plans.backtest import replenishment_policy_backtest
from tests.support import assert_same_rows, query, sale


def reference_replay(
    sales: Counter,
    days: list,
    lead_days: int,
    target_days: int,
    safety_days: int,
    moq: int,
) -> tuple:
    def order_up_to_level(day_index: int) -> int:
        lookback_qty = sum(sales[day] for day in days[day_index - 59 : day_index + 1])
        return max(
            0,
            math.ceil(
                Fraction(lookback_qty * (lead_days + target_days + safety_days), 60)
            ),
        )

    stock = order_up_to_level(59)
    orders = {}
    closing_stock = []
    lost_sales = []
    for day_index, today in enumerate(days[60:], start=60):
        stock += orders.get(today, 0)
        fulfilled_qty = min(stock, max(0, sales[today]))
        stock -= fulfilled_qty
        lost_sales.append(max(0, sales[today]) - fulfilled_qty)
        closing_stock.append(stock)
        if (day_index - 59) % 7 == 0:
            shortfall = max(
                0,
                order_up_to_level(day_index)
                - stock
                - sum(qty for due, qty in orders.items() if due > today),
            )
            orders[today + timedelta(lead_days)] = math.ceil(shortfall / moq) * moq
    demand = sum(max(0, sales[day]) for day in days[60:])
    totals = demand, sum(lost_sales), sum(orders.values()), sum(map(bool, lost_sales))
    return (
        *totals,
        sum(closing_stock) / len(closing_stock),
        stock,
        1 - sum(lost_sales) / demand if demand else None,
    )


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_backtest_matches_reference_replay(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sales = defaultdict(Counter)
    ((start_date, end_date),) = query(
        data_dir, "SELECT min(sales_date), max(sales_date) FROM sales_info"
    )
    for sku_no, day, qty in query(
        data_dir, "SELECT sku_no, sales_date, sales_qty FROM sales_info"
    ):
        if sku_no is not None and day:
            sales[sku_no][day] += qty or 0
    days = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    policy_columns = "sku_no, greatest(lead_time_days, 1), target_days, safety_days, greatest(supplier_moq, 1)"
    policies = query(
        data_dir,
        f"SELECT {policy_columns} FROM ({build_definition_query('sku_replenishment')})",
    )
    expected = [
        (sku_no, *reference_replay(sales[sku_no], days, *policy))
        for sku_no, *policy in policies
        if sku_no in sales
    ]
    assert_same_rows(replenishment_policy_backtest(spark, data_dir).collect(), expected)


def test_returns_no_rows_when_history_does_not_exceed_lookback(
    spark, empty, make_tables
):
    for data_dir in (empty, make_tables(sales_info=[sale("A", 1), sale("A", 1, 59)])):
        assert replenishment_policy_backtest(spark, data_dir).collect() == []
