"""Tests for the replenishment policy against hand-calculated results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from stockwright import PlanParams
from stockwright.plans import measures
from stockwright.plans.replenishment import sku_replenishment
from tests.support import TODAY, collect_by_key, days_ago, promotion, sale, write_tables

# Per SKU: inputs, then expected coverage days, raw quantity, recommended quantity and priority with default parameters.
CASES = {
    "nothing saleable": (
        dict(sold=60, on_hand=10, saleable=0, in_transit=5),
        5.0,
        84,
        84,
        "stockout",
    ),
    "rounded up to the minimum": (
        dict(sold=60, on_hand=20, moq=50),
        20.0,
        69,
        100,
        "critical_before_lead_time",
    ),
    "inside the safety days": (dict(sold=60, on_hand=40), 40.0, 49, 49, "below_safety"),
    "exactly the lead time": (dict(sold=60, on_hand=30), 30.0, 59, 59, "below_safety"),
    "exactly lead time and safety": (
        dict(sold=60, on_hand=44),
        44.0,
        45,
        45,
        "replenish",
    ),
    "need is a whole minimum": (
        dict(sold=60, on_hand=40, in_transit=5, ordered=4, moq=40),
        49.0,
        40,
        40,
        "replenish",
    ),
    "aged overstock": (
        dict(sold=60, on_hand=100, aged=5),
        100.0,
        0,
        0,
        "overstock_aging",
    ),
    "aged overstock, promoted": (
        dict(sold=60, on_hand=100, aged=5, promo=50),
        100.0,
        39,
        39,
        "overstock_aging",
    ),
    "exactly the maximum": (dict(sold=60, on_hand=89, aged=5), 89.0, 0, 0, "healthy"),
    "no need, so no minimum": (
        dict(sold=60, on_hand=95, moq=500),
        95.0,
        0,
        0,
        "healthy",
    ),
    "stock without sales": (dict(on_hand=10), None, 0, 0, "no_recent_sales"),
    "promotion without sales": (dict(on_hand=10, promo=50), None, 40, 40, "replenish"),
    "nothing at all": (dict(), None, 0, 0, "no_signal"),
    "net returns": (dict(sold=-6, on_hand=10), None, 0, 0, "healthy"),
    "net returns, promoted": (
        dict(sold=-6, on_hand=10, promo=50),
        None,
        32,
        32,
        "replenish",
    ),
    "62 * 90 / 60 is exactly 93": (dict(sold=62, target=46), 0.0, 93, 93, "stockout"),
}


def source_rows(
    sku,
    sold=0,
    on_hand=0,
    saleable=None,
    in_transit=0,
    ordered=0,
    moq=0,
    promo=0,
    aged=0,
    target=0,
):
    stock = dict(
        inventory_qty=on_hand,
        in_transit_qty=in_transit,
        po_qty=ordered,
        target_stock_days=target,
    )
    return {
        "sales_info": sale(sku, sold),
        "sku_inventory_info": dict(
            stock, sku_no=sku, saleable_qty=on_hand if saleable is None else saleable
        ),
        "purchase_order_info": dict(sku_no=sku, supplier_moq=moq),
        "sku_promotion_info": promotion(sku, 0, 0, promo),
        "inventory_aging_snapshot_info": dict(
            sku_no=sku, snapshot_date=TODAY, up_365_qty=aged
        ),
    }


@pytest.fixture(scope="module")
def decided(spark, tmp_path_factory):
    sku_rows = [source_rows(name, **inputs) for name, (inputs, *_) in CASES.items()]
    tables = {table: [rows[table] for rows in sku_rows] for table in sku_rows[0]}
    return collect_by_key(
        sku_replenishment(
            spark, write_tables(tmp_path_factory.mktemp("cases"), **tables)
        ),
        "sku_no",
    )


@pytest.mark.parametrize("name", CASES)
def test_coverage_quantity_and_priority(decided, name):
    row = decided[name]
    assert (
        row.coverage_days,
        row.raw_replenishment_qty,
        row.recommended_qty,
        row.priority,
    ) == CASES[name][1:]


def test_lookback_window_bounds_are_inclusive(spark, make_tables):
    tables = make_tables(
        sales_info=[
            sale("A", 1, -1),
            sale("A", 10, 0),
            sale("A", 100, 59),
            sale("A", 1000, 60),
        ]
    )
    row = measures.sku_sales_velocity(spark, tables, PlanParams(TODAY)).first()
    assert (row.sales_qty, row.first_sales_date, row.last_sales_date) == (
        110,
        days_ago(59),
        TODAY,
    )


def test_promotions_overlapping_horizon_are_counted_in_full(spark, make_tables):
    promotions = [
        promotion("A", 9, 1, 1),
        promotion("A", 9, 0, 10),
        promotion("A", -89, -95, 100),
    ]
    tables = make_tables(
        sku_promotion_info=[*promotions, promotion("A", -90, -95, 1000)]
    )
    assert (
        measures.sku_active_promotions(spark, tables, PlanParams(TODAY))
        .first()
        .promo_planned_qty
        == 110
    )


def test_zero_policy_days_are_unset_and_null_warehouses_are_excluded(
    spark, make_tables
):
    rows = [
        dict(sku_no="A", safe_stock_days=0, target_stock_days=0),
        dict(sku_no="A", safe_stock_days=-2),
    ]
    row = measures.sku_stock_position(
        spark, make_tables(sku_inventory_info=rows)
    ).first()
    assert (
        row.safe_stock_days,
        row.target_stock_days,
        row.warehouse_count,
        row.warehouses,
    ) == (-2, None, 0, None)


def test_profit_is_counted_per_sales_line_unless_count_profit_once_is_set(
    spark, make_tables
):
    order = dict(platform_order_no="O1", sku_no="A")
    tables = make_tables(
        sales_info=[
            sale(qty=1, **order),
            sale(qty=-1, **order),
            sale(qty=1, ago=60, **order),
        ],
        profit_info=[
            dict(order, marketplace_profit="1.10", gross_profit_rate=30),
            dict(order, marketplace_profit="2.20", gross_profit_rate=0),
        ],
    )
    per_line = measures.sku_window_profit(spark, tables).first()
    deduplicated = measures.sku_window_profit(
        spark, tables, PlanParams(count_profit_once=True)
    ).first()
    assert (per_line.marketplace_profit, per_line.avg_gross_profit_rate) == (
        Decimal("6.60"),
        30,
    )
    assert (
        deduplicated.marketplace_profit,
        deduplicated.avg_marketplace_profit_rate,
    ) == (Decimal("3.30"), None)


def test_future_snapshots_are_included_unless_bound_snapshots_is_set(
    spark, make_tables
):
    snapshots = [
        dict(sku_no="A", snapshot_date=days_ago(ago), up_90_qty=qty)
        for ago, qty in [(5, 1), (-5, 2)]
    ]
    tables = make_tables(inventory_aging_snapshot_info=snapshots)
    assert (
        measures.sku_latest_aging(spark, tables, PlanParams(TODAY)).first().aged_90_qty
        == 2
    )
    assert (
        measures.sku_latest_aging(
            spark, tables, PlanParams(TODAY, bound_snapshots=True)
        )
        .first()
        .aged_90_qty
        == 1
    )


def test_as_of_date_defaults_to_today_without_dated_sales(spark, make_tables):
    start_date = date.today()
    row = sku_replenishment(
        spark, make_tables(sales_info=[dict(sku_no="A", sales_qty=5)])
    ).first()
    assert start_date <= row.as_of_date <= date.today()
    assert (row.sales_qty, row.priority) == (0, "no_signal")
