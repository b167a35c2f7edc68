"""Test jobs on small inputs against manually calculated expected results.

Most cases use a SKU that sold 60 units in the 60-day lookback window. With demand of one unit per day and no
stock on hand, its recommended order quantity is 30 + 45 + 14 = 89 units.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal

import pytest

from stockwright import MarketPolicy, PlanParams, ReportOptions
from stockwright.ledger import jobs as ledger
from stockwright.plans import (
    adjustments,
    audits,
    backtest,
    demand,
    history,
    listings,
    logistics,
    markets,
    monthly,
    promotions,
    purchasing,
    replenishment,
    review,
    stock,
    valuation,
)
from tests.support import (
    TODAY,
    assert_same_rows,
    days_ago,
    promotion,
    sale,
    write_tables,
)

APRIL, MAY, JUNE = (date(2026, month, 1) for month in (4, 5, 6))


@dataclass
class Case:
    """A job, its input tables and the expected rows after filtering by ``condition`` and selecting ``columns``."""

    job: Callable
    tables: dict[str, list[dict]]
    rows: list[tuple]
    columns: str = "*"
    condition: str = "true"
    options: dict = field(default_factory=dict)


def of(sku_no: str | None, **values) -> dict:
    return {"sku_no": sku_no, **values}


def ordered(sku_no: str, qty: int = 60, ago: int = 0, **more) -> dict:
    """Build a sales row that uses the SKU as its order number, so it joins to the profit row from ``earned``."""
    return sale(sku_no, qty, ago, platform_order_no=sku_no, **more)


def earned(sku_no: str, profit: int, **more) -> dict:
    return of(sku_no, platform_order_no=sku_no, marketplace_profit=profit, **more)


def snapshot(sku_no: str, ago: int, qty: int, **more) -> dict:
    return of(sku_no, snapshot_date=days_ago(ago), inventory_qty=qty, **more)


def forecast_sheets() -> dict[str, list[dict]]:
    """Build five uploads: two batches, a duplicate of the first, an invalid sheet and a replacement of the second."""
    submissions = [
        (
            datetime(2025, 12, 1),
            "dec",
            False,
            ["A 01 10", "A 01 5", "B 01 4", "A 02 7", "A 03 1"],
        ),
        (datetime(2026, 1, 1, 8, 0, 0, 900000), None, False, ["A 02 1"]),
        (datetime(2026, 1, 2), "dec", False, ["A 02 1"]),
        (datetime(2026, 1, 3), "bad", False, ["A 02 many"]),
        (
            datetime(2026, 1, 4),
            JANUARY_BATCH,
            True,
            ["A 01 15", "A 02 9", "A 03 0.5", "C 02 2"],
        ),
    ]
    uploads, rows = [], []
    for upload_id, (submitted_at, batch_id, replace_batch, lines) in enumerate(
        submissions, start=1
    ):
        upload = dict(
            upload_id=upload_id,
            submitted_at=submitted_at,
            batch_id=batch_id,
            replace_batch=replace_batch,
        )
        uploads.append(
            dict(
                upload,
                source_file=f"{upload_id}.xlsx",
                headers=["销售小组", "SKU", "月份", "预测销量"],
            )
        )
        for sku_no, month, qty in map(str.split, lines):
            rows.append(
                dict(
                    upload_id=upload_id,
                    sheet_name="预测明细",
                    cells=["UNASSIGNED", sku_no, f"2026-{month}", qty],
                )
            )
    return dict(
        forecast_uploads=uploads,
        forecast_sheet_rows=rows,
        sales_info=[sale("A", 12, 62), sale("A", 1)],
    )


JANUARY_BATCH = "销售预测_20260101_080000"
SHOP = dict(store_name="shop", marketplace="Zelvo", country="US")

LEDGER_CASES = [
    Case(
        ledger.forecast_upload_check,
        forecast_sheets(),
        [
            (1, "dec", 5, None),
            (2, JANUARY_BATCH, 1, None),
            (3, "dec", 1, None),
            (4, "bad", 1, "bad_value"),
        ],
        "upload_id batch_id detail_rows fault",
        "upload_id < 5",
    ),
    Case(
        ledger.forecast_ledger_batches,
        forecast_sheets(),
        [
            ("dec", datetime(2025, 12, 1), "1.xlsx", 5),
            (JANUARY_BATCH, datetime(2026, 1, 4), "5.xlsx", 4),
        ],
        "batch_id ingested_at source_file row_count",
    ),
    Case(
        ledger.forecast_ledger_restart,
        forecast_sheets(),
        [
            ("dec", datetime(2025, 12, 1), 5, 5, 27, 5),
            (JANUARY_BATCH, datetime(2026, 1, 4), 4, 4, 26.5, 1),
        ],
    ),
    Case(
        ledger.forecast_revision_diff,
        forecast_sheets(),
        [
            ("A", "2026-01", 15, 15, "same"),
            ("B", "2026-01", 4, None, "dropped"),
            ("A", "2026-02", 7, 9, "raised"),
            ("A", "2026-03", 1, 0.5, "lowered"),
            ("C", "2026-02", None, 2, "added"),
        ],
        "sku_no month old_qty new_qty change",
    ),
    Case(
        ledger.forecast_accuracy,
        forecast_sheets(),
        [
            ("dec", 1, 2, 19, 12, 7, 7 / 12),
            ("dec", 2, 1, 7, 0, 7, None),
            (JANUARY_BATCH, 1, 2, 11, 0, 11, None),
        ],
    ),
    Case(
        history.shared_forecast_history,
        dict(sales_info=[sale("A", 60, 60), sale("A", 120, 0), sale("B", 60, 1)]),
        [
            (
                "销售预测_20260118_000000",
                datetime(2026, 1, 18),
                6,
                6,
                28 + 31 + 30 + 31 + 30 + 31,
                6,
                0,
            ),
            ("销售预测_20260319_000000", datetime(2026, 3, 19), 12, 12, 3 * 183, 0, 12),
        ],
    ),
]

REPORT_CASES = [
    Case(
        replenishment.replenishment_report_backdated,
        dict(
            sales_info=[
                sale("A", 80),
                sale("A", 10, 108),
                sale("A", 20, 137),
                sale("A", 40, 138),
            ]
        ),
        [(date(2025, 11, 30), 30, 1, 21 + 30 + 7)],
        "as_of_date sales_qty daily_sales recommended_qty",
    ),
    Case(
        replenishment.replenishment_report_market,
        dict(
            sales_info=[
                ordered("A", **SHOP),
                ordered("A", 600, marketplace="Zelvo", country="us"),
                ordered("B"),
            ],
            profit_info=[
                earned(sku, 7, marketplace="Zelvo", country="US") for sku in "AB"
            ]
            + [earned("A", 100)],
            sku_inventory_info=[of("A", saleable_qty=100)],
        ),
        [("A", 60, 1, 14, "healthy"), ("B", 0, 0, 7, "no_signal")],
        "sku_no sales_qty order_count marketplace_profit priority",
    ),
    Case(
        replenishment.replenishment_priority_mix,
        dict(
            sales_info=[ordered("A"), ordered("B")],
            sku_info=[of("A"), of("A"), of("C")],
        ),
        [("no_signal", 1, 1), ("stockout", 2, 3)],
    ),
    Case(
        replenishment.replenishment_top_actions,
        dict(
            sales_info=[ordered("A"), ordered("B", 120), ordered("C", 600)],
            sku_info=[of("A", sku_name="|" + "名" * 60)],
            sku_inventory_info=[of("C", saleable_qty=1)],
        ),
        [(1, "B", "", 178), (2, "A", "/" + "名" * 47, 89)],
        "position sku_no name recommended_qty",
        options=dict(options=ReportOptions(top=2)),
    ),
    Case(
        replenishment.replenishment_lookback_scenarios,
        dict(sales_info=[sale("A", 60, 45), sale("B", 90)]),
        [
            ("A", 30, 0, 0, "no_signal", False),
            ("A", 60, 60, 89, "stockout", False),
            ("A", 90, 60, 60, "stockout", False),
            *[
                ("B", days, 90, qty, "stockout", True)
                for days, qty in [(30, 267), (60, 134), (90, 89)]
            ],
        ],
    ),
]

REVIEW_CASES = [
    Case(
        review.review_exception_flags,
        dict(
            sales_info=[ordered("A", 6), ordered("fine")],
            profit_info=[earned("A", -1)],
            sku_inventory_info=[
                of("B", saleable_qty=9),
                of("B", saleable_qty=-1),
                of("fine"),
            ],
            purchase_order_info=[
                of(sku, supplier_moq=18, production_cycle=30) for sku in ("A", "fine")
            ],
            sku_promotion_info=[promotion("B", 0, 0, 5)],
            inventory_aging_snapshot_info=[snapshot("B", 0, 8, up_365_qty=1)],
        ),
        [
            *[
                ("A", flag)
                for flag in ("large_moq", "negative_profit", "stock_missing")
            ],
            *[
                ("B", flag)
                for flag in ("no_recent_sales", "promo_without_sales", "stock_negative")
            ],
            *[("B", flag) for flag in ("lead_time_missing", "aged_365")],
        ],
    ),
    Case(
        review.priority_adjustment_signals,
        dict(
            sales_info=[
                ordered("A"),
                sale("A", 1, platform_order_no="another"),
                ordered("B", 6),
            ],
            profit_info=[earned("A", 1), earned("B", -1)],
            sku_promotion_info=[promotion("A", -89, -99)],
            shipping_order_info=[
                of("A", delay_days=1),
                of("B", delay_days=2),
                of("B", delay_days=-2),
            ],
            purchase_order_info=[of("B", supplier_moq=18)],
            inventory_aging_snapshot_info=[snapshot("B", 0, 1, up_90_qty=1)],
        ),
        [
            ("A", "stockout", *[True] * 3, *[False] * 4, 3),
            ("B", "stockout", *[False] * 3, *[True] * 4, -4),
        ],
    ),
    Case(
        review.reviewed_order_queue,
        dict(
            sales_info=[
                *map(ordered, ["key", "new", "old", "typo"]),
                sale("key", 1, 180),
                sale("new", 1, 179),
            ],
            profit_info=[earned("new", 1), earned("typo", -1)],
            sku_info=[
                of("key", stock_grade_json='{"grade": " a"}'),
                of("new"),
                of("new"),
                of("old"),
            ],
            sku_inventory_info=[
                of("key", saleable_qty=50),
                of("new", saleable_qty=1),
                of("old"),
                of("typo"),
            ],
            inventory_aging_snapshot_info=[
                snapshot("old", 180, 1),
                snapshot("new", 180, 0),
            ],
        ),
        [
            ("new", "critical_before_lead_time", 88, False, True, 0, 1, 1),
            ("old", "stockout", 89, False, False, -1, 2, 2),
            ("typo", "stockout", 89, False, False, -2, 2, 3),
            ("key", "replenish", 39, True, False, -1, 3, 4),
        ],
    ),
    Case(
        review.supplier_capacity_check,
        dict(
            sales_info=[*map(ordered, "ABC")],
            purchase_order_info=[
                of("A", production_capacity=89),
                of("B", production_capacity=40, supplier_moq=50),
            ],
        ),
        [
            ("A", 89, 0, 89, "within", 0, False),
            ("B", 100, 50, 40, "over", 60, True),
            ("C", 89, 0, None, "unknown", None, False),
        ],
    ),
    Case(
        review.inbound_heavy_stock,
        dict(
            sales_info=[sale("A", 120)],
            sku_inventory_info=[
                of("A", saleable_qty=10, in_transit_qty=15, po_qty=5),
                of("B", saleable_qty=5, in_transit_qty=5),
                of("C", saleable_qty=-1, po_qty=1),
            ],
        ),
        [("A", 10, 20, 120, 5, 15), ("C", -1, 1, 0, None, None)],
    ),
    Case(
        review.loss_making_reorders,
        dict(
            sales_info=[ordered("A", 30), ordered("A", 30), ordered("B")],
            profit_info=[
                earned(
                    "A",
                    -5,
                    net_sales_amount=10,
                    purchase_cost_price=8,
                    commission_fee=3,
                    other_fee=3,
                ),
                earned("B", 0),
            ],
        ),
        [("A", 89, 10, -5, 8, "commission_fee", 3)],
    ),
    Case(
        adjustments.launch_demand_review,
        dict(
            sales_info=[
                *[sale(sku, 60, 19) for sku in ("new", "NEW ", "shelved", "old")],
                sale("old", 1, 60),
                sale(None, 1),
            ],
            sku_info=[of("new"), of("shelved"), of("old")],
            inventory_aging_snapshot_info=[
                snapshot("new", 49, 5),
                snapshot("shelved", 50, 5),
            ],
        ),
        [("new", days_ago(19), 20, 60, 89, "stockout", 267, "stockout")],
    ),
    Case(
        adjustments.delay_adjusted_replenishment,
        dict(
            sales_info=[ordered("A")],
            sku_info=[of("A", supplier_name="S")],
            purchase_order_info=[
                dict(
                    supplier_name="S",
                    expected_delivery_date=days_ago(3),
                    actual_delivery_date=TODAY,
                )
            ],
            shipping_order_info=[of("A", delay_days=days) for days in range(1, 11)],
        ),
        [("A", "S", 3, 9, 42, 89, "stockout", 101, "stockout")],
    ),
    Case(
        adjustments.strategic_sku_classes,
        dict(
            sales_info=[*map(ordered, "PQRS")],
            profit_info=[
                earned(sku, 0, net_sales_amount=amount)
                for sku, amount in zip("PQRS", (70, 15, 10, 5))
            ],
        ),
        [
            ("P", 1, 0.7, "A"),
            ("Q", 2, 0.85, "A"),
            ("R", 3, 0.95, "B"),
            ("S", 4, 1, "C"),
        ],
        "sku_no sales_rank cumulative_share value_class",
    ),
    Case(
        adjustments.weak_margin_reorders,
        dict(
            sales_info=[*map(ordered, "PQRS")],
            profit_info=[
                earned(sku, profit, net_sales_amount=100)
                for sku, profit in zip("PQRS", (62, 10, 9, -1))
            ],
        ),
        [("R", 0.09, 0.2)],
        "sku_no margin category_margin",
    ),
]

PURCHASING_CASES = [
    Case(
        purchasing.capacity_constrained_ranking,
        dict(
            sales_info=[*map(ordered, "ABCD")],
            profit_info=[earned("B", 5), earned("C", 50)],
            sku_info=[of(sku, supplier_name="S") for sku in "ABC"],
            sku_inventory_info=[of("C", saleable_qty=10)],
            purchase_order_info=[dict(supplier_name="S", production_capacity=178)],
        ),
        [
            ("B", "S", 1, 89, 89, 178, True),
            ("A", "S", 2, 89, 178, 178, True),
            ("C", "S", 3, 79, 257, 178, False),
        ],
    ),
    Case(
        purchasing.scarce_capacity_fair_share,
        dict(
            sales_info=[sale("A", 6), sale("B", 60), sale("C", 120)],
            purchase_order_info=[
                of(sku, supplier_name="S", production_capacity=100, supplier_moq=50)
                for sku in "ABC"
            ],
        ),
        [
            ("A", "S", 9, 9, 45.5),
            ("B", "S", 89, 45.5, 45.5),
            ("C", "S", 178, 45.5, 45.5),
        ],
    ),
    Case(
        purchasing.capacity_limited_roll_forward,
        dict(
            sales_info=[ordered("A")],
            sku_inventory_info=[of("A", saleable_qty=50)],
            purchase_order_info=[of("A", supplier_moq=10, production_capacity=25)],
        ),
        [
            ("A", APRIL, 50, 30, 0, 0, 20),
            ("A", MAY, 20, 31, 20, 0, 9),
            ("A", JUNE, 9, 30, 20, 1, 0),
        ],
        options=dict(params=PlanParams(months=3)),
    ),
    Case(
        markets.market_policy_purchase_plan,
        dict(
            sales_info=[
                sale("A", 60, **SHOP),
                sale("A", 60, country="JP"),
                sale("A", -60, country="DE"),
            ],
            sku_inventory_info=[of("A", saleable_qty=10)],
            purchase_order_info=[of("A", supplier_moq=48)],
        ),
        [
            ("A", None, "DE", -60, 45, 14, 96, 0),
            ("A", None, "JP", 60, 30, 21, 96, 40),
            ("A", "Zelvo", "US", 60, 60, 21, 96, 56),
        ],
    ),
    Case(
        markets.market_policy_purchase_plan,
        dict(sales_info=[sale("A", 60, **SHOP)]),
        [(1, 2, 33)],
        "target_days safety_days order_qty",
        options=dict(
            policies=[
                MarketPolicy("it's", None, 9, 9),
                MarketPolicy(None, None, 1, 2),
                *markets.MARKET_POLICIES,
            ]
        ),
    ),
    Case(
        valuation.monthly_plan_valuation,
        dict(
            sales_info=[
                *[
                    sale("A", 30, ago, sales_amount=30, currency="EUR")
                    for ago in (0, 9)
                ],
                sale("B", 60),
            ],
            sku_info=[
                of("A", purchase_price="0.05", currency="EUR"),
                of("B", purchase_price=1, currency="eur"),
            ],
            exchange_rate_info=[
                dict(currency="EUR", rate_date=days_ago(ago), rate=rate)
                for ago, rate in [
                    (500, "1.5"),
                    (900, 7),
                    (8, 7),
                    (8, "2.5"),
                    (1, 0),
                    (-1, 7),
                ]
            ],
        ),
        [("UNASSIGNED", APRIL, 60, 2 * 57, 30 * 2, 1, 57 * Decimal("0.13"), 57)],
        options=dict(params=PlanParams(months=1)),
    ),
    Case(
        backtest.replenishment_policy_backtest,
        dict(
            sales_info=[
                sale("A", 60, 69),
                sale("A", 100, 9),
                sale("A", -10, 5),
                sale("A", 5),
            ],
            purchase_order_info=[of("A", production_cycle=1, supplier_moq=50)],
        ),
        [("A", 105, 40, 100, 1, (100 + 100 + 95) / 10, 95, 65 / 105)],
    ),
]

DEMAND_CASES = [
    Case(
        demand.intermittent_demand_forecast,
        dict(
            sales_info=[
                sale("A", 10, 30),
                sale("A", 20, 20),
                sale("A", 30, 15),
                sale("A", -1, 3),
                sale("B", 1),
            ]
        ),
        [("A", 3, 12.9, 9.5, 1.29, 15)],
    ),
    Case(
        demand.seasonal_demand_index,
        dict(
            sales_info=[
                sale("A", 999),
                sale("A", 62, 50),
                sale("A", 668, 100),
                sale("A", 999, 748),
            ]
        ),
        [("UNKNOWN", 1, 62, 62, 1), ("UNKNOWN", 2, 0, 56, 0)],
        condition="month_of_year < 3",
    ),
    Case(
        demand.stockout_lost_sales,
        dict(
            sales_info=[sale("A", 300, 100), sale("A", 7, 40), sale("A", 7)],
            inventory_aging_snapshot_info=[
                snapshot("A", 49, 0),
                snapshot("A", 29, 5),
                snapshot("A", 9, -1),
            ],
        ),
        [("A", 30, 2, 300, 60)],
    ),
    Case(
        promotions.promotion_measured_uplift,
        dict(
            sales_info=[sale("A", 3 if ago < 10 else 1, ago) for ago in range(70)],
            sku_promotion_info=[
                promotion("A", 9, 0, 25),
                promotion("A", 69, 60),
                promotion("A", 0, -1),
            ],
        ),
        [(1, "A", 25, 30, 50, 50, 10, 3), (2, "A", None, 10, 60, 0, 0, None)],
    ),
    Case(
        promotions.promotion_monthly_demand,
        dict(
            sales_info=[ordered("A")],
            sku_promotion_info=[
                promotion("A", -34, -53, 200),
                promotion("A", -43, -43, 5),
            ],
        ),
        [("A", APRIL, 2, 105, 10), ("A", MAY, 1, 100, 10)],
    ),
    Case(
        promotions.promotion_validity,
        dict(
            sales_info=[ordered("A")],
            sku_info=[of("A", delete_flag=1)],
            sku_promotion_info=[
                *[
                    promotion("A", start, end)
                    for start, end in [(0, 5), (9, 1), (1, 0)]
                ],
                *[promotion("B", ago, ago) for ago in (-89, -90)],
            ],
        ),
        [
            ("invalid", True, 0),
            ("expired", True, 1),
            ("active", True, 1),
            ("upcoming", False, 0),
            ("beyond_horizon", False, 0),
        ],
        "status sku_known overlap_count",
    ),
    Case(
        monthly.sales_group_velocity,
        dict(
            sales_info=[
                ordered("A", 40, **SHOP),
                ordered("A", -10, 59, **SHOP),
                sale("A", 6),
                sale("A", 9, 60),
            ],
            store_info=[dict(SHOP, bu_group="old"), dict(SHOP, bu_group="new")],
        ),
        [("new", "A", 30, 1, 0.5), ("UNASSIGNED", "A", 6, 0, 0.1)],
    ),
    Case(
        monthly.stock_grade_forecast,
        dict(
            sales_info=[*map(ordered, "PQRS")],
            sku_info=[
                of(sku, stock_grade_json=grade_json)
                for sku, grade_json in zip(
                    "PQR", ['{"grade": " a "}', '{"grade":', '{"site": {"grade": "A"}}']
                )
            ],
        ),
        [("A", "UNASSIGNED", APRIL, 1, 30), ("UNGRADED", "UNASSIGNED", APRIL, 3, 90)],
        options=dict(params=PlanParams(months=1)),
    ),
    Case(
        markets.weekly_review_summary,
        dict(sales_info=[ordered("A", 5), ordered("B", 2, 2), ordered("A", 9, 366)]),
        [(days_ago(9), 0, 0, 0, 0, None), (days_ago(2), 7, 2, 2, 0, 9)],
        "week_start sales_qty order_count active_skus previous_week_qty previous_year_qty",
        "week_start > '2026-03-08'",
    ),
    Case(
        markets.profit_by_market,
        dict(
            profit_info=[
                *[earned("A", 5, country="US", net_sales_amount=20)] * 2,
                earned("A", 10),
                earned("A", -1, country="DE", net_sales_amount=10),
            ]
        ),
        [("US", 2, 1, 0.25, 1), (None, 1, 1, None, 1), ("DE", 1, 1, -0.1, 3)],
        "country profit_rows order_count margin market_rank",
    ),
]

SUPPLY_CASES = [
    Case(
        stock.projected_stockout_date,
        dict(
            sales_info=[ordered("A"), ordered("B")],
            sku_inventory_info=[of("A", saleable_qty=10)],
            shipping_order_info=[
                of("A", shipping_qty=30, eat_date="2026/4/2"),
                of("A", shipping_qty=99, eat_date="TBD"),
            ],
            purchase_order_info=[
                of(
                    "B",
                    purchase_qty=89,
                    po_status="OPEN",
                    expected_delivery_date=days_ago(5),
                )
            ],
        ),
        [("A", days_ago(-11), 4 + 49, 49), ("B", None, 0, 0)],
    ),
    Case(
        stock.variability_safety_stock,
        dict(
            sales_info=[sale("A", 2, ago) for ago in range(0, 60, 2)],
            shipping_order_info=[of("A", delay_days=-3), of("A", delay_days=3)],
            purchase_order_info=[of("A", production_cycle=16)],
        ),
        [("A", 1, 1, 3, 1.65 * 5, 14)],
    ),
    Case(
        stock.inventory_risk_rollup,
        dict(
            sales_info=[ordered("A")],
            sku_info=[
                of("A", category_name="Home", brand_name="x"),
                of("B", category_name="Home"),
            ],
            sku_inventory_info=[of("B", inventory_qty=5, inventory_amount=50)],
            inventory_aging_snapshot_info=[
                snapshot("B", 0, 5, up_90_qty=3, up_365_qty=1)
            ],
        ),
        [
            ("brand", "Home", "x", 1, 1, 0, 0, 0, 0, 0),
            ("brand", "Home", "UNKNOWN", 1, 0, 1, 50, 50, 3, 1),
            ("category", "Home", None, 2, 1, 1, 50, 50, 3, 1),
            ("total", None, None, 2, 1, 1, 50, 50, 3, 1),
        ],
    ),
    Case(
        stock.warehouse_stock_aging,
        dict(
            sku_inventory_info=[
                of("A", physical_warehouse_name=name, inventory_qty=4) for name in "XXY"
            ],
            inventory_aging_snapshot_info=[
                snapshot("A", ago, 7, physical_warehouse_name=name, up_90_qty=ago)
                for name, ago in zip("XXZ", (28, 14, 0))
            ],
        ),
        [("A", "X", 8, 0, days_ago(14), 7, 14, 0, 0), ("A", "Y", 4, 0, *[None] * 5)],
    ),
    Case(
        stock.shipments_into_aged_stock,
        dict(
            shipping_order_info=[
                of("A", shipping_date=days_ago(ago), shipping_qty=9)
                for ago in (29, 28, 15, 14)
            ],
            inventory_aging_snapshot_info=[
                snapshot("A", 28, 5, up_365_qty=2),
                snapshot("A", 14, 5),
            ],
        ),
        [
            (2, "A", days_ago(28), 9, days_ago(28), 5, 2),
            (3, "A", days_ago(15), 9, days_ago(28), 5, 2),
        ],
    ),
    Case(
        logistics.inbound_shipment_risk,
        dict(
            sales_info=[ordered("A")],
            shipping_order_info=[
                of("A", shipping_qty=10, eat_date="2026-03-17"),
                of(
                    "A",
                    shipping_qty=20,
                    eat_date="2026/3/18",
                    customs_clearance_status="HELD",
                ),
                of("A", shipping_qty=40, eat_date="TBD"),
                of(
                    "A",
                    shipping_qty=80,
                    eat_date="2026-01-01",
                    shipping_status="CANCELLED",
                ),
                *[
                    of("A", shipping_qty=160, warehouse_date=TODAY, delay_days=days)
                    for days in (4, -1)
                ],
            ],
        ),
        [("A", 70, 10, 20, TODAY, 3, 1.5, 4)],
    ),
    Case(
        logistics.logistics_delay_percentiles,
        dict(
            shipping_order_info=[
                of("A", shipping_method="SEA", delay_days=days)
                for days in [None, *range(-1, 9)]
            ]
        ),
        [(None, "SEA", 10, 3, 7, 0.8)],
    ),
    Case(
        logistics.supplier_lead_time_stats,
        dict(
            purchase_order_info=[
                of(
                    "A",
                    supplier_name="S",
                    production_cycle=n,
                    expected_delivery_date=TODAY,
                    actual_delivery_date=day,
                )
                for n, day in [(10, days_ago(1)), (20, days_ago(-5)), (0, None)]
            ]
        ),
        [("S", 3, 1, 15, 2, 2, 5, 3, 0.5)],
    ),
    Case(
        logistics.open_supply_reconciliation,
        dict(
            sku_inventory_info=[
                of("A", po_qty=10, in_transit_qty=5),
                of("C", saleable_qty=1),
            ],
            purchase_order_info=[
                of(sku, purchase_qty=qty, po_status=status)
                for sku, qty, status in [
                    ("A", 10, "OPEN"),
                    ("A", 99, "CLOSED"),
                    ("B", 4, "OPEN"),
                ]
            ],
            shipping_order_info=[of("A", shipping_qty=3)],
        ),
        [
            ("A", 10, 10, 0, 5, 3, 2, "transit_differs"),
            ("B", 0, 4, -4, 0, 0, 0, "po_differs"),
        ],
    ),
]

AUDIT_CASES = [
    Case(
        audits.join_cardinality_audit,
        dict(
            sales_info=[sale(sku, 1) for sku in ("A", "A", "B", None)],
            sku_info=[*map(of, "AAACC")],
        ),
        [("sales_info", "sku_info", 4, 1, 1, 2, 6, 3)],
        condition="left_table = 'sales_info' AND right_table = 'sku_info'",
    ),
    Case(
        audits.profit_double_count_check,
        dict(
            sales_info=[
                *[ordered("A")] * 3,
                sale("A", 1, platform_order_no="O2"),
                ordered("B"),
            ],
            profit_info=[
                earned("A", -2),
                of("A", platform_order_no="O2", marketplace_profit=5),
                earned("B", 1),
            ],
        ),
        [("A", 2, 4, -1, 3, True)],
    ),
    Case(
        audits.sales_profit_alignment,
        dict(
            sales_info=[*map(ordered, "ABBCD")],
            profit_info=[
                earned("A", 1),
                earned("B", 1),
                of("other", platform_order_no="C"),
                earned("E", 1),
            ],
        ),
        [
            ("A", "aligned", 1),
            ("B", "count_mismatch", 1),
            ("C", "sku_mismatch", 0),
            ("D", "sales_only", None),
            ("E", "profit_only", 1),
        ],
        "platform_order_no status marketplace_profit",
    ),
    Case(
        audits.store_mapping_check,
        dict(
            sales_info=[
                sale("A", 1, **SHOP | dict(store_name=name)) for name in "aabcde"
            ],
            store_info=[
                *[
                    SHOP | dict(store_name=name, bu_group=group)
                    for name, group in zip("aabbc", ("G", "G", "G", None, None))
                ],
                SHOP | dict(store_name="d", country="us"),
            ],
        ),
        [
            ("a", "ok", 2),
            ("b", "ambiguous", 1),
            ("c", "no_group", 1),
            ("d", "mismatch", 1),
            ("e", "unknown_store", 1),
        ],
        "store_name status line_count",
    ),
    Case(
        audits.unknown_sku_review,
        dict(
            sales_info=[sale("a ", 2, 5), sale("a ", 3, 9), sale("A", 1)],
            sku_inventory_info=[of("Z", inventory_qty=4)],
            sku_info=[of("A", delete_flag=1)],
        ),
        [("a ", 2, 0, 5, 0, days_ago(5), "A"), ("Z", 0, 1, 0, 4, None, None)],
    ),
    Case(
        listings.listing_product_families,
        dict(
            marketplace_sku_info=[
                dict(spu_no=spu, asin_no=asin)
                for spu, asin in zip("PQQRST", [*"xxyy", "", ""])
            ]
        ),
        [
            ("P", "P", 3, 2),
            ("Q", "P", 3, 2),
            ("R", "P", 3, 2),
            ("S", "S", 1, 0),
            ("T", "T", 1, 0),
        ],
    ),
]

CASES = [
    *LEDGER_CASES,
    *REPORT_CASES,
    *REVIEW_CASES,
    *PURCHASING_CASES,
    *DEMAND_CASES,
    *SUPPLY_CASES,
    *AUDIT_CASES,
]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""

    def run_case(case: Case, data_dir) -> list:
        result_df = case.job(
            spark.newSession(), write_tables(data_dir, **case.tables), **case.options
        )
        return result_df.filter(case.condition).select(*case.columns.split()).collect()

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        id(case): pool.submit(run_case, case, tmp_path_factory.mktemp("case"))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.job.__name__)
def test_job_returns_expected_rows(results, case):
    assert_same_rows(results[id(case)].result(), case.rows)
