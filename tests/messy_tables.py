"""Small random tables with duplicate keys, nulls, negative values and edge-case strings.

All values are synthetic, including the malformed dates and JSON.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.support import days_ago

_SKUS = [f"S{i:02d}" for i in range(24)] + [
    "s01",
    "S02 ",
    "",
    "é",
    "😀",
    "\uff21",
    "NULL",
]
_NAMES = [
    "Ash",
    "ash",
    "",
    " pad ",
    'a,"b"|c',
    "two\nlines",
    "tab\there\\n",
    "名称😀" * 20,
    "UNKNOWN",
]
_MARKETS = ["Zelvo", "Zelvo", "Orbi/x=1", ""]
_COUNTRIES = ["US", "US", "us", "DE"]
_STORES = ["one", "two", "three", ""]
_WAREHOUSES = ["US-West", "US-East", "DE-Süd", "a; b", "", "仓"]
_GRADES = [
    '{"grade":"A"}',
    '{ "grade": " b " }',
    '{"grade":"é"}',
    '{"grade":""}',
    '{"grade":7}',
    '{"grade":["A"]}',
    '{"Grade":"A"}',
    '{"site":{"grade":"C"}}',
    '{"site":{"grade":"C"},"grade":"D"}',
    '[{"grade":"A"}]',
    '{"grade":"A"} x',
    '{"grade":"A"},1',
    "{'grade':'A'}",
    '{"grade":',
    '"A"',
    "",
]
_INVALID_ETAS = [
    "2026-02-30",
    "0000-00-00",
    "1899-12-31",
    "2026-4/7",
    "2026-04-07\n",
    "2026-04-07 1:00:00",
    "2026-004-07",
    "２０２６-04-07",
    "2026年4月7",
    "TBD",
    "",
    "  ",
]
_HEADERS = [
    "销售小组",
    "SKU",
    "月份",
    "预测销量",
    "建议补货量",
    "备货等级",
    "备注",
    "促销增量",
    "sku",
    "a.b `c`",
]


def messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for every source table, keyed by table name."""
    rng = random.Random(seed)

    def one_of(values):
        return lambda: rng.choice(values)

    def integers(low, high):
        return lambda: 0 if rng.random() < 0.15 else rng.randint(low, high)

    def amounts(low, high):
        return lambda: integers(low * 100, high * 100)() / 100

    def dates(max_days_ago, min_days_ago, step=1):
        return lambda: days_ago(rng.randrange(min_days_ago, max_days_ago + 1, step))

    def random_sku():
        return "S00" if rng.random() < 0.3 else rng.choice(_SKUS)

    def random_order_no():
        return f"O{rng.randrange(60)}" if rng.random() < 0.97 else ""

    def random_synced_at():
        return datetime(2026, 3, 19) - timedelta(
            days=rng.randrange(0, 70, 5), microseconds=rng.randrange(3) * 600000
        )

    def random_eta():
        day = days_ago(rng.randint(-100, 30))
        valid_etas = [
            f"{day}",
            f" {day} 99:00:00 ",
            f"{day.year}/{day.month}/{day.day}",
            f"{day:%Y年%m月%d日}",
        ]
        return rng.choice(valid_etas if rng.random() < 0.7 else _INVALID_ETAS)

    def make_rows(count, **columns):
        return [
            {
                name: None if rng.random() < 0.07 else gen()
                for name, gen in columns.items()
            }
            for _ in range(count)
        ]

    amount_cols = "sales_income_gmv net_sales_amount purchase_cost_price gross_profit_amount marketplace_profit".split()
    fee_cols = "vat_fee fulfillment_fee warehouse_fee commission_fee advertising_fee other_fee".split()
    return {
        "sales_info": make_rows(
            700,
            platform_order_no=random_order_no,
            sales_date=lambda: dates(rng.choice([70, 150, 800]), 0)(),
            sku_no=random_sku,
            marketplace=one_of(_MARKETS),
            store_name=one_of([*_STORES, "stray"]),
            country=one_of(_COUNTRIES),
            currency=one_of(["USD", "EUR"]),
            sales_qty=lambda: 90 if rng.random() < 0.02 else integers(-4, 7)(),
            sales_amount=amounts(-20, 90),
            synced_at=random_synced_at,
        )
        + 3
        * make_rows(
            4,
            platform_order_no=random_order_no,
            sku_no=random_sku,
            sales_date=dates(20, 0),
            sales_qty=integers(1, 3),
        ),
        "profit_info": make_rows(
            400,
            platform_order_no=lambda: (
                random_order_no() if rng.random() < 0.95 else "stray"
            ),
            marketplace=one_of(_MARKETS),
            country=one_of(_COUNTRIES),
            sku_no=random_sku,
            gross_profit_rate=amounts(-30, 60),
            marketplace_profit_rate=amounts(-1, 1),
            synced_at=random_synced_at,
            **dict.fromkeys(amount_cols, amounts(-40, 50)),
            **dict.fromkeys(fee_cols, one_of([0, 1, -1])),
        ),
        "sku_info": make_rows(
            55,
            sku_no=lambda: (
                random_sku() if rng.random() < 0.9 else f"idle{rng.randrange(3)}"
            ),
            sku_name=one_of(_NAMES),
            spu_no=lambda: f"P{rng.randrange(30)}",
            brand_name=one_of(_NAMES[:3]),
            supplier_name=one_of([*_NAMES[:5], None]),
            category_name=one_of(["Home", "", "UNKNOWN"]),
            purchase_price=amounts(-1, 30),
            currency=one_of(["CNY", "USD", ""]),
            stock_grade_json=one_of(_GRADES),
            delete_flag=one_of([0, 0, 0, 1, -1]),
        ),
        "store_info": make_rows(
            22,
            marketplace=one_of(_MARKETS),
            country=one_of(_COUNTRIES),
            store_name=one_of(_STORES),
            bu_group=one_of(["a", "B", "组", "😀", "\uff21", "", None]),
        ),
        "marketplace_sku_info": make_rows(
            110,
            marketplace_sku_no=lambda: rng.choice(
                [
                    random_sku(),
                    f" {random_sku().lower()}",
                    random_sku().upper(),
                    "other",
                ]
            ),
            spu_no=lambda: f"P{rng.randrange(60)}" if rng.random() < 0.95 else "",
            asin_no=lambda: f"A{rng.randrange(70)}" if rng.random() < 0.9 else "",
        ),
        "sku_inventory_info": make_rows(
            80,
            sku_no=random_sku,
            physical_warehouse_name=one_of(_WAREHOUSES),
            inventory_qty=integers(-3, 40),
            saleable_qty=integers(-3, 20),
            unsellable_qty=integers(0, 3),
            in_transit_qty=integers(-2, 6),
            po_qty=integers(-2, 6),
            inventory_amount=amounts(-10, 300),
            safe_stock_days=integers(-10, 25),
            target_stock_days=integers(-10, 60),
            max_stock_days=integers(-10, 100),
        ),
        "inventory_aging_snapshot_info": make_rows(
            300,
            snapshot_date=dates(240, -14, 14),
            sku_no=random_sku,
            physical_warehouse_name=one_of(_WAREHOUSES),
            inventory_qty=integers(-5, 12),
            up_90_qty=integers(-1, 6),
            up_120_qty=one_of([0, 0, 2, -1]),
            up_365_qty=integers(-1, 2),
            age_61_90_qty=integers(-1, 6),
        ),
        "shipping_order_info": make_rows(
            200,
            sku_no=random_sku,
            shipping_qty=integers(-5, 20),
            shipping_date=dates(400, 0, 7),
            eat_date=random_eta,
            shipping_status=one_of(
                ["RECEIVED", "IN_TRANSIT", "CANCELLED", "cancelled"]
            ),
            customs_clearance_status=one_of(["CLEARED", "HELD"]),
            shipping_method=one_of(["SEA", "AIR", ""]),
            warehouse_date=lambda: rng.choice([None, dates(400, 0)()]),
            delay_days=integers(-8, 12),
        ),
        "purchase_order_info": make_rows(
            60,
            sku_no=random_sku,
            purchase_qty=integers(-5, 40),
            purchase_amount=amounts(-5, 200),
            po_status=one_of(["OPEN", "CLOSED", "open"]),
            supplier_name=one_of(_NAMES[1:7]),
            production_cycle=integers(-10, 50),
            production_capacity=integers(-10, 60),
            supplier_moq=integers(-5, 25),
            expected_delivery_date=dates(40, -100),
            actual_delivery_date=dates(60, 0),
        ),
        "sku_promotion_info": make_rows(
            90,
            sku_no=lambda: (
                random_sku() if rng.random() < 0.9 else f"idle{rng.randrange(5)}"
            ),
            promotion_start_date=dates(400, -150, 5),
            promotion_end_date=dates(380, -220, 5),
            plan_discount_amount=amounts(0, 90),
            plan_discount_count=integers(-5, 30),
            estimated_increment=integers(-5, 20),
        ),
        **_messy_uploads(rng),
        "warehouse_route_info": make_rows(
            14,
            country=one_of(["US", "us", "FR"]),
            store_name=one_of([*_STORES, None, None]),
            physical_warehouse_name=one_of([*_WAREHOUSES[:4], "not yet stocked"]),
            route_rank=integers(1, 3),
        ),
        "exchange_rate_info": make_rows(
            50,
            rate_date=lambda: dates(rng.choice([40, 100]), -10, 5)(),
            currency=one_of(["USD", "EUR", "CNY", "usd"]),
            rate=one_of(["1", "0.14285714", "1.125", "0.0001", "0", "-1"]),
        ),
        "purchase_budget_info": make_rows(
            40,
            budget_month=lambda: dates(60, -240)().replace(day=1),
            budget_amount=amounts(-5, 30),
            budget_status=one_of(["APPROVED", "APPROVED", "DRAFT", "WITHDRAWN"]),
        ),
    }


def _messy_uploads(rng: random.Random) -> dict[str, list[dict]]:
    values_by_header = {
        "销售小组": ["a", "B", "UNASSIGNED"],
        "SKU": _SKUS[:3],
        "月份": [
            "2025-12",
            "2026-01",
            "2026-02",
            "2026-03",
            "2026-1",
            "2026-13",
            "soon",
        ],
        "预测销量": ["1", "2.5", "-3", "007"],
        "建议补货量": ["0", "10"],
    }
    uploads = []
    sheet_rows = [{"upload_id": 999, "sheet_name": "预测明细", "cells": ["stray"]}]
    for upload_id in rng.sample(range(-5, 95), 36):
        names = [
            name
            for i, name in enumerate(_HEADERS)
            if rng.random() < (0.9 if i < 4 else 0.4)
        ]
        rng.shuffle(names)
        headers = [
            rng.choice(["", " ", "\u3000", "\xa0\t"]) + name + rng.choice(["", "\n"])
            for name in names
        ]
        if rng.random() < 0.2:
            headers.append(rng.choice([None, " ", "入库时间", names[0]]))
        uploads.append(
            {
                "upload_id": upload_id,
                "submitted_at": datetime(
                    2025, rng.randint(10, 12), 9, 2, 30, 0, rng.choice([0, 999999])
                ),
                "forecast_type": rng.choice(
                    [None, "销售预测", "销售预测", " é² / x\u3000y ", "***", ""]
                ),
                "batch_id": rng.choice([None, "", "one", "One", "a/b: c=%2F", " "]),
                "replace_batch": rng.choice([True, False, None]),
                "source_file": f"/plans/{upload_id}.xlsx",
                "headers": None if rng.random() < 0.05 else headers,
            }
        )
        for _ in range(rng.choice([0, 6, 12, 20])):
            cells = [
                rng.choice(values_by_header.get(name, _NAMES)) for name in names
            ] + ["surplus"]
            cells = [
                rng.choice([None, "", "NaN", "NaT"]) if rng.random() < 0.1 else cell
                for cell in cells
            ]
            if rng.random() < 0.03:
                cells[rng.randrange(len(cells))] = rng.choice(
                    ["1e3", "4\n", " 4", "５", "1."]
                )
            variants = [cells] * 8 + [
                cells[:2],
                [],
                None,
                [""] * len(headers) + ["surplus"],
            ]
            row = {
                "upload_id": upload_id,
                "sheet_name": rng.choice(["预测明细"] * 9 + ["说明"]),
                "cells": rng.choice(variants),
            }
            sheet_rows += [row] * rng.choice([1, 1, 2])
    return {"forecast_uploads": uploads, "forecast_sheet_rows": sheet_rows}
