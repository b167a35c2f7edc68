"""Tests for the corrected monthly plan: each correction in isolation, then all against a day-by-day reference."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from statistics import median_low

import pytest

from stockwright.definitions import build_definition_query
from stockwright.plans.corrected import corrected_monthly_plan
from tests.support import collect_by_key, days_ago, promotion, query, sale, write_tables

APRIL, JULY, SEPTEMBER = (date(2026, month, 1) for month in (4, 7, 9))


def steady_sales(sku_no: str, days=range(200)) -> list[dict]:
    return [sale(sku_no, 2, ago) for ago in days]


def snapshot(sku_no: str, ago: int, **quantities: int) -> dict:
    return dict(quantities, sku_no=sku_no, snapshot_date=days_ago(ago))


@pytest.fixture(scope="module")
def plan(spark, tmp_path_factory):
    """Build a plan for SKUs with a baseline demand of two units a day, each named after the distortion it tests."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("distorted"),
        sales_info=[
            *(
                line
                for name in (
                    "none",
                    "bulk",
                    "promoted",
                    "planned",
                    "aged",
                    "old",
                    "held",
                )
                for line in steady_sales(name)
            ),
            sale("bulk", 500),
            *steady_sales("promoted", range(10)),
            *steady_sales("short gap", range(20, 200)),
            *steady_sales("long gap", range(100, 200)),
            *(
                sale("summer", 6 if days_ago(ago).month == 7 else 2, ago)
                for ago in range(800)
            ),
        ],
        sku_info=[dict(sku_no="summer", category_name="Garden")],
        sku_promotion_info=[
            promotion("promoted", 9, 0, 20),
            promotion("planned", -4, -23, 200),
        ],
        inventory_aging_snapshot_info=[
            snapshot("short gap", 19, inventory_qty=0),
            snapshot("long gap", 99, inventory_qty=0),
            snapshot("aged", 0, inventory_qty=100, up_120_qty=50),
            snapshot("old", 0, inventory_qty=100, up_120_qty=1, up_365_qty=1),
        ],
        sku_inventory_info=[
            *(
                dict(sku_no=name, inventory_qty=100, saleable_qty=100)
                for name in ("aged", "old")
            ),
            dict(sku_no="held", in_transit_qty=100),
        ],
        shipping_order_info=[
            dict(sku_no="held", shipping_qty=30, customs_clearance_status="HELD"),
            dict(sku_no="held", shipping_qty=20, eat_date="2025/12/1"),
            dict(sku_no="held", shipping_qty=50, eat_date="2026-03-10"),
        ],
    )
    return collect_by_key(corrected_monthly_plan(spark, data_dir), "sku_no", "month")


def test_baseline_order_covers_rest_of_march_april_and_safety_days(plan):
    assert (plan["none", APRIL].forecast_qty, plan["none", APRIL].order_qty) == (
        60,
        2 * (13 + 30 + 14),
    )
    assert plan["none", JULY].order_qty == 62


def test_bulk_order_quantity_is_capped(plan):
    assert plan["bulk", APRIL].corrected_daily_sales == pytest.approx((120 + 8) / 60)


@pytest.mark.parametrize(
    ("name", "basis"),
    [("promoted", "lookback"), ("short gap", "lookback"), ("long gap", "history")],
)
def test_daily_rate_excludes_promotion_and_stockout_days(plan, name, basis):
    assert (
        plan[name, APRIL].corrected_daily_sales,
        plan[name, APRIL].demand_basis,
    ) == (2, basis)


def test_seasonality_scales_monthly_forecast(plan):
    assert [
        plan["summer", month].forecast_qty for month in (APRIL, JULY)
    ] == pytest.approx([60, 186])


def test_planned_promotion_units_are_added_per_month_including_current(plan):
    assert plan["planned", APRIL].promo_qty == 100
    assert plan["planned", APRIL].order_qty == plan["none", APRIL].order_qty + 200


def test_aged_stock_reduces_safety_stock(plan):
    assert [
        plan[name, SEPTEMBER].held_back_qty for name in ("none", "aged", "old")
    ] == [0, 14, 28]
    assert (
        plan["old", SEPTEMBER].cumulative_order_qty
        == plan["none", SEPTEMBER].cumulative_order_qty - 100 - 28
    )


def test_supply_excludes_held_and_long_overdue_shipments(plan):
    assert plan["held", APRIL].allocated_qty == 50


def reference_daily_rates(data_dir: str) -> dict[tuple[str, str], float]:
    """Compute the expected corrected daily rate per sales group and SKU by iterating over each day."""
    lines = query(
        data_dir,
        f"""SELECT sku_no, sales_group, max(sales_date) OVER () - sales_date, ifnull(sales_qty, 0)
            FROM ({build_definition_query("grouped_lines")})""",
    )
    ((today,),) = query(data_dir, "SELECT max(sales_date) FROM sales_info")
    promos = query(
        data_dir,
        f"SELECT sku_no, first_day, final_day FROM ({build_definition_query('valid_promotions')})",
    )
    snapshots = query(
        data_dir,
        f"SELECT sku_no, snapshot_date, inventory_qty FROM ({build_definition_query('sku_snapshots')})",
    )

    def is_baseline_day(sku_no: str, ago: int) -> bool:
        day = date.fromordinal(today.toordinal() - ago)
        _, stock = max(
            (
                (as_of, qty)
                for sku, as_of, qty in snapshots
                if sku == sku_no and as_of <= day
            ),
            default=(0, 1),
        )
        return stock > 0 and not any(
            sku == sku_no and start <= day <= end for sku, start, end in promos
        )

    rates = {}
    for sku_no in {sku for sku, _, _, qty in lines if sku is not None and qty > 0}:
        sizes = [qty for sku, _, _, qty in lines if sku == sku_no and qty > 0]
        cap = median_low(sizes) + 6 * max(
            1, median_low(abs(size - median_low(sizes)) for size in sizes)
        )
        windows = [
            [ago for ago in range(length) if is_baseline_day(sku_no, ago)]
            for length in (60, 180)
        ]
        days = next((days for days in windows if len(days) >= 15), range(180))
        qty_by_group = defaultdict(int)
        for sku, group, ago, qty in lines:
            if sku == sku_no and ago in days:
                qty_by_group[group] += min(qty, cap)
        rates.update(
            {
                (group, sku_no): qty / len(days)
                for group, qty in qty_by_group.items()
                if qty > 0
            }
        )
    return rates


def test_rates_match_reference_and_orders_cover_forecast_on_messy_data(spark, messy):
    months_by_key = defaultdict(list)
    for row in sorted(
        corrected_monthly_plan(spark, messy).collect(), key=lambda row: row.month
    ):
        months_by_key[row.sales_group, row.sku_no].append(row)
    moq_by_sku = dict(
        query(
            messy,
            "SELECT sku_no, greatest(max(supplier_moq), 1) FROM purchase_order_info GROUP BY 1",
        )
    )

    actual_rates = {
        key: months[0].corrected_daily_sales for key, months in months_by_key.items()
    }
    assert actual_rates == pytest.approx(reference_daily_rates(messy))
    for (_, sku_no), months in months_by_key.items():
        assert len(months) == 6
        stock = months[0].allocated_qty
        for row in months:
            stock += row.order_qty - row.forecast_qty
            assert stock > -1e-6 and row.order_qty >= 0 and row.held_back_qty >= 0
            assert row.order_qty % moq_by_sku.get(sku_no, 1) == 0


def test_empty_input_returns_empty_plan(spark, empty):
    assert corrected_monthly_plan(spark, empty).isEmpty()


def test_continuous_promotion_is_not_double_counted(spark, make_tables):
    data_dir = make_tables(
        sales_info=[
            sale(sku, 10, ago) for sku in ("as ever", "more") for ago in range(200)
        ],
        sku_promotion_info=[
            promotion("as ever", 199, -200, 4000),
            promotion("more", 199, -200, 4800),
        ],
    )
    plan = collect_by_key(corrected_monthly_plan(spark, data_dir), "sku_no", "month")
    assert plan["as ever", APRIL].demand_basis == "all_days"
    assert (plan["as ever", APRIL].forecast_qty, plan["more", APRIL].forecast_qty) == (
        300,
        360,
    )
