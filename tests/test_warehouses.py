"""The warehouse plan transfers surplus stock before purchasing, and transfers conserve total quantity."""

from __future__ import annotations

import math

import pytest
from stockwright.plans.warehouses import (
    warehouse_replenishment_plan,
    warehouse_transfer_list,
)
from tests.support import TODAY, collect_by_key, sale

KEY = ("sku_no", "physical_warehouse_name")


def test_plan_and_transfers_match_hand_calculated_example(spark, make_tables):
    def make_inventory_row(warehouse: str, saleable_qty: int, **extra_fields) -> dict:
        return dict(
            extra_fields,
            sku_no="A",
            physical_warehouse_name=warehouse,
            saleable_qty=saleable_qty,
        )

    tables = make_tables(
        sales_info=[
            sale("A", 60, country="us"),
            sale("A", 120, store_name="berlin"),
            sale("unstocked", 60),
        ],
        store_info=[dict(store_name="berlin", country="DE")],
        sku_inventory_info=[
            make_inventory_row("US-West", 100),
            make_inventory_row("DE-Nord", 10, target_stock_days=10, safe_stock_days=5),
            make_inventory_row("overflow", 30, in_transit_qty=500),
        ],
        purchase_order_info=[dict(sku_no="A", supplier_moq=25)],
        inventory_aging_snapshot_info=[
            dict(sku_no="A", physical_warehouse_name="US-West", snapshot_date=TODAY)
        ],
    )
    plan = collect_by_key(warehouse_replenishment_plan(spark, tables), *KEY)
    qty_columns = (
        "target_stock_qty",
        "transfer_in_qty",
        "transfer_out_qty",
        "purchase_qty",
    )

    assert {
        key: tuple(row[name] for name in qty_columns) for key, row in plan.items()
    } == {
        ("A", "US-West"): (89, 0, 11, 0),
        ("A", "DE-Nord"): (90, 41, 0, 50),
        ("A", "overflow"): (0, 0, 30, 0),
        ("unstocked", "UNASSIGNED"): (89, 0, 0, 89),
    }
    transfers = set(warehouse_transfer_list(spark, tables).collect())
    assert transfers == {
        ("A", "US-West", "DE-Nord", 11),
        ("A", "overflow", "DE-Nord", 30),
    }


def demand_and_purchases(spark, tables: str) -> dict:
    plan = collect_by_key(warehouse_replenishment_plan(spark, tables), *KEY)
    return {key: (row.sales_qty, row.purchase_qty) for key, row in plan.items()}


def test_returns_offset_sales_across_countries(spark, make_tables):
    sales = [("A", 60, "US"), ("A", -60, "DE"), ("B", 90, "US"), ("B", -30, "DE")]
    tables = make_tables(
        sales_info=[sale(sku, qty, country=country) for sku, qty, country in sales],
        sku_inventory_info=[
            dict(sku_no=sku, physical_warehouse_name=f"{country}-1")
            for sku, _, country in sales
        ],
    )
    zero_demand = dict.fromkeys([("A", "US-1"), ("A", "DE-1"), ("B", "DE-1")], (0, 0))
    assert demand_and_purchases(spark, tables) == {
        **zero_demand,
        ("B", "US-1"): (60, 89),
    }


def test_demand_follows_routes_and_skips_unrouted_warehouses(spark, make_tables):
    routes = [
        ("US", None, "first", 10),
        ("us", None, "second", 20),
        ("US", "own", "third", 5),
        ("US", None, None, 1),
    ]
    tables = make_tables(
        sales_info=[
            *(sale(sku, 60, country="US", store_name="any") for sku in "AB"),
            sale("A", 120, country="US", store_name="own"),
            sale("B", 180, country="MX"),
        ],
        warehouse_route_info=[
            dict(
                country=country,
                store_name=store,
                physical_warehouse_name=name,
                route_rank=rank,
            )
            for country, store, name, rank in routes
        ],
        sku_inventory_info=[
            dict(sku_no=sku, physical_warehouse_name=name)
            for sku, name in zip("AAB", ("second", "third", "returns"))
        ],
    )
    assert demand_and_purchases(spark, tables) == {
        ("A", "second"): (60, 89),
        ("A", "third"): (120, 178),
        ("B", "first"): (60, 89),
        ("B", "UNASSIGNED"): (180, 267),
        ("B", "returns"): (0, 0),
    }


def reference_transfers(sites: list, aged_stock: dict) -> dict[tuple, int]:
    """Compute one SKU's transfers by greedily moving the most aged surplus to the shortfall with the lowest cover."""
    net_position = {
        site: site.stock_position_qty - site.target_stock_qty for site in sites
    }
    surplus = {
        site: min(site.saleable_qty, net_position[site])
        for site in sites
        if site.name != "UNASSIGNED"
    }
    shortfall = {site: -net_position[site] for site in sites if site.sales_qty > 0}
    transfers = {}
    for source in sorted(
        surplus,
        key=lambda site: (
            -aged_stock.get((site.sku_no, site.name), 0),
            -surplus[site],
            site.name,
        ),
    ):
        for destination in sorted(
            shortfall,
            key=lambda site: (site.stock_position_qty / site.sales_qty, site.name),
        ):
            if (qty := min(surplus[source], shortfall[destination])) > 0:
                surplus[source] -= qty
                shortfall[destination] -= qty
                transfers[source.name, destination.name] = qty
    return transfers
