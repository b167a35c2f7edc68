"""Small synthetic tables with a known signal for each model to learn, mixed with dirty rows."""

from __future__ import annotations

import random

from tests.support import days_ago, promotion, sale

PEAK_MONTHS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}


def tables_with_known_signals() -> dict[str, list[dict]]:
    """Generate seasonal category sales, longer delays by sea than air, and aging that follows low fresh stock.

    Planned promotion counts are random noise, independent of sales.
    """
    rng = random.Random(5)
    skus = [
        dict(sku_no=f"{season}-{scale}", category_name=season)
        for season in PEAK_MONTHS
        for scale in (1, 2, 4, 8)
    ]
    sales, promotions, snapshots = [], [], []
    for sku in skus:
        sku_no, scale = sku["sku_no"], int(sku["sku_no"][-1])
        for ago in range(0, 850, 2):
            in_season = days_ago(ago).month in PEAK_MONTHS[sku["category_name"]]
            sales.append(
                sale(sku_no, scale * (4 if in_season else 1) + rng.randint(-1, 1), ago)
            )
        promotions += [
            promotion(sku_no, ago, ago - 9, rng.randint(0, 300))
            for ago in range(-20, 600, 60)
        ]
        for warehouse_no in range(6):
            base_row = dict(
                sku_no=sku_no,
                physical_warehouse_name=f"W{warehouse_no}",
                inventory_qty=100,
            )
            fresh_qty = 100
            for ago in range(280, -1, -56):
                aged_qty = int(fresh_qty + rng.randint(-15, 15) < 35)
                fresh_qty = rng.randint(0, 100)
                snapshots.append(
                    dict(
                        base_row,
                        snapshot_date=days_ago(ago),
                        age_0_30_qty=fresh_qty,
                        up_120_qty=aged_qty,
                    )
                )
    shipments = [
        dict(
            sku_no=rng.choice(skus)["sku_no"],
            shipping_method=method,
            shipping_date=days_ago(ago),
            warehouse_date=days_ago(ago - 10),
            delay_days=mean_delay + rng.randint(-1, 1),
        )
        for ago in range(10, 600, 3)
        for method, mean_delay in [("SEA", 12), ("AIR", 0)]
    ]
    tables = {
        "sku_info": skus,
        "sales_info": sales,
        "sku_promotion_info": promotions,
        "inventory_aging_snapshot_info": snapshots,
        "shipping_order_info": shipments,
    }
    return {
        name: _duplicates_with_nulls(rows, rng) + rows for name, rows in tables.items()
    }


def _duplicates_with_nulls(rows: list[dict], rng: random.Random) -> list[dict]:
    """Return an all-null row plus duplicates of a 2% sample with some values randomly omitted."""
    sampled = rng.sample(rows, len(rows) // 50)
    return [
        {},
        *(
            {name: value for name, value in row.items() if rng.random() < 0.8}
            for row in sampled
        ),
    ]
