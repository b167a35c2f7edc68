"""Per-SKU aggregations of the source tables.

All of these use partial aggregation before the shuffle, so best-selling SKUs do not cause skew.
The results are co-partitioned and can be joined without another exchange.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from stockwright.functions.arithmetic import ratio
from stockwright.functions.columns import (
    max_positive,
    max_policy_value,
    named_exprs,
    total,
    sum_columns,
)
from stockwright.functions.dates import day

ORDER_LINE_KEY = ("platform_order_no", "sku_no")
WAREHOUSE_KEY = ("sku_no", "physical_warehouse_name")
AGED_QTY_COLUMNS = {
    "aged_90_qty": "up_90_qty",
    "aged_120_qty": "up_120_qty",
    "aged_365_qty": "up_365_qty",
}
PROFIT_AMOUNTS = ("net_sales_amount", "gross_profit_amount", "marketplace_profit")
FEE_COLUMNS = (
    "advertising_fee",
    "commission_fee",
    "fulfillment_fee",
    "other_fee",
    "warehouse_fee",
)
PROFIT_RATES = ("gross_profit_rate", "marketplace_profit_rate")


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows in which any key is null, using a filter that can be pushed down to the scan."""
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def sku_universe(skus: DataFrame, inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the distinct SKUs across the master, inventory and sales tables."""
    sku_numbers = (
        skus.select("sku_no")
        .union(inventory.select("sku_no"))
        .union(sales.select("sku_no"))
    )
    return drop_null_keys(sku_numbers, "sku_no").distinct()


def sales_velocity(
    sales: DataFrame, lookback_days: int, keys: Sequence[str] = ("sku_no",)
) -> DataFrame:
    """Aggregate quantity, amount, order count and daily rate from sales already filtered to the lookback window."""
    return (
        drop_null_keys(sales, *keys)
        .groupBy(*keys)
        .agg(
            *sum_columns("sales_qty", "sales_amount"),
            *named_exprs(
                order_count="count(DISTINCT platform_order_no)",
                first_sales_date="min(sales_date)",
                last_sales_date="max(sales_date)",
            ),
        )
        .selectExpr("*", f"sales_qty / {lookback_days} AS daily_sales")
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Sum sales into ``day_qty``, leaving at most one row per SKU and calendar day."""
    valid_sales = drop_null_keys(sales, "sku_no", "sales_date")
    return valid_sales.groupBy("sku_no", "sales_date").agg(
        *sum_columns(day_qty="sales_qty")
    )


def first_activity_dates(sales: DataFrame, aging: DataFrame) -> DataFrame:
    """Return each SKU's ``first_sold`` date from sales and ``first_stocked`` date from the aging snapshots."""
    sold = sales.filter("sales_qty > 0").select("sku_no", "sales_date")
    stocked = aging.filter("inventory_qty > 0").select("sku_no", "snapshot_date")
    activity = drop_null_keys(
        sold.unionByName(stocked, allowMissingColumns=True), "sku_no"
    )
    return activity.groupBy("sku_no").agg(
        *named_exprs(first_sold="min(sales_date)", first_stocked="min(snapshot_date)")
    )


def stock_position(
    inventory: DataFrame, keys: Sequence[str] = ("sku_no",)
) -> DataFrame:
    """Aggregate stock, stock value, policy days and warehouse names. The position excludes unsellable stock."""
    return (
        drop_null_keys(inventory, "sku_no")
        .groupBy(*keys)
        .agg(
            *sum_columns(
                "inventory_qty",
                "saleable_qty",
                "unsellable_qty",
                "in_transit_qty",
                "po_qty",
            ),
            *sum_columns("inventory_amount"),
            *named_exprs(
                target_stock_days=max_policy_value("target_stock_days"),
                safe_stock_days=max_policy_value("safe_stock_days"),
                max_stock_days=max_policy_value("max_stock_days"),
                stock_negative="bool_or(saleable_qty < 0 OR inventory_qty < 0)",
                names="sort_array(collect_set(physical_warehouse_name))",
            ),
        )
        .selectExpr(
            "* EXCEPT (target_stock_days, safe_stock_days, max_stock_days, names)",
            "saleable_qty + in_transit_qty + po_qty AS stock_position_qty",
            "target_stock_days",
            "safe_stock_days",
            "max_stock_days",
            "bigint(size(names)) AS warehouse_count",
            "if(size(names) > 0, array_join(names, '; '), NULL) AS warehouses",
        )
    )


def purchase_terms(purchases: DataFrame) -> DataFrame:
    """Aggregate supplier, MOQ, production cycle, capacity and purchase totals over all of a SKU's orders."""
    return (
        drop_null_keys(purchases, "sku_no")
        .groupBy("sku_no")
        .agg(
            *named_exprs(
                supplier_name="max(supplier_name)",
                supplier_moq=max_policy_value("supplier_moq"),
                production_cycle=max_policy_value("production_cycle"),
                lead_time_known="bool_or(production_cycle <> 0)",
                production_capacity=max_positive("production_capacity"),
                latest_expected_delivery_date="max(expected_delivery_date)",
            ),
            *sum_columns(
                historical_purchase_qty="purchase_qty",
                historical_purchase_amount="purchase_amount",
            ),
        )
    )


def supplier_capacities(purchases: DataFrame) -> DataFrame:
    """Return each supplier's ``capacity`` in units per month, taken as the maximum across its orders."""
    suppliers = drop_null_keys(purchases, "supplier_name").groupBy("supplier_name")
    return suppliers.agg(*named_exprs(capacity=max_positive("production_capacity")))


def active_promotions(
    promotions: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Sum planned demand per SKU for promotions that overlap the horizon. Ongoing promotions are not prorated."""
    return (
        drop_null_keys(promotions, "sku_no")
        .filter(f"promotion_start_date <= date_add({day(as_of)}, {horizon_days})")
        .filter(f"promotion_end_date >= {day(as_of)}")
        .groupBy("sku_no")
        .agg(
            *sum_columns(
                promo_planned_qty="plan_discount_count",
                promo_discount_amount="plan_discount_amount",
                promo_estimated_increment="estimated_increment",
            ),
            *named_exprs(
                next_promotion_start_date="min(promotion_start_date)",
                next_promotion_end_date="max(promotion_end_date)",
            ),
        )
    )


def snapshot_totals(aging: DataFrame, keys: Sequence[str] = ("sku_no",)) -> DataFrame:
    """Aggregate row count, stock and aged stock per key and snapshot date."""
    return (
        drop_null_keys(aging, *keys, "snapshot_date")
        .groupBy(*keys, "snapshot_date")
        .agg(
            *named_exprs(row_count="count(*)"),
            *sum_columns("inventory_qty", **AGED_QTY_COLUMNS),
        )
    )


def latest_snapshot(
    snapshots: DataFrame, keys: Sequence[str] = ("sku_no",)
) -> DataFrame:
    """Return the latest row per key. The input must have one row per key and ``snapshot_date``."""
    value_columns = [
        name for name in snapshots.columns if name not in (*keys, "snapshot_date")
    ]
    latest_exprs = {name: f"max_by({name}, snapshot_date)" for name in value_columns}
    return snapshots.groupBy(*keys).agg(
        *named_exprs(snapshot_date="max(snapshot_date)", **latest_exprs)
    )


def latest_aging(aging: DataFrame) -> DataFrame:
    """Return each SKU's aged stock on its latest snapshot date, summed over the warehouses that reported that day."""
    latest = latest_snapshot(snapshot_totals(aging))
    return latest.selectExpr(
        "sku_no", "snapshot_date AS aging_snapshot_date", *AGED_QTY_COLUMNS
    )


def latest_warehouse_aging(aging: DataFrame) -> DataFrame:
    """Return row count, stock and aged stock from the latest snapshot of each (SKU, warehouse) pair."""
    return latest_snapshot(snapshot_totals(aging, WAREHOUSE_KEY), WAREHOUSE_KEY)


def order_items(
    sales: DataFrame, profit: DataFrame, market_filter: Column
) -> DataFrame:
    """Return each order and SKU in ``sales`` with its profit totals and totals of lines matching ``market_filter``.

    Profit rows have no date, so they are matched to a time window by order and SKU. ``pairs`` is the unfiltered
    sales line count; weighting by it reproduces the totals of a many-to-many join without the fan-out. Both sides
    are pre-aggregated, so the join has no hot keys, and each table is scanned once.
    """
    sales_totals = (
        drop_null_keys(sales, "sku_no")
        .withColumn("counts", market_filter)
        .groupBy(*ORDER_LINE_KEY)
        .agg(
            *named_exprs(
                pairs="count(*)",
                is_sold="bool_or(counts)",
                sales_qty="sum(if(counts, sales_qty, NULL))",
                sales_amount="sum(if(counts, sales_amount, NULL))",
                first_sales_date="min(if(counts, sales_date, NULL))",
                last_sales_date="max(if(counts, sales_date, NULL))",
            )
        )
    )
    agg_exprs = {
        **{name: f"sum({name})" for name in (*PROFIT_AMOUNTS, *FEE_COLUMNS)},
        **{f"{rate}_sum": f"sum(bigint({rate} * 100))" for rate in PROFIT_RATES},
        **{f"{rate}_count": f"100 * count_if({rate} <> 0)" for rate in PROFIT_RATES},
        "purchase_cost": "sum(purchase_cost_price)",
        "profit_rows": "count(*)",
    }
    profit_totals = (
        drop_null_keys(profit, *ORDER_LINE_KEY)
        .groupBy(*ORDER_LINE_KEY)
        .agg(*named_exprs(**agg_exprs))
    )
    return sales_totals.join(profit_totals.hint("merge"), list(ORDER_LINE_KEY), "left")


def sum_money(amount: str) -> str:
    """Return a SQL aggregate that sums monetary amounts or subtotals as DECIMAL(28,2), defaulting to 0."""
    return f"CAST({total(amount)} AS DECIMAL(28,2))"


def profit_and_costs(items: DataFrame) -> DataFrame:
    """Sum profit, cost of goods and fees for each SKU that has profit rows, counting each row once."""
    amounts = {
        name: sum_money(name)
        for name in (*PROFIT_AMOUNTS, *FEE_COLUMNS, "purchase_cost")
    }
    return (
        drop_null_keys(items, "profit_rows")
        .groupBy("sku_no")
        .agg(*named_exprs(**amounts))
    )


def window_metrics(items: DataFrame, count_once: bool = False) -> DataFrame:
    """Aggregate demand, profit and mean margins per SKU. A rate of 0 means "not computed" and is excluded.

    The exact ``<rate>_sum`` and ``<rate>_count`` are also returned so that each mean can be rounded accurately.
    """
    weight = "1" if count_once else "pairs"
    rate_columns = [
        f"{rate}_{suffix}" for rate in PROFIT_RATES for suffix in ("sum", "count")
    ]
    sku_totals = items.groupBy("sku_no").agg(
        *sum_columns(
            "sales_qty", **{name: f"{name} * {weight}" for name in rate_columns}
        ),
        *named_exprs(
            sales_amount=sum_money("sales_amount"),
            order_count="count(if(is_sold, platform_order_no, NULL))",
            first_sales_date="min(first_sales_date)",
            last_sales_date="max(last_sales_date)",
            **{name: sum_money(f"{name} * {weight}") for name in PROFIT_AMOUNTS},
        ),
    )
    return sku_totals.select(
        "*",
        *named_exprs(
            **{
                f"avg_{rate}": ratio(f"{rate}_sum", f"{rate}_count")
                for rate in PROFIT_RATES
            }
        ),
    )
