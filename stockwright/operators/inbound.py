"""Inbound shipments and purchase orders: open-status filters, due dates and historical delays."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.functions.text import parse_date
from stockwright.operators.masters import get_sku_attributes
from stockwright.operators.measures import drop_null_keys

NOT_CANCELLED = "(shipping_status IS NULL OR shipping_status <> 'CANCELLED')"
OPEN_SHIPMENT = f"(warehouse_date IS NULL AND {NOT_CANCELLED})"
OPEN_PURCHASE = "po_status = 'OPEN'"
PURCHASE_LATENESS = "datediff(actual_delivery_date, expected_delivery_date)"


def with_eta(shipments: DataFrame) -> DataFrame:
    """Add ``eta``, the manually entered arrival estimate parsed as a date, or null if it cannot be parsed."""
    return shipments.selectExpr("*", f"{parse_date('eat_date')} AS eta")


def dated_arrivals(shipments: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return ``sku_no``, ``due_date`` and ``qty`` for open shipments and purchase orders that have a due date."""
    open_shipments = with_eta(shipments.filter(OPEN_SHIPMENT)).selectExpr(
        "sku_no", "eta", "shipping_qty"
    )
    open_purchases = purchases.filter(OPEN_PURCHASE).select(
        "sku_no", "expected_delivery_date", "purchase_qty"
    )
    return (
        open_shipments.union(open_purchases)
        .toDF("sku_no", "due_date", "qty")
        .filter("due_date IS NOT NULL")
    )


def shipping_delays(shipments: DataFrame, skus: DataFrame, *keys: str) -> DataFrame:
    """Build a histogram of shipment ``lines`` by ``delay_days``, SKU master supplier and any additional keys."""
    return (
        drop_null_keys(shipments, "delay_days")
        .groupBy("sku_no", *keys, "delay_days")
        .agg(*named_exprs(lines="count(*)"))
        .join(get_sku_attributes(skus, "supplier_name"), "sku_no", "left")
        .groupBy("supplier_name", *keys, "delay_days")
        .agg(*sum_columns("lines"))
    )


def production_delays(purchases: DataFrame) -> DataFrame:
    """Build a histogram of delivered purchase ``lines`` by supplier and ``delay_days``."""
    delivered = drop_null_keys(
        purchases.selectExpr("supplier_name", f"{PURCHASE_LATENESS} AS delay_days"),
        "delay_days",
    )
    return delivered.groupBy("supplier_name", "delay_days").agg(
        *named_exprs(lines="count(*)")
    )
