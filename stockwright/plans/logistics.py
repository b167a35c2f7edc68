"""Inbound logistics: shipment reliability, supplier lead times and open supply reconciliation."""

from __future__ import annotations

import logging
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.functions.dates import day
from stockwright.operators.inbound import (
    OPEN_PURCHASE,
    OPEN_SHIPMENT,
    PURCHASE_LATENESS,
    shipping_delays,
    with_eta,
)
from stockwright.operators.measures import drop_null_keys
from stockwright.operators.quantiles import MEDIAN, with_quantiles
from stockwright.params import DEFAULTS, PlanParams
from stockwright.plans.run import PlanningRun
from stockwright.sources.sinks import write_parquet
from stockwright.sources.tables import Source, open_tables
from stockwright.sources.workspace import output_folder

log = logging.getLogger(__name__)


def shipment_eta_validation(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate each shipment's free-text ETA, writing unparseable rows to a quarantine output."""
    status_expr = """
        CASE
            WHEN coalesce(trim(eat_date), '') = '' THEN 'missing'
            WHEN eta IS NULL THEN 'invalid'
            WHEN eta < shipping_date THEN 'before_shipping'
            ELSE 'ok'
        END"""
    validated_shipments = with_eta(open_tables(spark, source).shipments).selectExpr(
        "*", f"{status_expr} AS status"
    )
    invalid_shipments = (
        validated_shipments.filter("status = 'invalid'").drop("eta").hint("rebalance")
    )
    path = write_parquet(
        invalid_shipments,
        output_folder(spark, output_dir, "shipments"),
        "eta_quarantine",
    )
    log.info("shipments with an unreadable estimate: %s", path)
    return validated_shipments.select("id", "eat_date", "eta", "status")


def inbound_shipment_risk(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Return in-transit, overdue and customs-held quantities and delay statistics per SKU."""
    run = PlanningRun(spark, source, params)
    as_of_expr = day(run.as_of)
    return (
        with_eta(drop_null_keys(run.tables.shipments, "sku_no"))
        .groupBy("sku_no")
        .agg(
            *sum_columns(
                open_qty=f"if({OPEN_SHIPMENT}, shipping_qty, 0)",
                overdue_qty=f"if({OPEN_SHIPMENT} AND eta < {as_of_expr}, shipping_qty, 0)",
                held_qty=f"if({OPEN_SHIPMENT} AND customs_clearance_status = 'HELD', shipping_qty, 0)",
            ),
            *named_exprs(
                next_eta=f"min(if({OPEN_SHIPMENT} AND eta >= {as_of_expr}, eta, NULL))",
                no_eta_rows="count_if(eta IS NULL)",
                avg_delay_days="avg(delay_days)",
                max_delay_days="max(delay_days)",
            ),
        )
    )


def supplier_lead_time_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean production cycle and delivery delay statistics per supplier."""
    return (
        drop_null_keys(open_tables(spark, source).purchases, "supplier_name")
        .selectExpr("*", f"{PURCHASE_LATENESS} AS late_days")
        .groupBy("supplier_name")
        .agg(
            *named_exprs(
                po_lines="count(*)",
                sku_count="count(DISTINCT sku_no)",
                avg_cycle_days="avg(nullif(production_cycle, 0))",
                delivered_lines="count(late_days)",
                avg_late_days="avg(late_days)",
                max_late_days="max(late_days)",
                stddev_late_days="stddev_pop(late_days)",
                late_share="avg(int(late_days > 0))",
            )
        )
    )


def logistics_delay_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact median and 90th percentile of shipping delay per supplier and shipping method."""
    tables = open_tables(spark, source)
    group_cols = ["supplier_name", "shipping_method"]
    histogram = shipping_delays(tables.shipments, tables.skus, "shipping_method")
    return (
        with_quantiles(
            histogram,
            group_cols,
            "delay_days",
            "lines",
            p50=MEDIAN,
            p90=Fraction(9, 10),
        )
        .groupBy(*group_cols)
        .agg(
            *named_exprs(
                shipment_lines="sum(lines)",
                p50_delay_days="max(p50)",
                p90_delay_days="max(p90)",
                late_share="sum(if(delay_days > 0, lines, 0)) / sum(lines)",
            )
        )
    )


def open_supply_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile on-order and in-transit quantities in inventory against open purchase orders and shipments."""
    tables = open_tables(spark, source)
    booked_supply = tables.inventory.selectExpr(
        "sku_no", "po_qty AS booked_po_qty", "in_transit_qty AS booked_transit_qty"
    )
    open_purchases = tables.purchases.filter(OPEN_PURCHASE).selectExpr(
        "sku_no", "purchase_qty AS open_po_qty"
    )
    open_shipments = tables.shipments.filter(OPEN_SHIPMENT).selectExpr(
        "sku_no", "shipping_qty AS open_transit_qty"
    )
    qty_cols = (
        "booked_po_qty",
        "open_po_qty",
        "booked_transit_qty",
        "open_transit_qty",
    )
    status_expr = """
        CASE
            WHEN po_gap = 0 AND transit_gap = 0 THEN 'agreed'
            WHEN transit_gap = 0 THEN 'po_differs'
            WHEN po_gap = 0 THEN 'transit_differs'
            ELSE 'both_differ'
        END"""
    return (
        booked_supply.unionByName(open_purchases, allowMissingColumns=True)
        .unionByName(open_shipments, allowMissingColumns=True)
        .filter("sku_no IS NOT NULL")
        .groupBy("sku_no")
        .agg(*sum_columns(*qty_cols))
        .filter(" OR ".join(f"{column} <> 0" for column in qty_cols))
        .selectExpr(
            "sku_no",
            "booked_po_qty",
            "open_po_qty",
            "booked_po_qty - open_po_qty AS po_gap",
            "booked_transit_qty",
            "open_transit_qty",
            "booked_transit_qty - open_transit_qty AS transit_gap",
        )
        .selectExpr("*", f"{status_expr} AS status")
    )
