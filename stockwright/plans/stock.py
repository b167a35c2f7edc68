"""Inventory analysis: aging, safety stock and stockout projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.arithmetic import ceil_div, floor_div, ratio
from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.functions.dates import day
from stockwright.operators import measures
from stockwright.operators.inbound import NOT_CANCELLED, dated_arrivals
from stockwright.operators.joins import lookup_join
from stockwright.operators.masters import get_sku_attributes
from stockwright.operators.measures import (
    AGED_QTY_COLUMNS,
    WAREHOUSE_KEY,
    drop_null_keys,
)
from stockwright.params import DEFAULTS, PlanParams
from stockwright.plans.run import PlanningRun
from stockwright.sources.tables import Source, open_tables

_IS_UNDERSTOCKED = (
    "priority IN ('stockout', 'critical_before_lead_time', 'below_safety')"
)
_IS_SLOW_MOVING = "priority IN ('overstock_aging', 'no_recent_sales')"


def aging_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return aged stock per SKU and snapshot, with the change since the SKU's previous snapshot."""
    snapshot_window = "OVER (PARTITION BY sku_no ORDER BY snapshot_date)"
    change_exprs = {
        name.replace("_qty", "_change"): f"{name} - lag({name}) {snapshot_window}"
        for name in AGED_QTY_COLUMNS
    }
    snapshots_df = measures.snapshot_totals(open_tables(spark, source).aging).drop(
        "row_count"
    )
    return snapshots_df.select(
        "*",
        *named_exprs(
            previous_date=f"lag(snapshot_date) {snapshot_window}",
            **change_exprs,
            aged_90_share=ratio("aged_90_qty", "inventory_qty"),
        ),
    )


def warehouse_stock_aging(spark: SparkSession, source: Source) -> DataFrame:
    """Join current stock per SKU and warehouse to the latest aging snapshot for the same key."""
    tables = open_tables(spark, source)
    grouped_stock = drop_null_keys(tables.inventory, *WAREHOUSE_KEY).groupBy(
        *WAREHOUSE_KEY
    )
    aging_df = measures.latest_warehouse_aging(tables.aging).withColumnRenamed(
        "inventory_qty", "snapshot_qty"
    )
    return grouped_stock.agg(*sum_columns("inventory_qty", "saleable_qty")).join(
        aging_df.drop("row_count"), list(WAREHOUSE_KEY), "left"
    )


def shipments_into_aged_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return shipments whose SKU had year-old stock in its latest snapshot as of the shipping date.

    The as-of join uses distinct shipping dates, so each SKU's window partition is bounded by the date range.
    """
    tables = open_tables(spark, source)
    shipments_df = drop_null_keys(tables.shipments, "sku_no", "shipping_date").filter(
        NOT_CANCELLED
    )
    snapshots_df = measures.snapshot_totals(tables.aging).selectExpr(
        "sku_no",
        "snapshot_date AS day",
        "struct(snapshot_date, inventory_qty, aged_365_qty) AS snapshot",
    )
    as_of_window = (
        "PARTITION BY sku_no ORDER BY day, snapshot IS NULL ROWS UNBOUNDED PRECEDING"
    )
    aged_stock_df = (
        shipments_df.selectExpr("sku_no", "shipping_date AS day")
        .distinct()
        .unionByName(snapshots_df, allowMissingColumns=True)
        .selectExpr("*", f"last(snapshot, true) OVER ({as_of_window}) AS known")
        .filter("snapshot IS NULL AND known.aged_365_qty > 0")
        .selectExpr("sku_no", "day AS shipping_date", "known.*")
    )
    return lookup_join(
        shipments_df, aged_stock_df, ["sku_no", "shipping_date"], "inner"
    ).select(
        "id",
        "sku_no",
        "shipping_date",
        "shipping_qty",
        "snapshot_date",
        "inventory_qty",
        "aged_365_qty",
    )


def variability_safety_stock(
    spark: SparkSession,
    source: Source,
    params: PlanParams = DEFAULTS,
    service_factor: float = 1.65,
) -> DataFrame:
    """Compute safety stock from daily demand and shipping delay variability, alongside the fixed-policy quantity.

    The default ``service_factor`` is the z-score for a 95% cycle service level.
    """
    run = PlanningRun(spark, source, params)
    lookback_days = params.lookback_days
    # Sum of squares needs no rows for zero-sales days, and wide decimals avoid catastrophic cancellation.
    stddev_expr = f"sqrt({lookback_days} * squares - CAST(sales_qty AS DECIMAL(19,0)) * sales_qty) / {lookback_days}"
    demand_df = (
        measures.daily_sales(run.recent_sales)
        .groupBy("sku_no")
        .agg(
            *sum_columns(
                sales_qty="day_qty", squares="CAST(day_qty AS DECIMAL(19,0)) * day_qty"
            )
        )
        .filter("sales_qty > 0")
        .select(
            "sku_no",
            *named_exprs(
                daily_mean=f"sales_qty / {lookback_days}", daily_stddev=stddev_expr
            ),
        )
    )
    delays_df = (
        drop_null_keys(run.tables.shipments, "sku_no")
        .groupBy("sku_no")
        .agg(*named_exprs(swing="stddev_pop(delay_days)"))
    )
    variance_expr = "greatest(lead_time_days, 0) * pow(daily_stddev, 2) + pow(daily_mean * coalesce(swing, 0), 2)"
    return run.with_measures(demand_df, delays_df, run.stock, run.terms).select(
        "sku_no",
        "daily_mean",
        "daily_stddev",
        *named_exprs(
            delay_stddev="coalesce(swing, 0)",
            safety_stock_qty=f"{float(service_factor)}D * sqrt({variance_expr})",
            policy_safety_qty="daily_mean * safety_days",
        ),
    )


def projected_stockout_date(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Project each selling SKU's stockout date, days out of stock and peak shortage within the horizon.

    Stock falls linearly between arrivals, so each interval is solved in closed form rather than day by day.
    """
    run = PlanningRun(spark, source, params)
    lookback_days = params.lookback_days
    on_hand_df = run.tables.inventory.selectExpr(
        "sku_no", "1 AS from_day", "saleable_qty AS qty", "0L AS sold"
    )
    arrivals_df = dated_arrivals(run.tables.shipments, run.tables.purchases).selectExpr(
        "sku_no", f"greatest(1, datediff(due_date, {day(run.as_of)}))", "qty", "0L"
    )
    sales_df = run.recent_sales.selectExpr("sku_no", "1", "0L", "sales_qty")
    day_window = "OVER (PARTITION BY sku_no ORDER BY from_day)"
    intervals_df = (
        drop_null_keys(on_hand_df.union(arrivals_df).union(sales_df), "sku_no")
        .filter(f"from_day <= {max(params.horizon_days, 1)}")
        .groupBy("sku_no", "from_day")
        .agg(*sum_columns("qty", "sold"))
        .selectExpr(
            "sku_no",
            "from_day",
            f"coalesce(lead(from_day) {day_window} - 1, {params.horizon_days}) AS to_day",
            f"sum(qty) {day_window} AS supply",
            f"sum(sold) {day_window} AS sales_qty",
        )
        .filter("sales_qty > 0")
        .selectExpr(
            "*",
            f"greatest(from_day, {floor_div(f'supply * {lookback_days}', 'sales_qty')} + 1) AS short_from",
        )
    )
    return intervals_df.groupBy("sku_no").agg(
        *named_exprs(
            stockout_date=f"date_add({day(run.as_of)}, int(min(if(short_from <= to_day, short_from, NULL))))",
            short_days="int(sum(greatest(0, to_day - short_from + 1)))",
            worst_shortage_qty=f"greatest(0, max({ceil_div('sales_qty * to_day', lookback_days)} - supply))",
        )
    )


def inventory_risk_rollup(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Roll up understocked SKUs, slow-moving stock value and aged units by brand, by category and in total."""
    run = PlanningRun(spark, source, params)
    group_columns = ["category_name", "brand_name"]
    brand_totals_df = (
        run.recommendations.join(
            get_sku_attributes(run.tables.skus, *group_columns), "sku_no", "left"
        )
        .fillna("UNKNOWN", group_columns)
        .groupBy(*group_columns)
        .agg(
            *named_exprs(
                sku_count="count(*)",
                short_skus=f"count_if({_IS_UNDERSTOCKED})",
                idle_skus=f"count_if({_IS_SLOW_MOVING})",
            ),
            *sum_columns(
                "inventory_amount",
                idle_amount=f"if({_IS_SLOW_MOVING}, inventory_amount, 0)",
            ),
            *sum_columns("aged_90_qty", "aged_365_qty"),
        )
    )
    measure_columns = brand_totals_df.columns[len(group_columns) :]
    stack_args = "'brand', category_name, brand_name, 'category', category_name, NULL, 'total', NULL, NULL"
    stacked_df = brand_totals_df.selectExpr(
        f"stack(3, {stack_args}) AS (level, category_name, brand_name)",
        *measure_columns,
    )
    # Add a placeholder so that empty input still produces a grand total row.
    total_placeholder_df = spark.sql("SELECT 'total' AS level")
    with_total_df = stacked_df.unionByName(
        total_placeholder_df, allowMissingColumns=True
    )
    return with_total_df.groupBy("level", *group_columns).agg(
        *sum_columns(*measure_columns)
    )
