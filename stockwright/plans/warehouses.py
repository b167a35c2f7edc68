"""Warehouse-level replenishment that transfers surplus stock before purchasing.

Sales have a country and a store but no warehouse. Routes rank the eligible warehouses, and demand goes to
the highest-ranked one that carries the SKU, falling back to the highest-ranked overall. A country with no
route is served by the SKU's warehouses prefixed with its country code, such as 'DE-Nord'. Unrouted demand
and stock with a null warehouse are grouped under 'UNASSIGNED', which is never a transfer source.

All windows in this module are partitioned by SKU and span that SKU's warehouses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.arithmetic import ceil_div, ratio, ceil_to_multiple
from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.functions.text import normalise_code
from stockwright.operators import measures
from stockwright.operators.joins import lookup_join
from stockwright.operators.masters import get_latest_rows
from stockwright.operators.measures import WAREHOUSE_KEY, drop_null_keys
from stockwright.operators.monthly import allocate_proportionally
from stockwright.params import DEFAULTS, PlanParams
from stockwright.plans.run import PlanningRun
from stockwright.sources.tables import Source
from stockwright.sources.workspace import materialize

_WAREHOUSE_COLUMN = "physical_warehouse_name"
_NO_WAREHOUSE = "UNASSIGNED"
_SKU_WINDOW = "OVER (PARTITION BY sku_no)"


def warehouse_replenishment_plan(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Compute target stock, transfers and purchases per SKU and warehouse, using each warehouse's policy days.

    Only saleable stock above a warehouse's target is transferred, starting with the sources that have the
    most aged stock and the destinations with the least cover. The remaining shortfall becomes one purchase
    per SKU, rounded up to a multiple of the MOQ. The excess goes to the warehouse with the largest shortfall.
    """
    shortfall_expr = "(need_qty - transfer_in_qty)"
    return (
        _rebalance_stock(PlanningRun(spark, source, params))
        .selectExpr(
            "*",
            f"sum({shortfall_expr}) {_SKU_WINDOW} AS sku_lacks",
            f"row_number() OVER (PARTITION BY sku_no ORDER BY {shortfall_expr} DESC, {_WAREHOUSE_COLUMN}) = 1 AS lacks_most",
        )
        .selectExpr(
            *WAREHOUSE_KEY,
            "sales_qty",
            "saleable_qty",
            "stock_position_qty",
            "demand_days",
            "target_stock_qty",
            "transfer_in_qty",
            "transfer_out_qty",
            f"{shortfall_expr} + if(lacks_most, {ceil_to_multiple('sku_lacks', 'supplier_moq')} - sku_lacks, 0) AS purchase_qty",
            "supplier_moq",
        )
    )


def warehouse_transfer_list(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Return the warehouse plan's transfer quantities by SKU, source warehouse and destination warehouse.

    Sources and destinations are matched on their cumulative transfer quantities. Each interval between
    consecutive boundaries is one transfer, so a SKU has fewer transfers than warehouses.
    """
    boundaries_expr = f"""stack(
        2,
        transfer_out_qty, sent_through, {_WAREHOUSE_COLUMN}, NULL,
        transfer_in_qty, received_through, NULL, {_WAREHOUSE_COLUMN}
    ) AS (qty, reach, sender, receiver)"""
    boundary_window = "OVER (PARTITION BY sku_no ORDER BY reach DESC)"
    return (
        _rebalance_stock(PlanningRun(spark, source, params))
        .selectExpr("sku_no", boundaries_expr)
        .filter("qty > 0")
        .selectExpr(
            "sku_no",
            f"last(sender, true) {boundary_window} AS from_warehouse",
            f"last(receiver, true) {boundary_window} AS to_warehouse",
            f"reach - lead(reach, 1, 0) {boundary_window} AS transfer_qty",
        )
        .filter("transfer_qty > 0")
    )


def _rebalance_stock(run: PlanningRun) -> DataFrame:
    aging_df = measures.latest_warehouse_aging(run.snapshots).select(
        *WAREHOUSE_KEY, "aged_90_qty"
    )
    stock_df = measures.stock_position(
        run.tables.inventory.fillna(_NO_WAREHOUSE, [_WAREHOUSE_COLUMN]), WAREHOUSE_KEY
    )
    warehouses_df = _allocate_demand(
        stock_df.join(aging_df, list(WAREHOUSE_KEY), "left"), _routed_sales(run)
    )
    transferable_expr = f"if({_WAREHOUSE_COLUMN} = '{_NO_WAREHOUSE}', 0, saleable_qty)"
    source_window = f"OVER (PARTITION BY sku_no ORDER BY aged_90_qty DESC, surplus_qty DESC, {_WAREHOUSE_COLUMN})"
    destination_window = f"OVER (PARTITION BY sku_no ORDER BY {ratio('stock_position_qty', 'sales_qty')}, {_WAREHOUSE_COLUMN})"
    return (
        run.with_measures(warehouses_df, run.terms)
        .selectExpr(
            "*",
            "greatest(0, lead_time_days + target_days + safety_days) AS demand_days",
        )
        .selectExpr(
            "*",
            f"{ceil_div('sales_qty * demand_days', run.params.lookback_days)} AS target_stock_qty",
        )
        .selectExpr(
            "*",
            "if(sales_qty > 0, greatest(0, target_stock_qty - stock_position_qty), 0) AS need_qty",
            f"greatest(0, least({transferable_expr}, stock_position_qty - target_stock_qty)) AS surplus_qty",
        )
        .selectExpr(
            "*",
            f"least(sum(need_qty) {_SKU_WINDOW}, sum(surplus_qty) {_SKU_WINDOW}) AS moved",
            f"sum(surplus_qty) {source_window} AS offered",
            f"sum(need_qty) {destination_window} AS asked",
        )
        .selectExpr(
            "*",
            "least(moved, offered) AS sent_through",
            "least(moved, asked) AS received_through",
            "least(moved, offered) - least(moved, offered - surplus_qty) AS transfer_out_qty",
            "least(moved, asked) - least(moved, asked - need_qty) AS transfer_in_qty",
        )
    )


def _routed_sales(run: PlanningRun) -> DataFrame:
    """Return net ``qty`` per SKU, store and country, with the ranked candidate warehouses in ``choices``.

    Sales lines with a null country fall back to the store's country.
    """
    stores_df = get_latest_rows(run.tables.stores, ["store_name"], ["country"]).toDF(
        "store_name", "store_country"
    )
    grouped_sales = drop_null_keys(run.recent_sales, "sku_no").groupBy(
        "sku_no", "store_name", "country"
    )
    sales_df = materialize(grouped_sales.agg(*sum_columns(qty="sales_qty")))
    sales_df = lookup_join(
        sales_df, stores_df, ["store_name"], spread_by="sku_no"
    ).selectExpr(
        "sku_no",
        "store_name",
        "qty",
        f"{normalise_code('coalesce(country, store_country)')} AS country",
    )
    route_set_expr = f"collect_set(struct(route_rank IS NULL AS unranked, route_rank, store_name IS NULL AS general, {_WAREHOUSE_COLUMN}))"
    routes_df = materialize(
        drop_null_keys(run.tables.routes, "country", _WAREHOUSE_COLUMN)
        .groupBy(*named_exprs(country=normalise_code("country")), "store_name")
        .agg(*named_exprs(own_routes=route_set_expr))
    )
    country_routes_df = routes_df.filter("store_name IS NULL").selectExpr(
        "country", "own_routes AS general_routes"
    )
    sales_df = lookup_join(
        sales_df, routes_df, ["country", "store_name"], spread_by="sku_no"
    )
    candidates_expr = f"sort_array(flatten(array_compact(array(own_routes, general_routes)))).{_WAREHOUSE_COLUMN}"
    return lookup_join(
        sales_df, country_routes_df, ["country"], spread_by="sku_no"
    ).selectExpr("*", f"{candidates_expr} AS choices")


def _allocate_demand(stock_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Allocate each SKU's net sales across its warehouses as ``sales_qty``.

    A warehouse with net returns gets no demand, and its returns reduce the other allocations proportionally.
    """
    sku_warehouses_df = stock_df.groupBy("sku_no").agg(
        *named_exprs(carrying=f"sort_array(collect_list({_WAREHOUSE_COLUMN}))")
    )
    assigned_warehouse_expr = f"""coalesce(
        get(array_intersect(choices, carrying), 0),
        get(choices, 0),
        get(filter(carrying, name -> startswith(name, concat(country, '-'))), 0),
        '{_NO_WAREHOUSE}'
    )"""
    warehouse_sales_df = (
        sales_df.join(sku_warehouses_df, "sku_no", "left")
        .groupBy("sku_no", *named_exprs(**{_WAREHOUSE_COLUMN: assigned_warehouse_expr}))
        .agg(*sum_columns("qty"))
        .selectExpr("*", f"sum(qty) {_SKU_WINDOW} AS sku_qty")
        .filter("qty > 0 AND sku_qty > 0")
    )
    demand_df = allocate_proportionally(
        warehouse_sales_df, "sku_qty", "qty", _WAREHOUSE_COLUMN, "sales_qty"
    ).select(*WAREHOUSE_KEY, "sales_qty")
    return stock_df.join(demand_df, list(WAREHOUSE_KEY), "full")
