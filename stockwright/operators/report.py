"""Detail rows and summary metrics for the replenishment report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import rounded_ratio
from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.functions.text import format_table_cell
from stockwright.operators.joins import lookup_join
from stockwright.operators.measures import PROFIT_RATES
from stockwright.operators.policy import URGENCY
from stockwright.operators.ranking import running_totals
from stockwright.params import ReportOptions, SkuTable
from stockwright.sources.workspace import materialize

# Report columns, in the order that planners' spreadsheets expect.
REPORT_COLUMNS = """
    as_of_date sku_no sku_name spu_no brand_name supplier_name category_name priority
    daily_sales sales_qty sales_amount order_count first_sales_date last_sales_date
    inventory_qty saleable_qty unsellable_qty in_transit_qty po_qty stock_position_qty coverage_days
    lead_time_days target_days safety_days max_stock_days demand_days
    target_stock_qty raw_replenishment_qty supplier_moq recommended_qty
    promo_planned_qty next_promotion_start_date next_promotion_end_date
    aged_90_qty aged_120_qty aged_365_qty aging_snapshot_date
    net_sales_amount gross_profit_amount marketplace_profit
    avg_gross_profit_rate avg_marketplace_profit_rate warehouse_count warehouses
""".split()

# The subset of report columns used by the summary. None of these requires the profit table.
SUMMARY_COLUMNS = """
    as_of_date sku_no sku_name supplier_name priority daily_sales sales_qty coverage_days
    supplier_moq recommended_qty aged_365_qty
""".split()

_NAME_WIDTH = 48
_SUPPLIER_WIDTH = 32


def report_order() -> list[Column]:
    """Return the sort keys: most urgent first, then order quantity and daily sales descending, then tiebreakers."""
    return [
        F.expr(URGENCY),
        F.desc("recommended_qty"),
        F.desc("daily_sales"),
        F.col("sku_no"),
        F.col("master_id"),
    ]


def build_report_rows(
    recommendations: DataFrame,
    skus: DataFrame,
    lookback_days: int,
    options: ReportOptions,
    columns: Sequence[str] = REPORT_COLUMNS,
) -> DataFrame:
    """Build unsorted report rows: one per master record of each selected SKU, or one if it has none.

    The result contains ``columns`` plus ``master_id``, which ``report_order`` requires.
    """
    sku_master = skus.filter("sku_no IS NOT NULL").selectExpr(
        "sku_no",
        "id AS master_id",
        "sku_name",
        "spu_no",
        "brand_name",
        "supplier_name AS master_supplier",
        "category_name",
    )
    scaled_target_stock = (
        f"sales_qty * demand_days + promo_planned_qty * {lookback_days}"
    )
    display_exprs = {
        "supplier_name": "coalesce(master_supplier, supplier_name)",
        "daily_sales": rounded_ratio("sales_qty", lookback_days, 4),
        "coverage_days": rounded_ratio(
            f"stock_position_qty * {lookback_days}", "sales_qty", 1
        ),
        "target_stock_qty": rounded_ratio(scaled_target_stock, lookback_days, 0),
        **{
            f"avg_{rate}": rounded_ratio(f"{rate}_sum", f"{rate}_count", 2)
            for rate in PROFIT_RATES
        },
    }
    joined = lookup_join(
        sku_master,
        _filter_report_skus(recommendations, options),
        ["sku_no"],
        "right",
        spread_by="master_id",
    )
    report = joined.selectExpr(
        *[f"{display_exprs.get(name, name)} AS {name}" for name in columns], "master_id"
    )
    if not options.limit:
        return report
    return (
        with_report_position(materialize(report))
        .filter(f"position <= {options.limit}")
        .drop("position")
    )


def _filter_report_skus(
    recommendations: DataFrame, options: ReportOptions
) -> DataFrame:
    if isinstance(options.skus, SkuTable):
        recommendations = recommendations.join(
            options.skus.rows.select("sku_no").distinct(), "sku_no", "left_semi"
        )
    elif options.skus:
        recommendations = recommendations.filter(F.col("sku_no").isin(*options.skus))
    # A SKU with a recommended order is never labelled healthy, so filtering on priority is sufficient.
    return (
        recommendations
        if options.include_healthy
        else recommendations.filter("priority <> 'healthy'")
    )


def with_report_position(report: DataFrame) -> DataFrame:
    """Add ``position``, the row number in report order, without a single-partition sort."""
    return running_totals(report, [], report_order(), position="1")


def top_actions(report: DataFrame, limit: int) -> DataFrame:
    """Return the most urgent rows with a recommended order, truncating names to fit the summary table.

    The result is only a page of rows, so a single-partition window is enough to number them.
    """
    sort_keys = report_order()
    top_rows = report.filter("recommended_qty > 0").orderBy(*sort_keys).limit(limit)
    return top_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*sort_keys)).cast("bigint")
    ).selectExpr(
        "position",
        "priority",
        "sku_no",
        f"{format_table_cell('sku_name', _NAME_WIDTH)} AS name",
        "daily_sales",
        "coverage_days",
        "recommended_qty",
        "supplier_moq",
        "aged_365_qty",
        f"{format_table_cell('supplier_name', _SUPPLIER_WIDTH)} AS supplier",
    )


def summary_totals(report: DataFrame) -> DataFrame:
    """Aggregate the report into a single row of totals."""
    return report.agg(
        *named_exprs(
            as_of_date="max(as_of_date)",
            rows_returned="count(*)",
            action_rows="count_if(recommended_qty > 0)",
        ),
        *sum_columns(
            total_recommended_qty="recommended_qty", total_sales_qty="sales_qty"
        ),
    ).selectExpr(
        "*",
        "format_number(total_recommended_qty, 0) AS total_recommended_text",
        "format_number(total_sales_qty, 0) AS total_sales_text",
    )


def totals_by_priority(report: DataFrame) -> DataFrame:
    """Return the row count, count of rows with an order, and recommended and sold quantities per priority."""
    counts = named_exprs(
        row_count="count(*)", action_rows="count_if(recommended_qty > 0)"
    )
    return report.groupBy("priority").agg(
        *counts, *sum_columns("recommended_qty", "sales_qty")
    )


def priority_mix(report: DataFrame) -> DataFrame:
    """Return the row count per priority (at most eight), numbered in alphabetical order of the labels."""
    sorted_counts = totals_by_priority(report).selectExpr(
        "sort_array(collect_list(struct(priority, row_count))) AS mix"
    )
    return sorted_counts.selectExpr("posexplode(mix)").selectExpr(
        "col.priority", "bigint(pos + 1) AS position", "col.row_count"
    )
