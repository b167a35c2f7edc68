"""Demand corrections for seasonality, bulk-order outliers and stockouts in sales history."""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame

from stockwright.functions.arithmetic import ratio
from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.functions.dates import day, month_start, in_trailing_months
from stockwright.operators.masters import with_category
from stockwright.operators.measures import drop_null_keys, snapshot_totals
from stockwright.operators.quantiles import MEDIAN, with_quantiles

_SEASON_MONTHS = 24
_OUTLIER_DEVIATIONS = 6


def season_index(sales: DataFrame, skus: DataFrame, as_of: date) -> DataFrame:
    """Compute daily sales per category and calendar month, relative to the category's trailing two-year mean."""
    days = Counter()
    for offset in range(-_SEASON_MONTHS, 0):
        month = month_start(as_of, offset)
        days[month.month] += (month_start(month, 1) - month).days
    stack_args = ", ".join(
        f"{month}, qty_{month}, {day_count}"
        for month, day_count in sorted(days.items())
    )
    sku_monthly_sales = (
        drop_null_keys(sales, "sku_no")
        .filter(in_trailing_months("sales_date", as_of, _SEASON_MONTHS))
        .groupBy("sku_no", *named_exprs(month_of_year="month(sales_date)"))
        .agg(*sum_columns("sales_qty"))
    )
    pivot_exprs = {
        f"qty_{month}": f"if(month_of_year = {month}, sales_qty, 0)" for month in days
    }
    index_expr = ratio("sales_qty / days", f"period_qty / {days.total()}")
    return (
        with_category(sku_monthly_sales, skus)
        .groupBy("category_name")
        .agg(*sum_columns(period_qty="sales_qty", **pivot_exprs))
        .selectExpr(
            "category_name",
            "period_qty",
            f"stack(12, {stack_args}) AS (month_of_year, sales_qty, days)",
        )
        .selectExpr("* EXCEPT (period_qty)", f"{index_expr} AS season_index")
    )


def compute_line_caps(sales: DataFrame) -> DataFrame:
    """Compute ``cap_qty`` per SKU, the quantity above which an order line is an outlier."""
    return (
        _capped_histogram(sales)
        .groupBy("sku_no")
        .agg(*named_exprs(cap_qty="max(cap_qty)"))
    )


def compute_capped_demand(sales: DataFrame, window_filter: str) -> DataFrame:
    """Compute the outlier cap and the sum of capped line quantities for each SKU with a sale in the window."""
    return (
        _capped_histogram(sales, recent=f"count_if({window_filter})")
        .filter("recent > 0")
        .groupBy("sku_no", "median_qty", "cap_qty")
        .agg(
            *sum_columns(
                sales_qty="recent * qty",
                abnormal_lines="if(qty > cap_qty, recent, 0)",
                corrected_qty="recent * least(qty, cap_qty)",
            ),
            *named_exprs(has_sale="max(qty) > 0"),
        )
        .filter("has_sale")
        .drop("has_sale")
    )


def find_stockout_periods(aging: DataFrame, end_date: date) -> DataFrame:
    """Return ``sku_no``, ``first_day`` and ``final_day`` for each contiguous stockout up to ``end_date``.

    A stockout starts at a snapshot with no stock and ends the day before the next snapshot with stock.
    """
    window = "OVER (PARTITION BY sku_no ORDER BY snapshot_date)"
    return (
        snapshot_totals(aging.filter(f"snapshot_date <= {day(end_date)}"))
        .selectExpr("sku_no", "snapshot_date", "inventory_qty <= 0 AS is_out")
        .selectExpr("*", f"is_out <> lag(is_out, 1, false) {window} AS is_change")
        .filter("is_change")
        .selectExpr(
            "*",
            f"coalesce(date_sub(lead(snapshot_date) {window}, 1), {day(end_date)}) AS final_day",
        )
        .filter("is_out")
        .selectExpr("sku_no", "snapshot_date AS first_day", "final_day")
    )


def _capped_histogram(sales: DataFrame, **count_exprs: str) -> DataFrame:
    """Build a histogram of line quantities per SKU, with a cap six median absolute deviations above the median.

    Both medians are computed from the histogram, which takes a single pass over the sales lines.
    """
    histogram = (
        drop_null_keys(sales, "sku_no", "sales_qty")
        .groupBy("sku_no", *named_exprs(qty="sales_qty"))
        .agg(*named_exprs(sales="count_if(sales_qty > 0)", **count_exprs))
    )
    with_median = with_quantiles(
        histogram, ["sku_no"], "qty", "sales", median_qty=MEDIAN
    )
    with_deviation = with_quantiles(
        with_median, ["sku_no"], "abs(qty - median_qty)", "sales", deviation=MEDIAN
    )
    return with_deviation.selectExpr(
        "*", f"median_qty + {_OUTLIER_DEVIATIONS} * greatest(deviation, 1) AS cap_qty"
    )
