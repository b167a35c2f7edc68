"""Monthly forecasts and order plans based on recent demand per sales group."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from stockwright.functions.arithmetic import ceil_div, floor_div, ceil_to_multiple
from stockwright.functions.dates import date_array, day, days_in_month

GROUP_KEY = ("sales_group", "sku_no")


def allocate_proportionally(
    df: DataFrame, amount: str, weight: str, order_by: str, output_column: str
) -> DataFrame:
    """Allocate each SKU's ``amount`` across its rows in whole units, in proportion to a non-negative weight.

    Each row gets the increase in the floored cumulative share, so the allocations sum exactly to the amount
    unless all weights are zero.
    The window processes each SKU in a single task, so a SKU must have few rows, such as one per sales group.
    """
    window = (
        f"PARTITION BY sku_no ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    decimal_amount = f"CAST({amount} AS DECIMAL(19,0))"
    cumulative_share = floor_div(f"{decimal_amount} * _weight_so_far", "_weight")
    preceding_share = floor_div(
        f"{decimal_amount} * (_weight_so_far - {weight})", "_weight"
    )
    return df.selectExpr(
        "*",
        f"sum({weight}) OVER ({window} CURRENT ROW) AS _weight_so_far",
        f"greatest(1, sum({weight}) OVER ({window} UNBOUNDED FOLLOWING)) AS _weight",
    ).selectExpr(
        "* EXCEPT (_weight_so_far, _weight)",
        f"{cumulative_share} - {preceding_share} AS {output_column}",
    )


def expand_by_month(df: DataFrame, months: Sequence[date]) -> DataFrame:
    """Explode each row into one row per planning ``month``."""
    return df.selectExpr("*", f"explode({date_array(months)}) AS month")


def flat_forecast(
    demand: DataFrame, months: Sequence[date], lookback_days: int
) -> DataFrame:
    """Compute ``forecast_qty`` per month, assuming the daily rate of ``sales_qty`` stays constant."""
    return with_flat_forecast(expand_by_month(demand, months), lookback_days)


def with_flat_forecast(df: DataFrame, lookback_days: int) -> DataFrame:
    """Add ``forecast_qty`` to a DataFrame that has a ``month`` and the lookback window's ``sales_qty``."""
    return df.selectExpr(
        "*", f"sales_qty * {days_in_month('month')} / {lookback_days} AS forecast_qty"
    )


def monthly_orders(forecast: DataFrame, as_of: date, lookback_days: int) -> DataFrame:
    """Add the order quantities needed on top of ``allocated_qty`` to maintain safety stock through each month end.

    Rolling stock forward and ordering MOQ multiples at each shortfall is equivalent to rounding up the
    cumulative net requirement, so each month is computed independently, without a loop.
    """

    def build_cumulative_order_expr(end_date: str) -> str:
        coverage_days = f"(datediff({end_date}, {day(as_of)}) + safety_days)"
        net_requirement = f"greatest(0, {ceil_div(f'sales_qty * {coverage_days}', lookback_days)} - allocated_qty)"
        return ceil_to_multiple(net_requirement, "supplier_moq")

    is_first_month = f"add_months(month, -1) <= {day(as_of)}"
    prior_cumulative_qty = (
        f"if({is_first_month}, 0, {build_cumulative_order_expr('date_sub(month, 1)')})"
    )
    cumulative = forecast.selectExpr(
        "*", f"{build_cumulative_order_expr('last_day(month)')} AS cumulative_order_qty"
    )
    return with_order_date(
        cumulative.selectExpr(
            "*", f"cumulative_order_qty - {prior_cumulative_qty} AS order_qty"
        )
    )


def with_order_date(orders: DataFrame) -> DataFrame:
    """Add ``order_by_date``, the latest date an order can be placed to arrive by the start of its month."""
    order_by_date = "if(order_qty > 0, date_sub(month, int(lead_time_days)), NULL)"
    return orders.selectExpr("*", f"{order_by_date} AS order_by_date")
