"""Valuation of the monthly plan in the reporting currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.arithmetic import ratio
from stockwright.functions.columns import named_exprs, total, sum_columns
from stockwright.functions.dates import day
from stockwright.operators.joins import lookup_join
from stockwright.operators.masters import (
    get_latest_rows,
    get_sku_attributes,
    with_sales_group,
)
from stockwright.operators.measures import drop_null_keys
from stockwright.operators.monthly import GROUP_KEY
from stockwright.params import DEFAULTS, PlanParams
from stockwright.plans.monthly import build_plan
from stockwright.plans.run import PlanningRun
from stockwright.sources.tables import Source
from stockwright.sources.workspace import materialize


def monthly_plan_valuation(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Compute the monthly plan's expected revenue and purchase cost per sales group and month.

    Prices are lookback averages per sales group and SKU, with each sale converted at that day's exchange rate.
    Unit cost is the SKU master's purchase price converted at the planning date's rate. Rows with no price or
    cost are excluded from the respective total and reported in ``unpriced_skus`` and ``uncosted_qty``.
    """
    run = PlanningRun(spark, source, params)
    rates_df = materialize(_daily_exchange_rates(run))
    priced_df = build_plan(run).join(
        _average_selling_prices(run, rates_df), list(GROUP_KEY), "left"
    )
    valued_df = priced_df.join(_unit_costs(run, rates_df), "sku_no", "left")
    return valued_df.groupBy("sales_group", "month").agg(
        *sum_columns("forecast_qty", "order_qty", revenue="forecast_qty * price"),
        *named_exprs(
            unpriced_skus="count_if(price IS NULL)",
            purchase_cost=f"CAST({total('order_qty * unit_cost')} AS DECIMAL(38,2))",
        ),
        *sum_columns(uncosted_qty="if(unit_cost IS NULL, order_qty, 0)"),
    )


def _daily_exchange_rates(run: PlanningRun) -> DataFrame:
    """Forward-fill each currency's latest valid ``rate`` to every lookback ``sales_date``, with no age limit."""
    as_of_expr = day(run.as_of)
    valid_rates_df = run.tables.exchange_rates.filter(
        f"rate > 0 AND rate_date <= {as_of_expr}"
    ).selectExpr(
        "*",
        f"greatest(rate_date, date_sub({as_of_expr}, {run.params.lookback_days - 1})) AS since",
    )
    valid_until_expr = f"lead(date_sub(since, 1), 1, {as_of_expr}) OVER (PARTITION BY currency ORDER BY since)"
    return (
        get_latest_rows(
            valid_rates_df, ["currency", "since"], ["rate"], by="struct(rate_date, id)"
        )
        .selectExpr("*", f"{valid_until_expr} AS until")
        .selectExpr(
            "currency",
            "rate",
            "explode(sequence(0, datediff(until, since))) AS later",
            "since",
        )
        .selectExpr("currency", "date_add(since, later) AS sales_date", "rate")
    )


def _average_selling_prices(run: PlanningRun, rates_df: DataFrame) -> DataFrame:
    sales_df = drop_null_keys(run.recent_sales, "sku_no", "sales_amount").filter(
        "sales_qty > 0"
    )
    with_rates_df = lookup_join(
        with_sales_group(sales_df, run.tables.stores),
        rates_df,
        ["currency", "sales_date"],
        "inner",
    )
    return with_rates_df.groupBy(*GROUP_KEY).agg(
        *named_exprs(price=ratio("sum(sales_amount * rate)", "sum(sales_qty)"))
    )


def _unit_costs(run: PlanningRun, rates_df: DataFrame) -> DataFrame:
    purchase_prices_df = get_sku_attributes(
        run.tables.skus, "purchase_price", "currency"
    )
    with_rates_df = lookup_join(
        purchase_prices_df,
        rates_df.filter(f"sales_date = {day(run.as_of)}"),
        ["currency"],
        "inner",
        "sku_no",
    )
    return with_rates_df.selectExpr(
        "sku_no", "round(purchase_price * rate, 2) AS unit_cost"
    ).filter("unit_cost > 0")
