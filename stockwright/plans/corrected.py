"""Monthly order plan with demand and supply corrected for known biases."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.arithmetic import ratio, ceil_to_multiple
from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.functions.dates import (
    day,
    days_in_month,
    month_start,
    in_trailing_days,
)
from stockwright.operators import day_sets, demand, monthly, promotions
from stockwright.operators.inbound import OPEN_SHIPMENT, with_eta
from stockwright.operators.joins import lookup_join
from stockwright.operators.masters import with_category, with_sales_group
from stockwright.operators.measures import drop_null_keys
from stockwright.operators.monthly import GROUP_KEY
from stockwright.params import DEFAULTS, PlanParams
from stockwright.plans.run import PlanningRun
from stockwright.sources.tables import Source
from stockwright.sources.workspace import materialize


@dataclass(frozen=True)
class CorrectionParams:
    """Thresholds for the demand and supply corrections.

    Attributes:
        min_normal_share: Minimum normal days (no promotion or stockout) for a daily rate, as a share of the lookback.
        history_lookbacks: Number of lookback windows to use when the latest has too few normal days.
        season_limits: Lower and upper bounds used to clamp the seasonal index.
        lost_after_days: Shipments overdue by more than this many days are excluded from supply.
    """

    min_normal_share: float = 0.25
    history_lookbacks: int = 3
    season_limits: tuple[float, float] = (0.25, 4.0)
    lost_after_days: int = 30


def corrected_monthly_plan(
    spark: SparkSession,
    source: Source,
    params: PlanParams = DEFAULTS,
    corrections: CorrectionParams = CorrectionParams(),
) -> DataFrame:
    """Plan orders per sales group, SKU and month, applying six corrections to the base plan.

    * Outlier order lines are clipped to the SKU's quantity cap.
    * The daily sales rate excludes days on which the SKU was promoted or out of stock.
      ``demand_basis`` records the window used: 'lookback' by default, a longer 'history' if that has
      too few normal days, or 'all_days' of that history as the final fallback.
    * ``season_factor`` rescales the rate from the season of its measurement window to that of each month.
    * Planned promotion units are added, allocated to groups in proportion to their rates. An 'all_days'
      rate already includes promotion days, so only the uplift above that rate is added.
    * Shipments held at customs or more than ``lost_after_days`` days overdue are excluded from supply.
    * Safety stock is reduced by the share of the SKU's stock that is over 120 days old, and is zero for a
      SKU with year-old stock. ``held_back_qty`` is the resulting cumulative reduction in orders.

    Demand for the rest of the current month is also deducted from stock.
    """
    run = PlanningRun(spark, source, params)
    return _plan_orders(
        _build_forecast(
            run, materialize(_build_group_inputs(run, corrections)), corrections
        ),
        run,
    )


def _build_group_inputs(run: PlanningRun, corrections: CorrectionParams) -> DataFrame:
    """Return the corrected rate, allocated reliable supply and ordering terms for each group and SKU with sales."""
    unreliable_supply = _unreliable_supply(run, corrections.lost_after_days)
    group_measures = run.with_measures(
        _baseline_sales_rates(run, corrections),
        run.stock,
        run.terms,
        run.aging,
        unreliable_supply,
    )
    reliable_supply = group_measures.selectExpr(
        "*",
        "stock_position_qty - greatest(0, least(coalesce(doubtful_qty, 0), in_transit_qty)) AS supply_qty",
        "normal_qty / sum(normal_qty) OVER (PARTITION BY sku_no) AS share",
    )
    allocated_supply = monthly.allocate_proportionally(
        reliable_supply, "supply_qty", "normal_qty", "sales_group", "allocated_qty"
    )
    aged_share_expr = f"least(greatest({ratio('aged_120_qty', 'inventory_qty')}, 0), 1)"
    return with_category(allocated_supply, run.tables.skus).selectExpr(
        *GROUP_KEY,
        "category_name",
        "demand_basis",
        "corrected_daily_sales",
        "share",
        "allocated_qty",
        f"if(aged_365_qty > 0 AND inventory_qty > 0, 1, {aged_share_expr}) AS aged_share",
        "safety_days",
        "lead_time_days",
        "supplier_moq",
    )


def _baseline_sales_rates(run: PlanningRun, corrections: CorrectionParams) -> DataFrame:
    """Return ``normal_qty`` and the daily rate over the ``demand_basis`` days for each group and SKU with sales."""
    lookback_days, history_days = _period_lengths(run, corrections)
    min_normal_days = lookback_days * corrections.min_normal_share
    abnormal_periods = promotions.promotion_date_ranges(run.tables.promotions).union(
        demand.find_stockout_periods(run.tables.aging, run.as_of)
    )
    abnormal_days = day_sets.from_spans(abnormal_periods, run.as_of, history_days)
    abnormal_day_counts = abnormal_days.groupBy("sku_no").agg(
        *named_exprs(
            recent=day_sets.count_within(lookback_days),
            overall=day_sets.count_within(history_days),
        )
    )
    basis_expr = f"""
        CASE
            WHEN {lookback_days} - recent >= {min_normal_days} THEN struct('lookback' AS demand_basis, {lookback_days} - recent AS days)
            WHEN {history_days} - overall >= {min_normal_days} THEN struct('history' AS demand_basis, {history_days} - overall AS days)
            ELSE struct('all_days' AS demand_basis, {history_days}L AS days)
        END"""
    sku_basis = (
        demand.compute_line_caps(run.sales)
        .join(abnormal_day_counts, "sku_no", "left")
        .fillna(0, ["recent", "overall"])
        .selectExpr("sku_no", "cap_qty", f"inline(array({basis_expr}))")
    )
    is_normal = f"NOT {day_sets.contains('sales_date', run.as_of)}"
    sales_lines = drop_null_keys(run.sales, "sku_no", "sales_qty").filter(
        in_trailing_days("sales_date", run.as_of, history_days)
    )
    return (
        with_sales_group(sales_lines, run.tables.stores)
        .groupBy(*GROUP_KEY, "sales_date", "sales_qty")
        .agg(*named_exprs(lines="count(*)"))
        .selectExpr("*", f"{day_sets.block_index('sales_date', run.as_of)} AS block")
        .join(abnormal_days, ["sku_no", "block"], "left")
        .groupBy(
            *GROUP_KEY,
            "sales_qty",
            *named_exprs(is_normal=is_normal, is_recent=run.in_lookback),
        )
        .agg(*sum_columns("lines"))
        .join(sku_basis, "sku_no")
        .filter(
            "demand_basis = 'all_days' OR is_normal AND (is_recent OR demand_basis = 'history')"
        )
        .groupBy(*GROUP_KEY, "demand_basis", "days")
        .agg(*sum_columns(normal_qty="lines * least(sales_qty, cap_qty)"))
        .filter("normal_qty > 0")
        .selectExpr("* EXCEPT (days)", "normal_qty / days AS corrected_daily_sales")
    )


def _period_lengths(run: PlanningRun, corrections: CorrectionParams) -> tuple[int, int]:
    return (
        run.params.lookback_days,
        run.params.lookback_days * corrections.history_lookbacks,
    )


def _unreliable_supply(run: PlanningRun, lost_after_days: int) -> DataFrame:
    is_lost = f"eta < date_sub({day(run.as_of)}, {lost_after_days:d})"
    shipments = with_eta(
        drop_null_keys(run.tables.shipments, "sku_no").filter(OPEN_SHIPMENT)
    )
    unreliable_shipments = shipments.filter(
        f"customs_clearance_status = 'HELD' OR {is_lost}"
    )
    return unreliable_shipments.groupBy("sku_no").agg(
        *sum_columns(doubtful_qty="shipping_qty")
    )


def _seasonal_indexes(run: PlanningRun, corrections: CorrectionParams) -> DataFrame:
    """Return each category's twelve ``season_indexes`` and their means over the lookback and history windows."""
    min_index, max_index = corrections.season_limits

    def mean_index_expr(days: int) -> str:
        days_by_month = Counter(
            (run.as_of - timedelta(days=offset)).month for offset in range(days)
        )
        weights = ", ".join(
            f"{month}, {count}" for month, count in days_by_month.items()
        )
        return f"sum(season_index * try_element_at(map({weights}), month_of_year)) / {days}"

    lookback_days, history_days = _period_lengths(run, corrections)
    return (
        demand.season_index(run.sales, run.tables.skus, run.as_of)
        .selectExpr(
            "* EXCEPT (season_index)",
            f"least(greatest(season_index, {min_index}), {max_index}) AS season_index",
        )
        .groupBy("category_name")
        .agg(
            *named_exprs(
                season_indexes="map_from_entries(collect_list(struct(month_of_year, season_index)))",
                lookback_index=mean_index_expr(lookback_days),
                history_index=mean_index_expr(history_days),
                all_year="min(sales_qty) > 0",
            )
        )
        # A category without sales in every month is too new or too sparse to estimate seasonality.
        .filter("all_year")
    )


def _build_forecast(
    run: PlanningRun, group_inputs: DataFrame, corrections: CorrectionParams
) -> DataFrame:
    """Forecast demand per group and SKU for the rest of the current month and for each planning month."""
    months = [month_start(run.as_of), *run.months]
    seasonal_inputs = lookup_join(
        group_inputs,
        _seasonal_indexes(run, corrections),
        ["category_name"],
        spread_by="sku_no",
    )
    promo_demand = promotions.monthly_demand(
        run.tables.promotions, months, since=run.as_of + timedelta(days=1)
    )
    baseline_index_expr = "if(demand_basis = 'lookback', lookback_index, history_index)"
    baseline_overlap_expr = "if(demand_basis = 'all_days', corrected_daily_sales * season_factor * promotion_days, 0)"
    forecast_days_expr = (
        f"least({days_in_month('month')}, datediff(last_day(month), {day(run.as_of)}))"
    )
    return (
        monthly.expand_by_month(seasonal_inputs, months)
        .selectExpr(
            "*",
            f"coalesce(season_indexes[month(month)] / {baseline_index_expr}, 1) AS season_factor",
        )
        .join(promo_demand, ["sku_no", "month"], "left")
        .selectExpr(
            "*",
            f"greatest(0, planned_qty * share - {baseline_overlap_expr}) AS promo_qty",
        )
        .selectExpr(
            "*",
            f"corrected_daily_sales * season_factor * {forecast_days_expr} + promo_qty AS forecast_qty",
        )
    )


def _plan_orders(forecast: DataFrame, run: PlanningRun) -> DataFrame:
    month_window = "OVER (PARTITION BY sales_group, sku_no ORDER BY month)"
    is_planning_month = f"month > {day(run.as_of)}"

    def cumulative_order_expr(required_qty_expr: str) -> str:
        # Round before ceil so that floating-point error (e.g. 12.000000000000002) does not order an extra unit.
        shortfall_expr = f"if({is_planning_month}, greatest(0, ceil(round({required_qty_expr}, 6)) - allocated_qty), 0)"
        return f"max({ceil_to_multiple(shortfall_expr, 'supplier_moq')}) {month_window}"

    cumulative_orders = forecast.selectExpr(
        "*",
        f"sum(forecast_qty) {month_window} AS sold_by_then",
        "corrected_daily_sales * season_factor * greatest(0, safety_days) AS safety_qty",
    ).selectExpr(
        "*",
        f"{cumulative_order_expr('sold_by_then + safety_qty')} AS unrestrained_qty",
        f"{cumulative_order_expr('sold_by_then + safety_qty * (1 - aged_share)')} AS cumulative_order_qty",
    )
    orders = cumulative_orders.selectExpr(
        "*",
        f"cumulative_order_qty - lag(cumulative_order_qty) {month_window} AS order_qty",
    )
    return monthly.with_order_date(orders.filter(is_planning_month)).selectExpr(
        *GROUP_KEY,
        "month",
        "demand_basis",
        "corrected_daily_sales",
        "season_factor",
        "promo_qty",
        "forecast_qty",
        "allocated_qty",
        "order_qty",
        "cumulative_order_qty",
        "unrestrained_qty - cumulative_order_qty AS held_back_qty",
        "order_by_date",
    )
