"""Monthly SKU demand forecasting from sales history, category seasonality and promotion plans."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.functions.dates import (
    day,
    days_in_month,
    month_start,
    in_trailing_days,
    in_trailing_months,
)
from stockwright.learning.regression import TOLERANCE, fit_median_regression
from stockwright.operators import promotions
from stockwright.operators.joins import lookup_join
from stockwright.operators.masters import with_category
from stockwright.operators.measures import drop_null_keys
from stockwright.params import DEFAULTS, PlanParams
from stockwright.plans.run import PlanningRun
from stockwright.sources.tables import Source
from stockwright.sources.workspace import materialize

_HORIZON_MONTHS = 3
_MONTHS_PER_YEAR = 12
_FEATURES = ("quarter_level", "year_level", "year_noise", "promoted_qty")


def learned_demand_forecast(
    spark: SparkSession,
    source: Source,
    params: PlanParams = DEFAULTS,
    season_prior: int = 5,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Forecast the last three complete months using only data available before them.

    Returns the forecast with actual sales and a flat daily rate baseline. Training samples come from a rolling
    forecast origin at every earlier quarter of the history. Each category's seasonal factors are smoothed
    toward 1 with a prior of ``season_prior`` units per month.
    """
    run = PlanningRun(spark, source, params)
    cutoff = month_start(run.as_of, -_HORIZON_MONTHS)
    start_date = min(run.tables.sales_dates.first or cutoff, cutoff)
    # Months are indexed from the table's first month. The first n_months are history; the rest are held out.
    n_months = (
        (cutoff.year - start_date.year) * _MONTHS_PER_YEAR
        + cutoff.month
        - start_date.month
    )
    histories = materialize(_build_sales_histories(run, cutoff, n_months))
    factors = _compute_seasonal_factors(histories, n_months, season_prior)
    samples = materialize(
        _build_samples(
            lookup_join(
                histories, factors, ["category_name"], "inner", spread_by="sku_no"
            ),
            n_months,
        )
    )
    prediction = fit_median_regression(
        samples.filter(f"cut < {n_months}"),
        _FEATURES,
        "actual_qty",
        "year_level",
        tolerance,
    )
    month = f"add_months({day(cutoff)}, ahead)"
    return samples.filter(f"cut = {n_months} AND sold_last_year").select(
        "sku_no",
        *named_exprs(
            month=month,
            actual_qty="actual_qty",
            baseline_qty=f"greatest(0, recent_qty) * {days_in_month(month)} / {params.lookback_days}",
            predicted_qty=f"greatest(0D, {prediction})",
        ),
    )


def _build_sales_histories(run: PlanningRun, cutoff: date, n_months: int) -> DataFrame:
    """Return one row per SKU with maps from month index to units sold and planned promotion units."""
    months = [
        month_start(cutoff, offset) for offset in range(-n_months, _HORIZON_MONTHS)
    ]
    train_end = cutoff - timedelta(days=1)
    month_index = f"int(months_between(month, {day(months[0])}))"

    def month_map(value: str) -> str:
        return f"map_from_entries(collect_list(struct({month_index}, {value})))"

    sales = (
        drop_null_keys(run.sales, "sku_no")
        .filter(in_trailing_months("sales_date", run.as_of, len(months)))
        .groupBy("sku_no", *named_exprs(month="trunc(sales_date, 'month')"))
        .agg(
            *named_exprs(
                sold_last_year=f"bool_or({in_trailing_days('sales_date', train_end, 365)})"
            ),
            *sum_columns("sales_qty"),
            *sum_columns(
                recent_qty=f"if({in_trailing_days('sales_date', train_end, run.params.lookback_days)}, sales_qty, 0)"
            ),
        )
        .groupBy("sku_no")
        .agg(
            *named_exprs(
                sold=month_map("sales_qty"),
                launch=f"min({month_index})",
                sold_last_year="bool_or(sold_last_year)",
            ),
            *sum_columns(
                "recent_qty", known_qty=f"if(month < {day(cutoff)}, sales_qty, 0)"
            ),
        )
        .filter(f"launch < {n_months}")
    )
    promo_demand = promotions.monthly_demand(run.tables.promotions, months)
    promos_by_sku = promo_demand.groupBy("sku_no").agg(
        *named_exprs(promoted=month_map("planned_qty"))
    )
    return with_category(sales, run.tables.skus).join(promos_by_sku, "sku_no", "left")


def _compute_seasonal_factors(
    histories: DataFrame, n_months: int, prior: int
) -> DataFrame:
    """Compute a seasonal factor per category and calendar month: sales divided by the launched SKUs' average sales.

    SKUs are weighted by the square root of their volume so that one best seller does not dominate the category.
    """
    factor = f"(greatest(0, sum(sold[number] * weight)) + {prior:d}) / (sum(usual_qty * weight) + {prior:d})"
    return (
        histories.selectExpr(
            "*", f"greatest(0, known_qty) / ({n_months} - launch) AS usual_qty"
        )
        .selectExpr("*", "1 / sqrt(greatest(usual_qty, 1)) AS weight")
        .selectExpr("*", f"explode(sequence(launch, {n_months - 1})) AS number")
        .groupBy("category_name", *named_exprs(month=f"number % {_MONTHS_PER_YEAR}"))
        .agg(*named_exprs(factor=factor))
        .groupBy("category_name")
        .agg(
            *named_exprs(season="map_from_entries(collect_list(struct(month, factor)))")
        )
    )


def _build_samples(histories: DataFrame, n_months: int) -> DataFrame:
    """Build one sample per SKU, quarterly cutoff since launch, and horizon month. Features use pre-cutoff sales only."""

    def seasonal_factor(month_index: str) -> str:
        return f"coalesce(season[({month_index}) % {_MONTHS_PER_YEAR}], 1)"

    def demand_level(window_months: int) -> str:
        lag_indices = [f"cut - {lag}" for lag in range(1, window_months + 1)]
        total_sales = " + ".join(f"coalesce(sold[{index}], 0)" for index in lag_indices)
        exposure = " + ".join(
            f"if({index} >= launch, {seasonal_factor(index)}, 0)"
            for index in lag_indices
        )
        return f"greatest(0, {total_sales}) / ({exposure}) * {seasonal_factor('cut + ahead')}"

    return (
        histories.selectExpr(
            "*", f"explode(sequence({n_months}, launch + 1, -{_HORIZON_MONTHS})) AS cut"
        )
        .selectExpr("*", f"explode(sequence(0, {_HORIZON_MONTHS - 1})) AS ahead")
        .select(
            "sku_no",
            "cut",
            "ahead",
            "sold_last_year",
            "recent_qty",
            *named_exprs(
                actual_qty="coalesce(sold[cut + ahead], 0)",
                quarter_level=demand_level(_HORIZON_MONTHS),
                year_level=demand_level(_MONTHS_PER_YEAR),
                promoted_qty="coalesce(promoted[cut + ahead], 0)",
            ),
        )
        .selectExpr("*", "sqrt(year_level) AS year_noise")
    )
