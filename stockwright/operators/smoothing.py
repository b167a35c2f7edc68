"""Exponential smoothing computed as weighted sums.

The recurrences are linear, so the final state is a weighted sum of the observations, with weights that
depend only on age. This allows ordinary aggregations, without collecting or iterating over each series.
"""

from __future__ import annotations

import json
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.functions.dates import day
from stockwright.operators.measures import daily_sales, drop_null_keys


def damped_trend(
    sales_lines: DataFrame,
    start_date: date,
    end_date: date,
    horizon_weeks: int = 13,
    alpha: float = 0.2,
    beta: float = 0.1,
    damping: float = 0.9,
) -> DataFrame:
    """Forecast each SKU's demand by applying Holt's damped trend method to its weekly sales.

    Uses sales from ``start_date`` through ``end_date``, with weeks counted back from ``end_date``.
    Each series is initialized with its first week's sales as the level and a trend of zero.
    """
    weights = _state_weights(
        max(0, (end_date - start_date).days // 7), alpha, beta, damping
    )
    weights_by_age = F.from_json(F.lit(json.dumps(weights)), "array<array<double>>")
    trend_multipliers = np.cumsum(damping ** np.arange(1, horizon_weeks + 1))
    forecast = " + ".join(
        f"greatest(0D, level + trend * {float(multiplier)}D)"
        for multiplier in trend_multipliers
    )
    return (
        drop_null_keys(sales_lines, "sku_no")
        .filter(f"sales_date BETWEEN {day(start_date)} AND {day(end_date)}")
        .groupBy(
            "sku_no",
            *named_exprs(age=f"int(datediff({day(end_date)}, sales_date) div 7)"),
        )
        .agg(*sum_columns(qty="sales_qty"))
        .withColumn("weights", weights_by_age[F.col("age")])
        .selectExpr("*", "age = max(age) OVER (PARTITION BY sku_no) AS is_first")
        .groupBy("sku_no")
        .agg(
            *named_exprs(weeks="max(age) + 1"),
            *sum_columns(
                level="qty * weights[if(is_first, 0, 2)]",
                trend="qty * weights[if(is_first, 1, 3)]",
            ),
        )
        .selectExpr("*", f"{forecast} AS forecast_qty")
    )


def croston(sales_lines: DataFrame, end_date: date, alpha: float = 0.1) -> DataFrame:
    """Forecast each SKU's daily demand using Croston's method with the Syntetos-Boylan bias correction."""
    newest_first_window = "OVER (PARTITION BY sku_no ORDER BY sales_date DESC)"

    def apply_smoothing_weight(value: str, is_first: str) -> str:
        return f"{value} * pow(1 - {alpha}D, age) * if({is_first}, 1, {alpha}D)"

    return (
        daily_sales(sales_lines.filter(f"sales_date <= {day(end_date)}"))
        .filter("day_qty > 0")
        .selectExpr(
            "*",
            f"row_number() {newest_first_window} - 1 AS age",
            f"datediff(sales_date, lead(sales_date) {newest_first_window}) AS gap",
            f"lead(sales_date, 2) {newest_first_window} IS NULL AS no_earlier_gap",
        )
        .groupBy("sku_no")
        .agg(
            *named_exprs(demand_days="int(count(*))"),
            *sum_columns(
                smoothed_size=apply_smoothing_weight("day_qty", "gap IS NULL"),
                smoothed_gap=apply_smoothing_weight("gap", "no_earlier_gap"),
            ),
            *named_exprs(idle_days=f"datediff({day(end_date)}, max(sales_date))"),
        )
        .filter("demand_days >= 2")
        .selectExpr(
            "* EXCEPT (idle_days)",
            f"(1 - {alpha}D / 2) * smoothed_size / smoothed_gap AS daily_forecast",
            "idle_days",
        )
    )


def _state_weights(
    max_age: int, alpha: float, beta: float, damping: float
) -> list[list[float]]:
    """Return observation weights indexed by age in weeks.

    Each entry holds the level and trend weights for a series' first observation, followed by the
    level and trend weights for a later observation.
    """
    transition_matrix = np.array(
        [
            [1 - alpha, (1 - alpha) * damping],
            [-alpha * beta, (1 - alpha * beta) * damping],
        ]
    )
    impulse_response = np.array([[1.0, alpha], [0.0, alpha * beta]])
    weights = []
    for _ in range(max_age + 1):
        weights.append(impulse_response.T.flatten().tolist())
        impulse_response = transition_matrix @ impulse_response
    return weights
