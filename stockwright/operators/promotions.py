"""Demand, overlap and sales metrics over promotion date ranges.

These operators avoid range joins from promotions to sales or to other promotions. Each SKU gets a
timeline of running totals with at most one row per day, and the total for a date range is the
difference between the running totals at its boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.functions.dates import day
from stockwright.operators.joins import lookup_join
from stockwright.operators.measures import drop_null_keys
from stockwright.operators.monthly import expand_by_month

START = "promotion_start_date"
END = "promotion_end_date"
IS_VALID = f"(sku_no IS NOT NULL AND {START} <= {END})"
DURATION_DAYS = f"(datediff({END}, {START}) + 1)"

_BY_DAY = "PARTITION BY sku_no ORDER BY day"
_WINDOW_THROUGH_CURRENT = f"OVER ({_BY_DAY} ROWS UNBOUNDED PRECEDING)"
_WINDOW_BEFORE_CURRENT = (
    f"OVER ({_BY_DAY} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def monthly_demand(
    promotions: DataFrame, months: Sequence[date], since: date | None = None
) -> DataFrame:
    """Return planned units per SKU and month, prorated evenly over each promotion's days.

    Days before ``since`` are excluded. A month's promotion days are encoded as a bitmask, so
    overlapping days are deduplicated in the same aggregation.
    """
    period_start = day(since or months[0])
    clipped_start = f"greatest({START}, month, {period_start})"
    clipped_end = f"least({END}, last_day(month))"
    return (
        expand_by_month(
            promotions.filter(f"{IS_VALID} AND {END} >= {period_start}"), months
        )
        .filter(f"{clipped_start} <= {clipped_end}")
        .selectExpr(
            "*",
            f"dayofmonth({clipped_start}) AS first_day",
            f"dayofmonth({clipped_end}) + 1 AS day_after",
        )
        .groupBy("sku_no", "month")
        .agg(
            *named_exprs(promotion_count="count(*)"),
            *sum_columns(
                planned_qty=f"plan_discount_count * (day_after - first_day) / {DURATION_DAYS}"
            ),
            *named_exprs(
                promotion_days="bit_count(bit_or(shiftleft(1L, day_after) - shiftleft(1L, first_day)))"
            ),
        )
    )


def promotion_date_ranges(promotions: DataFrame) -> DataFrame:
    """Return the ``sku_no``, ``first_day`` and ``final_day`` of each valid promotion."""
    return promotions.filter(IS_VALID).selectExpr(
        "sku_no", f"{START} AS first_day", f"{END} AS final_day"
    )


def overlap_counts(promotions: DataFrame) -> DataFrame:
    """For each valid promotion ``id``, count the other promotions of the same SKU that overlap it.

    The count is those starting on or before its end date, minus those ending before its start date.
    """
    boundaries = _stack_boundary_dates(promotions, {"start": START, "end": END})
    timeline = (
        boundaries.groupBy("sku_no", "day")
        .agg(
            *named_exprs(
                starts="count_if(mark = 'start')", ends="count_if(mark = 'end')"
            )
        )
        .selectExpr(
            "sku_no",
            "day",
            f"sum(starts) {_WINDOW_THROUGH_CURRENT} AS started",
            f"sum(ends) {_WINDOW_BEFORE_CURRENT} AS ended",
        )
    )
    overlaps = f"{_total_at_boundary('end', 'started')} - {_total_at_boundary('start', 'ended')} - 1"
    return (
        lookup_join(boundaries, timeline, ["sku_no", "day"], "inner")
        .groupBy("id")
        .agg(*named_exprs(overlap_count=overlaps))
    )


def promotion_sales(
    promotions: DataFrame, sales_lines: DataFrame, as_of: date, days_before: int
) -> DataFrame:
    """For each valid promotion ``id``, return its SKU's sales during the promotion and a baseline.

    ``promo_qty`` is the quantity sold during the promotion. ``earlier_qty`` is the quantity sold in the
    ``days_before`` days before it starts; for a future promotion, that window ends on ``as_of``.
    ``baseline_days`` and ``baseline_qty`` include only the days in that window with no promotion.
    """
    baseline_end = f"least({START}, date_add({day(as_of)}, 1))"
    baseline_bounds = {
        "opening": f"date_sub({baseline_end}, {days_before})",
        "closing": baseline_end,
    }
    boundaries = _stack_boundary_dates(
        promotions, {"start": START, "after": f"date_add({END}, 1)", **baseline_bounds}
    )
    events = boundaries.selectExpr(
        "sku_no",
        "day",
        "0L AS qty",
        "int(mark = 'start') - int(mark = 'after') AS opened",
    )
    sales = drop_null_keys(sales_lines, "sku_no", "sales_date").selectExpr(
        "sku_no", "sales_date", "sales_qty", "0"
    )
    timeline = (
        events.union(sales)
        .groupBy("sku_no", "day")
        .agg(*sum_columns("qty", "opened"))
        .join(
            promotions.filter(IS_VALID).select("sku_no").distinct(),
            "sku_no",
            "left_semi",
        )
        .selectExpr(
            "*",
            f"sum(opened) {_WINDOW_THROUGH_CURRENT} = 0 AS is_normal",
            f"datediff(lead(day) OVER ({_BY_DAY}), day) AS days",
        )
        .selectExpr(
            "sku_no",
            "day",
            f"sum(qty) {_WINDOW_BEFORE_CURRENT} AS sold",
            f"sum(if(is_normal, qty, 0)) {_WINDOW_BEFORE_CURRENT} AS normal_qty",
            f"sum(if(is_normal, days, 0)) {_WINDOW_BEFORE_CURRENT} AS normal_days",
        )
    )
    metrics = {
        "promo_qty": f"{_total_at_boundary('after', 'sold')} - {_total_at_boundary('start', 'sold')}",
        "earlier_qty": f"{_total_at_boundary('closing', 'sold')} - {_total_at_boundary('opening', 'sold')}",
        "baseline_days": f"int({_total_at_boundary('closing', 'normal_days')} - {_total_at_boundary('opening', 'normal_days')})",
        "baseline_qty": f"{_total_at_boundary('closing', 'normal_qty')} - {_total_at_boundary('opening', 'normal_qty')}",
    }
    return (
        lookup_join(boundaries, timeline, ["sku_no", "day"], "inner")
        .groupBy("id")
        .agg(*named_exprs(**metrics))
    )


def _stack_boundary_dates(
    promotions: DataFrame, boundary_dates: Mapping[str, str]
) -> DataFrame:
    pairs = ", ".join(
        f"'{boundary}', {date_expr}" for boundary, date_expr in boundary_dates.items()
    )
    return promotions.filter(IS_VALID).selectExpr(
        "id", "sku_no", f"stack({len(boundary_dates)}, {pairs}) AS (mark, day)"
    )


def _total_at_boundary(boundary: str, running_total: str) -> str:
    return f"coalesce(max(if(mark = '{boundary}', {running_total}, NULL)), 0)"
