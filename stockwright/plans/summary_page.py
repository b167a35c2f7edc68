"""Markdown management summary, built from the totals for the eight priorities and the top actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from stockwright.operators import report
from stockwright.params import ReportOptions, SkuTable
from stockwright.plans.run import PlanningRun

_TEXT_COLUMNS = {
    "priority": "Priority",
    "sku_no": "SKU",
    "name": "Name",
    "supplier": "Supplier",
}
_NUMBER_COLUMNS = {
    "daily_sales": "Sold a day",
    "coverage_days": "Days of cover",
    "recommended_qty": "To order",
    "supplier_moq": "Minimum order",
    "aged_365_qty": "Over a year old",
}
_FOOTER = """\
## Before ordering

These are proposals, not purchase orders. Check that the stock figures are current. Look by hand at
SKUs with aged stock or no recent sales, and at orders that a supplier's minimum has blown up.
Planned promotion units are counted in full as extra demand.
"""


def render_summary(
    report_df: DataFrame, run: PlanningRun, options: ReportOptions
) -> tuple[str, int]:
    """Return the report's Markdown summary and row count."""
    priority_totals = sorted(report.totals_by_priority(report_df).collect())
    row_count, action_rows, recommended_qty, sales_qty = (
        sum(row[name] for row in priority_totals)
        for name in ("row_count", "action_rows", "recommended_qty", "sales_qty")
    )
    actions = sorted(report.top_actions(report_df, options.top).collect())
    params = run.params
    overview = {
        "Planning date": run.as_of,
        "Lookback days": params.lookback_days,
        "Default lead time days": params.lead_time_days,
        "Default target days": params.target_days,
        "Default safety days": params.safety_days,
        **_active_filters(run, options),
        "Report rows": format_quantity(row_count),
        "Rows with an order": format_quantity(action_rows),
        "Units to order": f"{recommended_qty:,}",
        "Units these rows sold in the lookback": f"{sales_qty:,}",
    }
    priority_counts = {
        row.priority: format_quantity(row.row_count) for row in priority_totals
    }
    sections = [
        "# Replenishment summary",
        _render_bullets(overview),
        "## Rows by priority",
        _render_bullets(priority_counts) or "The report is empty.",
        f"## The {len(actions)} most urgent orders",
        _render_action_table(actions) if actions else "Nothing needs ordering.",
        _FOOTER,
    ]
    return "\n\n".join(sections), row_count


def format_quantity(value: float | None) -> str:
    """Format a number with thousands separators and at most one decimal place; None becomes an empty string."""
    return "" if value is None else f"{value:,.1f}".removesuffix(".0")


def _active_filters(run: PlanningRun, options: ReportOptions) -> dict[str, object]:
    skus = options.skus
    filters = {
        "Marketplace filter": run.params.marketplace,
        "Country filter": run.params.country,
        "SKU filter": (
            skus.name if isinstance(skus, SkuTable) else ", ".join(dict.fromkeys(skus))
        ),
        "Row limit": options.limit,
        "Healthy SKUs": "included" if options.include_healthy else None,
    }
    return {label: value for label, value in filters.items() if value}


def _render_bullets(entries: dict[str, object]) -> str:
    return "\n".join(f"- {label}: {value}" for label, value in entries.items())


def _render_action_table(actions: list[Row]) -> str:
    table_rows = [
        [*_TEXT_COLUMNS.values(), *_NUMBER_COLUMNS.values()],
        ["---"] * len(_TEXT_COLUMNS) + ["---:"] * len(_NUMBER_COLUMNS),
    ]
    for action in actions:
        text_cells = [
            " ".join(action[name].replace("|", "/").splitlines())
            for name in _TEXT_COLUMNS
        ]
        table_rows.append(
            text_cells + [format_quantity(action[name]) for name in _NUMBER_COLUMNS]
        )
    return "\n".join(f"| {' | '.join(cells)} |" for cells in table_rows)
