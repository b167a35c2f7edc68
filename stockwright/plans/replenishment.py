"""Per-SKU order recommendations: the replenishment report, its summary and its variants."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.columns import sum_columns
from stockwright.functions.dates import in_trailing_days
from stockwright.operators import measures, policy, report
from stockwright.params import DEFAULTS, PlanParams, ReportOptions, SkuTable
from stockwright.plans.run import PlanningRun
from stockwright.plans.summary_page import render_summary
from stockwright.session import run_concurrently
from stockwright.sources.sinks import write_csv, write_parquet, write_text
from stockwright.sources.tables import Source, open_tables
from stockwright.sources.workspace import materialize, output_folder

log = logging.getLogger(__name__)

REPORT_NAME = "replenishment_report"
SUMMARY_NAME = "replenishment_summary.md"
ACTIONABLE_ROWS = ReportOptions()


@dataclass(frozen=True)
class WrittenReport:
    """Output paths, row count and rows of a written report."""

    csv_path: str
    summary_path: str
    row_count: int
    unsorted: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The 44 report columns, with rows sorted in report order."""
        return _sort_report_rows(self.unsorted)


def run_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    params: PlanParams = DEFAULTS,
    options: ReportOptions = ACTIONABLE_ROWS,
) -> WrittenReport:
    """Run the report end to end: compute it, then write the sorted CSV and the management summary."""
    run = PlanningRun(spark, source, params)
    return write_report(
        run, run.assessed, output_folder(spark, output_dir, "report"), options
    )


def write_report(
    run: PlanningRun, assessed: DataFrame, folder: str, options: ReportOptions
) -> WrittenReport:
    """Write the report for the ``assessed`` SKUs, reading the source tables once for all outputs."""
    report_rows = materialize(
        report.build_report_rows(
            assessed, run.tables.skus, run.params.lookback_days, options
        )
    )
    csv_path, (summary, row_count) = run_concurrently(
        run.spark,
        lambda: write_csv(_sort_report_rows(report_rows), folder, REPORT_NAME),
        lambda: render_summary(report_rows, run, options),
    )
    summary_path = write_text(run.spark, summary, folder, SUMMARY_NAME)
    log.info("report of %d rows: %s, summary: %s", row_count, csv_path, summary_path)
    return WrittenReport(csv_path, summary_path, row_count, report_rows)


def replenishment_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    params: PlanParams = DEFAULTS,
    options: ReportOptions = ACTIONABLE_ROWS,
) -> DataFrame:
    """Run the main job: write the report and its summary, and return the report rows, most urgent first."""
    return run_report(spark, source, output_dir, params, options).rows


def replenishment_report_market(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    marketplace: str = "Zelvo",
    country: str = "US",
) -> DataFrame:
    """Run the report on one market's demand and profit, including healthy SKUs. Supply is not filtered by market."""
    params = PlanParams(marketplace=marketplace, country=country)
    return run_report(
        spark, source, output_dir, params, ReportOptions(include_healthy=True)
    ).rows


def replenishment_report_backdated(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of_date: str = "2025-11-30",
) -> DataFrame:
    """Run the report as of an earlier date with a leaner policy. Stock and purchase terms use current values."""
    params = PlanParams(
        as_of_date, lookback_days=30, lead_time_days=21, target_days=30, safety_days=7
    )
    return run_report(spark, source, output_dir, params).rows


def replenishment_report_sku_list(
    spark: SparkSession, source: Source, output_dir: str | None = None, limit: int = 100
) -> DataFrame:
    """Run the report for SKUs with a promotion plan and return the ``limit`` most urgent rows, numbered from 1."""
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit!r}")
    tables = open_tables(spark, source)
    options = ReportOptions(
        SkuTable("the SKUs in sku_promotion_info", tables.promotions), limit=limit
    )
    result = run_report(spark, tables, output_dir, options=options)
    return report.with_report_position(result.unsorted).select(
        "position", *report.REPORT_COLUMNS
    )


def sku_replenishment(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Return the order quantity, priority and input measures for every SKU, including healthy ones."""
    return PlanningRun(spark, source, params).recommendations.select(
        "sku_no",
        "as_of_date",
        "sales_qty",
        "saleable_qty",
        "stock_position_qty",
        "lead_time_days",
        "supplier_moq",
        "target_days",
        "safety_days",
        "max_stock_days",
        "promo_planned_qty",
        "coverage_days",
        "raw_replenishment_qty",
        "recommended_qty",
        "priority",
    )


def replenishment_summary(
    spark: SparkSession,
    source: Source,
    params: PlanParams = DEFAULTS,
    options: ReportOptions = ACTIONABLE_ROWS,
) -> DataFrame:
    """Return the summary's key metrics as a single row."""
    return report.summary_totals(_build_summary_rows(spark, source, params, options))


def replenishment_priority_mix(
    spark: SparkSession,
    source: Source,
    params: PlanParams = DEFAULTS,
    options: ReportOptions = ACTIONABLE_ROWS,
) -> DataFrame:
    """Count report rows by priority."""
    return report.priority_mix(_build_summary_rows(spark, source, params, options))


def replenishment_top_actions(
    spark: SparkSession,
    source: Source,
    params: PlanParams = DEFAULTS,
    options: ReportOptions = ACTIONABLE_ROWS,
) -> DataFrame:
    """Return the summary's action list: the most urgent report rows that recommend an order."""
    return report.top_actions(
        _build_summary_rows(spark, source, params, options), options.top
    )


def replenishment_by_market(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    params: PlanParams = DEFAULTS,
) -> DataFrame:
    """Compute recommendations for all markets and write them as Parquet partitioned by marketplace and country.

    As in a filtered report, each market uses the SKU's total supply, so results are not additive across markets.
    """
    run = PlanningRun(spark, source, params)
    market_cols = ("marketplace", "country")
    demand = measures.sales_velocity(
        run.recent_sales, params.lookback_days, (*market_cols, "sku_no")
    )
    recommendations = materialize(
        policy.recommend(run.with_supply(demand), params.lookback_days).select(
            *market_cols,
            "sku_no",
            "sales_qty",
            "coverage_days",
            "raw_replenishment_qty",
            "recommended_qty",
            "priority",
        )
    )
    path = write_parquet(
        recommendations,
        output_folder(spark, output_dir, "markets"),
        "replenishment_by_market",
        market_cols,
    )
    log.info("recommendations by market: %s", path)
    return recommendations


def replenishment_lookback_scenarios(
    spark: SparkSession,
    source: Source,
    params: PlanParams = DEFAULTS,
    lookbacks: Sequence[int] = (30, 60, 90),
) -> DataFrame:
    """Return each SKU's recommendation per lookback window, and flag whether its priority is the same in all of them.

    Sales for the longest window are scanned once and reused across scenarios.
    """
    if min(lookbacks, default=0) < 1:
        raise ValueError(
            f"lookbacks must be one or more lengths of at least 1 day, not {lookbacks!r}"
        )
    run = PlanningRun(spark, source, params)
    date_filters = {
        days: in_trailing_days("sales_date", run.as_of, days) for days in lookbacks
    }
    demand = (
        measures.drop_null_keys(run.sales, "sku_no")
        .filter(date_filters[max(lookbacks)])
        .groupBy("sku_no")
        .agg(
            *sum_columns(
                **{
                    f"qty_{days}": f"if({condition}, sales_qty, 0)"
                    for days, condition in date_filters.items()
                }
            )
        )
    )
    stack_args = ", ".join(f"{days}, coalesce(qty_{days}, 0)" for days in date_filters)
    scenarios = run.with_supply(run.universe, demand).selectExpr(
        "*", f"stack({len(date_filters)}, {stack_args}) AS (lookback_days, sales_qty)"
    )
    return policy.recommend(scenarios, "lookback_days").selectExpr(
        "sku_no",
        "lookback_days",
        "sales_qty",
        "recommended_qty",
        "priority",
        "min(priority) OVER (PARTITION BY sku_no) = max(priority) OVER (PARTITION BY sku_no) AS stable",
    )


def _sort_report_rows(df: DataFrame) -> DataFrame:
    return df.orderBy(*report.report_order()).drop("master_id")


def _build_summary_rows(
    spark: SparkSession, source: Source, params: PlanParams, options: ReportOptions
) -> DataFrame:
    run = PlanningRun(spark, source, params)
    return report.build_report_rows(
        run.recommendations,
        run.tables.skus,
        params.lookback_days,
        options,
        report.SUMMARY_COLUMNS,
    )
