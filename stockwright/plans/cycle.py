"""End-to-end planning pipeline."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import review
from stockwright.params import DEFAULTS, PlanParams, ReportOptions
from stockwright.plans.audits import table_freshness
from stockwright.plans.monthly import PLAN_NAME, build_plan, publish_plan
from stockwright.plans.replenishment import ACTIONABLE_ROWS, write_report
from stockwright.plans.run import PlanningRun
from stockwright.session import run_concurrently
from stockwright.sources.sinks import write_parquet
from stockwright.sources.tables import Source, open_tables
from stockwright.sources.workspace import materialize, output_folder

log = logging.getLogger(__name__)


def planning_cycle(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    ledger_dir: str | None = None,
    params: PlanParams = DEFAULTS,
    options: ReportOptions = ACTIONABLE_ROWS,
) -> DataFrame:
    """Check source freshness, then write the replenishment report, exception flags, action list and monthly plan.

    All stages use the same planning date. Per-SKU metrics are computed once for the report, flags and
    actions. Returns the action list: order now, watch, pause for aging, or check the data.
    """
    tables = open_tables(spark, source)
    folder = output_folder(spark, output_dir, "cycle")

    freshness = table_freshness(tables)
    saved_freshness = spark.read.schema(freshness.schema).parquet(
        write_parquet(freshness, folder, "source_freshness")
    )
    (sales_freshness,) = saved_freshness.filter("source = 'sales_info'").collect()
    run = PlanningRun(
        spark,
        tables,
        replace(params, as_of_date=params.as_of_date or sales_freshness.latest_date),
    )

    sku_metrics = materialize(run.assessed)
    actions = review.action_list(sku_metrics)

    def write_review_outputs() -> None:
        write_report(run, sku_metrics, folder, options)
        write_parquet(review.exception_flags(sku_metrics), folder, "exception_flags")
        write_parquet(actions, folder, "action_list")

    _, plan = run_concurrently(
        spark, write_review_outputs, lambda: materialize(build_plan(run, sku_metrics))
    )
    publish_plan(plan, folder, PLAN_NAME, ledger_dir)
    log.info("planning cycle for %s: %s", run.as_of, folder)
    return actions
