"""Forecast history for the monthly planning cycles, stored in a ledger that other sessions query via the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.labels import REGISTRY_LABELS, SALES_FORECAST, to_planner_sheet
from stockwright.ledger.jobs import open_ledger
from stockwright.ledger.layout import select_standard_columns
from stockwright.ledger.ledger import LATEST_VIEW, ForecastLedger
from stockwright.operators import monthly
from stockwright.operators.joins import lookup_join
from stockwright.operators.masters import get_sku_attributes, with_sales_group
from stockwright.operators.measures import drop_null_keys
from stockwright.operators.monthly import GROUP_KEY
from stockwright.params import DEFAULTS, PlanParams
from stockwright.plans.monthly import FORECAST_COLUMNS, FORECAST_NAME
from stockwright.plans.run import PlanningRun
from stockwright.session import clone_session
from stockwright.sources.tables import Source
from stockwright.sources.workspace import materialize

_MIN_DAYS_IN_MONTH = 28
# Each ledger write task sorts all its rows by batch. This many rows take about 200 MB, including lineage columns.
_ROWS_PER_TASK = 500_000


def extend_forecast_history(
    run: PlanningRun, ledger: ForecastLedger, with_newest: bool = True
) -> None:
    """Backfill the ledger's missing forecasts in a single load, one as of each month's last sales date.

    Each forecast excludes later sales and is timestamped at midnight at the end of its planning date. All months
    are computed in one pass over sales, with each line contributing to every lookback window that contains it.
    If ``with_newest`` is false, the latest forecast is skipped, as its month may be incomplete.
    """
    existing_batches = (
        ledger.batches()
        .filter(F.col("forecast_type") == SALES_FORECAST)
        .select("ingested_at")
    )
    missing_cycles = materialize(
        drop_null_keys(run.sales, "sales_date")
        .groupBy(*named_exprs(cycle="trunc(sales_date, 'month')"))
        .agg(*named_exprs(as_of="max(sales_date)"))
        .selectExpr("*", "CAST(date_add(as_of, 1) AS TIMESTAMP_NTZ) AS ingested_at")
        .join(existing_batches, "ingested_at", "left_anti")
    )
    demand = materialize(
        _demand_by_cycle(run, missing_cycles), rows_per_task=_ROWS_PER_TASK
    )
    if not with_newest:
        demand = demand.filter(
            F.col("ingested_at") < demand.agg(F.max("ingested_at")).scalar()
        )
    forecasts = materialize(
        _forecasts_by_cycle(demand, run.params), rows_per_task=_ROWS_PER_TASK
    )
    ledger.load_series(to_planner_sheet(forecasts), "ingested_at", FORECAST_NAME)


def shared_forecast_history(
    spark: SparkSession,
    source: Source,
    ledger_dir: str | None = None,
    params: PlanParams = DEFAULTS,
) -> DataFrame:
    """Update the forecast history and summarise each batch as seen from a separate reader session.

    The first load writes all batches except the latest. A second, in a new session, appends the rest. The reader
    is opened between the loads and accesses the ledger only through the catalog. ``view_rows_before`` and
    ``view_rows_after`` are each batch's row counts in the latest-batch view before and after the second load.
    """
    initial_ledger = open_ledger(spark, ledger_dir, with_views=True)
    extend_forecast_history(
        PlanningRun(spark, source, params), initial_ledger, with_newest=False
    )

    reader_session = clone_session(spark)
    writer_session = clone_session(spark)

    def read_batch_metrics(table_name: str, **agg_exprs: str) -> DataFrame:
        return (
            select_standard_columns(initial_ledger.by_name(table_name, reader_session))
            .groupBy("batch_id")
            .agg(*named_exprs(**agg_exprs))
        )

    counts_before = materialize(
        read_batch_metrics(LATEST_VIEW, view_rows_before="count(*)")
    )
    reopened_ledger = ForecastLedger(
        writer_session,
        initial_ledger.store.folder.uri,
        database=initial_ledger.database,
    )
    extend_forecast_history(
        PlanningRun(writer_session, source, params), reopened_ledger
    )
    return (
        initial_ledger.by_name(initial_ledger.batch_table, reader_session)
        .toDF(*REGISTRY_LABELS)
        .select("batch_id", "ingested_at", "row_count")
        .join(
            read_batch_metrics(
                initial_ledger.detail_table,
                stored_rows="count(*)",
                forecast_qty="sum(forecast_qty)",
            ),
            "batch_id",
            "left",
        )
        .join(counts_before, "batch_id", "left")
        .join(
            read_batch_metrics(LATEST_VIEW, view_rows_after="count(*)"),
            "batch_id",
            "left",
        )
        .fillna(0)
    )


def _demand_by_cycle(run: PlanningRun, cycles: DataFrame) -> DataFrame:
    lookback_days = run.params.lookback_days
    month_offsets_expr = (
        f"explode(sequence(0, {-(-lookback_days // _MIN_DAYS_IN_MONTH)})) AS later"
    )
    earliest_date = cycles.select(
        F.date_sub(F.min("as_of"), lookback_days - 1)
    ).scalar()
    sales_lines = drop_null_keys(run.sales, "sku_no").filter(
        F.col("sales_date") >= earliest_date
    )
    lines_by_cycle = (
        with_sales_group(sales_lines, run.tables.stores)
        .selectExpr("*", month_offsets_expr)
        .selectExpr("*", "add_months(trunc(sales_date, 'month'), later) AS cycle")
    )
    return (
        lookup_join(lines_by_cycle, cycles, ["cycle"], "inner")
        .filter(f"datediff(as_of, sales_date) < {lookback_days}")
        .groupBy("cycle", "ingested_at", *GROUP_KEY)
        .agg(*sum_columns("sales_qty"))
        .filter("sales_qty > 0")
        .join(
            get_sku_attributes(run.tables.skus, "sku_name", "category_name"),
            "sku_no",
            "left",
        )
    )


def _forecasts_by_cycle(demand: DataFrame, params: PlanParams) -> DataFrame:
    """Return forecast rows sorted by cycle within partitions, so that each task writes few batches and few files."""
    monthly_demand = (
        demand.sortWithinPartitions("cycle")
        .selectExpr("*", f"explode(sequence(1, {params.months})) AS ahead")
        .selectExpr("*", "add_months(cycle, ahead) AS month")
    )
    return monthly.with_flat_forecast(monthly_demand, params.lookback_days).select(
        *FORECAST_COLUMNS, "ingested_at"
    )
