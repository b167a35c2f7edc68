"""Jobs that sync a forecast ledger with the uploaded workbooks and query it.

``ledger_dir`` points to a persistent ledger, which skips already processed uploads and which other sessions
can query by name. Without it, a job does a trial run against a new ledger in the session's shared folder.
"""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import ratio
from stockwright.functions.columns import named_exprs, quoted, sum_columns
from stockwright.functions.dates import day, month_start
from stockwright.functions.text import year_month
from stockwright.ledger.layout import select_standard_columns
from stockwright.ledger.ledger import LATEST_VIEW, ForecastLedger, sort_newest_first
from stockwright.ledger.uploads import ACCEPTED, Sheets, validate_uploads
from stockwright.operators.masters import with_sales_group
from stockwright.operators.measures import drop_null_keys
from stockwright.plans.run import PlanningRun
from stockwright.sources.tables import Source, empty_frame, open_tables
from stockwright.sources.workspace import materialize, output_folder

log = logging.getLogger(__name__)

_ITEM_KEY = ["sales_group", "sku_no", "month"]
_TYPE_LABELS = {"timestamp_ntz": "timestamp", "double": "number", "string": "text"}
_COLUMNS_SCHEMA = "column_name STRING, position INT, first_upload_id BIGINT, kind STRING, filled_rows BIGINT"
_EQUALITY_TOLERANCE = 1e-6


def open_ledger(
    spark: SparkSession,
    ledger_dir: str | None,
    otherwise: str | None = None,
    with_views: bool = False,
) -> ForecastLedger:
    """Open the ledger at ``ledger_dir``, or else a trial ledger whose views, if any, get their own database."""
    if ledger_dir:
        return ForecastLedger(spark, ledger_dir)
    database = f"trial_ledger_{uuid4().hex}" if with_views else None
    return ForecastLedger(
        spark, output_folder(spark, otherwise, "ledger"), database=database
    )


def sync_ledger(
    spark: SparkSession,
    source: Source,
    ledger_dir: str | None = None,
    replace_all: bool = False,
    with_views: bool = False,
) -> ForecastLedger:
    """Submit every upload in the source tables to the ledger and return the ledger."""
    tables = open_tables(spark, source)
    ledger = open_ledger(spark, ledger_dir, with_views=with_views)
    ledger.load(tables.uploads, Sheets(tables.sheet_rows), replace_all=replace_all)
    log.info("forecast ledger: %s", ledger.store.folder.uri)
    return ledger


def forecast_upload_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return each workbook's batch id, detail row count and first validation error, without storing anything."""
    tables = open_tables(spark, source)
    validated = validate_uploads(tables.uploads, Sheets(tables.sheet_rows))
    return validated.select(
        "upload_id", "ingested_at", "forecast_type", "batch_id", "detail_rows", "fault"
    )


def forecast_ledger_load(
    spark: SparkSession, source: Source, ledger_dir: str | None = None
) -> DataFrame:
    """Load all workbooks, rejecting invalid and duplicate ones, and return a receipt for each."""
    return sync_ledger(spark, source, ledger_dir).receipts()


def forecast_ledger_batches(
    spark: SparkSession, source: Source, ledger_dir: str | None = None
) -> DataFrame:
    """Return the batch registry: each stored forecast with its ingestion time and source."""
    return sync_ledger(spark, source, ledger_dir).batches()


def forecast_ledger_history(
    spark: SparkSession, source: Source, ledger_dir: str | None = None
) -> DataFrame:
    """Return every stored forecast row in the standard schema, regardless of its sheet's column layout."""
    return select_standard_columns(sync_ledger(spark, source, ledger_dir).detail())


def forecast_latest_detail(
    spark: SparkSession, source: Source, ledger_dir: str | None = None
) -> DataFrame:
    """Return the rows of the most recently stored forecast, read through the latest-batch view."""
    return select_standard_columns(
        sync_ledger(spark, source, ledger_dir, with_views=True).by_name(LATEST_VIEW)
    )


def forecast_ledger_columns(
    spark: SparkSession, source: Source, ledger_dir: str | None = None
) -> DataFrame:
    """List each detail table column with the upload that introduced it, its type and its non-null count."""
    ledger = sync_ledger(spark, source, ledger_dir)
    schema = ledger.store.schema(ledger.detail_table)
    if schema is None:
        return empty_frame(spark, _COLUMNS_SCHEMA)
    entries = [
        F.struct(
            F.lit(field.metadata["header"]),
            F.lit(position),
            F.lit(field.metadata["first_upload_id"]),
            F.lit(_TYPE_LABELS[field.dataType.simpleString()]),
            F.count(quoted(field.name)),
        ).cast(f"STRUCT<{_COLUMNS_SCHEMA}>")
        for position, field in enumerate(schema, start=1)
    ]
    return (
        ledger.detail()
        .agg(F.array(*entries).alias("entries"))
        .select(F.inline("entries"))
    )


def forecast_ledger_backfill(
    spark: SparkSession, source: Source, ledger_dir: str | None = None
) -> DataFrame:
    """Reload every workbook in replace mode, leaving each batch at its latest valid version."""
    inventory = sync_ledger(spark, source, ledger_dir, replace_all=True).inventory()
    return inventory.select(
        "batch_id",
        "upload_id",
        "ingested_at",
        "versions",
        "stored_rows",
        "forecast_qty",
    )


def forecast_ledger_restart(
    spark: SparkSession, source: Source, ledger_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery: interrupt the last accepted upload before it is registered, then resume.

    Returns the final batches. ``rows_at_stop`` is the row count a reader saw during the interruption.
    """
    tables = open_tables(spark, source)
    sheets = Sheets(tables.sheet_rows)
    root = output_folder(spark, ledger_dir, "ledger")
    # The three instances share no state other than the stored files.
    interrupted, reader, restarted = (
        open_ledger(spark, ledger_dir, root) for _ in range(3)
    )
    _simulate_interrupted_load(interrupted, tables.uploads, sheets)
    counts_at_stop = materialize(
        select_standard_columns(reader.detail())
        .groupBy("batch_id")
        .agg(*named_exprs(rows_at_stop="count(*)"))
    )
    restarted.load(tables.uploads, sheets)
    return (
        restarted.inventory()
        .join(counts_at_stop, "batch_id", "left")
        .select(
            "batch_id",
            "ingested_at",
            "row_count",
            "stored_rows",
            "forecast_qty",
            "rows_at_stop",
        )
        .fillna(0, ["rows_at_stop"])
    )


def forecast_revision_diff(
    spark: SparkSession, source: Source, ledger_dir: str | None = None
) -> DataFrame:
    """Compare the latest forecast with the previous one of the same type, by sales group, SKU and month."""
    ledger = sync_ledger(spark, source, ledger_dir)
    latest_batch = sort_newest_first(ledger.batches()).first()
    old = select_standard_columns(
        ledger.latest(latest_batch and latest_batch.forecast_type, back=1)
    )
    new = select_standard_columns(ledger.latest())
    combined = old.selectExpr(
        *_ITEM_KEY, "coalesce(forecast_qty, 0) AS old_qty"
    ).unionByName(
        new.selectExpr(*_ITEM_KEY, "coalesce(forecast_qty, 0) AS new_qty"),
        allowMissingColumns=True,
    )
    change = f"""
        CASE
            WHEN old_qty IS NULL THEN 'added'
            WHEN new_qty IS NULL THEN 'dropped'
            WHEN new_qty - old_qty > {_EQUALITY_TOLERANCE} THEN 'raised'
            WHEN old_qty - new_qty > {_EQUALITY_TOLERANCE} THEN 'lowered'
            ELSE 'same'
        END"""
    items = (
        drop_null_keys(combined, *_ITEM_KEY)
        .groupBy(*_ITEM_KEY)
        .agg(*named_exprs(old_qty="sum(old_qty)", new_qty="sum(new_qty)"))
    )
    return items.selectExpr("*", f"{change} AS change")


def forecast_accuracy(
    spark: SparkSession, source: Source, ledger_dir: str | None = None
) -> DataFrame:
    """Compute each stored forecast's error against actual sales in completed months, by forecast horizon."""
    run = PlanningRun(spark, source)
    current_month = day(month_start(run.as_of))
    history = select_standard_columns(
        sync_ledger(spark, run.tables, ledger_dir).detail()
    )
    forecasts = (
        drop_null_keys(history, "sales_group", "sku_no", "forecast_qty")
        .withColumn("month", F.expr(year_month("month")))
        .selectExpr(
            "*",
            "int(months_between(month, trunc(date(ingested_at), 'month'))) AS months_ahead",
        )
        .filter(f"months_ahead > 0 AND month < {current_month}")
        .groupBy("batch_id", "months_ahead", *_ITEM_KEY)
        .agg(*sum_columns("forecast_qty"))
    )
    past_sales = drop_null_keys(run.sales, "sku_no").filter(
        f"sales_date < {current_month}"
    )
    actuals = (
        with_sales_group(past_sales, run.tables.stores)
        .groupBy(
            "sales_group", "sku_no", *named_exprs(month="trunc(sales_date, 'month')")
        )
        .agg(*sum_columns(actual_qty="sales_qty"))
    )
    return (
        forecasts.join(actuals, _ITEM_KEY, "left")
        .groupBy("batch_id", "months_ahead")
        .agg(
            *named_exprs(item_count="count(*)"),
            *sum_columns(
                "forecast_qty",
                "actual_qty",
                abs_error="abs(forecast_qty - coalesce(actual_qty, 0))",
            ),
        )
        .selectExpr("*", f"{ratio('abs_error', 'actual_qty')} AS wape")
    )


def _simulate_interrupted_load(
    ledger: ForecastLedger, uploads: DataFrame, sheets: Sheets
) -> None:
    pending = ledger.pending(uploads)
    accepted = ledger.decide(pending, sheets).decisions.filter(ACCEPTED)
    sort_key = F.struct("submitted_at", "upload_id")
    last_accepted = accepted.agg(F.max(sort_key)).scalar()
    ledger.load(pending.filter(sort_key < last_accepted), sheets)
    ledger.write_detail(
        ledger.decide(pending.filter(sort_key == last_accepted), sheets)
    )
