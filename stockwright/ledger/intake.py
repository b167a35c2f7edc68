"""Convert DataFrames and workbook files to the ledger's input format: uploads and their sheets."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from stockwright.functions.columns import quoted
from stockwright.functions.dates import timestamp_literal
from stockwright.labels import DETAIL_SHEET, SALES_FORECAST
from stockwright.ledger.uploads import NUMERIC_HEADERS, ComputedSheets, Sheets
from stockwright.sources.workbooks import read_workbooks
from stockwright.sources.workspace import materialize


@dataclass(frozen=True)
class BatchOptions:
    """Options for storing a sheet as a batch.

    Attributes:
        forecast_type: Free-form label for the kind of forecast.
        batch_id: Defaults to an id built from the forecast type and submission time.
        replace: Overwrite an existing batch with the same id instead of rejecting the sheet.
        sheet: Name of the sheet that contains the forecast.
        submitted_at: Submission time to record. Defaults to the current time.
    """

    forecast_type: str = SALES_FORECAST
    batch_id: str | None = None
    replace: bool = False
    sheet: str = DETAIL_SHEET
    submitted_at: datetime | None = None


DEFAULT_BATCH_OPTIONS = BatchOptions()


def from_frame(
    rows: DataFrame, source_file: str, options: BatchOptions
) -> tuple[DataFrame, Sheets]:
    """Convert a DataFrame to one upload that is parsed like a spreadsheet, with column names as headers."""
    cells = _to_cell_columns(rows)
    source_col = F.lit(source_file).alias("source_file")
    body = cells.select(
        source_col,
        F.array(*[F.col(cell).cast("string") for cell in cells.columns]).alias("cells"),
    )
    header = rows.sparkSession.sql("VALUES (0)").select(
        source_col, F.lit(rows.columns).alias("cells")
    )
    upload, sheet_rows = _to_uploads(header, body, options)
    return upload, Sheets(
        sheet_rows, options.sheet, _find_untyped_quantity_columns(rows)
    )


def from_computed(
    rows: DataFrame, source_file: str, options: BatchOptions
) -> tuple[DataFrame, ComputedSheets]:
    """Convert a job's output to one upload, with column names as headers and values preserved."""
    upload_id = _new_upload_id()
    header = rows.sparkSession.sql("VALUES (0)").select(
        upload_id, _submitted_at_column(options)
    )
    return _build_computed_uploads(
        header,
        _to_cell_columns(rows).select(upload_id, "*"),
        rows,
        source_file,
        options,
    )


def from_series(
    rows: DataFrame, timestamp_col: str, source_file: str, forecast_type: str
) -> tuple[DataFrame, ComputedSheets]:
    """Convert a job's output to one upload per distinct ``timestamp_col`` value. That column is not stored."""
    sheet = rows.drop(timestamp_col)
    upload_id = _new_upload_id("submitted_at")
    cells = _to_cell_columns(rows.select(*map(quoted, sheet.columns), timestamp_col))
    cells = cells.withColumnRenamed(cells.columns[-1], "submitted_at")
    uploads = materialize(
        cells.select("submitted_at").distinct().select(upload_id, "submitted_at")
    )
    return _build_computed_uploads(
        uploads,
        cells.select(upload_id, "*"),
        sheet,
        source_file,
        BatchOptions(forecast_type),
    )


def from_workbooks(
    spark: SparkSession, path: str, options: BatchOptions
) -> tuple[DataFrame, Sheets]:
    """Read each .xlsx file at ``path`` as one upload. Each file is parsed only once."""
    rows = materialize(read_workbooks(spark, path, options.sheet))
    uploads, sheet_rows = _to_uploads(
        rows.filter("is_header"), rows.filter("NOT is_header"), options
    )
    return uploads, Sheets(sheet_rows, options.sheet)


def _to_uploads(
    headers: DataFrame, body: DataFrame, options: BatchOptions
) -> tuple[DataFrame, DataFrame]:
    """Convert ``(source_file, cells)`` rows to the ``forecast_uploads`` and ``forecast_sheet_rows`` schemas."""
    upload_id = _new_upload_id("source_file")
    uploads = headers.select(
        upload_id,
        _submitted_at_column(options),
        "source_file",
        F.col("cells").alias("headers"),
    )
    return _with_options(uploads, options), body.select(
        upload_id, F.lit(options.sheet).alias("sheet_name"), "cells"
    )


def _build_computed_uploads(
    uploads: DataFrame,
    cells: DataFrame,
    sheet: DataFrame,
    source_file: str,
    options: BatchOptions,
) -> tuple[DataFrame, ComputedSheets]:
    headers = [name.strip() for name in sheet.columns]
    with_metadata = uploads.withColumns(
        {"source_file": F.lit(source_file), "headers": F.lit(headers)}
    )
    sheets = ComputedSheets(
        cells, tuple(headers), options.sheet, _find_untyped_quantity_columns(sheet)
    )
    return _with_options(with_metadata, options), sheets


def _with_options(uploads: DataFrame, options: BatchOptions) -> DataFrame:
    return uploads.select(
        "*",
        F.lit(options.forecast_type).cast("string").alias("forecast_type"),
        F.lit(options.batch_id).cast("string").alias("batch_id"),
        F.lit(options.replace).alias("replace_batch"),
    )


def _new_upload_id(*key_cols: str) -> Column:
    """Hash ``key_cols`` with a per-call salt, so that resubmitting the same rows creates a new upload."""
    return F.xxhash64(*key_cols, F.lit(uuid4().hex)).alias("upload_id")


def _submitted_at_column(options: BatchOptions) -> Column:
    return F.expr(timestamp_literal(options.submitted_at or datetime.now())).alias(
        "submitted_at"
    )


def _to_cell_columns(rows: DataFrame) -> DataFrame:
    """Rename the columns to ``cell_<index>`` and replace floating-point NaN with null."""
    cells = rows.toDF(*[f"cell_{i}" for i in range(len(rows.columns))])
    float_cols = [
        field.name
        for field in cells.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return cells.withColumns(
        {name: F.expr(f"nanvl({name}, NULL)") for name in float_cols}
    )


def _find_untyped_quantity_columns(rows: DataFrame) -> tuple[str, ...]:
    non_numeric_cols = {
        field.name.strip()
        for field in rows.schema
        if not isinstance(field.dataType, NumericType)
    }
    return tuple(name for name in NUMERIC_HEADERS if name in non_numeric_cols)
