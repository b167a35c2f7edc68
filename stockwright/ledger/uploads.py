"""Normalise and validate forecast uploads in bulk, and resolve their load status.

An upload is a row of ``forecast_uploads`` that includes its header row; its cells are stored in
``forecast_sheet_rows``. Cells are always looked up by header, never by position.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import named_exprs
from stockwright.functions.dates import format_compact_timestamp, truncate_to_seconds
from stockwright.functions.text import is_plain_number, slugify, trim_whitespace
from stockwright.labels import (
    DETAIL_SHEET,
    LINEAGE_LABELS,
    SALES_FORECAST,
    SHEET_LABELS,
)
from stockwright.operators.joins import lookup_join

NUMERIC_HEADERS = (SHEET_LABELS["forecast_qty"], SHEET_LABELS["order_qty"])
ACCEPTED = "status IN ('loaded', 'replaced')"

# Placeholders that spreadsheet tools write for missing values.
BLANK_CELLS = ("", "NaN", "NaT")

_BATCH_WINDOW = "PARTITION BY batch_id ORDER BY submitted_at, upload_id"
_OVER_PRECEDING_ROWS = (
    f"OVER ({_BATCH_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_OVER_ALL_ROWS = (
    f"OVER ({_BATCH_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)


@dataclass(frozen=True)
class Sheets:
    """Rows of uploaded workbooks and the options for parsing them.

    Attributes:
        rows: ``upload_id``, ``sheet_name`` and ``cells``, an array of strings.
        name: Name of the sheet that contains the forecast.
        checked_headers: Headers of columns whose values must be plain numbers.
    """

    rows: DataFrame
    name: str = DETAIL_SHEET
    checked_headers: tuple[str, ...] = NUMERIC_HEADERS

    def between(self, first_upload_id: int, last_upload_id: int) -> Sheets:
        """Filter to a range of upload ids. Unlike join keys, the range predicate is pushed down to the scan."""
        return replace(
            self,
            rows=self.rows.filter(
                F.col("upload_id").between(first_upload_id, last_upload_id)
            ),
        )

    def detail_rows(
        self, uploads: DataFrame, header_by_col: Mapping[str, str]
    ) -> DataFrame:
        """Return the forecast sheet rows that have a value under any header, joined to their upload.

        ``header_by_col`` maps output columns to source headers. A value is null if the cell is blank or the
        sheet lacks the header. Header positions are resolved once per upload rather than once per row.
        """
        indices = {
            name: (F.array_position("headers", header) - 1).cast("int")
            for name, header in header_by_col.items()
        }
        indexed = (
            uploads.withColumns({**indices, "width": F.size("headers")})
            .drop("headers")
            .filter("width > 0")
        )
        sheet_rows = self.rows.filter(F.col("sheet_name") == self.name).select(
            "upload_id", "cells"
        )

        def get_cell(index: str) -> str:
            return (
                f"if(get(cells, {index}) IN {BLANK_CELLS}, NULL, get(cells, {index}))"
            )

        # The first cell is almost always populated, so coalesce short-circuits before scanning the whole array.
        any_value = f"coalesce({get_cell('0')}, array_max(array_except(slice(cells, 1, width), array{BLANK_CELLS})))"
        return (
            lookup_join(sheet_rows, indexed, ["upload_id"], "inner", spread_by="cells")
            .filter(f"{any_value} IS NOT NULL")
            .withColumns({name: F.expr(get_cell(name)) for name in header_by_col})
            .drop("cells", "width")
        )


@dataclass(frozen=True)
class ComputedSheets:
    """Rows computed by a job. Types are preserved, and every string counts as a value, even an empty one.

    Attributes:
        rows: ``upload_id`` and a ``cell_<index>`` column for each of the ``headers``, which all uploads share.
        name: Sheet name to record.
        checked_headers: Headers of string columns whose values must be plain numbers.
    """

    rows: DataFrame
    headers: tuple[str, ...]
    name: str
    checked_headers: tuple[str, ...]

    def detail_rows(
        self, uploads: DataFrame, header_by_col: Mapping[str, str]
    ) -> DataFrame:
        """Drop all-null rows, select the columns in ``header_by_col``, and join each row to its upload."""
        cells = {header: f"cell_{i}" for i, header in enumerate(self.headers)}
        projected = self.rows.dropna("all", subset=list(cells.values())).selectExpr(
            "upload_id",
            "xxhash64(*) AS row_hash",
            *[
                f"{cells.get(header, 'string(NULL)')} AS {name}"
                for name, header in header_by_col.items()
            ],
        )
        return lookup_join(
            projected,
            uploads.drop("headers"),
            ["upload_id"],
            "inner",
            spread_by="row_hash",
        )


AnySheets = Sheets | ComputedSheets


def normalise_uploads(uploads: DataFrame) -> DataFrame:
    """Derive ``ingested_at``, fill in the default forecast type and batch id, and trim the headers."""
    forecast_type = f"coalesce(forecast_type, '{SALES_FORECAST}')"
    ingested_at = truncate_to_seconds("submitted_at")
    default_batch_id = f"concat({slugify(forecast_type)}, '_', {format_compact_timestamp(ingested_at)})"
    return uploads.selectExpr(
        "upload_id",
        "submitted_at",
        "source_file",
        f"{ingested_at} AS ingested_at",
        f"{forecast_type} AS forecast_type",
        f"coalesce(nullif(batch_id, ''), {default_batch_id}) AS batch_id",
        "coalesce(replace_batch, false) AS replace_batch",
        f"transform(coalesce(headers, array()), header -> {trim_whitespace('header')}) AS headers",
    )


def validate_uploads(uploads: DataFrame, sheets: AnySheets) -> DataFrame:
    """Return each normalised upload with its ``detail_rows`` count and first validation error (``fault``), if any."""
    normalised = normalise_uploads(uploads)
    quantities = {
        f"quantity_{i}": header for i, header in enumerate(sheets.checked_headers)
    }
    is_invalid = " OR ".join(
        ["false", *(f"NOT {is_plain_number(name)}" for name in quantities)]
    )
    row_stats = (
        sheets.detail_rows(normalised.select("upload_id", "headers"), quantities)
        .groupBy("upload_id")
        .agg(*named_exprs(found_rows="count(*)", bad_value=f"bool_or({is_invalid})"))
    )
    invalid_headers = ("", *LINEAGE_LABELS.values())
    fault = f"""
        CASE
            WHEN found_rows IS NULL THEN 'empty'
            WHEN exists(headers, header -> header IS NULL OR header IN {invalid_headers})
                OR size(array_distinct(headers)) < size(headers) THEN 'bad_header'
            WHEN bad_value THEN 'bad_value'
        END"""
    return normalised.join(row_stats, "upload_id", "left").selectExpr(
        "* EXCEPT (found_rows, bad_value)",
        "coalesce(found_rows, 0) AS detail_rows",
        f"{fault} AS fault",
    )


def find_entries_to_replay(validated: DataFrame, journal: DataFrame) -> DataFrame:
    """Return the journal entries of each batch where an incoming upload predates an existing entry.

    Those entries were resolved without the late-arriving upload, so the batch's full history must be replayed.
    """
    sort_key = "struct(submitted_at, upload_id)"
    incoming = validated.groupBy("batch_id").agg(
        *named_exprs(earliest=f"min({sort_key})")
    )
    processed = journal.groupBy("batch_id").agg(*named_exprs(latest=f"max({sort_key})"))
    entries = journal.join(
        incoming.join(processed, "batch_id").filter("earliest < latest"),
        "batch_id",
        "left_semi",
    )
    return (
        entries.groupBy("upload_id")
        .agg(*named_exprs(entry="max_by(struct(*), load_no)"))
        .select("entry.*")
    )


def resolve_upload_statuses(validated: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute the outcome of loading the uploads sequentially into a ledger that contains ``batches``.

    Only uploads with the same batch id affect each other, so a window partitioned by id replaces the loop.
    Adds ``status``, ``inserted_rows``, ``removed_rows`` and ``is_final``, which marks the last accepted
    version of each batch.
    """
    existing_batches = batches.selectExpr("batch_id", "row_count AS held_rows")
    status = f"""
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN held_rows IS NULL AND count_if(fault IS NULL) {_OVER_PRECEDING_ROWS} = 0 THEN 'loaded'
            WHEN replace_batch THEN 'replaced'
            ELSE 'duplicate'
        END"""
    prev_row_count = (
        f"last(if({ACCEPTED}, detail_rows, NULL), true) {_OVER_PRECEDING_ROWS}"
    )
    return (
        validated.join(existing_batches, "batch_id", "left")
        .selectExpr("*", f"{status} AS status")
        .selectExpr(
            "* EXCEPT (held_rows)",
            f"if({ACCEPTED}, detail_rows, 0) AS inserted_rows",
            f"if(status = 'replaced', coalesce({prev_row_count}, held_rows), 0) AS removed_rows",
            f"upload_id <=> last(if({ACCEPTED}, upload_id, NULL), true) {_OVER_ALL_ROWS} AS is_final",
        )
    )
