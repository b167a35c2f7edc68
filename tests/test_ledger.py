"""Tests for the forecast ledger: schema evolution, upload validation, batch replacement and interrupted loads."""

from __future__ import annotations

from datetime import datetime

import pytest

from stockwright import Tables
from stockwright.definitions import build_definition_query
from stockwright.ledger import (
    BatchOptions,
    ForecastLedger,
    Receipt,
    Sheets,
    UploadRefused,
    intake,
    jobs,
)
from stockwright.ledger.ledger import LATEST_VIEW
from stockwright.sources.store import ConcurrentLoad
from tests.support import assert_matches_sql, files_under

LINEAGE_COLUMNS = ["预测批次ID", "入库时间", "预测类型", "来源文件", "来源工作表"]


def batch_options_on_day(
    day: int, batch_id: str | None = None, **kwargs
) -> BatchOptions:
    return BatchOptions(
        batch_id=batch_id,
        submitted_at=datetime(2026, 1, day, 8, 30, 5, 900000),
        **kwargs,
    )


@pytest.fixture
def sheet(spark):
    """Return a factory that builds a DataFrame of string columns from headers and data rows."""

    def build_sheet(headers: list[str], *rows: list):
        schema = ", ".join(f"c{index} STRING" for index in range(len(headers)))
        return spark.createDataFrame(rows, schema).coalesce(1).toDF(*headers)

    return build_sheet


@pytest.fixture
def ledger(spark, sheet, tmp_path):
    """Return a ledger preloaded with a two-row batch with ID 'first'."""
    ledger = ForecastLedger(spark, tmp_path)
    ledger.load_sheet(
        sheet(["SKU", " 预测销量"], ["A", "1.5"], ["", "NaN"], ["B", None]),
        "one.xlsx",
        batch_options_on_day(1, "first"),
    )
    return ledger


def test_new_columns_are_added_as_strings_and_matched_by_name(spark, ledger, sheet):
    sheet_df = sheet(["建议补货量", "sku", "SKU"], ["007", "other case", "C"])
    receipt = ledger.load_sheet(
        sheet_df, "two.xlsx", batch_options_on_day(2, forecast_type=" Q1 / promo ")
    )

    assert receipt == Receipt(
        "Q1___promo_20260102_083005", "loaded", 1, total_detail_rows=3, total_batches=2
    )
    assert [field.metadata["header"] for field in ledger.detail().schema] == [
        *LINEAGE_COLUMNS,
        "SKU",
        "预测销量",
        "建议补货量",
        "sku",
    ]
    assert sorted(row[5:] for row in ledger.detail().collect()) == [
        ("A", 1.5, None, None),
        ("B", None, None, None),
        ("C", None, "007", "other case"),
    ]
    assert ledger.registry().columns == [*LINEAGE_COLUMNS, "明细行数", "备注"]
    assert [
        row.SKU for row in spark.sql(f"SELECT SKU FROM {LATEST_VIEW}").collect()
    ] == ["C"]


def test_job_on_separate_ledger_does_not_replace_latest_view(spark, ledger, empty):
    assert jobs.forecast_latest_detail(spark, empty).isEmpty()
    assert spark.table(LATEST_VIEW).count() == ledger.latest().count() == 2


def test_loads_are_visible_to_another_session_by_table_name(spark, ledger, sheet):
    reader = spark.newSession()

    def get_row_counts() -> list[int]:
        return [
            reader.table(name).count()
            for name in ("sales_forecast_batch", "sales_forecast_detail", LATEST_VIEW)
        ]

    assert get_row_counts() == [1, 2, 2]
    ledger.load_sheet(
        sheet(["SKU", "new"], ["C", "x"]), "two.xlsx", batch_options_on_day(2)
    )
    assert (
        get_row_counts() == [2, 3, 1]
        and reader.sql(f"SELECT new FROM {LATEST_VIEW}").first().new == "x"
    )
    ledger.load_sheet(
        sheet(["SKU"], ["D"], ["E"], ["F"]),
        "three.xlsx",
        batch_options_on_day(3, "first", replace=True),
    )
    assert get_row_counts() == [2, 4, 3]


def test_rejected_sheet_leaves_ledger_unchanged(ledger, sheet, tmp_path):
    files_before = files_under(tmp_path)
    for status, batch_id, sheet_df in [
        ("duplicate", "first", sheet(["new column"], ["x"])),
        ("empty", "other", sheet(["SKU", "月份"], ["", "NaT"])),
        ("bad_header", "other", sheet(["SKU", "SKU "], ["A", "B"])),
        ("bad_header", "other", sheet(["入库时间"], ["now"])),
        ("bad_value", "other", sheet(["预测销量"], ["many"])),
    ]:
        with pytest.raises(UploadRefused, match=batch_id) as exc_info:
            ledger.load_sheet(sheet_df, "bad.xlsx", batch_options_on_day(2, batch_id))
        assert exc_info.value.status == status
    assert files_under(tmp_path) == files_before


def test_replacement_rewrites_only_its_batch_and_becomes_latest(ledger, sheet):
    ledger.load_sheet(
        sheet(["SKU"], ["C"]), "two.xlsx", batch_options_on_day(2, "First")
    )
    other_batch_files = set(ledger.latest().inputFiles())
    receipt = ledger.load_sheet(
        sheet(["SKU"], ["D"]),
        "three.xlsx",
        batch_options_on_day(3, "first", replace=True),
    )

    assert receipt == Receipt(
        "first", "replaced", 1, total_detail_rows=2, total_batches=2
    )
    assert {row[0]: row.SKU for row in ledger.detail().collect()} == {
        "first": "D",
        "First": "C",
    }
    assert (
        set(ledger.detail().inputFiles()) - set(ledger.latest().inputFiles())
        == other_batch_files
    )
    assert [row["来源文件"] for row in ledger.latest().collect()] == ["three.xlsx"]


def test_verbatim_load_round_trips_floats_exactly(spark, tmp_path):
    values = [1e-7, 1 / 3, -2.5e21]
    sheet_df = spark.createDataFrame(
        [("NaN", value) for value in [*values, float("nan")]], ["SKU", "预测销量"]
    )
    ledger = ForecastLedger(spark, tmp_path)
    ledger.load_sheet(sheet_df, "computed", verbatim=True)
    assert {row[5:] for row in ledger.latest().collect()} == {
        ("NaN", value) for value in [*values, None]
    }


def test_uncommitted_replacement_is_invisible_and_conflicts_with_later_load(
    spark, ledger, sheet, tmp_path
):
    replacement = intake.from_frame(
        sheet(["SKU", "late"], ["X", "x"]),
        "x",
        batch_options_on_day(9, "first", replace=True),
    )
    pending_load = ledger.decide(*replacement)
    ledger.write_detail(pending_load)

    reader = ForecastLedger(spark, tmp_path)
    assert sorted(row.SKU for row in reader.latest().collect()) == ["A", "B"]
    assert "late" not in reader.detail().columns

    reader.load_sheet(sheet(["SKU"], ["C"]), "two.xlsx", batch_options_on_day(2))
    with pytest.raises(ConcurrentLoad):
        ledger.register(pending_load)
    assert sorted(row.SKU for row in reader.detail().collect()) == ["A", "B", "C"]


def test_incremental_load_of_upload_queue_matches_full_load(spark, messy, tmp_path):
    tables = Tables.from_parquet(spark, messy)
    ledger = ForecastLedger(spark, tmp_path)
    for month in (10, 11, 12):
        ledger.load(
            tables.uploads.filter(f"month(submitted_at) <= {month}"),
            Sheets(tables.sheet_rows),
        )
    files_before = files_under(tmp_path)

    for job in (
        jobs.forecast_ledger_load,
        jobs.forecast_ledger_history,
        jobs.forecast_ledger_columns,
    ):
        assert_matches_sql(
            job(spark, messy, tmp_path), build_definition_query(job.__name__), messy
        )
    assert files_under(tmp_path) == files_before


def test_backfill_replaces_existing_batches_and_is_idempotent(spark, messy, tmp_path):
    jobs.sync_ledger(spark, messy, tmp_path)
    for _ in range(2):
        backfill_df = jobs.forecast_ledger_backfill(spark, messy, tmp_path)
        assert_matches_sql(
            backfill_df, build_definition_query("forecast_ledger_backfill"), messy
        )
