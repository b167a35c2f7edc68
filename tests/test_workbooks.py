"""Tests for reading .xlsx workbooks and loading them into the ledger."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from stockwright.ledger import BatchOptions, ForecastLedger, UploadRefused
from stockwright.sources.workbooks import read_workbooks
from tests.support import assert_same_rows
from tests.workbooks import write_workbook


def test_forecast_sheet_columns_are_mapped_by_header(spark, tmp_path):
    ledger = ForecastLedger(spark, tmp_path / "ledger")
    load_result = ledger.load_workbook(write_workbook(tmp_path / "plan.xlsx"))

    assert (load_result.inserted_rows, load_result.batch_id[:5]) == (3, "销售预测_")
    assert ledger.batches().first().source_file.endswith("/plan.xlsx")
    assert_same_rows(
        ledger.latest().select("SKU", "预测销量", "月份").collect(),
        [
            ("A & B", 0.0015, "2026-04-01"),
            (None, None, "2026-04-01 12:00:00"),
            ("C", 12.0, None),
        ],
    )


def test_reads_all_workbooks_in_directory_and_preserves_cell_positions(spark, tmp_path):
    for name in ("a.xlsx", "b.xlsx"):
        write_workbook(tmp_path / name)
    rows = read_workbooks(spark, str(tmp_path), "说明").collect()
    assert sorted(row.source_file[-6:] for row in rows if row.is_header) == [
        "a.xlsx",
        "b.xlsx",
    ]
    assert [row.cells for row in rows] == 2 * [
        ["no forecast", "TRUE", *[None] * 24, "27"]
    ]


def test_rejects_missing_sheet_missing_file_and_multiple_files(spark, tmp_path):
    ledger = ForecastLedger(spark, tmp_path / "ledger")
    with pytest.raises(UploadRefused, match="no detail rows"):
        ledger.load_workbook(
            write_workbook(tmp_path / "a.xlsx"), BatchOptions(sheet="other")
        )
    with pytest.raises(AnalysisException, match="b.xlsx"):
        ledger.load_workbook(f"{tmp_path}/b.xlsx")
    write_workbook(tmp_path / "b.xlsx")
    with pytest.raises(ValueError, match="exactly one"):
        ledger.load_workbook(f"{tmp_path}/*.xlsx")
    assert not (tmp_path / "ledger").exists()
