"""Tests for the replenishment report's output files."""

from __future__ import annotations

from pathlib import Path

import pytest

from stockwright import PlanParams, ReportOptions
from stockwright.definitions import build_definition_query
from stockwright.operators.report import REPORT_COLUMNS
from stockwright.plans.replenishment import (
    replenishment_by_market,
    replenishment_report_sku_list,
    run_report,
)
from stockwright.plans.summary_page import format_quantity
from tests.support import assert_same_rows, files_under, query, read_csv, sale


def read_summary(report) -> str:
    return Path(report.summary_path).read_text(encoding="utf-8")


@pytest.mark.usefixtures("as_if_large")
def test_csv_is_sorted_across_part_files_and_preserves_special_characters(
    spark, messy, tmp_path
):
    source_files = files_under(messy)
    report = run_report(spark, messy, tmp_path)
    header, rows = read_csv(report.csv_path)
    expected = query(
        messy,
        f"SELECT sku_no, sku_name FROM ({build_definition_query('ranked_report')}) ORDER BY position",
    )

    assert len(list(Path(report.csv_path).glob("*.csv"))) > 1
    assert header == REPORT_COLUMNS and len(header) == 44
    assert [tuple(row[1:3]) for row in rows] == [
        (sku, name or "") for sku, name in expected
    ]
    assert {'a,"b"|c', "two\nlines", " pad "} <= {row[2] for row in rows}
    assert [(row.sku_no, row.sku_name) for row in report.rows.collect()] == expected
    assert report.row_count == len(expected)
    assert files_under(messy) == source_files


def test_summary_includes_totals_filters_status_counts_and_actions(
    spark, make_tables, tmp_path
):
    market = dict(marketplace="it's", country="US")
    tables = make_tables(
        sales_info=[
            sale(sku, qty, **market)
            for sku, qty in dict(A=1200, B=60, C=30, D=6000).items()
        ],
        sku_info=[
            dict(sku_no="A", sku_name="two\nlines | " + "x" * 60, supplier_name="Ash")
        ],
    )
    options = ReportOptions(skus=["A", "B", "C", "A", "unknown"], limit=2, top=1)
    lines = read_summary(
        run_report(spark, tables, tmp_path, PlanParams(**market), options)
    ).splitlines()

    assert {
        "- Planning date: 2026-03-18",
        "- Lookback days: 60",
        "- Marketplace filter: it's",
        "- Country filter: US",
        "- SKU filter: A, B, C, unknown",
        "- Report rows: 2",
        "- Units to order: 1,869",
        "- Units these rows sold in the lookback: 1,260",
        "- stockout: 2",
    } <= set(lines)
    actions = [line for line in lines if line.startswith("| stockout")]
    assert actions == [
        f"| stockout | A | two lines / {'x' * 36} | Ash | 20 | 0 | 1,780 | 0 | 0 |"
    ]


def test_rerun_overwrites_outputs_even_with_empty_result(
    spark, make_tables, empty, tmp_path
):
    (tmp_path / "notes.txt").write_text("a planner's own file")
    first_report = run_report(spark, make_tables(sales_info=[sale("A", 1)]), tmp_path)
    first_csv = read_csv(first_report.csv_path)
    second_report = run_report(spark, empty, tmp_path)

    assert (
        first_report.row_count,
        second_report.row_count,
        second_report.csv_path,
    ) == (1, 0, first_report.csv_path)
    assert read_csv(second_report.csv_path) == (REPORT_COLUMNS, [])
    assert "The report is empty." in read_summary(second_report)
    assert read_csv(tmp_path / "_earlier/replenishment_report/000001") == first_csv
    assert (tmp_path / "notes.txt").exists()


def test_output_is_partitioned_by_market(spark, sample, tmp_path):
    result_df = replenishment_by_market(spark, sample, tmp_path)
    output_dir = tmp_path / "replenishment_by_market"
    assert (
        len(list(output_dir.glob("marketplace=*/country=*")))
        == result_df.select("marketplace", "country").distinct().count()
    )
    assert_same_rows(
        spark.read.parquet(str(output_dir)).select(*result_df.columns).collect(),
        result_df.collect(),
    )


def test_sku_list_report_requires_limit(spark):
    with pytest.raises(ValueError, match="limit"):
        replenishment_report_sku_list(spark, "never read", limit=0)


@pytest.mark.parametrize(
    ("value", "shown"),
    [(0, "0"), (-12345, "-12,345"), (1234.56, "1,234.6"), (None, "")],
)
def test_formats_quantities_for_display(value, shown):
    assert format_quantity(value) == shown
