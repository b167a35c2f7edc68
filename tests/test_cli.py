"""Tests for the CLI, run in-process on the shared test SparkSession."""

from __future__ import annotations

import pytest

from stockwright.catalog import jobs
from stockwright.cli import main
from stockwright.sources.extract import write_extract
from tests.support import arrow_table, read_csv, sale
from tests.workbooks import write_workbook

pytestmark = pytest.mark.usefixtures("spark")


def test_report_prints_paths_and_row_count(make_tables, tmp_path, capsys):
    data_dir = make_tables(sales_info=[sale("A", 10), sale("B", 20), sale("C", 30)])
    assert (
        main(
            [
                "report",
                data_dir,
                str(tmp_path),
                "--lookback-days",
                "10",
                "--sku",
                "A",
                "--sku",
                "B",
            ]
        )
        == 0
    )
    output = dict(line.split(": ") for line in capsys.readouterr().out.splitlines())

    assert output["rows"] == "2" and output["summary"].endswith(".md")
    assert [(row[1], row[8]) for row in read_csv(output["report"])[1]] == [
        ("B", "2.0"),
        ("A", "1.0"),
    ]


def test_run_saves_job_result(spark, make_tables, tmp_path):
    data_dir = make_tables(
        sales_info=[sale("A", 10, country="DE"), sale("A", 5, country="US")]
    )
    assert (
        main(
            [
                "run",
                "sku_sales_velocity",
                data_dir,
                "--country",
                "DE",
                "--save",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").first().sales_qty == 10


def test_duplicate_batch_id_requires_replace_flag(tmp_path, capsys):
    command = [
        "store-forecast",
        write_workbook(tmp_path / "plan.xlsx"),
        f"{tmp_path}/ledger",
        "--batch-id",
        "april",
    ]
    assert [main(command), main(command), main([*command, "--replace"])] == [0, 2, 0]
    captured = capsys.readouterr()
    assert "batch 'april' refused" in captured.err
    assert captured.out.endswith(
        "status: replaced\ninserted_rows: 3\ntotal_detail_rows: 3\ntotal_batches: 1\n"
    )


def test_load_extract_is_idempotent(spark, tmp_path, capsys):
    write_extract(
        spark.createDataFrame(arrow_table("sales_info", [sale("A", 1), sale(None, 1)])),
        f"{tmp_path}/in",
    )
    assert [
        main(["load-extract", f"{tmp_path}/in", f"{tmp_path}/archive"])
        for _ in range(2)
    ] == [0, 0]
    assert capsys.readouterr().out.endswith(
        "extract: loaded before\nstored lines: 1\nlines set aside: 1\n"
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (
            ["report", "unread", "unwritten", "--as-of-date", "yesterday"],
            "as_of_date must be an ISO date",
        ),
        (["report", "unread", "unwritten", "--top", "0"], "top must be"),
        (
            ["run", "aging_trend", "unread", "--months", "3"],
            "aging_trend takes no params",
        ),
        (["run", "planning_cycle", "unread"], "needs --ledger-dir"),
        (["run", "aging_trend", "missing"], "does not exist"),
        (
            ["run", "sku_stock_position", "catalog", "--table-prefix", "no_"],
            "no_sku_inventory_info",
        ),
        (["run", "stream_sales_dedup", "catalog"], "needs a folder"),
        (
            ["run", "stream_cover_alerts", "unread", "--as-of-date", "2026-01-01"],
            "no as_of_date",
        ),
        (
            ["run", "purchase_mix_optimisation", "unread", "--cash-limit", "-5"],
            "cash_limit must be",
        ),
    ],
)
def test_invalid_input_is_reported_without_traceback(arguments, complaint, capsys):
    assert main(arguments) == 2
    assert complaint in capsys.readouterr().err


def test_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == jobs().keys() and all(descriptions.values())
