"""Tests for monthly plans and forecasts: non-default parameters, planner exports and the end-to-end cycle."""

from __future__ import annotations

import math
from datetime import date, timedelta
from fractions import Fraction

import pytest

from stockwright import PlanParams
from stockwright.definitions import build_definition_query
from stockwright.functions.dates import month_start
from stockwright.labels import to_planner_sheet
from stockwright.ledger import ForecastLedger
from stockwright.ledger.jobs import sync_ledger
from stockwright.plans import monthly
from stockwright.plans.cycle import planning_cycle
from stockwright.plans.history import shared_forecast_history
from stockwright.plans.replenishment import sku_replenishment
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    files_under,
    read_csv,
    sale,
)


def test_plan_matches_month_by_month_stock_roll_forward(spark, messy):
    params = PlanParams("2026-01-31", lookback_days=45, months=9)
    replenishment_by_sku = collect_by_key(
        sku_replenishment(spark, messy, params), "sku_no"
    )
    expected = []
    for group in monthly.group_stock_split(spark, messy, params).collect():
        daily_rate = Fraction(group.sales_qty, 45)
        sku = replenishment_by_sku[group.sku_no]
        stock = group.allocated_qty
        current_date = params.as_of_date
        moq = max(sku.supplier_moq, 1)
        for month_offset in range(1, 10):
            month_end = month_start(params.as_of_date, month_offset + 1) - timedelta(
                days=1
            )
            stock -= daily_rate * (month_end - current_date).days
            order_qty = (
                max(0, math.ceil((daily_rate * sku.safety_days - stock) / moq)) * moq
            )
            stock, current_date = stock + order_qty, month_end
            expected.append(
                (group.sales_group, group.sku_no, month_start(month_end), order_qty)
            )

    plan_df = monthly.monthly_replenishment_plan(spark, messy, params=params)
    assert any(order_qty for *_, order_qty in expected)
    assert_same_rows(
        plan_df.select("sales_group", "sku_no", "month", "order_qty").collect(),
        expected,
    )


def test_forecast_is_exported_to_csv_and_registered_in_ledger(spark, sample, tmp_path):
    forecast = monthly.monthly_sales_forecast(
        spark, sample, tmp_path / "out", tmp_path / "ledger"
    ).collect()
    header, rows = read_csv(tmp_path / "out/monthly_forecast")
    ledger = ForecastLedger(spark, tmp_path / "ledger")
    (batch,) = ledger.batches().collect()

    assert header == ["销售小组", "SKU", "月份", "商品名称", "品类", "预测销量"]
    assert {row[2] for row in rows} == {f"2026-{month:02d}" for month in range(4, 10)}
    assert (batch.forecast_type, batch.source_file) == (
        "销售预测",
        f"{tmp_path}/out/monthly_forecast",
    )
    assert batch.row_count == len(rows) == len(forecast)
    assert sorted(row["预测销量"] for row in ledger.latest().collect()) == sorted(
        row.forecast_qty for row in forecast
    )


def test_publish_preserves_existing_batches_and_is_idempotent(spark, sample, tmp_path):
    ledger = sync_ledger(spark, sample, tmp_path)
    existing_rows = ledger.detail().collect()
    published = monthly.monthly_plan_publish(spark, sample, tmp_path).first()

    assert_same_rows(
        [row for row in ledger.detail().collect() if row[0] != published.batch_id],
        existing_rows,
    )
    files_before = files_under(tmp_path)
    assert monthly.monthly_plan_publish(spark, sample, tmp_path).isEmpty()
    assert files_under(tmp_path) == files_before


@pytest.fixture(scope="module")
def cycle(spark, sample, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("cycle")
    return output_dir, planning_cycle(
        spark, sample, output_dir, params=PlanParams("2025-12-31", months=2)
    )


def test_cycle_writes_stages_in_order(spark, cycle):
    output_dir, actions_df = cycle
    stages = [
        "source_freshness",
        "replenishment_report",
        "exception_flags",
        "action_list",
        "monthly_plan",
    ]
    completion_times = [
        (output_dir / stage / "_SUCCESS").stat().st_mtime_ns for stage in stages
    ]
    flags = [(row.sku_no, flag) for row in actions_df.collect() for flag in row.flags]

    assert completion_times == sorted(completion_times)
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/action_list").collect(), actions_df.collect()
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/exception_flags").collect(), flags
    )


def test_cycle_stages_use_same_planning_date(spark, cycle):
    output_dir, _ = cycle
    header, plan_rows = read_csv(output_dir / "monthly_plan")
    assert {row[0] for row in read_csv(output_dir / "replenishment_report")[1]} == {
        str(date(2025, 12, 31))
    }
    assert header[:5] == ["销售小组", "SKU", "月份", "预测销量", "建议补货量"]
    assert {row[2] for row in plan_rows} == {"2026-01", "2026-02"}
    assert ForecastLedger(
        spark, output_dir / "forecast_ledger"
    ).latest().count() == len(plan_rows)


def test_history_stores_monthly_forecasts_and_is_idempotent(spark, messy, tmp_path):
    shared_forecast_history(spark, messy, tmp_path)
    files_before = files_under(tmp_path)
    shared_forecast_history(spark, messy, tmp_path)
    assert files_under(tmp_path) == files_before

    february_rows = ForecastLedger(spark, tmp_path).latest(back=1).collect()
    february_params = PlanParams(february_rows[0]["入库时间"] - timedelta(days=1))
    forecast_df = to_planner_sheet(
        monthly.monthly_sales_forecast(spark, messy, params=february_params)
    )
    assert_same_rows([row[5:] for row in february_rows], forecast_df.collect())


def test_large_forecast_is_written_with_bounded_rows_per_task(
    spark, make_tables, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "1"})
    tables = make_tables(sales_info=[sale(f"S{index}", 1) for index in range(10_000)])
    shared_forecast_history(spark, tables, tmp_path, PlanParams(months=60))

    # With a single batch, each file contains the entire output of one task.
    file_counts = (
        ForecastLedger(spark, tmp_path)
        .detail()
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    )
    assert sorted(row["count"] for row in file_counts) == [100_000, 500_000]


def test_history_of_dirty_data_matches_sql_when_batches_span_tasks(
    spark, make_tables, monkeypatch
):
    monkeypatch.setattr("stockwright.plans.history._ROWS_PER_TASK", 5)
    duplicate_rows = 2 * [sale("A", 3, ago=40, id=1)]
    dirty_rows = [
        sale(None, 5),
        sale("", 2, ago=70),
        sale("B", None),
        sale("C", -4),
        dict(sku_no="A", sales_qty=9),
        {},
    ]
    tables = make_tables(
        sales_info=[*duplicate_rows, *dirty_rows, sale("B", 6, ago=70), sale("D", 1)],
        sku_info=[
            dict(sku_no="A", sku_name="Lamp"),
            dict(sku_no="A"),
            dict(sku_name="Unnumbered"),
        ],
    )
    assert_matches_sql(
        shared_forecast_history(spark, tables),
        build_definition_query("shared_forecast_history"),
        tables,
    )
