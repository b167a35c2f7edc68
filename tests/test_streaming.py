"""Streaming results match batch results regardless of micro-batch boundaries, input order or restarts."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from stockwright.definitions import build_definition_query
from stockwright.ledger import ForecastLedger
from stockwright.sources.schemas import SCHEMAS
from stockwright.sources.store import Load, TableStore
from stockwright.streaming.aging import stream_latest_aging
from stockwright.streaming.alerts import stream_cover_alerts
from stockwright.streaming.dedup import NO_ORDER_TABLE, stream_sales_dedup
from stockwright.streaming.group_sales import stream_daily_group_sales
from stockwright.streaming.matching import stream_sales_profit_match
from stockwright.streaming.uploads import stream_forecast_ledger
from tests.messy_tables import messy_tables
from tests.support import (
    add_file,
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    query,
    sale,
)

STREAMED_TABLES = {
    stream_daily_group_sales: ["sales_info"],
    stream_cover_alerts: ["sales_info"],
    stream_sales_dedup: ["sales_info"],
    stream_sales_profit_match: ["sales_info", "profit_info"],
    stream_latest_aging: ["inventory_aging_snapshot_info"],
    stream_forecast_ledger: ["forecast_uploads"],
}
FILES_PER_TABLE = 3


def split_into_files(table: str, rows: list[dict]) -> list:
    """Randomly reorder the rows and split them into one Arrow table per input file."""
    rows = random.Random(4).sample(rows, len(rows))
    rows_per_file = len(rows) // FILES_PER_TABLE + 1
    return [
        arrow_table(table, rows).slice(i * rows_per_file, rows_per_file)
        for i in range(FILES_PER_TABLE)
    ]


def run_with_injected_failure(run_stream, after_commit: bool) -> None:
    """Fail the first micro-batch just before the table commit, or between that and the checkpoint commit."""
    original_commit = Load.commit

    def failing_commit(load: Load) -> None:
        if after_commit:
            original_commit(load)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(Load, "commit", failing_commit)
        run_stream()


def test_sales_dedup_is_idempotent_on_redelivery(spark, make_tables, tmp_path):
    sales_rows = messy_tables(seed=2)["sales_info"]
    source_dir = make_tables(sales_info=sales_rows)
    add_file(source_dir, "sales_info", arrow_table("sales_info", sales_rows))
    deduplicated_df = stream_sales_dedup(spark, source_dir, tmp_path, files_per_batch=1)

    assert_matches_sql(
        deduplicated_df, build_definition_query("stream_sales_dedup"), source_dir
    )
    assert_same_rows(
        TableStore(spark, tmp_path)
        .read(NO_ORDER_TABLE, SCHEMAS["sales_info"])
        .collect(),
        query(
            source_dir,
            "SELECT DISTINCT * FROM sales_info WHERE platform_order_no IS NULL",
        ),
    )


def test_alert_clears_when_sales_leave_lookback_window(spark, make_tables, tmp_path):
    source_dir = make_tables(
        sales_info=[sale("A", 5, 60)],
        sku_inventory_info=[dict(sku_no="B", saleable_qty=99)],
    )
    assert [
        row.alert for row in stream_cover_alerts(spark, source_dir, tmp_path).collect()
    ] == ["stockout"]
    add_file(
        source_dir, "sales_info", arrow_table("sales_info", [sale("B", 1)], first_id=2)
    )
    assert stream_cover_alerts(spark, source_dir, tmp_path).isEmpty()


def test_skips_redelivered_uploads_and_preserves_rejection_reasons(
    spark, make_tables, tmp_path
):
    tables = messy_tables(seed=3)
    source_dir = make_tables(**tables)
    expected_statuses = query(
        source_dir,
        f"SELECT upload_id, status FROM ({build_definition_query('forecast_ledger_load')})",
    )
    batches = stream_forecast_ledger(spark, source_dir, tmp_path).collect()
    add_file(
        source_dir,
        "forecast_uploads",
        arrow_table("forecast_uploads", 2 * tables["forecast_uploads"]),
    )

    assert_same_rows(
        stream_forecast_ledger(spark, source_dir, tmp_path).collect(), batches
    )
    assert_same_rows(
        ForecastLedger(spark, tmp_path)
        .journal()
        .select("upload_id", "status")
        .collect(),
        expected_statuses,
    )


@pytest.mark.parametrize(
    ("replaces", "kept", "second_status"),
    [(True, 2, "replaced"), (False, 1, "duplicate")],
)
def test_late_upload_is_applied_in_submission_order(
    spark, make_tables, tmp_path, replaces, kept, second_status
):
    rows = [
        dict(upload_id=upload_id, sheet_name="预测明细", cells=["A"])
        for upload_id in (1, 2, 2)
    ]
    source_dir = make_tables(forecast_sheet_rows=rows)
    for upload_id in (2, 1):
        upload = dict(
            upload_id=upload_id,
            submitted_at=datetime(2026, 1, upload_id),
            batch_id="x",
            replace_batch=replaces,
        )
        add_file(
            source_dir,
            "forecast_uploads",
            arrow_table("forecast_uploads", [dict(upload, headers=["SKU"])]),
        )
        batches = stream_forecast_ledger(spark, source_dir, tmp_path).collect()

    assert_same_rows(batches, [("x", kept, datetime(2026, 1, kept), kept, True)])
    journal_df = ForecastLedger(spark, tmp_path).journal()
    assert_same_rows(
        journal_df.select("upload_id", "status").collect(),
        [(1, "loaded"), (2, second_status)],
    )


def test_alert_clears_when_late_return_offsets_sales(spark, make_tables, tmp_path):
    source_dir = make_tables(sales_info=[sale("A", 5), sale("B", 5)])
    stream_cover_alerts(spark, source_dir, tmp_path)
    add_file(
        source_dir,
        "sales_info",
        arrow_table("sales_info", [sale("A", -5, 3)], first_id=3),
    )
    assert [
        row.sku_no for row in stream_cover_alerts(spark, source_dir, tmp_path).collect()
    ] == ["B"]
