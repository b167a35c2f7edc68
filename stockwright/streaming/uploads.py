"""Streaming ingestion of uploaded workbooks into the forecast ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.ledger.jobs import open_ledger
from stockwright.ledger.ledger import sort_newest_first
from stockwright.ledger.uploads import Sheets
from stockwright.sources.tables import open_tables
from stockwright.streaming.runner import read_table_stream, process_available


def stream_forecast_ledger(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest new uploads into the ledger at ``state_dir`` and return its batches.

    The ledger's journal records every rejection with its reason and makes redelivery idempotent.
    Uploads are applied in submission order, regardless of arrival order.
    """
    ledger = open_ledger(spark, state_dir)

    def load_batch(uploads_df: DataFrame, _batch_id: int) -> None:
        ledger.load(
            uploads_df.dropDuplicates(["upload_id"]),
            Sheets(open_tables(spark, data_dir).sheet_rows),
        )

    process_available(
        read_table_stream(spark, data_dir, "forecast_uploads", files_per_batch),
        ledger.store,
        load_batch,
    )
    latest_id = sort_newest_first(ledger.batches()).select("batch_id").limit(1).scalar()
    is_latest = (F.col("batch_id") == latest_id).alias("is_latest")
    return ledger.inventory().select(
        "batch_id", "upload_id", "ingested_at", "stored_rows", is_latest
    )
