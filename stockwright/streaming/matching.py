"""Streaming join of sales lines and profit rows, which can arrive days apart and in either order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.dates import timestamp_literal
from stockwright.operators.joins import pair_join
from stockwright.operators.measures import ORDER_LINE_KEY, drop_null_keys
from stockwright.sources.partitions import by_month
from stockwright.sources.store import Load, TableStore
from stockwright.sources.tables import empty_frame
from stockwright.sources.workspace import output_folder
from stockwright.streaming.runner import read_table_stream, load_available

PAIRS_TABLE = "sales_profit_pairs"

_SEEN_TABLE = "seen_halves"
_SYNCED_AT = "coalesce(sold_at, settled_at)"


def stream_sales_profit_match(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
    max_lag_days: int = 30,
) -> DataFrame:
    """Join sales lines to profit rows on order and SKU where sync times are at most ``max_lag_days`` apart.

    A match is written by the batch that delivers its second row, from either side of the join. Each
    batch reads only the stored rows synced within ``max_lag_days`` of its own.
    """
    store = TableStore(spark, output_folder(spark, state_dir, "sales-profit"))
    sales_df, profit_df = (
        drop_null_keys(
            read_table_stream(spark, data_dir, table, files_per_batch),
            *ORDER_LINE_KEY,
            "synced_at",
        )
        for table in ("sales_info", "profit_info")
    )
    sales_df = sales_df.selectExpr(
        *ORDER_LINE_KEY,
        "id AS sales_id",
        "synced_at AS sold_at",
        "sales_date",
        "sales_qty",
    )
    profit_df = profit_df.selectExpr(
        *ORDER_LINE_KEY,
        "id AS profit_id",
        "synced_at AS settled_at",
        "marketplace_profit",
    )
    events_df = sales_df.unionByName(profit_df, allowMissingColumns=True)

    def join_events(sales_side_df: DataFrame, profit_side_df: DataFrame) -> DataFrame:
        lines_df = drop_null_keys(sales_side_df, "sales_id").select(*sales_df.columns)
        return _pairs(
            lines_df,
            drop_null_keys(profit_side_df, "profit_id").select(*profit_df.columns),
            max_lag_days,
        )

    def match_batch(batch_df: DataFrame, load: Load) -> None:
        # Files arrive roughly in sync order, so each spans few month partitions and no shuffle is needed.
        with_month_df = batch_df.selectExpr(
            "*", f"{by_month(_SYNCED_AT).key} AS sync_month"
        )
        load.append(_SEEN_TABLE, with_month_df, partition_by="sync_month")
        new_df = load.written_rows(_SEEN_TABLE)
        seen_df = _read_seen_within_days(store, new_df, max_lag_days)
        matched_df = (
            join_events(new_df, new_df)
            if seen_df.isEmpty()
            else join_events(new_df, new_df.union(seen_df)).union(
                join_events(seen_df, new_df)
            )
        )
        load.append(PAIRS_TABLE, matched_df)

    load_available(events_df, store, match_batch)
    empty_df = empty_frame(spark, events_df.schema)
    return store.read(PAIRS_TABLE, join_events(empty_df, empty_df).schema)


def _pairs(sales_df: DataFrame, profit_df: DataFrame, max_lag_days: int) -> DataFrame:
    return (
        pair_join(sales_df, profit_df, ORDER_LINE_KEY, "sales_id", "profit_id")
        .filter(f"abs(settled_at - sold_at) <= make_dt_interval({max_lag_days:d})")
        .selectExpr(
            "sales_id",
            "profit_id",
            "sku_no",
            "sales_date",
            "sales_qty",
            "marketplace_profit",
            "bigint(settled_at - sold_at) AS lag_seconds",
        )
    )


def _read_seen_within_days(
    store: TableStore, new_df: DataFrame, days: int
) -> DataFrame:
    """Read rows from earlier batches synced within ``days`` of ``new_df``. The range filter is pushed down."""
    if store.schema(_SEEN_TABLE) is None:
        return new_df.limit(0)
    min_ts, max_ts = new_df.selectExpr(
        f"min({_SYNCED_AT})", f"max({_SYNCED_AT})"
    ).first()
    if min_ts is None:
        return new_df
    date_range_expr = f"explode(sequence(date_sub(synced_on, {days:d}), date_add(synced_on, {days:d}))) AS day"
    candidate_dates_df = (
        new_df.selectExpr(f"date({_SYNCED_AT}) AS synced_on")
        .distinct()
        .selectExpr(date_range_expr)
    )
    range_filter = f"BETWEEN {timestamp_literal(min_ts - timedelta(days))} AND {timestamp_literal(max_ts + timedelta(days))}"
    seen_df = store.read(
        _SEEN_TABLE, new_df.schema, by_month("day").touched_by(candidate_dates_df)
    )
    return seen_df.filter(f"sold_at {range_filter} OR settled_at {range_filter}")
