"""Daily inventory simulation under a periodic-review, order-up-to policy.

Each day's state depends on the previous day's, which window functions cannot express. Instead, each
task iterates over the days once per batch, vectorized across the batch's SKUs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

_OUTCOME = """
    sku_no STRING, demand_qty BIGINT, lost_qty BIGINT, ordered_qty BIGINT, short_days INT,
    avg_stock_qty DOUBLE, closing_qty BIGINT"""
_MAX_SKU_DAYS_PER_BATCH = 1 << 21


def replay_stock(
    policies: DataFrame, days: int, lookback_days: int, review_days: int
) -> DataFrame:
    """Simulate each SKU's demand, lost sales, orders and stock after the initial lookback window.

    ``policies`` has one row per ``sku_no`` with ``lead_days``, ``cover_days``, ``pack_qty`` and ``sold``,
    an array of structs holding a zero-based ``day`` and a net ``qty``. ``days`` is the length of the history,
    including the lookback window. The result is empty if ``days`` does not exceed ``lookback_days``.
    """

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(1, _MAX_SKU_DAYS_PER_BATCH // max(days, 1))
        for batch in batches:
            for offset in range(0, len(batch), chunk_size):
                yield _replay_batch(
                    batch.slice(offset, chunk_size), days, lookback_days, review_days
                )

    # Pickle this module by value so that executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return (policies if days > lookback_days else policies.limit(0)).mapInArrow(
        replay_partition, _OUTCOME
    )


def _replay_batch(
    batch: pa.RecordBatch, days: int, lookback_days: int, review_days: int
) -> pa.RecordBatch:
    lead_days, cover_days, pack_qty = (
        batch[name].to_numpy() for name in ("lead_days", "cover_days", "pack_qty")
    )
    sales_records = batch["sold"].flatten()
    sku_indices = np.arange(len(batch))
    # The extra final row collects orders that are due after the simulation ends.
    sales, arrivals = np.zeros((2, days + 1, len(batch)), np.int64)
    sales[
        sales_records.field("day"), sku_indices.repeat(batch["sold"].value_lengths())
    ] = sales_records.field("qty")

    def compute_order_up_to_level(day: int) -> np.ndarray:
        lookback_sales = sales[day - lookback_days + 1 : day + 1].sum(axis=0)
        return np.maximum(0, -(-lookback_sales * cover_days // lookback_days))

    stock = compute_order_up_to_level(lookback_days - 1)
    lost_sales, ordered, delivered, short_days, daily_stock_sum = np.zeros(
        (5, len(batch)), np.int64
    )
    for day in range(lookback_days, days):
        delivered += arrivals[day]
        net_stock = stock + arrivals[day] - np.maximum(sales[day], 0)
        stock = np.maximum(net_stock, 0)
        lost_sales += stock - net_stock
        short_days += net_stock < 0
        daily_stock_sum += stock
        if (day - lookback_days + 1) % review_days == 0:
            shortfall = np.maximum(
                0, compute_order_up_to_level(day) - stock - (ordered - delivered)
            )
            order_qty = shortfall + -shortfall % pack_qty
            ordered += order_qty
            arrivals[np.minimum(day + lead_days, days), sku_indices] += order_qty
    return pa.record_batch(
        {
            "sku_no": batch["sku_no"],
            "demand_qty": np.maximum(sales[lookback_days:], 0).sum(axis=0),
            "lost_qty": lost_sales,
            "ordered_qty": ordered,
            "short_days": short_days.astype(np.int32),
            "avg_stock_qty": daily_stock_sum / (days - lookback_days),
            "closing_qty": stock,
        }
    )
