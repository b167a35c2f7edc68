"""Tests for the side outputs that jobs write in addition to their returned DataFrames."""

from __future__ import annotations

from collections import Counter

import pytest

from stockwright.plans.listings import listing_sku_match
from stockwright.plans.logistics import shipment_eta_validation
from stockwright.plans.purchasing import purchase_execution_list
from tests.support import assert_same_rows, read_csv


def test_invalid_etas_are_quarantined_with_raw_values(spark, messy, tmp_path):
    invalid_df = (
        shipment_eta_validation(spark, messy, tmp_path)
        .filter("status = 'invalid'")
        .select("id", "eat_date")
    )
    quarantined_rows = (
        spark.read.parquet(f"{tmp_path}/eta_quarantine")
        .select("id", "eat_date")
        .collect()
    )
    assert {"TBD", "2026-02-30"} <= {row.eat_date for row in quarantined_rows}
    assert_same_rows(quarantined_rows, invalid_df.collect())


def test_writes_listing_match_shares(spark, messy, tmp_path):
    counts = Counter(
        row.match_kind for row in listing_sku_match(spark, messy, tmp_path).collect()
    )
    header, rows = read_csv(tmp_path / "listing_match_shares")
    assert header == ["match_kind", "listings", "share"]
    assert {kind: int(listings) for kind, listings, _ in rows} == counts
    assert all(
        float(share) == pytest.approx(counts[kind] / counts.total())
        for kind, _, share in rows
    )


def test_draft_order_lines_sum_to_order_totals(spark, sample, tmp_path):
    orders = purchase_execution_list(spark, sample, tmp_path).collect()
    qty_totals = Counter()
    for supplier, currency, _, _, order_qty, *_ in read_csv(tmp_path / "draft_orders")[
        1
    ]:
        qty_totals[supplier or None, currency or None] += int(order_qty)
    assert orders and qty_totals == {
        (order.supplier_name, order.currency): order.order_qty for order in orders
    }
