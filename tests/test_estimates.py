"""Tests that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from stockwright import Tables
from stockwright.definitions import build_definition_query
from stockwright.plans.estimates import (
    approx_best_sellers,
    approx_order_counts,
    approx_order_size_quantiles,
)
from tests.support import collect_by_key, query


@pytest.fixture(params=["large_sample", "messy", "empty"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_order_and_sku_counts_are_within_tolerance(spark, tables):
    exact = query(tables, build_definition_query("exact_order_counts"))
    estimates = collect_by_key(
        approx_order_counts(spark, tables), "marketplace", "month"
    )
    assert estimates.keys() == {row[:2] for row in exact}
    for marketplace, month, line_count, order_count, sku_count in exact:
        row = estimates[marketplace, month]
        assert row.line_count == line_count
        assert (row.order_count, row.sku_count) == pytest.approx(
            (order_count, sku_count), rel=0.03
        )


def test_duplicate_lines_do_not_change_distinct_counts(spark, large_sample):
    sales = Tables.from_parquet(spark, large_sample).sales
    expected_df = approx_order_counts(spark, large_sample)
    actual_df = approx_order_counts(
        spark, Tables.from_frames(spark, sales_info=sales.union(sales).repartition(5))
    )
    assert set(expected_df.drop("line_count").collect()) == set(
        actual_df.drop("line_count").collect()
    )


def test_order_size_quantiles_are_within_rank_error(spark, tables):
    exact = query(tables, build_definition_query("sorted_order_sizes"))
    estimates = collect_by_key(
        approx_order_size_quantiles(spark, tables), "marketplace", "currency"
    )
    assert estimates.keys() == {row[:2] for row in exact}
    for marketplace, currency, amounts in exact:
        row, count = estimates[marketplace, currency], len(amounts)
        assert (row.line_count, row.max_amount) == (count, amounts[-1])
        for quantile, estimate in [
            (0.5, row.p50_amount),
            (0.9, row.p90_amount),
            (0.99, row.p99_amount),
        ]:
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.001) * count + 1
            assert bisect_right(amounts, estimate) >= (quantile - 0.001) * count - 1


def test_best_seller_counts_are_within_tolerance(spark, tables):
    exact = query(tables, build_definition_query("market_line_counts"))
    estimates = collect_by_key(
        approx_best_sellers(spark, tables), "marketplace", "sku_no"
    )
    assert estimates.keys() <= {row[:2] for row in exact}
    for marketplace, sku_no, line_count, market_lines in exact:
        if row := estimates.get((marketplace, sku_no)):
            assert (
                row.market_lines == market_lines and line_count >= 0.001 * market_lines
            )
            assert abs(row.line_estimate - line_count) <= 0.001 * market_lines
        else:
            assert line_count < 0.002 * market_lines


def test_best_sellers_when_sku_cardinality_exceeds_sketch_capacity(spark):
    sku_expr = "CASE WHEN id % 500 = 0 THEN 'just in' WHEN id % 1001 = 1 THEN 'just out' ELSE string(id) END"
    sales = spark.range(500_000).selectExpr(
        "'m' AS marketplace", f"{sku_expr} AS sku_no", "1L AS sales_qty"
    )
    (row,) = approx_best_sellers(
        spark, Tables.from_frames(spark, sales_info=sales)
    ).collect()
    assert row.sku_no == "just in" and row.line_estimate == pytest.approx(1000, abs=250)
