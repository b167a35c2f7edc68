"""Approximate metrics over the full sales history using mergeable sketches: one scan each, no shuffle of raw rows.

Sketches ignore empty strings, which are valid values here, so every string is prefixed with '#'.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.operators.measures import drop_null_keys
from stockwright.sources.tables import Source, open_tables

# A theta sketch of 2**14 hashes is exact up to that count and has a standard error of 0.8% beyond.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Merge sketches per partition bucket first, so that no single task merges all sketches of a large marketplace.
_PARTITION_BUCKET = "spark_partition_id() % 256"


def approx_order_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct order and SKU counts per marketplace and month, per marketplace, and overall.

    Sketches are built once at the monthly grain and unioned to produce the rollups.
    """
    column_by_metric = {"order_count": "platform_order_no", "sku_count": "sku_no"}
    sketch_exprs = {
        name: f"theta_sketch_agg('#' || {column}, {_SKETCH_BITS})"
        for name, column in column_by_metric.items()
    }
    estimate_exprs = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS}))"
        for name in column_by_metric
    }
    monthly_sketches = (
        drop_null_keys(open_tables(spark, source).sales, "marketplace", "sales_date")
        .groupBy(
            "marketplace",
            *named_exprs(month="trunc(sales_date, 'month')", lane=_PARTITION_BUCKET),
        )
        .agg(*named_exprs(line_count="count(*)", **sketch_exprs))
    )
    rollup_expr = "stack(3, marketplace, month, marketplace, NULL, NULL, NULL) AS (marketplace, month)"
    # This row ensures that empty input yields a grand total of zero instead of no rows.
    zero_total_row = spark.sql("SELECT 0L AS line_count")
    return (
        monthly_sketches.selectExpr(rollup_expr, "line_count", *column_by_metric)
        .unionByName(zero_total_row, allowMissingColumns=True)
        .groupBy("marketplace", "month")
        .agg(*sum_columns("line_count"), *named_exprs(**estimate_exprs))
    )


def approx_order_size_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum order line amount per marketplace and currency."""
    return (
        open_tables(spark, source)
        .sales.filter("sales_qty > 0 AND sales_amount IS NOT NULL")
        .groupBy("marketplace", "currency")
        .agg(
            *named_exprs(
                line_count="count(*)",
                quantiles=f"percentile_approx(sales_amount, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
                max_amount="max(sales_amount)",
            )
        )
        .selectExpr(
            "marketplace",
            "currency",
            "line_count",
            "quantiles[0] AS p50_amount",
            "quantiles[1] AS p90_amount",
            "quantiles[2] AS p99_amount",
            "max_amount",
        )
    )


def approx_best_sellers(
    spark: SparkSession, source: Source, min_share: float = 0.002
) -> DataFrame:
    """Return all SKUs with at least ``min_share`` of a marketplace's order lines, and none with under half that share.

    Each task emits one frequent-items sketch per marketplace, regardless of SKU cardinality. The
    estimation error is below a quarter of ``min_share``, so the threshold is lowered by that margin.
    """
    threshold = 0.75 * min_share
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        drop_null_keys(open_tables(spark, source).sales, "marketplace", "sku_no")
        .filter("sales_qty > 0")
        .groupBy("marketplace", *named_exprs(lane=_PARTITION_BUCKET))
        .agg(
            *named_exprs(
                market_lines="count(*)",
                sketch=f"approx_top_k_accumulate('#' || sku_no, {max_items_tracked})",
            )
        )
        .groupBy("marketplace")
        .agg(*sum_columns("market_lines"), *named_exprs(frequent=top_k_expr))
        .selectExpr(
            "marketplace", "market_lines", "inline(frequent) AS (item, line_estimate)"
        )
        .filter(f"line_estimate >= {threshold}D * market_lines")
        .selectExpr(
            "marketplace",
            "substring(item, 2) AS sku_no",
            "market_lines",
            "line_estimate",
        )
    )
