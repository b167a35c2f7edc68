"""Inventory aging risk prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.functions.dates import day
from stockwright.learning.regression import TOLERANCE, fit_logistic_regression
from stockwright.operators.joins import lookup_join
from stockwright.operators.masters import with_category
from stockwright.operators.measures import WAREHOUSE_KEY, drop_null_keys
from stockwright.sources.tables import Source, open_tables
from stockwright.sources.workspace import materialize

_AGE_SHARES = {
    "fresh_share": "age_0_30_qty",
    "over_60_share": "age_61_90_qty + up_90_qty",
    "over_90_share": "up_90_qty",
}
# Clamp the shares because a snapshot's age buckets do not always sum to its inventory quantity.
_FEATURES = {
    "log_stock": "ln(inventory_qty)",
    **{
        name: f"least(greatest(({qty}) / inventory_qty, 0), 1)"
        for name, qty in _AGE_SHARES.items()
    },
    "sell_through": "greatest(sold_qty, 0) / (greatest(sold_qty, 0) + sku_stock_qty)",
}


def learned_aging_risk(
    spark: SparkSession,
    source: Source,
    horizon_days: int = 56,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Predict the probability that a warehouse-SKU pair with no stock over 120 days old has some at the horizon.

    Scores the snapshot ``horizon_days`` before the latest one, so the actual outcome is returned with the
    risk. Training uses only outcomes known on that date. Features are the stock level and age profile,
    the SKU's sell-through rate over the trailing ``horizon_days``, and the historical aging rate of its
    category.
    """
    tables = open_tables(spark, source)
    snapshots = drop_null_keys(tables.aging, *WAREHOUSE_KEY, "snapshot_date")
    latest_date = snapshots.selectExpr("max(snapshot_date)").first()[0] or date.today()
    cutoff = f"date_sub({day(latest_date)}, {horizon_days:d})"
    stock = materialize(
        _build_fresh_stock_samples(snapshots, horizon_days).filter(
            f"snapshot_date <= {cutoff}"
        )
    )
    trailing_sales = _compute_trailing_sales(
        stock, tables.sales.filter(f"sales_date <= {cutoff}"), horizon_days
    )
    is_known = f"became_aged IS NOT NULL AND date_add(snapshot_date, {horizon_days}) <= {cutoff}"
    features_df = with_category(
        stock.join(trailing_sales, ["sku_no", "snapshot_date"]), tables.skus
    ).select(
        *WAREHOUSE_KEY,
        "snapshot_date",
        "category_name",
        "became_aged",
        *named_exprs(is_known=is_known, **_FEATURES),
    )
    samples = _with_category_rate(materialize(features_df))
    risk = fit_logistic_regression(
        samples.filter("is_known"),
        [*_FEATURES, "category_rate"],
        "became_aged",
        tolerance,
    )
    return samples.filter(f"snapshot_date = {cutoff}").selectExpr(
        *WAREHOUSE_KEY, "became_aged", f"{risk} AS risk"
    )


def _build_fresh_stock_samples(snapshots: DataFrame, horizon_days: int) -> DataFrame:
    """Return fresh stock per snapshot with the SKU's total stock and a label (null without a horizon snapshot)."""
    window_spec = (
        f"PARTITION BY {', '.join(WAREHOUSE_KEY)} ORDER BY unix_date(snapshot_date)"
    )
    horizon_frame = (
        f"RANGE BETWEEN {horizon_days} FOLLOWING AND {horizon_days} FOLLOWING"
    )
    return (
        snapshots.groupBy(*WAREHOUSE_KEY, "snapshot_date")
        .agg(
            *sum_columns(
                "inventory_qty",
                "age_0_30_qty",
                "age_61_90_qty",
                "up_90_qty",
                "up_120_qty",
            )
        )
        .selectExpr(
            "*",
            f"max(up_120_qty > 0) OVER ({window_spec} {horizon_frame}) AS became_aged",
            "sum(greatest(inventory_qty, 0)) OVER (PARTITION BY sku_no, snapshot_date) AS sku_stock_qty",
        )
        .filter("inventory_qty > 0 AND up_120_qty = 0")
    )


def _compute_trailing_sales(
    stock: DataFrame, sales_lines: DataFrame, window_days: int
) -> DataFrame:
    """Compute ``sold_qty`` per SKU over the ``window_days`` days ending on each snapshot date."""
    snapshot_rows = stock.selectExpr(
        "sku_no", "snapshot_date", "0L AS qty", "true AS is_snapshot"
    )
    sales = drop_null_keys(sales_lines, "sku_no").selectExpr(
        "sku_no", "sales_date", "sales_qty", "false"
    )
    trailing_window = f"PARTITION BY sku_no ORDER BY unix_date(snapshot_date) RANGE {window_days - 1} PRECEDING"
    return (
        snapshot_rows.union(sales)
        .groupBy("sku_no", "snapshot_date")
        .agg(*sum_columns("qty"), *named_exprs(is_snapshot="bool_or(is_snapshot)"))
        .selectExpr("*", f"sum(qty) OVER ({trailing_window}) AS sold_qty")
        .filter("is_snapshot")
    )


def _with_category_rate(samples: DataFrame) -> DataFrame:
    """Add each category's Laplace-smoothed aging rate, computed from samples with known outcomes."""
    counts = named_exprs(
        seen="count_if(is_known)", aged="count_if(is_known AND became_aged)"
    )
    joined = lookup_join(
        samples,
        samples.groupBy("category_name").agg(*counts),
        ["category_name"],
        spread_by="sku_no",
    )
    return joined.selectExpr("*", "(aged + 1) / (seen + 2) AS category_rate")
