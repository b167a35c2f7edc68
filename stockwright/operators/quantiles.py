"""Exact quantiles for low-cardinality values, such as counts and durations in days."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from stockwright.functions.columns import named_exprs

MEDIAN = Fraction(1, 2)


def with_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    **quantiles: Fraction,
) -> DataFrame:
    """Add per-group quantile columns to a histogram, using the nearest rank, ceil(n * quantile).

    The histogram has one row per group and distinct value, so tasks sort only the distinct values
    rather than all source rows.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    rank_conditions = {
        name: f"{count_col} > 0 AND _so_far * {quantile.denominator} >= _all * {quantile.numerator}"
        for name, quantile in quantiles.items()
    }
    cumulative_counts = histogram.selectExpr(
        "*",
        f"sum({count_col}) OVER ({partition_clause} ORDER BY {value_col}) AS _so_far",
        f"sum({count_col}) OVER ({partition_clause}) AS _all",
    )
    quantile_exprs = {
        name: f"min(if({condition}, {value_col}, NULL)) OVER ({partition_clause})"
        for name, condition in rank_conditions.items()
    }
    return cumulative_counts.select(*histogram.columns, *named_exprs(**quantile_exprs))
