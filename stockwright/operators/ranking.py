"""Distributed ranks and running totals for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.columns import sum_columns
from stockwright.sources.workspace import materialize


def running_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **value_exprs: str,
) -> DataFrame:
    """Add a running total column per keyword argument, grouped by ``group_by`` and sorted by ``order_by``.

    ``order_by`` must have no ties. Pass ``"1"`` as an expression to get row numbers.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned and
    summed within each partition. A group that spans partitions is offset by its totals from the
    preceding partitions.
    """
    repartitioned = rows.repartitionByRange(*group_by, *order_by)
    with_partition_id = materialize(
        repartitioned.withColumn("_slice", F.spark_partition_id())
    )
    keys = [*group_by, "_slice"]

    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        with_partition_id.groupBy(*keys)
        .agg(*sum_columns(**value_exprs))
        .select(
            *[F.col(key).alias(f"_carried_{key}") for key in keys],
            *[
                F.sum(name).over(offset_window).alias(f"_carried_{name}")
                for name in value_exprs
            ],
        )
        .dropna(subset=[f"_carried_{name}" for name in value_exprs])
    )
    # Only a partition's first group can start in an earlier one, so `offsets` has at most one row per partition.
    join_condition = F.expr(" AND ".join(f"{key} <=> _carried_{key}" for key in keys))
    joined = with_partition_id.join(F.broadcast(offsets), join_condition, "left")

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_exprs = {
        name: F.expr(f"sum(coalesce({expr}, 0))").over(running_window)
        + F.expr(f"coalesce(_carried_{name}, 0)")
        for name, expr in value_exprs.items()
    }
    return joined.withColumns(total_exprs).drop("_slice", *offsets.columns)
