"""Cluster SKUs by their seasonal sales profile."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.columns import named_exprs
from stockwright.functions.dates import date_array, day, month_start, in_trailing_months
from stockwright.operators.measures import drop_null_keys
from stockwright.params import DEFAULTS, PlanParams
from stockwright.plans.run import PlanningRun
from stockwright.sources.tables import Source
from stockwright.sources.workspace import materialize

_MONTH_INDICES = range(12)
# Round away floating-point noise from the summation order so that results are reproducible.
_MEAN_PROFILE = (
    f"array({', '.join(f'round(avg(profile[{i}]), 10)' for i in _MONTH_INDICES)})"
)


def seasonal_profile_clusters(
    spark: SparkSession,
    source: Source,
    params: PlanParams = DEFAULTS,
    clusters: int = 4,
    min_year_qty: int = 60,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Cluster SKUs by monthly share of trailing 12-month sales, so that each cluster can share a policy.

    ``distance`` is the squared distance to the centroid and shows how typical a SKU is of its cluster.
    K-means stops when an iteration reduces the total distance by less than the relative ``tolerance``.
    """
    run = PlanningRun(spark, source, params)
    months = [month_start(run.as_of, offset) for offset in range(-12, 0)]
    qty_exprs = {
        f"qty_{i}": f"greatest(0, sum(if(month = {day(month)}, sales_qty, 0)))"
        for i, month in enumerate(months)
    }
    qty_cols = ", ".join(qty_exprs)
    profiles = materialize(
        drop_null_keys(run.sales, "sku_no")
        .filter(in_trailing_months("sales_date", run.as_of, len(months)))
        .selectExpr("*", "trunc(sales_date, 'month') AS month")
        .groupBy("sku_no")
        .agg(*named_exprs(**qty_exprs))
        .selectExpr("*", f"{' + '.join(qty_exprs)} AS year_qty")
        .filter(f"year_qty >= {max(min_year_qty, 1):d}")
        .selectExpr(
            "sku_no",
            "year_qty",
            f"{date_array(months)}[array_position(array({qty_cols}), greatest({qty_cols})) - 1] AS peak_month",
            f"array({', '.join(f'{qty} / year_qty' for qty in qty_exprs)}) AS profile",
        )
    )
    centroids = _init_centroids(profiles, clusters)
    prev_cost = math.inf
    while True:
        assigned = profiles.select("*", F.inline(F.array(_nearest_centroid(centroids))))
        stats = (
            assigned.groupBy("cluster")
            .agg(*named_exprs(centre=_MEAN_PROFILE, cost="sum(distance)"))
            .collect()
        )
        for row in stats:
            centroids[row.cluster] = row.centre
        if not (cost := sum(row.cost for row in stats)) < prev_cost * (1 - tolerance):
            distance = _squared_distances(centroids)[F.col("cluster")]
            return assigned.select(
                "sku_no",
                "year_qty",
                "peak_month",
                "cluster",
                distance.alias("distance"),
            )
        prev_cost = cost


def _init_centroids(profiles: DataFrame, clusters: int) -> list[Sequence[float]]:
    """Sample up to ``clusters`` centroids, weighted by squared distance to those already chosen (k-means++).

    The random value is a hash of the SKU number, so the sample does not depend on partitioning.
    """
    centroids = []
    for seed in range(clusters):
        exp_sample = F.expr(
            f"-ln((shiftrightunsigned(xxhash64(sku_no, {seed}), 12) + 0.5D) / {2**52})"
        )
        weighted = profiles.withColumn(
            "weight", _nearest_centroid(centroids).distance if centroids else F.lit(1)
        )
        sampled = (
            weighted.filter("weight > 0")
            .orderBy(exp_sample / F.col("weight"), "sku_no")
            .take(1)
        )
        centroids += [row.profile for row in sampled]
    return centroids or [[0.0 for _ in _MONTH_INDICES]]


def _squared_distances(centroids: Sequence[Sequence[float]]) -> Column:
    # Pass the centroids as a single array literal so that every iteration reuses the same generated code.
    centroids_lit = F.lit([list(centroid) for centroid in centroids])
    diffs = F.transform(
        centroids_lit,
        lambda centroid: F.zip_with("profile", centroid, lambda x, mean: x - mean),
    )
    return F.transform(
        diffs, lambda diff: F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x * x)
    )


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    def with_cluster_id(distance: Column, index: Column) -> Column:
        return F.struct(distance.alias("distance"), index.alias("cluster"))

    return F.array_min(F.transform(_squared_distances(centroids), with_cluster_id))
