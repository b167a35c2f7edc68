"""Tests that the models beat their baselines on holdout data, avoid data leakage, and are deterministic."""

from __future__ import annotations

import math
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwright import Tables
from stockwright.definitions import build_definition_query
from stockwright.learning.aging import learned_aging_risk
from stockwright.learning.delays import learned_shipment_delay
from stockwright.learning.demand import learned_demand_forecast
from stockwright.learning.promotions import learned_promotion_demand
from stockwright.learning.regression import (
    fit_median_regression,
    fit_logistic_regression,
)
from stockwright.learning.seasons import seasonal_profile_clusters
from tests.planted_tables import tables_with_known_signals
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    collect_by_key,
    days_ago,
    promotion,
    query,
    sale,
    write_tables,
)

# Maps each job to the bounds of its model output columns and the SQL definition of its remaining columns.
MODELS = {
    learned_demand_forecast: ({"predicted_qty": (0, math.inf)}, "held_out_demand"),
    learned_shipment_delay: (
        {"predicted_days": (-math.inf, math.inf)},
        "held_out_shipments",
    ),
    learned_promotion_demand: ({"predicted_qty": (0, math.inf)}, "held_out_promotions"),
    learned_aging_risk: ({"risk": (0, 1)}, "held_out_fresh_stock"),
    seasonal_profile_clusters: (
        {"cluster": (0, 3), "distance": (0, 2)},
        "yearly_peaks",
    ),
}


def override_columns(spark, data_dir: str, table: str, **column_exprs: str) -> Tables:
    """Return the tables in `data_dir`, with the given columns of `table` replaced by SQL expressions."""
    read = Tables.from_parquet(spark, data_dir).read
    overrides = {name: F.expr(expr) for name, expr in column_exprs.items()}
    return Tables(
        lambda name: read(name).withColumns(overrides) if name == table else read(name)
    )


def error_ratio(df, actual: str, prediction: str, baseline: str) -> float:
    errors = df.selectExpr(
        f"sum(abs({prediction} - {actual}))", f"sum(abs({baseline} - {actual}))"
    ).first()
    return errors[0] / errors[1]


@pytest.fixture(scope="module", params=["planted", "sample"])
def history(request, large_sample, tmp_path_factory) -> str:
    """Return the path to tables that contain a learnable signal."""
    if request.param == "sample":
        return large_sample
    return write_tables(
        tmp_path_factory.mktemp("planted"), **tables_with_known_signals()
    )


@pytest.fixture
def monotonous(make_tables) -> str:
    """Return the path to tables with almost no variance."""
    snapshots = [
        dict(sku_no=sku, snapshot_date=days_ago(ago))
        for sku in "ABC"
        for ago in (0, 56, 112)
    ]
    return make_tables(
        sales_info=[sale(sku, 10, ago) for sku in "AB" for ago in range(0, 800, 30)],
        sku_promotion_info=[promotion("unsold", ago, ago) for ago in range(0, 400, 20)]
        + [promotion("A", 300, 300)],
        shipping_order_info=[
            dict(
                shipping_date=days_ago(ago),
                warehouse_date=days_ago(ago),
                delay_days=delay,
            )
            for ago in (0, 300)
            for delay in (1, 2)
        ],
        inventory_aging_snapshot_info=[
            dict(
                row,
                physical_warehouse_name="W",
                inventory_qty=5,
                up_120_qty=int(index == 1),
            )
            for index, row in enumerate(snapshots)
        ],
    )


def test_demand_model_beats_flat_rate_baseline_without_leakage(spark, history):
    forecast_df = learned_demand_forecast(spark, history)
    assert error_ratio(forecast_df, "actual_qty", "predicted_qty", "baseline_qty") < 0.9

    perturbed = override_columns(
        spark,
        history,
        "sales_info",
        sales_qty="if(sales_date < '2025-12-01', sales_qty, 99)",
    )
    rerun_df = learned_demand_forecast(spark, perturbed)
    assert_same_rows(
        rerun_df.drop("actual_qty").collect(), forecast_df.drop("actual_qty").collect()
    )


def test_delay_model_beats_mean_baseline_without_leakage(spark, history):
    predictions_df = learned_shipment_delay(spark, history)
    assert (
        error_ratio(predictions_df, "delay_days", "predicted_days", "baseline_days")
        < 0.7
    )

    ((cutoff,),) = query(
        history, "SELECT max(shipping_date) - 179 FROM shipping_order_info"
    )
    delay_expr = f"if(warehouse_date < '{cutoff}', delay_days, 99)"
    perturbed = override_columns(
        spark, history, "shipping_order_info", delay_days=delay_expr
    )
    rerun_df = learned_shipment_delay(spark, perturbed)
    assert_same_rows(
        rerun_df.drop("delay_days").collect(),
        predictions_df.drop("delay_days").collect(),
    )


def test_promotion_model_beats_planned_quantity_without_leakage(spark, history):
    promotions_df = Tables.from_parquet(spark, history).promotions
    predictions_df = learned_promotion_demand(spark, history).join(promotions_df, "id")
    assert (
        error_ratio(
            predictions_df,
            "actual_qty",
            "predicted_qty",
            "coalesce(plan_discount_count, 0)",
        )
        < 0.85
    )

    perturbed = override_columns(
        spark,
        history,
        "sales_info",
        sales_qty="if(sales_date < '2025-12-01', sales_qty, 99)",
    )
    rerun_df = learned_promotion_demand(spark, perturbed).join(promotions_df, "id")
    started_dfs = [
        df.filter("promotion_start_date <= '2025-12-01'")
        for df in (predictions_df, rerun_df)
    ]
    assert_same_rows(
        *(df.select("id", "predicted_qty").collect() for df in started_dfs)
    )


def test_always_promoted_sku_is_forecast_at_historical_rate(spark, make_tables):
    tables = make_tables(
        sales_info=[sale("A", 50, ago) for ago in range(400)],
        sku_promotion_info=[
            promotion("A", 400, 0, planned=1),
            promotion("A", -1, -10, planned=1),
        ],
    )
    assert [
        row.predicted_qty for row in learned_promotion_demand(spark, tables).collect()
    ] == [500]


def test_aging_risk_ranks_aged_stock_higher_without_leakage(spark, history):
    scored_df = learned_aging_risk(spark, history)
    rows = scored_df.collect()
    aged, fresh = (
        np.array([row.risk for row in rows if row.became_aged is label])
        for label in (True, False)
    )
    assert (np.sign(aged[:, None] - fresh).mean() + 1) / 2 > 0.75

    aged_qty_expr = "if(snapshot_date > '2026-01-22', 9, up_120_qty)"
    perturbed = override_columns(
        spark, history, "inventory_aging_snapshot_info", up_120_qty=aged_qty_expr
    )
    rerun_df = learned_aging_risk(spark, perturbed)
    assert_same_rows(
        rerun_df.drop("became_aged").collect(), scored_df.drop("became_aged").collect()
    )


def test_clustering_reduces_inertia_and_reports_squared_distance_to_centroid(
    spark, history
):
    assignments = collect_by_key(seasonal_profile_clusters(spark, history), "sku_no")
    profiles = {sku_no: np.zeros(12) for sku_no in assignments}
    for sku_no, month, qty in query(
        history, build_definition_query("last_twelve_months")
    ):
        if sku_no in assignments:
            profiles[sku_no][month.month - 1] = qty / assignments[sku_no].year_qty
    points = np.array(list(profiles.values()))
    clusters = np.array([row.cluster for row in assignments.values()])
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points - centroids[clusters]) ** 2).sum(axis=1)

    assert [row.distance for row in assignments.values()] == pytest.approx(distances)
    assert distances.sum() < 0.8 * ((points - points.mean(axis=0)) ** 2).sum()
    assert_same_rows(
        seasonal_profile_clusters(spark, history).collect(), assignments.values()
    )


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark, make_tables):
    tables = make_tables(
        sales_info=[
            sale("A", 60, 40),
            sale("B", 600, 40),
            sale("C", 60, 200),
            sale("new", 60),
        ]
    )
    assignments = collect_by_key(seasonal_profile_clusters(spark, tables), "sku_no")
    assert (
        assignments["A"].cluster == assignments["B"].cluster != assignments["C"].cluster
    )
    assert [row.distance for row in assignments.values()] == [0, 0, 0]


def test_logistic_regression_is_invariant_to_replicating_training_data(spark):
    def fit_and_predict(copies: int) -> list[float]:
        train_df = spark.range(100 * copies).selectExpr(
            "id % 10 AS x", "id div 10 % 10 < id % 10 div 2 AS hit"
        )
        probability_expr = fit_logistic_regression(train_df, ["x"], "hit")
        return [
            row[0]
            for row in spark.range(10).toDF("x").selectExpr(probability_expr).collect()
        ]

    probabilities = fit_and_predict(1)
    assert probabilities[0] < 0.1 and probabilities[9] > 0.35
    assert fit_and_predict(100_000) == pytest.approx(probabilities, abs=1e-4)


def test_demand_model_uses_oldest_of_five_years_of_history(spark, make_tables):
    def predict_first_month(first_december_qty: int) -> float:
        sales = [sale("A", 10, ago) for ago in range(0, 1830, 30)]
        sales.append(
            dict(sku_no="A", sales_qty=first_december_qty, sales_date=date(2021, 12, 9))
        )
        return (
            learned_demand_forecast(spark, make_tables(sales_info=sales))
            .orderBy("month")
            .first()
            .predicted_qty
        )

    assert predict_first_month(500) != pytest.approx(predict_first_month(10), rel=1e-3)


def test_median_regression_is_robust_to_outliers_at_tight_tolerance(spark):
    train_df = spark.range(400).selectExpr(
        "id % 20 AS x", "3 * (id % 20) + if(id % 7 < 2, 10000, 0) AS y"
    )
    loose_fit, tight_fit = (
        fit_median_regression(train_df, ["x"], "y", "x", tolerance)
        for tolerance in (0.5, 1e-6)
    )
    predictions = spark.sql("SELECT 10 AS x").selectExpr(loose_fit, tight_fit).first()
    assert predictions[0] > 100 and predictions[1] == pytest.approx(30, abs=1)


def test_median_regression_corrects_initial_estimate_from_single_row(spark):
    train_df = spark.sql("SELECT 10 AS x, 14 AS y")
    assert train_df.selectExpr(
        fit_median_regression(train_df, ["x"], "y", "x")
    ).first()[0] == pytest.approx(14)


def test_aging_risk_depends_on_sales_velocity_and_category(spark, make_tables):
    rows = {"sku_info": [], "sales_info": [], "inventory_aging_snapshot_info": []}
    for velocity, category, index in product((0, 1), (0, 1), range(8)):
        sku, aged = f"{velocity} {category} {index}", int(
            index > 3 * (velocity + category)
        )
        rows["sku_info"].append(dict(sku_no=sku, category_name=str(category)))
        rows["sales_info"] += [sale(sku, 50 * velocity, ago) for ago in (60, 120)]
        for warehouse, ago, aged_qty in [
            ("old", 112, 0),
            ("old", 56, aged),
            ("new", 56, 0),
            ("new", 0, 0),
        ]:
            stock = dict(
                sku_no=sku,
                physical_warehouse_name=warehouse,
                inventory_qty=50,
                up_120_qty=aged_qty,
            )
            rows["inventory_aging_snapshot_info"].append(
                dict(stock, snapshot_date=days_ago(ago))
            )
    scored_df = learned_aging_risk(spark, make_tables(**rows)).filter(
        "physical_warehouse_name = 'new'"
    )
    risk = {row.sku_no[:3]: row.risk for row in scored_df.collect()}
    assert (
        risk["0 0"] > max(risk["0 1"], risk["1 0"])
        and min(risk["0 1"], risk["1 0"]) > risk["1 1"]
    )


def test_clusters_do_not_depend_on_partitioning(spark, sample, configure):
    expected = seasonal_profile_clusters(spark, sample).collect()
    configure({**LARGE_INPUT_CONF, "spark.sql.shuffle.partitions": "13"})
    assert_same_rows(seasonal_profile_clusters(spark, sample).collect(), expected)
