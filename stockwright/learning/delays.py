"""Shipment delay prediction from features available on the shipping date."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.columns import named_exprs
from stockwright.functions.dates import day
from stockwright.operators.inbound import with_eta
from stockwright.operators.joins import lookup_join
from stockwright.operators.masters import get_sku_attributes
from stockwright.sources.tables import Source, open_tables
from stockwright.sources.workspace import materialize


def learned_shipment_delay(
    spark: SparkSession,
    source: Source,
    held_out_days: int = 180,
    prior_shipments: int = 5,
    freak_days: int = 6,
    longest_promise_days: int = 120,
    hashed_features: int = 512,
) -> DataFrame:
    """Predict delays for recent shipments, training on earlier arrivals and using their mean delay as a baseline.

    A ridge regression fits the route features: shipping method, its seasonality, and promised transit time.
    Supplier cardinality is too high for a feature, so each supplier's effect is its mean residual, shrunk toward zero.

    A route or supplier with ``prior_shipments`` shipments has its effect shrunk by half. Residuals for supplier
    effects are clipped to +/- ``freak_days``. A promised transit time above ``longest_promise_days`` is treated as
    a data entry error. Route features are hashed into ``hashed_features`` dimensions.
    """
    tables = open_tables(spark, source)
    latest_date = (
        tables.shipments.selectExpr("max(shipping_date)").first()[0] or date.today()
    )
    cutoff = f"date_sub({day(latest_date)}, {held_out_days - 1:d})"
    promised_days = "datediff(eta, shipping_date)"
    has_valid_eta = f"({promised_days} BETWEEN 0 AND {longest_promise_days:d}) IS TRUE"
    method = "coalesce(shipping_method, '?')"
    features = {
        "method": f"concat_ws('/', {method}, string({has_valid_eta}))",
        "season": f"concat_ws('/', {method}, string(month(shipping_date)))",
        "promised_days": f"double(if({has_valid_eta}, {promised_days}, 0))",
    }
    features_df = with_eta(tables.shipments).select(
        "id",
        "sku_no",
        "delay_days",
        *named_exprs(
            is_past=f"delay_days IS NOT NULL AND shipping_date < {cutoff} AND warehouse_date < {cutoff}",
            is_recent=f"shipping_date >= {cutoff}",
            **features,
        ),
    )
    suppliers = get_sku_attributes(tables.skus, "supplier_name")
    samples = materialize(
        lookup_join(features_df.filter("is_past OR is_recent"), suppliers, ["sku_no"])
    )

    stats = samples.filter("is_past").selectExpr(
        "count(*)", "coalesce(avg(delay_days), 0)", "stddev_pop(delay_days)"
    )
    count, mean, stddev = stats.first()
    if stddev:
        hasher = FeatureHasher(
            numFeatures=hashed_features, inputCols=list(features), outputCol="features"
        )
        # MLlib divides the penalty by the label's standard deviation and adds it to the mean loss, not the sum.
        reg_param = prior_shipments * stddev / count
        ridge = LinearRegression(
            labelCol="delay_days",
            regParam=reg_param,
            standardization=False,
            solver="normal",
        )
        route_predictions = ridge.fit(
            hasher.transform(samples.filter("is_past"))
        ).transform(hasher.transform(samples))
    else:
        route_predictions = samples.withColumn("prediction", F.lit(mean))

    clipped_residual = (
        f"least(greatest(delay_days - prediction, -{freak_days:d}), {freak_days:d})"
    )
    supplier_effects = (
        route_predictions.filter("is_past")
        .groupBy("supplier_name")
        .agg(
            *named_exprs(
                habit=f"sum({clipped_residual}) / (count(*) + {prior_shipments:d})"
            )
        )
    )
    holdout_df = route_predictions.filter("is_recent").select(
        "id", "delay_days", "supplier_name", "prediction"
    )
    return lookup_join(holdout_df, supplier_effects, ["supplier_name"]).select(
        "id",
        "delay_days",
        F.lit(mean).alias("baseline_days"),
        *named_exprs(predicted_days="round(prediction + coalesce(habit, 0), 6)"),
    )
