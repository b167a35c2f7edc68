"""Tests that backdated runs do not leak data from after the as-of date."""

from __future__ import annotations

import pytest

from stockwright import PlanParams, Tables
from stockwright.learning.promotions import learned_promotion_demand
from stockwright.operators.promotions import promotion_sales
from stockwright.plans.demand import (
    abnormal_order_correction,
    rolling_sales_velocity,
    smoothed_demand_forecast,
)
from tests.messy_tables import messy_tables
from tests.support import TODAY, assert_same_rows, days_ago, promotion, sale


@pytest.mark.parametrize(
    "job",
    [
        abnormal_order_correction,
        rolling_sales_velocity,
        smoothed_demand_forecast,
        learned_promotion_demand,
    ],
)
def test_ignores_sales_after_as_of_date(spark, make_tables, job):
    tables = messy_tables(seed=11)
    as_of_date = days_ago(18)
    all_sales = [*tables.pop("sales_info"), sale("S03", 2, 18)]
    sales_to_date = [
        line for line in all_sales if (line["sales_date"] or as_of_date) <= as_of_date
    ]
    backdated_df = job(
        spark, make_tables(**tables, sales_info=all_sales), PlanParams(as_of_date)
    )
    assert_same_rows(
        backdated_df.collect(),
        job(spark, make_tables(**tables, sales_info=sales_to_date)).collect(),
    )


def test_upcoming_promotion_baseline_excludes_future_days(spark, make_tables):
    data_dir = make_tables(
        sales_info=[sale("A", 2, ago) for ago in range(40)],
        sku_promotion_info=[promotion("A", -25, -30)],
    )
    tables = Tables.from_parquet(spark, data_dir)
    row = promotion_sales(
        tables.promotions, tables.sales, TODAY, days_before=30
    ).first()
    assert (row.baseline_days, row.baseline_qty, row.promo_qty) == (30, 60, 0)
