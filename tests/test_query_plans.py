"""Tests for the physical plan properties that keep the main jobs efficient on large tables."""

from __future__ import annotations

import re
from uuid import uuid4

import pytest

from stockwright import PlanParams, ReportOptions, Tables
from stockwright.definitions import build_definition_query
from stockwright.loads.order_buckets import with_bucketed_orders
from stockwright.plans.audits import sales_profit_alignment
from stockwright.plans.cycle import planning_cycle
from stockwright.plans.markets import profit_by_market
from stockwright.plans.measures import sku_sales_velocity, sku_window_profit
from stockwright.plans.replenishment import (
    replenishment_summary,
    run_report,
    sku_replenishment,
)
from stockwright.plans.review import moq_inflation
from stockwright.plans.run import PlanningRun
from stockwright.streaming.dedup import stream_sales_dedup
from tests.support import assert_matches_sql, assert_same_rows, physical_plan, sale

pytestmark = pytest.mark.usefixtures("as_if_large")


def shuffle_keys(df) -> list[str]:
    matches = re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", physical_plan(df))
    return sorted(re.sub(r"#\d+L?", "", keys) for keys in matches)


def count_spark_jobs(spark, action) -> int:
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


def test_date_and_marketplace_filters_are_pushed_down(spark, sample):
    plan = physical_plan(
        sku_sales_velocity(spark, sample, PlanParams(marketplace="Zelvo"))
    )
    assert (
        "GreaterThanOrEqual(sales_date,2026-01-18)" in plan
        and "EqualTo(marketplace,Zelvo)" in plan
    )
    assert "synced_at" not in plan


def test_date_partitioned_sales_support_pruning_and_streaming(
    spark, make_tables, tmp_path
):
    sales_rows = [
        sale("A", qty, days_ago, platform_order_no="O1")
        for qty, days_ago in [(1, 0), (10, 59), (100, 60)]
    ]
    sales_df = Tables.from_parquet(
        spark, make_tables(sales_info=[*sales_rows, dict(platform_order_no="undated")])
    ).sales
    sales_df.write.parquet(f"{tmp_path}/sales_info.parquet", partitionBy="sales_date")

    velocity_df = sku_sales_velocity(spark, tmp_path)
    assert re.search(
        r"PartitionFilters: .*sales_date#\d+ >= 2026-01-18", physical_plan(velocity_df)
    )
    assert velocity_df.first().sales_qty == 11
    streamed_df = stream_sales_dedup(spark, tmp_path)
    assert_same_rows(
        streamed_df.collect(), sales_df.select(*streamed_df.columns).collect()
    )


def test_sku_filter_is_pushed_down_to_every_scan(spark, sample):
    plan = physical_plan(
        replenishment_summary(spark, sample, options=ReportOptions(skus=["A", "B"]))
    )
    filters = re.findall(r"PushedFilters: .*", plan)
    assert filters and all("In(sku_no, [A,B])" in pushed for pushed in filters)


def test_measure_joins_reuse_aggregate_partitioning(spark, sample):
    assert shuffle_keys(sku_replenishment(spark, sample)) == 6 * ["sku_no"] + [
        "sku_no, snapshot_date"
    ]


def test_assessment_is_lazy_and_scans_demand_and_profit_once(spark, sample):
    run = PlanningRun(spark, sample, PlanParams("2026-03-18"))
    assert count_spark_jobs(spark, lambda: run.assessed) == 0
    plan = physical_plan(run.assessed)
    assert (
        plan.count("GreaterThanOrEqual(sales_date,2026-01-18)")
        == plan.count("profit_info.parquet")
        == 1
    )


@pytest.mark.parametrize(("job", "most"), [(run_report, 22), (planning_cycle, 52)])
def test_main_jobs_stay_within_spark_job_limit(spark, sample, job, most):
    session = spark.newSession()
    assert count_spark_jobs(session, lambda: job(session, sample)) <= most


def test_unused_measures_are_not_read(spark, sample):
    plan = physical_plan(moq_inflation(spark, sample))
    assert "snapshot_date" not in plan and "platform_order_no" not in plan


def test_bucketed_sales_and_profit_join_without_shuffle(spark, sample):
    read_table = Tables.from_parquet(spark, sample).read
    for source in (
        Tables(lambda name: read_table(name).filter("id % 3 = 0")),
        sample,
        sample,
    ):
        bucketed_tables = with_bucketed_orders(spark, source, "bucketed_", buckets=8)
    profit_df = sku_window_profit(spark, bucketed_tables)
    assert shuffle_keys(profit_df) == ["sku_no"]
    assert_same_rows(profit_df.collect(), sku_window_profit(spark, sample).collect())


def test_unskewed_profit_uses_sort_aggregation_without_shuffle_by_order(
    spark, make_tables
):
    tables = make_tables(
        profit_info=[
            dict(sku_no=f"S{n % 100}", platform_order_no=f"O{n}") for n in range(400)
        ]
    )
    profit_df = profit_by_market(spark, tables)
    assert shuffle_keys(profit_df) == ["sku_no", "sku_no, marketplace, country"]
    assert "HashAggregate" not in physical_plan(profit_df)


def test_skewed_sku_is_partitioned_by_order_and_edge_cases_match_sql(
    spark, make_tables
):
    edge_case_rows = [
        dict(
            id=1,
            sku_no=sku,
            marketplace=market,
            platform_order_no=order,
            marketplace_profit=amount,
        )
        for sku in ("best", "plain", "", None)
        for market in ("Zelvo", None)
        for order, amount in [
            ("O1", 5),
            ("O1", 5),
            ("o1", -2),
            ("", None),
            (None, 1),
            (None, None),
        ]
    ]
    null_order_rows = [dict(sku_no=sku, country="DE") for sku in ("best", "plain")]
    base_rows = [
        dict(sku_no=f"S{n}" if n % 5 else "best", platform_order_no=f"O{n % 70}")
        for n in range(1000)
    ]
    tables = make_tables(profit_info=[*edge_case_rows, *null_order_rows, *base_rows])

    profit_df = profit_by_market(spark, tables)
    assert "sku_no, marketplace, country, platform_order_no" in shuffle_keys(profit_df)
    assert_matches_sql(profit_df, build_definition_query("profit_by_market"), tables)


def test_unskewed_order_alignment_uses_one_shuffle_and_one_sort(spark, sample):
    aligned_df = sales_profit_alignment(spark, sample)
    assert shuffle_keys(aligned_df) == ["platform_order_no"]
    assert re.findall(
        r"\(\d+\) (Sort|\w*HashAggregate)\b", physical_plan(aligned_df)
    ) == ["Sort"]


@pytest.mark.parametrize(
    ("sold", "earned", "status"),
    [
        (["A", "A", None], [], "sales_only"),
        ([], [None], "profit_only"),
        (["A", "B", "D"], ["A", "C", "D"], "sku_mismatch"),
        ([""], [None], "sku_mismatch"),
        (["A", None], ["A"], "count_mismatch"),
        (["A", "B", None], ["B", "A", "A"], "aligned"),
    ],
)
def test_skewed_order_is_partitioned_by_sku_with_same_alignment_status(
    spark, make_tables, sold, earned, status
):
    orders = ["small", "", None, *100 * ["huge"]]
    base_rows = [dict(platform_order_no=f"O{n}", sku_no="A") for n in range(300)]
    sales_rows = [
        sale(sku, 2, days_ago, id=1, platform_order_no=order)
        for order in orders
        for days_ago, sku in enumerate(sold)
    ]
    profit_rows = [
        dict(sku_no=sku, platform_order_no=order, marketplace_profit=-1.25)
        for order in orders
        for sku in earned
    ]
    tables = make_tables(
        sales_info=[*base_rows, *sales_rows], profit_info=[*base_rows, *profit_rows]
    )

    aligned_df = sales_profit_alignment(spark, tables)
    assert "platform_order_no, sku_no" in shuffle_keys(aligned_df)
    assert [
        row.status for row in aligned_df.collect() if row.platform_order_no in orders
    ] == 3 * [status]
    assert_matches_sql(
        aligned_df, build_definition_query("sales_profit_alignment"), tables
    )
