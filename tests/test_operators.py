"""Tests for the generic operators against reference implementations, using skewed data."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stockwright.operators import day_sets
from stockwright.operators.components import connected_components
from stockwright.operators.joins import lookup_join, pair_join, split_hot_keys
from stockwright.operators.quantiles import with_quantiles
from stockwright.operators.ranking import running_totals
from stockwright.sources.sizes import scanned_bytes
from tests.support import TODAY, assert_same_rows, days_ago, physical_plan


def make_skewed_df(spark, num_rows: int, id_col: str = "id"):
    """Build a DataFrame where a third of the rows have key 0, a third have a null key, and the rest span 40 keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 40 END"
    return spark.range(num_rows).selectExpr(f"{key_expr} AS key", f"id AS {id_col}")


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def many_partitions(as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "48"})


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("how", ["left", "inner", "right"])
@pytest.mark.parametrize("size_is_known", [True, False])
def test_lookup_join_salts_hot_keys_and_matches_plain_join(spark, how, size_is_known):
    df = make_skewed_df(spark, 6000)
    if not size_is_known:
        df = spark.createDataFrame(df.collect(), df.schema)
    assert (scanned_bytes(df) is not None) == size_is_known
    lookup = spark.createDataFrame(
        [(key, str(key)) for key in [None, 0, *range(0, 60, 2)]],
        "key BIGINT, text STRING",
    )
    joined_df = lookup_join(df, lookup, ["key"], how)
    assert_same_rows(joined_df.collect(), df.join(lookup, "key", how).collect())
    assert largest_task_share(joined_df) < 0.2


@pytest.mark.usefixtures("as_if_large")
def test_split_hot_keys_isolates_hot_keys_without_losing_rows(spark):
    df = make_skewed_df(spark, 6000)
    non_hot_df, hot_df = split_hot_keys(df, ["key"])
    assert_same_rows(hot_df.collect(), df.filter("key = 0 OR key IS NULL").collect())
    assert_same_rows(non_hot_df.collect(), df.filter("key > 0").collect())


def test_broadcast_lookup_join_is_not_salted(spark):
    joined_df = lookup_join(
        make_skewed_df(spark, 10**12), spark.range(5).toDF("key"), ["key"]
    )
    assert "BroadcastHashJoin" in physical_plan(
        joined_df
    ) and "_salt" not in physical_plan(joined_df)


@pytest.mark.usefixtures("many_partitions")
def test_pair_join_balances_two_sided_skew_and_matches_plain_join(spark):
    left_df = make_skewed_df(spark, 450, "left_id")
    right_df = make_skewed_df(spark, 300, "right_id")
    pairs_df = pair_join(left_df, right_df, ["key"], "left_id", "right_id")
    assert_same_rows(pairs_df.collect(), left_df.join(right_df, "key").collect())
    assert largest_task_share(pairs_df) < 0.1


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("group_by", [["key"], []])
def test_running_totals_accumulate_across_partitions(spark, group_by):
    df = make_skewed_df(spark, 3000).selectExpr("*", "nullif(id % 7, 3) - 2 AS qty")
    ranks, sums, expected = Counter(), Counter(), []
    for row in reversed(df.collect()):
        group = row.key if group_by else None
        ranks[group] += 1
        sums[group] += row.qty or 0
        expected.append((*row, ranks[group], sums[group]))

    totals_df = running_totals(df, group_by, [F.desc("id")], rank="1", so_far="qty")
    assert_same_rows(totals_df.collect(), expected)
    assert largest_task_share(totals_df) < 0.2


def test_histogram_quantiles_match_quantiles_of_raw_values(spark):
    rng = random.Random(2)
    groups = {
        key: sorted(rng.randint(-5, 9) for _ in range(size))
        for key, size in enumerate([1, 2, 10, 11, 300])
    }
    counts = [
        (key, value, values.count(value))
        for key, values in groups.items()
        for value in range(-6, 11)
    ]
    histogram_df = spark.createDataFrame(counts, "key INT, value INT, lines BIGINT")
    quantiles_df = with_quantiles(
        histogram_df, ["key"], "value", "lines", p50=Fraction(1, 2), p90=Fraction(9, 10)
    )
    assert {(row.key, row.p50, row.p90) for row in quantiles_df.collect()} == {
        (
            key,
            values[math.ceil(len(values) / 2) - 1],
            values[math.ceil(len(values) * 9 / 10) - 1],
        )
        for key, values in groups.items()
    }


def test_day_sets_match_input_date_ranges(spark):
    rng = random.Random(6)
    ages = [-9, 0, 1, 62, 63, 64, 65, 127, 128, 149, 150, 400]
    spans = [
        (f"S{rng.randrange(40)}", *sorted(rng.choices(ages, k=2))) for _ in range(60)
    ]
    expected = {
        (sku, age)
        for sku, min_age, max_age in spans
        for age in range(150)
        if min_age <= age <= max_age
    }
    date_ranges = [
        (sku, days_ago(max_age), days_ago(min_age)) for sku, min_age, max_age in spans
    ]
    sets_df = day_sets.from_spans(
        spark.createDataFrame(date_ranges, ["sku_no", "first_day", "final_day"]),
        TODAY,
        150,
    )

    days_df = spark.createDataFrame(
        [(age, days_ago(age)) for age in range(200)], ["age", "day"]
    )
    joined_df = days_df.selectExpr(
        "*", f"{day_sets.block_index('day', TODAY)} AS block"
    ).join(sets_df, "block")
    assert (
        set(
            joined_df.filter(day_sets.contains("day", TODAY))
            .select("sku_no", "age")
            .collect()
        )
        == expected
    )
    counts_df = sets_df.groupBy("sku_no").agg(F.expr(day_sets.count_within(70)))
    assert Counter(dict(counts_df.collect())) == Counter(
        sku for sku, age in expected if age < 70
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((399, leaf) for leaf in range(300, 400))]
    edges += 2 * [
        (rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(110)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    roots = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "a INT, b INT")
    )
    assert_same_rows(
        roots.collect(),
        [
            (node, min(nodes))
            for node, nodes in components.items()
            if node != min(nodes)
        ],
    )
