"""Test jump consistent hashing against the published algorithm, and check shard and slot invariants."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockwright.llm.sharding import assign_shards, jump_hash, shard_for_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, physical_plan


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 16, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, shards):
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(random.Random(seed).getrandbits(64) - 2**63 for seed in range(500)),
    ]
    hashed = spark.createDataFrame(zip(keys), "key BIGINT").select(
        "key", jump_hash(F.col("key"), shards)
    )
    assert dict(hashed.collect()) == {
        key: reference_jump_hash(key, shards) for key in keys
    }


def test_adding_shard_stays_balanced_and_moves_keys_only_to_new_shard(spark):
    assignments = (
        spark.range(34_000)
        .select(shard_for_key(F.col("id"), 16), shard_for_key(F.col("id"), 17))
        .collect()
    )
    assert {after for before, after in assignments if after != before} == {16}
    assert all(
        1800 < count < 2200
        for count in Counter(after for _, after in assignments).values()
    )


def test_slots_are_contiguous_with_hot_keys_null_keys_and_duplicate_rows(
    spark, as_if_large
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 20),
        *[(7, f"text {n}") for n in range(150)],
        *[(None, "same")] * 30,
    ]
    sharded = assign_shards(documents(spark, rows), 4).collect()
    assert_same_rows([row[:2] for row in sharded], rows)
    assert len({(row.doc_id, row.shard) for row in sharded}) == len(
        {doc_id for doc_id, _ in rows}
    )
    for shard, count in Counter(row.shard for row in sharded).items():
        assert sorted(row.slot for row in sharded if row.shard == shard) == list(
            range(count)
        )
    assert_same_rows(
        assign_shards(documents(spark, rows[::-1]).repartition(3), 4).collect(), sharded
    )


def test_handles_empty_input_and_column_collisions(spark):
    assert assign_shards(documents(spark, []), 4).count() == 0
    docs = documents(spark, [(1, "a")]).withColumns(
        {name: F.lit("mine") for name in ("slot", "row", "_slice", "a.b")}
    )
    sharded = assign_shards(docs, 1)
    assert tuple(sharded.first()) == (1, "a", "mine", "mine", "mine", 0, 0)
    assert "Python" not in physical_plan(sharded) and "Arrow" not in physical_plan(
        sharded
    )
