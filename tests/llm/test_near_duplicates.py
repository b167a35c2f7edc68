"""Test MinHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockwright.llm.arrays import RaggedArray
from stockwright.llm.components import find_component_roots
from stockwright.llm.minhash import build_shingle_sets, compute_signatures
from stockwright.llm.near_duplicates import group_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    near_duplicate_rows,
    prose,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("cell_shingles", [1 << 19, 6000])
def test_matches_brute_force(spark, as_if_large, cell_shingles):
    rng = random.Random(1)
    original, passage, revision = prose(rng, 150), prose(rng, 60), prose(rng, 120)
    near_threshold = [
        apply_random_edits(rng, original, rng.randint(2, 5)) for _ in range(150)
    ]
    overlapping = [passage + prose(rng, rng.randint(5, 40)) for _ in range(150)]
    edit_chain = [revision := apply_random_edits(rng, revision, 2) for _ in range(30)]
    texts = [
        " ".join(words)
        for words in [*near_threshold, *overlapping, *edit_chain, *[passage[:30]] * 100]
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\nwords",
        "two words more",
        "é",
    ]
    rows = list(zip(rng.sample(range(-100, 2000), len(texts)), texts))
    grouped = group_near_duplicates(documents(spark, rows), cell_shingles=cell_shingles)
    assert_same_rows(grouped.collect(), near_duplicate_rows(rows))


def test_jaccard_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(200_004)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:150_004])),
        (3, " ".join(words[50_001:])),
    ]
    grouped = group_near_duplicates(documents(spark, rows))
    assert_same_rows(
        grouped.collect(),
        [(1, 200_000, 1, True), (2, 150_000, 1, False), (3, 149_999, 3, True)],
    )


def test_handles_null_ids_duplicate_ids_and_column_collisions(spark):
    docs = documents(
        spark, [(None, "a"), (1, "a"), (1, "a"), (2, "a"), (2, "a b c d e f"), (3, "A")]
    )
    grouped = group_near_duplicates(
        docs.withColumns({name: F.lit(0) for name in ("kept", "bucket", "text_hash")})
    )
    assert_same_rows(
        grouped.collect(), [(1, 1, 1, True), (2, 2, 2, True), (3, 1, 1, False)]
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signature_agreement_approximates_jaccard_similarity(size):
    texts = []
    for pair_id in range(100):
        words = [f"{pair_id}.{i}" for i in range(size)]
        texts += [" ".join(words), " ".join(words[: size * 3 // 4])]
    signatures = compute_signatures(
        build_shingle_sets(RaggedArray.from_bytes(pa.array(texts)), 1), 200
    )
    assert signatures.all() and (
        signatures[::2] == signatures[1::2]
    ).mean() == pytest.approx(0.75, abs=0.02)


def test_long_chain_across_partitions_forms_one_component(spark, as_if_large):
    ids = random.Random(2).sample(range(300), 300)
    roots = find_component_roots(
        spark.createDataFrame(zip(ids, ids[1:]), "one BIGINT, other BIGINT")
    )
    assert_same_rows(roots.collect(), [(node, 0) for node in range(1, 300)])
