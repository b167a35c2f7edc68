"""Test cover-tree vector grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwright.llm.cover_tree import CoverTree, find_close_node_pairs
from stockwright.llm.similar_vectors import group_similar_vectors
from tests.llm.corpus import reference_components
from tests.support import assert_same_rows


def embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
    )


def make_clustered_vectors(seed, count, dimensions, spread):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(6, dimensions))[rng.integers(6, size=count)]
    points += rng.normal(size=points.shape) * spread * rng.random((count, 1))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force(rows):
    valid_rows = [
        (vec_id, vector, (label, len(vector)))
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    ]
    edges = [
        (src, dst)
        for (src, a, src_key), (dst, b, dst_key) in combinations(valid_rows, 2)
        if src_key == dst_key
        and math.sumprod(a, b) / math.hypot(*a) / math.hypot(*b) >= 0.98
    ]
    degrees = Counter(node for edge in edges for node in edge)
    roots = reference_components([row[0] for row in rows], edges)
    return [
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    ]


@pytest.mark.parametrize("cell_size", [4096, 25])
def test_matches_brute_force(spark, as_if_large, cell_size):
    vectors = [
        *make_clustered_vectors(1, 400, 3, 1.0).tolist(),
        *(make_clustered_vectors(2, 300, 16, 0.3) * 7).tolist(),
        *[[1.0, 2.0, 3.0]] * 80,
    ]
    vectors += [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 3.0],
        [1.0, math.nan, 3.0],
        [1.0, -math.inf, 3.0],
        [2.0, 4.0, 6.0],
    ] * 5
    ids = np.random.default_rng(3).permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector, [0, 0, 0, 1, None][vec_id % 5])
        for vec_id, vector in zip(ids, vectors)
    ]
    assert_same_rows(
        group_similar_vectors(embeddings(spark, rows), cell_size=cell_size).collect(),
        brute_force(rows),
    )


def test_handles_null_ids_duplicate_ids_extreme_magnitudes_and_column_collisions(spark):
    rows = [
        (None, [1.0, 1.0], 0),
        (1, [1e300, 1e300], 0),
        (1, [1e300, 1e300], 0),
        (2, [1e-300, 1e-300], 1),
    ]
    vectors = embeddings(spark, rows).withColumns(
        {name: F.lit(0) for name in ("kept", "cell", "vector")}
    )
    assert_same_rows(
        group_similar_vectors(vectors, label_col=None).collect(),
        [(1, 1, 1, True), (2, 1, 1, False)],
    )


def test_handles_empty_input(spark):
    assert group_similar_vectors(embeddings(spark, [])).count() == 0


def test_cover_tree_nesting_covering_and_separation_invariants():
    tree, order = CoverTree.build(make_clustered_vectors(4, 500, 4, 0.5))
    assert sorted(order) == list(range(500))
    for node in np.flatnonzero(tree.child_counts > 1):
        children, _ = tree.children(np.array([node]))
        covered, scale = tree.points[
            tree.starts[node] : tree.ends[node]
        ], 2 ** math.floor(math.log2(tree.radii[node]))
        assert np.linalg.norm(covered - covered[0], axis=1).max() == pytest.approx(
            tree.radii[node]
        )
        assert [*tree.starts[children], tree.ends[node]] == [
            tree.starts[node],
            *tree.ends[children],
        ]
        assert tree.radii[children].max() <= scale
        assert all(
            np.linalg.norm(a - b) > scale
            for a, b in combinations(tree.points[tree.starts[children]], 2)
        )


def test_each_tight_cluster_yields_one_node_pair():
    tree, _ = CoverTree.build(make_clustered_vectors(5, 3000, 32, 0.01))
    assert (
        sum(
            len(left_nodes) for left_nodes, _ in find_close_node_pairs(tree, tree, 0.98)
        )
        == 6
    )
