"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never exceeds that of the input, and the number of iterations is logarithmic in the longest path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockwright.functions.columns import named_exprs
from stockwright.operators.joins import lookup_join
from stockwright.sources.workspace import leaves_only_its_result, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Roots, and therefore isolated nodes, have no row in the result.
    """
    pairs = edge_list.toDF("one", "other").filter("one <> other")
    edges = materialize(
        pairs.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    return edges if _is_star_forest(edges) else _contract_to_stars(edges)


@leaves_only_its_result
def _contract_to_stars(edges: DataFrame) -> DataFrame:
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*named_exprs(lowest="min(root)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_roots, ["root"], spread_by="node")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = lookup_join(
        edges, _min_root_per_node(edges), ["node"], "inner", spread_by="root"
    )
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    node_flags = endpoints.groupBy("node").agg(
        *named_exprs(tangled="bool_or(is_leaf) AND count(*) > 1")
    )
    return node_flags.filter("tangled").isEmpty()
