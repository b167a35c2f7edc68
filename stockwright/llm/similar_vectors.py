"""Exact grouping of near-duplicate embeddings using dual-tree traversal of cover trees.

Identical vectors are deduplicated into one weighted point. Spark builds the top levels of each label's tree:
oversized cells are split around a few sampled centres until every cell fits in a task. Candidate cell pairs
are expanded at each level and pruned when their centres and covering radii rule out a match. Each final cell
becomes a cover tree, and each remaining pair gets one dual-tree traversal, which emits a neighbour count and
a component per point without materializing the list of point pairs.

The search has no false negatives. Pruning depends on the data: if a label's vectors are spread evenly over
many dimensions, few cell pairs can be pruned, and the cost is quadratic in the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.columns import named_exprs
from stockwright.llm.arrays import RaggedArray, lengths_to_bounds
from stockwright.llm.components import find_component_roots, union_components
from stockwright.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    find_close_node_pairs,
    distance,
)
from stockwright.llm.texts import quoted_column
from stockwright.operators.joins import lookup_join
from stockwright.sources.workspace import materialize

_MAX_CHILDREN = 8
_POINT_COLUMNS = ("cell", "point", "weight", "unit")
_TREE_SCHEMA = (
    "cell STRING, ids ARRAY<BIGINT>, weights ARRAY<BIGINT>, points ARRAY<DOUBLE>, starts ARRAY<BIGINT>,"
    " ends ARRAY<BIGINT>, radii ARRAY<DOUBLE>, first_children ARRAY<BIGINT>, child_counts ARRAY<BIGINT>"
)


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    cell_size: int = 4096,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for each integer id.

    Two vectors are linked if they share a label and dimension and their double-precision cosine is >= ``min_cosine``.
    If ``label_col`` is None, labels are ignored. ``cell_size`` caps the points per tree and never affects the result.

    A vector has no links if its label is null, or if it is null, empty, all zeros, or contains a null or non-finite
    value. Rows with a null id are dropped. Duplicate ids are resolved by keeping the maximum (label, vector).
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not -1 <= min_cosine <= 1 or cell_size < 1:
        raise ValueError(
            "min_cosine must lie between -1 and 1, and cell_size must be positive"
        )
    input_vectors = vectors.select(
        quoted_column(id_col).cast("long").alias("vec_id"),
        (quoted_column(label_col) if label_col else F.lit(0)).alias("label"),
        quoted_column(vector_col).cast("array<double>").alias("vector"),
    )
    unit_vectors = materialize(_normalise_vectors(input_vectors))
    by_digest = unit_vectors.filter("unit IS NOT NULL").groupBy("digest")
    points = materialize(
        by_digest.agg(
            *named_exprs(
                point="min(vec_id)",
                weight="count(*)",
                cell="first(cell)",
                unit="first(unit)",
            )
        )
    )

    cell_points, cell_pairs = _partition_into_cells(
        points.drop("digest"), float(distance(min_cosine)), cell_size
    )
    trees = materialize(
        cell_points.groupBy("cell").applyInArrow(_build_tree, _TREE_SCHEMA)
    )
    for side in ("one", "other"):
        cell_pairs = cell_pairs.join(
            trees.selectExpr(f"cell AS {side}", f"struct(*) AS {side}_tree"), side
        )
    traverse = partial(_traverse_pairs, min_cosine=min_cosine)
    matches = cell_pairs.select("one_tree", "other_tree").mapInArrow(
        traverse, "point BIGINT, near BIGINT, root BIGINT"
    )
    matches = materialize(matches)

    roots = find_component_roots(
        matches.filter("point <> root").select("point", "root")
    ).withColumnRenamed("node", "point")
    point_stats = (
        matches.groupBy("point")
        .agg(*named_exprs(near="sum(near)"))
        .join(roots, "point", "left")
    )
    joined = lookup_join(
        unit_vectors.select("vec_id", "digest"),
        points.select("digest", "point").join(point_stats, "point"),
        ["digest"],
        spread_by="vec_id",
    )
    return joined.selectExpr(
        "vec_id",
        "coalesce(near - 1, 0) AS n_links",
        "coalesce(root, point, vec_id) AS component_id",
        "vec_id = component_id AS kept",
    ).withColumnRenamed("vec_id", id_col)


def _normalise_vectors(given: DataFrame) -> DataFrame:
    """Return each id's ``unit`` vector (null if invalid), its root ``cell``, and a ``digest`` of both."""
    deduplicated = (
        given.filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(*named_exprs(chosen="max(struct(label, vector))"))
    )
    is_valid = "label IS NOT NULL AND largest > 0 AND forall(vector, x -> abs(x) < double('inf'))"
    return (
        deduplicated.selectExpr(
            "vec_id",
            "chosen.*",
            "array_max(transform(chosen.vector, x -> abs(x))) AS largest",
        )
        # Scale by the largest component so the squares do not overflow or underflow.
        .withColumn(
            "scaled",
            F.expr(f"if({is_valid}, transform(vector, x -> x / largest), NULL)"),
        )
        .withColumn(
            "norm", F.expr("sqrt(aggregate(scaled, 0D, (total, x) -> total + x * x))")
        )
        .selectExpr(
            "vec_id",
            "if(norm > 0, transform(scaled, x -> x / norm), NULL) AS unit",
            "md5(concat(size(vector), ' ', string(label))) AS cell",
            "unhex(md5(concat(cell, string(unit)))) AS digest",
        )
    )


def _partition_into_cells(
    points: DataFrame, max_distance: float, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points in cells of at most ``cell_size``, and the candidate cell pairs within ``max_distance``."""
    cells = points.groupBy("cell").agg(
        *named_exprs(size="count(*)", centre="first(unit)", radius="2D")
    )
    cells = materialize(cells)
    pairs = cells.selectExpr("cell AS one", "cell AS other")
    leaf_points = []
    while not (oversized_cells := cells.filter(f"size > {cell_size}")).isEmpty():
        points = materialize(_split_oversized_cells(points, oversized_cells, cell_size))
        leaf_points.append(points.filter("parent IS NULL"))
        points = points.filter("parent IS NOT NULL")
        children = points.groupBy("parent", "cell").agg(
            *named_exprs(
                size="count(*)",
                centre="min_by(unit, away)",
                radius="max(away) + min(away)",
            )
        )
        unsplit_cells = cells.filter(f"size <= {cell_size}").withColumn(
            "parent", F.col("cell")
        )
        cells = materialize(children.unionByName(unsplit_cells))
        pairs = materialize(_expand_child_pairs(pairs, cells, max_distance))
    return (
        reduce(
            DataFrame.union,
            [df.select(*_POINT_COLUMNS) for df in [*leaf_points, points]],
        ),
        pairs,
    )


def _split_oversized_cells(
    points: DataFrame, oversized_cells: DataFrame, cell_size: int
) -> DataFrame:
    """Assign each point of an oversized ``parent`` cell to the nearest sampled centre, at distance ``away``."""
    points = points.select(*_POINT_COLUMNS)
    sample_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.xxhash64("cell", "point"), "point")
    )
    centres = (
        points.withColumn("child", sample_rank)
        .filter(f"child <= {_MAX_CHILDREN}")
        .join(oversized_cells.select("cell", "size"), "cell")
        .filter(f"child <= ceil(2 * size / {cell_size})")
        .groupBy("cell")
        .agg(*named_exprs(centres="collect_list(struct(child, unit))"))
    )
    # Break ties by hash so that even indistinguishable points are split across child cells.
    candidate = f"struct({_distance('unit', 'it.unit')} AS away, xxhash64(cell, point, it.child) AS tie, it.child)"
    return (
        lookup_join(points, centres, ["cell"], spread_by="point")
        .withColumn(
            "nearest", F.expr(f"array_min(transform(centres, it -> {candidate}))")
        )
        .selectExpr(
            "if(nearest IS NULL, NULL, cell) AS parent",
            "concat_ws('.', cell, nearest.child) AS cell",
            "point",
            "weight",
            "unit",
            "nearest.away",
        )
    )


def _expand_child_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Expand cell pairs into child pairs, pruning those whose distance lower bound exceeds ``max_distance``."""
    for side in ("one", "other"):
        pairs = pairs.join(
            cells.selectExpr(
                f"parent AS {side}", f"struct(cell, centre, radius) AS {side}_child"
            ),
            side,
        )
    lower_bound = f"{_distance('one_child.centre', 'other_child.centre')} - one_child.radius - other_child.radius"
    candidates = pairs.filter(
        f"(one <> other OR one_child.cell <= other_child.cell) AND {lower_bound} <= {max_distance + DISTANCE_TOLERANCE}"
    )
    return candidates.selectExpr("one_child.cell AS one", "other_child.cell AS other")


def _distance(left: str, right: str) -> str:
    return f"sqrt(aggregate(zip_with({left}, {right}, (x, y) -> x - y), 0D, (total, gap) -> total + gap * gap))"


def _build_tree(points: pa.Table) -> pa.Table:
    points = points.sort_by("point")
    tree, order = CoverTree.build(
        RaggedArray.from_lists(points["unit"]).values.reshape(len(points), -1)
    )
    arrays = {
        "ids": points["point"].to_numpy()[order],
        "weights": points["weight"].to_numpy()[order],
        **tree._asdict(),
    }
    list_cols = {
        name: RaggedArray.from_rows(values.reshape(1, -1)).to_lists()
        for name, values in arrays.items()
    }
    return pa.table({"cell": points["cell"][:1], **list_cols})


def _read_tree(
    tree_struct: pa.StructScalar,
) -> tuple[CoverTree, np.ndarray, np.ndarray]:
    ids, weights, points, *nodes = (
        tree_struct[name].values.to_numpy()
        for name in ("ids", "weights", *CoverTree._fields)
    )
    return CoverTree(points.reshape(len(ids), -1), *nodes), ids, weights


def _traverse_pairs(
    given: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch in given:
        for left_struct, right_struct in zip(batch["one_tree"], batch["other_tree"]):
            yield _traverse(left_struct, right_struct, min_cosine)


def _traverse(
    left_struct: pa.StructScalar, right_struct: pa.StructScalar, min_cosine: float
) -> pa.RecordBatch:
    """Return the neighbour count (``near``) and component ``root`` of each point with links between two cells.

    When a cell is paired with itself, each point's count includes its own weight.
    """
    left, ids, weights = _read_tree(left_struct)
    right, offset = left, 0
    if left_struct["cell"] != right_struct["cell"]:
        right, right_ids, right_weights = _read_tree(right_struct)
        offset = len(ids)
        ids = np.append(ids, right_ids)
        weights = np.append(weights, right_weights)
    cum_weights = lengths_to_bounds(weights)
    size = len(ids) + 1

    def accumulate_ranges(
        starts: np.ndarray, ends: np.ndarray, amounts: np.ndarray | None = None
    ) -> np.ndarray:
        return np.cumsum(
            np.bincount(starts, amounts, size) - np.bincount(ends, amounts, size)
        )[:-1].astype(np.int64)

    neighbour_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left_nodes, right_nodes in find_close_node_pairs(left, right, min_cosine):
        spans = (left.starts[left_nodes], left.ends[left_nodes]), (
            right.starts[right_nodes] + offset,
            right.ends[right_nodes] + offset,
        )
        for (starts, ends), (other_starts, other_ends) in (
            [spans, spans[::-1]] if offset else [spans]
        ):
            neighbour_counts += accumulate_ranges(
                starts, ends, cum_weights[other_ends] - cum_weights[other_starts]
            )
            linked_to_prev = np.flatnonzero(accumulate_ranges(starts + 1, ends))
            roots = union_components(
                roots,
                np.append(starts, linked_to_prev),
                np.append(other_starts, linked_to_prev - 1),
            )
    return pa.record_batch(
        {"point": ids, "near": neighbour_counts, "root": ids[roots]}
    ).filter(neighbour_counts > 0)
