"""Cover trees over unit vectors, with a dual-tree traversal that finds all pairs meeting a similarity threshold.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006). Distances are Euclidean:
for unit vectors, a cosine similarity of c corresponds to a distance of ``sqrt(2 - 2c)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stockwright.llm.arrays import concat_ranges

# Exceeds the rounding error of any distance. Bounds only prune or accept a pair that clears the threshold by this margin.
DISTANCE_TOLERANCE = 1e-6
_NODE_BATCH_SIZE = 128


def distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree(NamedTuple):
    """A tree whose node ``i`` covers ``points[starts[i]:ends[i]]`` within ``radii[i]`` of its centre, the first point.

    The centres of a node's children are separated by more than a power-of-two scale, and cover its points within
    that distance. The scale at least halves at each level, and the first child shares its parent's centre. Node 0
    is the root. A leaf holds a single point and is stored as its own only child.
    """

    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    child_counts: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
        """Build a tree over unit vectors and return it with the permutation applied to the points."""
        order = np.arange(len(points))
        spans = [(0, len(points))]
        nodes = []
        while len(nodes) < len(spans):
            start, end = spans[len(nodes)]
            if end - start == 1:
                nodes.append((0.0, len(nodes), 1))
                continue
            node_points = points[order[start:end]]
            radius = float(distance((node_points @ node_points[0]).min()))
            child_idx = _assign_children(node_points, radius)
            order[start:end] = order[start:end][np.argsort(child_idx, kind="stable")]
            bounds = (start + np.cumsum(np.bincount(child_idx))).tolist()
            nodes.append((radius, len(spans), len(bounds)))
            spans += zip([start, *bounds], bounds)
        return (
            cls(
                points[order], *map(np.array, zip(*spans)), *map(np.array, zip(*nodes))
            ),
            order,
        )

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of ``nodes`` and, for each child, the index of its parent in ``nodes``."""
        counts = self.child_counts[nodes]
        return concat_ranges(self.first_children[nodes], counts), np.repeat(
            np.arange(len(nodes)), counts
        )


def find_close_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (left, right) node pairs whose point pairs all have similarity of at least ``min_cosine``.

    Each qualifying point pair belongs to exactly one node pair. Both trees are traversed together. A node pair
    is pruned if the lower bound on its distances exceeds the threshold, and accepted without descending if the
    upper bound is within it, so a tight cluster costs one comparison.
    """
    max_distance = distance(min_cosine)
    root = np.zeros(1, np.int64)
    stack = [(root, root, np.ones((1, 1), bool))]
    while stack:
        left_nodes, right_nodes, is_candidate = stack.pop()
        cosines = (
            left.points[left.starts[left_nodes]]
            @ right.points[right.starts[right_nodes]].T
        )
        if left is right:
            cosines[left.starts[left_nodes][:, None] == left.starts[right_nodes]] = 1.0
        distances = distance(cosines)
        radii = left.radii[left_nodes][:, None] + (
            right.radii[right_nodes] + DISTANCE_TOLERANCE
        )
        are_leaves = (left.child_counts[left_nodes] == 1)[:, None] & (
            right.child_counts[right_nodes] == 1
        )
        is_close = is_candidate & np.where(
            are_leaves, cosines >= min_cosine, distances + radii <= max_distance
        )
        rows, columns = np.nonzero(is_close)
        yield left_nodes[rows], right_nodes[columns]

        is_candidate = (
            is_candidate & ~is_close & ~are_leaves & (distances - radii <= max_distance)
        )
        has_candidates = is_candidate.any(axis=1)
        is_candidate = is_candidate[has_candidates]
        left_children, left_parents = left.children(left_nodes[has_candidates])
        for start in range(0, len(left_children), _NODE_BATCH_SIZE):
            mask = is_candidate[left_parents[start : start + _NODE_BATCH_SIZE]]
            right_idx = np.flatnonzero(mask.any(axis=0))
            right_children, right_parents = right.children(right_nodes[right_idx])
            stack.append(
                (
                    left_children[start : start + _NODE_BATCH_SIZE],
                    right_children,
                    mask[:, right_idx[right_parents]],
                )
            )


def _assign_children(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first child whose centre is within the largest power of two below ``radius``."""
    if radius < DISTANCE_TOLERANCE:
        return np.arange(len(points))
    scale = 2.0 ** (math.ceil(math.log2(radius - DISTANCE_TOLERANCE / 2)) - 1)
    child_idx = np.zeros(len(points), np.int64)
    is_unassigned = np.ones(len(points), bool)
    num_children = 0
    while len(unassigned := np.flatnonzero(is_unassigned)):
        centres = unassigned[:_NODE_BATCH_SIZE]
        for centre, is_near in zip(
            centres, points[centres] @ points[unassigned].T >= 1 - scale * scale / 2
        ):
            if is_unassigned[centre]:
                members = np.append(
                    unassigned[is_near & is_unassigned[unassigned]], centre
                )
                child_idx[members], is_unassigned[members], num_children = (
                    num_children,
                    False,
                    num_children + 1,
                )
    return child_idx
