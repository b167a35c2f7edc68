"""Cluster near duplicates by finding the connected components of their similarity graph."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockwright.operators.components import connected_components

_BATCHES_PER_CHUNK = 100


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column integer edge list to its ``root``, the smallest id in its component.

    Root nodes get no row of their own. Each task first runs union-find on its local edges, which saves
    most iterations of the distributed algorithm.
    """

    def compress_paths(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(record_batches, _BATCHES_PER_CHUNK):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            ids, node_idx = np.unique(endpoints, return_inverse=True)
            roots = union_components(np.arange(len(ids)), *node_idx.reshape(2, -1))
            yield pa.record_batch([ids, ids[roots]], ["node", "root"])

    return connected_components(
        edges.hint("rebalance").mapInArrow(compress_paths, "node BIGINT, root BIGINT")
    )


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components joined by each ``(src, dst)`` edge and return the new roots (smallest member per component)."""
    roots = roots.copy()
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
