"""Clusters near-duplicate texts: MinHash LSH generates candidate edges, and exact Jaccard similarity verifies them.

Documents with identical shingle sets are deduplicated first. The rest are assigned to one bucket per signature
band. A bucket is never expanded into all pairs: its members are compared only with its centre, as a star graph.

Two members may match each other but not the centre, so a bucket is unresolved if its non-centre members still span
multiple connected components. Unresolved buckets with the same largest component form a neighbourhood, which is
compared exactly in bounded-size tiles that emit components rather than pairs. Members of that component are not
compared with each other again, and documents with too little overlap, such as one boilerplate passage, are pruned
from large neighbourhoods first. Nothing is capped: any two similar documents sharing a bucket end up in one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import named_exprs
from stockwright.llm.arrays import RaggedArray
from stockwright.llm.components import find_component_roots, union_components
from stockwright.llm.minhash import (
    compute_band_buckets,
    intersection_sizes,
    cross_group_intersection_sizes,
    build_shingle_sets,
)
from stockwright.llm.texts import Columns, quoted_column, map_texts, split_batches
from stockwright.operators.joins import lookup_join
from stockwright.sources.workspace import leaves_only_its_result, materialize

# Broadcast up to this many ids (about 100 MB) to look up their texts. Above that, use a shuffle join.
_MAX_BROADCAST_IDS = 4_000_000
# A tile holds two cells. Adding this overhead to each document's shingle count also bounds the documents per cell.
_DOCUMENT_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle``-word shingles have a Jaccard similarity of at least ``min_percent``.
    A pair with similarity s shares no bucket with probability ``(1 - s ** rows) ** bands``. By default this false
    negative rate is 2 in 100,000 at the threshold, and 1 in 10 million at 0.8.
    """

    min_percent: int = 75
    shingle: int = 5
    bands: int = 40
    rows: int = 5

    def __post_init__(self):
        if (
            min(self.min_percent, self.shingle, self.bands, self.rows) < 1
            or self.min_percent > 100
        ):
            raise ValueError(
                f"all settings must be positive, and min_percent at most 100: {self}"
            )

    def holds(self, intersection_size, size_sum):
        """Check the Jaccard threshold given two sets' intersection size and summed sizes. Accepts arrays or columns."""
        return 100 * intersection_size >= self.min_percent * (
            size_sum - intersection_size
        )


@leaves_only_its_result
def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    cell_shingles: int = 1 << 19,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` for each integer id.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size yields one shingle;
    a null or blank text yields none and forms its own component. Long texts are not truncated. Rows with a null id are
    dropped. Rows that share an id are one document, represented by the text with the most shingles. Other columns
    are ignored, and an empty DataFrame gives an empty result. ``cell_shingles`` bounds memory use per task.
    """
    texts = docs.select(
        quoted_column(id_col).cast("long").alias("doc_id"),
        quoted_column(text_col).cast("string").alias("text"),
    )
    texts = texts.filter("doc_id IS NOT NULL").withColumn(
        "text_hash", F.xxhash64("text")
    )
    sketches = materialize(_compute_sketches(texts, similarity))
    documents = materialize(_with_canonical_ids(sketches))

    canonical_docs = documents.filter("doc_id = original AND n_shingles > 0").select(
        "doc_id", "text_hash"
    )
    star_edges = _build_star_edges(
        sketches.join(canonical_docs, ["doc_id", "text_hash"], "left_semi")
    )
    candidate_edges = materialize(star_edges.select("centre", "doc_id").distinct())
    candidate_texts = _get_endpoint_texts(candidate_edges, texts, canonical_docs)
    roots = find_component_roots(
        _verify_edges(candidate_edges, candidate_texts, similarity)
    )

    neighbours = _build_neighbourhoods(star_edges, roots)
    if not neighbours.isEmpty():
        roots = find_component_roots(
            roots.union(
                _link_neighbourhood_groups(
                    neighbours, candidate_texts, similarity, cell_shingles
                )
            )
        )

    docs_with_roots = lookup_join(
        documents,
        roots.withColumnRenamed("node", "original"),
        ["original"],
        spread_by="doc_id",
    )
    return docs_with_roots.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, original) AS component_id",
        "doc_id = component_id AS kept",
    ).withColumnRenamed("doc_id", id_col)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the size, digest and LSH buckets of each text's shingle set."""

    def sketch_batch(batch: RaggedArray) -> Columns:
        sets = build_shingle_sets(batch, similarity.shingle)
        digests = [
            blake2b(members, digest_size=16).digest()
            for members in np.split(sets.values, sets.bounds[1:-1])
        ]
        buckets = RaggedArray.from_rows(
            compute_band_buckets(sets, similarity.bands, similarity.rows)
        )
        return {
            "n_shingles": sets.lengths,
            "digest": pa.array(digests),
            "buckets": buckets.to_lists(),
        }

    sketch_schema = "n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
    return map_texts(
        texts, F.col("text"), sketch_batch, sketch_schema, ["doc_id", "text_hash"]
    )


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Return one row per id, with ``original`` set to the smallest id that has the same shingle set."""
    largest_sketches = sketches.groupBy("doc_id").agg(
        *named_exprs(chosen="max(struct(n_shingles, text_hash, digest))")
    )
    documents = materialize(largest_sketches.select("doc_id", "chosen.*"))
    digest_stats = (
        documents.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(*named_exprs(first="min(doc_id)", copies="count(*)"))
    )
    joined = lookup_join(
        documents, digest_stats.filter("copies > 1"), ["digest"], spread_by="doc_id"
    )
    return joined.selectExpr(
        "doc_id", "text_hash", "n_shingles", "coalesce(first, doc_id) AS original"
    )


def _build_star_edges(sketches: DataFrame) -> DataFrame:
    """Link each bucket's other members to its ``centre``: the smallest set, where a shared passage has the most weight."""
    members = sketches.selectExpr("explode(buckets) AS bucket", "doc_id", "n_shingles")
    shared_buckets = (
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = materialize(
        lookup_join(members, shared_buckets, ["bucket"], "inner", spread_by="doc_id")
    )
    centres = members.groupBy("bucket").agg(
        *named_exprs(centre="min(struct(n_shingles, doc_id)).doc_id")
    )
    return materialize(
        lookup_join(members, centres, ["bucket"], "inner", spread_by="doc_id").filter(
            "doc_id <> centre"
        )
    )


def _get_endpoint_texts(
    edges: DataFrame, texts: DataFrame, canonical_docs: DataFrame
) -> DataFrame:
    """Return the text of each document that is an endpoint of an edge."""
    ids = materialize(
        edges.selectExpr("explode(array(centre, doc_id)) AS doc_id").distinct()
    )
    endpoint_texts = texts.join(
        F.broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids,
        "doc_id",
        "left_semi",
    )
    canonical_texts = endpoint_texts.join(
        canonical_docs, ["doc_id", "text_hash"], "left_semi"
    )
    return materialize(
        canonical_texts.dropDuplicates(["doc_id", "text_hash"]).drop("text_hash")
    )


def _verify_edges(
    edges: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep edges whose exact similarity meets the threshold. Shuffles texts because they are smaller than their shingle sets."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ["centre_text", "text"]):
            encoded_texts = pa.concat_arrays(
                [batch["centre_text"], batch["text"]]
            ).dictionary_encode()
            sets = build_shingle_sets(
                RaggedArray.from_bytes(encoded_texts.dictionary), similarity.shingle
            )
            left, right = encoded_texts.indices.to_numpy().reshape(2, -1)
            is_similar = similarity.holds(
                intersection_sizes(sets, left, right),
                sets.lengths[left] + sets.lengths[right],
            )
            yield batch.select(["centre", "doc_id"]).filter(is_similar)

    # The centre join key can be skewed: a document has at most one edge per band as a member, but any number as a centre.
    edges_with_text = edges.join(texts, "doc_id")
    text_pairs = lookup_join(
        edges_with_text,
        texts.toDF("centre", "centre_text"),
        ["centre"],
        "inner",
        spread_by="doc_id",
    )
    return text_pairs.mapInArrow(verify_partition, "centre BIGINT, doc_id BIGINT")


def _build_neighbourhoods(star_edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of unresolved buckets with their ``root``, keyed by the bucket's largest component (``around``)."""
    edges_with_roots = star_edges.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    members = materialize(
        edges_with_roots.selectExpr(
            "bucket", "doc_id", "n_shingles", "coalesce(root, doc_id) AS root"
        )
    )
    component_sizes = members.groupBy("bucket", "root").count()
    buckets = component_sizes.groupBy("bucket").agg(
        *named_exprs(around="max(struct(count, root)).root", groups="count(*)")
    )
    unresolved = lookup_join(
        members, buckets.filter("groups > 1"), ["bucket"], "inner", spread_by="doc_id"
    )
    return materialize(
        unresolved.select("around", "doc_id", "n_shingles", "root").distinct()
    )


def _link_neighbourhood_groups(
    neighbours: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    cell_shingles: int,
) -> DataFrame:
    """Return edges that merge any components in a neighbourhood that are connected by a similar pair of documents."""

    def link_tile_components(tile: pa.Table) -> pa.Table:
        sets = build_shingle_sets(
            RaggedArray.from_bytes(tile["text"]), similarity.shingle
        )
        roots, groups = np.unique(tile["root"].to_numpy(), return_inverse=True)
        is_similar = similarity.holds(
            cross_group_intersection_sizes(sets, groups),
            sets.lengths[:, None] + sets.lengths,
        )
        left, right = np.nonzero(np.triu(is_similar))
        merged_roots = roots[
            union_components(np.arange(len(roots)), groups[left], groups[right])
        ]
        return pa.table({"node": roots, "root": merged_roots}).filter(
            roots != merged_roots
        )

    members = _with_cell_counts(neighbours, cell_shingles)
    if not (oversized := members.filter("outer_cells > 1")).isEmpty():
        pruned = members.filter("outer_cells = 1").union(
            _prune_candidates(oversized, texts, similarity)
        )
        members = _with_cell_counts(pruned, cell_shingles)
    cell_expr = "if(root = around, pmod(hash(doc_id), inner_cells), inner_cells + pmod(hash(doc_id), outer_cells))"
    partners_expr = (
        "sequence(if(root = around, inner_cells, 0), inner_cells + outer_cells - 1)"
    )
    return (
        members.join(texts, "doc_id")
        .selectExpr(
            "around",
            "root",
            "text",
            f"{cell_expr} AS cell",
            f"explode({partners_expr}) AS partner",
        )
        .filter("cell <> partner")
        .selectExpr(
            "around",
            "least(cell, partner) AS one",
            "greatest(cell, partner) AS other",
            "root",
            "text",
        )
        .groupBy("around", "one", "other")
        .applyInArrow(link_tile_components, "node BIGINT, root BIGINT")
    )


def _with_cell_counts(neighbours: DataFrame, cell_shingles: int) -> DataFrame:
    """Add each neighbourhood's cell counts for its main component and its other members, and its ``smallest`` set size."""

    def cell_count_expr(condition: str) -> str:
        return f"ceil(sum(if({condition}, n_shingles + {_DOCUMENT_WEIGHT}, 0)) / {cell_shingles:d})"

    members = neighbours.select("around", "doc_id", "n_shingles", "root")
    count_exprs = {
        "inner_cells": f"greatest({cell_count_expr('root = around')}, 1)",
        "outer_cells": cell_count_expr("root <> around"),
    }
    sizes = (
        members.groupBy("around")
        .agg(*named_exprs(**count_exprs, smallest="min(n_shingles)"))
        .filter("outer_cells > 0")
    )
    return materialize(
        lookup_join(members, sizes, ["around"], "inner", spread_by="doc_id")
    )


def _prune_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep candidates whose upper bound on similarity to a document in another component meets the threshold.

    The bound assumes that a single document contains every shingle the candidate shares with other components.
    """

    def extract_shingles(batch: RaggedArray) -> Columns:
        sets = build_shingle_sets(batch, similarity.shingle)
        return {
            "shingles": RaggedArray(sets.values.view(np.int64), sets.bounds).to_lists()
        }

    candidate_texts = texts.join(
        candidates.select("doc_id", "root").distinct(), "doc_id"
    )
    sets = materialize(
        map_texts(
            candidate_texts,
            F.col("text"),
            extract_shingles,
            "shingles ARRAY<BIGINT>",
            ["doc_id", "root"],
        )
    )
    doc_shingles = sets.selectExpr("doc_id", "root", "explode(shingles) AS shingle")
    cross_component_shingles = (
        doc_shingles.groupBy("shingle")
        .agg(*named_exprs(is_shared="min(root) < max(root)"))
        .filter("is_shared")
    )
    shared_shingles = lookup_join(
        doc_shingles.drop("root"),
        cross_component_shingles,
        ["shingle"],
        "inner",
        spread_by="doc_id",
    )
    with_shared_counts = candidates.join(
        shared_shingles.groupBy("doc_id").agg(*named_exprs(shared="count(*)")), "doc_id"
    )
    could_match = similarity.holds(
        F.col("shared"), F.col("n_shingles") + F.greatest("shared", "smallest")
    )
    return materialize(
        with_shared_counts.filter(could_match).select(*candidates.columns)
    )
