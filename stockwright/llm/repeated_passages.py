"""Removes duplicate passages using prefix-partitioned, word-level suffix trees.

The full suffix tree of the corpus is never built. As in Mansour et al., "ERA" (2011), suffixes are
partitioned by their leading words, and the prefix of an oversized partition is extended until its subtree
fits in memory: from 4 words to 8, to 16, and finally to the whole window.

The trees are sparse. Each window is represented by the suffix starting at its anchor (see ``excerpts``).
Identical windows select the same anchor, so indexing about one suffix in fifteen finds every repeat. A deep
internal node is a right-maximal repeat. Extending it left over the words that precede its leaves makes it
maximal within the excerpts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from stockwright.llm.arrays import (
    RaggedArray,
    flag_run_starts,
    common_prefix_lengths,
    concat_ranges,
    build_struct_lists,
)
from stockwright.llm.excerpts import (
    GROUP_SIZE,
    Excerpts,
    Spans,
    sum_span_lengths,
    remove_repeats,
    remove_spans,
)
from stockwright.llm.texts import Columns, Words

_MIN_PREFIX_LENGTH = 4


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 35,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] = (),
    subtree_size: int = GROUP_SIZE,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove all occurrences of any repeated sequence of ``min_words`` words, within or across documents.

    Words are split on ASCII whitespace and compared by 64-bit fingerprint, without normalisation. Each output
    row has the integer id, the ``keep`` columns, ``n_words``, ``n_removed``, the ``removed`` spans as word
    offsets, and ``kept_text``: the text without the removed words and their trailing whitespace.

    Null texts are treated as empty, and long texts are never truncated. Ids do not affect matching, so they may
    be null or duplicated; a duplicate row counts as a second occurrence. Columns not in ``keep`` are dropped, and
    an output column replaces a ``keep`` column of the same name. Empty input returns an empty DataFrame.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be positive, not {min_words}")
    return remove_repeats(
        docs,
        _PassageFinder(min_words),
        id_col,
        text_col,
        keep,
        subtree_size,
        block_bytes,
    )


class SuffixTree(NamedTuple):
    """A suffix tree stored as its leaves in left-to-right order, plus a depth and leaf range per internal node."""

    leaves: np.ndarray
    depths: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def build(cls, suffixes: np.ndarray, min_depth: int) -> SuffixTree:
        """Build a tree from a matrix with one suffix per row, omitting nodes shallower than ``min_depth``.

        Adjacent leaves diverge at the length of their longest common prefix (LCP). Each node is an LCP
        interval: a maximal range of leaves whose minimum LCP equals the node's depth.
        """
        leaves = _argsort_rows(suffixes)
        lcp = common_prefix_lengths(suffixes[leaves[:-1]], suffixes[leaves[1:]])
        nodes = [np.zeros((3, 0), np.int64)]
        for depth in np.unique(lcp[lcp >= min_depth]):
            interval_ids = np.cumsum(np.append(False, lcp < depth))
            branching_ids = np.unique(interval_ids[1:][lcp == depth])
            starts = np.searchsorted(interval_ids, branching_ids)
            ends = np.searchsorted(interval_ids, branching_ids, "right")
            nodes.append(
                np.stack([np.full(len(branching_ids), depth), starts, ends - starts])
            )
        return cls(leaves, *np.hstack(nodes))

    def maximal_repeats(self, left_context: np.ndarray) -> Spans:
        """Return the repeat for each (node, leaf) pair, extended left as far as another leaf of the node matches.

        ``left_context`` holds the symbols preceding each suffix, nearest first. Spans are relative to the suffix start.
        """
        nodes = np.repeat(np.arange(len(self.depths)), self.sizes)
        leaves = self.leaves[concat_ranges(self.firsts, self.sizes)]
        leaves = leaves[
            np.lexsort((np.argsort(_argsort_rows(left_context))[leaves], nodes))
        ]
        prev_lcp = common_prefix_lengths(
            left_context[leaves], left_context[np.roll(leaves, 1)]
        ) * ~flag_run_starts(nodes)
        return Spans(
            leaves, -np.maximum(prev_lcp, np.roll(prev_lcp, -1)), self.depths[nodes]
        )


class _WordSymbols:
    def __init__(self, texts: RaggedArray):
        self.words = Words.split(texts)
        self.sequences = self.words.fingerprints()

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.words.starts[starts], self.words.ends[ends - 1]


@dataclass(frozen=True)
class _PassageFinder:
    window: int

    schema = "n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept_text STRING"
    symbols = _WordSymbols

    @property
    def anchor_lengths(self) -> list[int]:
        """The prefix lengths, doubling up to half a window. Longer prefixes would sample nearly every suffix."""
        lengths = [min(_MIN_PREFIX_LENGTH, (self.window + 1) // 2)]
        while 4 * lengths[-1] <= self.window:
            lengths.append(2 * lengths[-1])
        return lengths

    def search(self, excerpts: Excerpts) -> Spans:
        words = self.symbols(excerpts.texts).sequences
        word_ids = RaggedArray(
            pd.factorize(words.values)[0].astype(np.int32), words.bounds
        )
        anchors = excerpts.anchors[:, None]
        offsets = np.arange(self.window)
        tree = SuffixTree.build(
            _gather_words(word_ids, anchors + offsets), self.anchor_lengths[0]
        )
        repeats = tree.maximal_repeats(_gather_words(word_ids, anchors - 1 - offsets))
        excerpt_idx, starts, ends = (
            values[repeats.ends - repeats.starts >= self.window] for values in repeats
        )
        return Spans(
            excerpt_idx,
            excerpts.anchors[excerpt_idx] + starts,
            excerpts.anchors[excerpt_idx] + ends,
        )

    def report(self, symbols: _WordSymbols, repeats: Spans) -> Columns:
        words = symbols.words
        texts = symbols.words.texts
        text_idx = repeats.owners
        next_starts = np.append(words.starts, len(texts.values))[repeats.ends]
        byte_spans = Spans(
            text_idx,
            words.starts[repeats.starts],
            np.minimum(next_starts, texts.bounds[text_idx + 1]),
        )
        first_word = words.bounds[text_idx]
        return {
            "n_words": np.diff(words.bounds),
            "n_removed": sum_span_lengths(repeats, len(texts)),
            "removed": build_struct_lists(
                text_idx,
                len(texts),
                start=repeats.starts - first_word,
                end=repeats.ends - first_word,
            ),
            "kept_text": remove_spans(texts, byte_spans).to_binary().view(pa.string()),
        }


def _gather_words(excerpts: RaggedArray, positions: np.ndarray) -> np.ndarray:
    """Gather one row of words per excerpt. Out-of-bounds positions get a sentinel unique to that excerpt."""
    in_bounds = (positions >= 0) & (positions < excerpts.lengths[:, None])
    words = excerpts.values.take(excerpts.bounds[:-1, None] + positions, mode="clip")
    return np.where(
        in_bounds, words, -1 - np.arange(len(excerpts), dtype=np.int32)[:, None]
    )


def _argsort_rows(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort matrix rows bytewise, so rows with a common prefix are adjacent."""
    return np.argsort(
        np.ascontiguousarray(rows).view(f"S{rows.shape[1] * rows.itemsize}").ravel()
    )
