"""Exact substring deduplication across documents, using matching statistics over run-length indexes.

An index of the whole corpus would not fit on one machine, so each excerpt group (see ``excerpts``) gets its own.
A group's documents are recursively bisected by id. The earlier half is indexed and the later half is
streamed against it, so every excerpt is compared with all earlier ones in a logarithmic number of passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from stockwright.llm.arrays import (
    RaggedArray,
    batches,
    flag_run_starts,
    run_bounds,
    run_start_indices,
    build_struct_lists,
)
from stockwright.llm.excerpts import (
    GROUP_SIZE,
    Excerpts,
    Spans,
    sum_span_lengths,
    remove_repeats,
    merged,
    remove_spans,
)
from stockwright.llm.run_length_index import RunLengthIndex
from stockwright.llm.texts import Columns, is_continuation_byte

_INDEX_BYTES = 1 << 19
_MAX_UTF8_CHAR_BYTES = 4


def remove_copied_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    whole_characters: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] = (),
    group_size: int = GROUP_SIZE,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    Each output row has the integer id, the ``keep`` columns, ``n_bytes``, ``n_removed``, the ``removed`` spans and
    ``kept_bytes``. A span may split a multi-byte character; ``whole_characters`` expands spans to character
    boundaries so that the remaining text is valid UTF-8.

    Null texts are treated as empty, and long texts are not truncated. Rows with the same id, including duplicate
    rows, are not deduplicated against each other, and null ids sort last. Other columns are dropped unless
    listed in ``keep``, and an output column replaces a ``keep`` column of the same name. An empty DataFrame
    produces an empty result.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}")
    finder = _DuplicateBytesFinder(min_bytes, whole_characters)
    return remove_repeats(docs, finder, id_col, text_col, keep, group_size, block_bytes)


@dataclass(frozen=True)
class _ByteSymbols:
    sequences: RaggedArray

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends


@dataclass(frozen=True)
class _DuplicateBytesFinder:
    window: int
    whole_characters: bool

    schema = "n_bytes BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept_bytes BINARY"
    symbols = _ByteSymbols

    @property
    def anchor_lengths(self) -> list[int]:
        return [(self.window + 1) // 2]

    def search(self, excerpts: Excerpts) -> Spans:
        excerpt_idx, split_ids, is_later = _bisect_groups(excerpts)
        bounds = run_bounds(split_ids)
        matches = [np.zeros((3, 0), np.int64)]
        for batch in batches(
            np.add.reduceat(excerpts.texts.lengths[excerpt_idx], bounds[:-1]),
            _INDEX_BYTES,
        ):
            entries = np.arange(bounds[batch.start], bounds[batch.stop])
            earlier = entries[~is_later[entries]]
            later = entries[is_later[entries]]
            index = RunLengthIndex(
                excerpts.texts.take(excerpt_idx[earlier]),
                split_ids[earlier] - batch.start,
            )
            patterns = excerpts.texts.take(excerpt_idx[later])
            lengths = index.matching_statistics(
                patterns, split_ids[later] - batch.start, least=self.window
            )
            # Skip a match that is shorter than the previous one, since it is just a suffix of that match.
            positions = np.flatnonzero(
                (lengths >= self.window) & (lengths >= np.roll(lengths, 1))
            )
            pattern_idx = patterns.owners_at(positions)
            starts = positions - patterns.bounds[pattern_idx]
            matches.append(
                np.stack(
                    [
                        excerpt_idx[later[pattern_idx]],
                        starts,
                        starts + lengths[positions],
                    ]
                )
            )
        return Spans(*np.hstack(matches))

    def report(self, symbols: _ByteSymbols, duplicates: Spans) -> Columns:
        texts = symbols.sequences
        spans = (
            _expand_to_char_boundaries(texts, duplicates)
            if self.whole_characters
            else duplicates
        )
        offsets = texts.bounds[spans.owners]
        return {
            "n_bytes": texts.lengths,
            "n_removed": sum_span_lengths(spans, len(texts)),
            "removed": build_struct_lists(
                spans.owners,
                len(texts),
                start=spans.starts - offsets,
                end=spans.ends - offsets,
            ),
            "kept_bytes": remove_spans(texts, spans).to_binary(),
        }


def _bisect_groups(excerpts: Excerpts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Recursively bisect each group, returning the excerpt index, split id and later-half flag of every split member.

    Any two documents are separated by exactly one split: the one at the highest bit where their in-group ranks differ.
    """
    group_bounds = run_bounds(excerpts.groups)
    doc_ordinals = np.cumsum(flag_run_starts(excerpts.groups, excerpts.doc_ids))
    ranks = doc_ordinals - doc_ordinals[run_start_indices(excerpts.groups)]
    max_ranks = np.repeat(ranks[group_bounds[1:] - 1], np.diff(group_bounds))
    bits = np.arange(int(ranks.max()).bit_length())[:, None]
    # The later half starts at this rank, if the group has enough documents.
    midpoints = (ranks >> bits | 1) << bits
    levels, excerpt_idx = np.nonzero(midpoints <= max_ranks)
    midpoints = midpoints[levels, excerpt_idx]
    return (
        excerpt_idx,
        np.cumsum(flag_run_starts(excerpts.groups[excerpt_idx], midpoints)),
        ranks[excerpt_idx] >= midpoints,
    )


def _expand_to_char_boundaries(texts: RaggedArray, spans: Spans) -> Spans:
    """Expand spans to UTF-8 character boundaries and merge any overlaps."""
    is_mid_char = np.append(is_continuation_byte(texts.values), False)
    is_mid_char[texts.bounds] = False
    text_idx, starts, ends = spans
    for _ in range(_MAX_UTF8_CHAR_BYTES - 1):
        starts = starts - is_mid_char[starts]
        ends = ends + is_mid_char[ends]
    return merged(Spans(text_idx, starts, ends))
