"""Shuffles identical windows of a corpus into memory-bounded groups for deduplication.

A window is a fixed number of consecutive symbols (words or bytes). Its *anchor* of a given length is its
minimizer: the substring with the smallest hash (Schleimer et al., "Winnowing", 2003). Identical windows
have identical anchors, and adjacent windows usually share one. The windows that share one occurrence
of an anchor form an *excerpt*. Every window belongs to exactly one excerpt.

1. Documents are hash-partitioned into evenly sized blocks. This is the only shuffle of the full text.
2. Each block counts its anchors, and the counts are aggregated across the corpus. A window with an
   anchor that occurs only once cannot be a duplicate, so it is not shuffled again.
3. Every other window is keyed by its shortest anchor that is rare enough to form a small group. If it
   has none, it is keyed by its own hash and sent individually to a group containing only its duplicates.
4. Each block deduplicates its excerpts locally and sends at most three copies of each to their groups.
5. A :class:`RepeatFinder` searches the groups, and the blocks remove the repeats it finds.

Records are batched into messages: one row of array columns per sender block and destination address.
Each stage is a pure function of a shuffled group, so Spark can safely retry any task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stockwright.llm.arrays import (
    RaggedArray,
    RollingHash,
    batches,
    lengths_to_bounds,
    flag_run_starts,
    concat_ranges,
    run_bounds,
    run_start_indices,
    gather_slices,
)
from stockwright.llm.texts import Columns, passthrough_columns, quoted_column, shingles

GROUP_SIZE = 4096

# The shuffle is all-to-all, so block size must grow with the square root of the corpus size to avoid tiny messages.
_TEXT_BYTES_PER_PARCEL = 4096
_BLOCK_BYTES_RANGE = (8 << 20, 128 << 20)
_MIN_BLOCK_BYTES = 1 << 18
# One task per block, capped at this value or the number of shuffle partitions, whichever is larger.
_TARGET_TASKS = 2000
_SEARCH_BYTES = 1 << 19
_WINDOW_BATCH_SIZE = 1 << 16
_LOW_32_MASK = (1 << 32) - 1
# Sentinel key for an excerpt whose anchors all exceed the group size limit.
_OVERSIZED_GROUP = -1

_MESSAGE_HEADER_SCHEMA = "address INT, sender INT"
_COUNTS_SCHEMA = f"{_MESSAGE_HEADER_SCHEMA}, keys ARRAY<INT>, counts ARRAY<INT>"
_EXCERPTS_SCHEMA = (
    f"{_MESSAGE_HEADER_SCHEMA}, keys ARRAY<INT>, doc_ids ARRAY<BIGINT>, anchors ARRAY<INT>, sizes ARRAY<INT>,"
    " first_number BIGINT, texts BINARY"
)
_REPEATS_SCHEMA = (
    f"{_MESSAGE_HEADER_SCHEMA}, numbers ARRAY<INT>, starts ARRAY<INT>, ends ARRAY<INT>"
)


class Symbols(Protocol):
    """Texts tokenised into sequences of words or bytes."""

    sequences: RaggedArray

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert symbol ranges to byte ranges in the texts."""


class Excerpts(NamedTuple):
    """Complete groups of excerpts, sorted by group and document. ``anchors`` are symbol offsets within each excerpt."""

    texts: RaggedArray
    groups: np.ndarray
    doc_ids: np.ndarray
    anchors: np.ndarray


class Spans(NamedTuple):
    """Symbol ranges, each with the index of the excerpt or text that contains it."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class RepeatFinder(Protocol):
    """Strategy for tokenising texts, finding repeats within a group, and building the output columns."""

    window: int
    anchor_lengths: Sequence[int]
    schema: str

    def symbols(self, texts: RaggedArray) -> Symbols:
        """Tokenise texts into the symbols that make up windows."""

    def search(self, excerpts: Excerpts) -> Spans:
        """Return the repeats at least one window long, with offsets relative to their excerpt."""

    def report(self, symbols: Symbols, repeats: Spans) -> Columns:
        """Build the ``schema`` columns from sorted, disjoint repeats with offsets into the concatenated texts."""


def remove_repeats(
    docs: DataFrame,
    finder: RepeatFinder,
    id_col: str,
    text_col: str,
    keep: Sequence[str],
    group_size: int,
    block_bytes: int | None,
) -> DataFrame:
    """Return the id, the ``keep`` columns and the finder's output columns for each row.

    ``group_size`` and ``block_bytes`` control memory use per task and never affect the result. A task
    needs about 20 times ``block_bytes`` of memory. ``block_bytes`` defaults to 8 MB for corpora up to 16 GB
    and grows to 128 MB at 4 TB.
    """
    passthrough_cols, schema = passthrough_columns(
        docs, list(dict.fromkeys([id_col, *keep])), finder.schema
    )
    doc_id = quoted_column(id_col).cast("long")
    text = quoted_column(text_col).cast("string")
    rows = docs.select(doc_id.alias("doc_id"), text.alias("text"), *passthrough_cols)
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stages = _DedupStages(
        finder,
        _block_count(rows, block_bytes, shuffle_partitions),
        group_size,
        schema.names,
    )

    def partition_and_group(
        df: DataFrame, partition_col: str = "address"
    ) -> GroupedData:
        # The ids are consecutive, so round-robin assignment balances the tasks, whereas hashing would skew them.
        return df.repartitionById(
            min(stages.blocks, max(shuffle_partitions, _TARGET_TASKS)), partition_col
        ).groupBy(partition_col)

    blocks = partition_and_group(
        rows.withColumn(
            "block", F.expr(f"int(pmod(xxhash64(doc_id, text), {stages.blocks}))")
        ),
        "block",
    )
    # Wrap the methods in lambdas: Spark checks a function's parameter count and would include a bound method's ``self``.
    counts = blocks.applyInArrow(
        lambda block: stages.count_anchors(block), _COUNTS_SCHEMA
    )
    totals = partition_and_group(counts).applyInArrow(
        lambda messages: stages.add_up(messages), _COUNTS_SCHEMA
    )
    excerpts = blocks.cogroup(partition_and_group(totals)).applyInArrow(
        lambda block, messages: stages.send_excerpts(block, messages), _EXCERPTS_SCHEMA
    )
    repeats = partition_and_group(excerpts).applyInArrow(
        lambda messages: stages.search(messages), _REPEATS_SCHEMA
    )
    responses = partition_and_group(
        totals.unionByName(repeats, allowMissingColumns=True)
    )
    return blocks.cogroup(responses).applyInArrow(
        lambda block, messages: stages.cut(block, messages), schema
    )


def remove_spans(texts: RaggedArray, spans: Spans) -> RaggedArray:
    """Return the texts with the given sorted, disjoint byte ranges removed."""
    boundaries = np.concatenate(
        [[0], np.column_stack([spans.starts, spans.ends]).ravel(), texts.bounds[-1:]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    return RaggedArray(
        texts.values[keep_mask],
        texts.bounds - lengths_to_bounds(sum_span_lengths(spans, len(texts))),
    )


def sum_span_lengths(spans: Spans, num_texts: int) -> np.ndarray:
    """Return the total length of the disjoint spans in each of ``num_texts`` texts."""
    return np.bincount(spans.owners, spans.ends - spans.starts, num_texts).astype(
        np.int64
    )


def merged(spans: Spans) -> Spans:
    """Sort spans and merge overlapping or adjacent ones within each text. Offsets refer to the concatenated texts."""
    order = np.argsort(spans.starts)
    owners = spans.owners[order]
    starts = spans.starts[order]
    max_ends = np.maximum.accumulate(spans.ends[order])
    is_first = flag_run_starts(owners) | (starts > np.roll(max_ends, 1))
    return Spans(owners[is_first], starts[is_first], max_ends[np.roll(is_first, -1)])


def _block_count(
    rows: DataFrame, block_bytes: int | None, shuffle_partitions: int
) -> int:
    total_bytes = rows.selectExpr("sum(octet_length(text))").first()[0] or 1
    block_bytes = block_bytes or np.clip(
        math.sqrt(total_bytes * _TEXT_BYTES_PER_PARCEL), *_BLOCK_BYTES_RANGE
    )
    return max(
        math.ceil(total_bytes / block_bytes),
        min(shuffle_partitions, math.ceil(total_bytes / _MIN_BLOCK_BYTES)),
    )


class _BlockExcerpts(NamedTuple):
    """A block's excerpts. ``stand_ins`` maps each to the representative searched in its place, possibly itself."""

    spans: Spans
    doc_ids: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray
    stand_ins: np.ndarray

    @property
    def distinct(self) -> np.ndarray:
        return self.stand_ins == np.arange(len(self.stand_ins))

    def spread(self, repeats: Spans) -> Spans:
        """Propagate each representative's repeats to its duplicates, as offsets into the concatenated texts."""
        indices, starts, ends = _propagate_repeats(repeats, self.stand_ins)
        return Spans(
            self.spans.owners[indices],
            self.spans.starts[indices] + starts,
            self.spans.starts[indices] + ends,
        )


class _Block(NamedTuple):
    """A block's rows and excerpts, plus the individual ``windows`` split from excerpts in oversized groups."""

    rows: pa.Table
    texts: RaggedArray
    symbols: Symbols
    excerpts: _BlockExcerpts
    windows: _BlockExcerpts

    def outgoing(self) -> list[np.ndarray]:
        """Return the key, start, end, document id, anchor and index of the records to send, sorted by key.

        Individual windows use negative indices, counting down from -1.
        """
        records = []
        for excerpts, encode_index in (
            (self.excerpts, np.positive),
            (self.windows, np.invert),
        ):
            selected = np.flatnonzero(
                excerpts.distinct & (excerpts.keys != _OVERSIZED_GROUP)
            )
            fields = (
                excerpts.keys,
                excerpts.spans.starts,
                excerpts.spans.ends,
                excerpts.doc_ids,
                excerpts.anchors,
            )
            records.append(
                np.stack(
                    [*[values[selected] for values in fields], encode_index(selected)]
                )
            )
        records = np.hstack(records)
        return list(records[:, np.argsort(records[0], kind="stable")])


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side logic for each stage. An anchor key has its address in the high 32 bits and hash bits in the low 32."""

    finder: RepeatFinder
    blocks: int
    group_size: int
    names: Sequence[str]

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        sequences = self.finder.symbols(
            RaggedArray.from_bytes(_sort_deterministically(rows)["text"])
        ).sequences
        keys = [np.zeros(0, np.int64)]
        for _, hashes, windows in self._windows(sequences):
            for length in self.finder.anchor_lengths:
                anchors = self._anchors(hashes, length)[windows]
                anchors = anchors[flag_run_starts(anchors)]
                keys.append(self._keys(hashes.between(anchors, anchors + length)))
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return _pack_messages(
            keys >> 32,
            rows["block"][0],
            keys=keys.astype(np.int32),
            counts=counts.astype(np.int32),
        )

    def add_up(self, messages: pa.Table) -> pa.Table:
        keys = RaggedArray.from_lists(messages["keys"])
        key_codes = pd.factorize(keys.values)[0]
        totals = (
            np.bincount(key_codes, _unpack_column(messages, "counts"))
            .clip(max=self.group_size + 1)
            .astype(np.int32)[key_codes]
        )
        is_repeated = totals > 1
        senders = np.repeat(messages["sender"].to_numpy(), keys.lengths)
        return _pack_messages(
            senders[is_repeated],
            messages["address"][0],
            keys=keys.values[is_repeated],
            counts=totals[is_repeated],
        )

    def send_excerpts(self, rows: pa.Table, totals: pa.Table) -> pa.Table:
        block = self._block(rows, totals)
        keys, starts, ends, doc_ids, anchors, _ = block.outgoing()
        starts, ends = block.symbols.byte_spans(starts, ends)
        messages = _pack_messages(
            keys >> 32,
            rows["block"][0],
            keys=keys.astype(np.int32),
            doc_ids=doc_ids,
            anchors=anchors.astype(np.int32),
            sizes=(ends - starts).astype(np.int32),
        )
        bounds = run_bounds(keys >> 32)
        compressed_texts = [
            pa.compress(
                gather_slices(
                    block.texts.values, starts[start:end], ends[start:end]
                ).values,
                "zstd",
                asbytes=True,
            )
            for start, end in pairwise(bounds)
        ]
        messages = messages.append_column("first_number", pa.array(bounds[:-1]))
        return messages.append_column("texts", pa.array(compressed_texts, pa.binary()))

    def search(self, messages: pa.Table) -> pa.Table:
        sizes = RaggedArray.from_lists(messages["sizes"])
        bounds = lengths_to_bounds(sizes.values)
        payloads = zip(
            messages["texts"].to_pylist(), np.diff(bounds[sizes.bounds]).tolist()
        )
        data = b"".join(
            pa.decompress(payload, size, "zstd", asbytes=True)
            for payload, size in payloads
        )
        texts = RaggedArray(np.frombuffer(data, np.uint8), bounds)
        keys, doc_ids, anchors = (
            _unpack_column(messages, name) for name in ("keys", "doc_ids", "anchors")
        )

        representatives = _select_representatives(
            texts.to_binary().dictionary_encode().indices.to_numpy(), doc_ids
        )
        search_indices = np.flatnonzero(representatives == np.arange(len(texts)))
        search_indices = search_indices[
            np.lexsort((doc_ids[search_indices], keys[search_indices]))
        ]
        group_bounds = run_bounds(keys[search_indices])

        matches = [np.zeros((3, 0), np.int64)]
        for batch in batches(
            np.add.reduceat(sizes.values[search_indices], group_bounds[:-1]),
            _SEARCH_BYTES,
        ):
            indices = search_indices[
                group_bounds[batch.start] : group_bounds[batch.stop]
            ]
            spans = self.finder.search(
                Excerpts(
                    texts.take(indices),
                    keys[indices],
                    doc_ids[indices],
                    anchors[indices],
                )
            )
            matches.append(np.stack([indices[spans.owners], spans.starts, spans.ends]))

        repeats = _propagate_repeats(Spans(*np.hstack(matches)), representatives)
        return _pack_messages(
            np.repeat(messages["sender"].to_numpy(), sizes.lengths)[repeats.owners],
            messages["address"][0],
            numbers=concat_ranges(messages["first_number"].to_numpy(), sizes.lengths)[
                repeats.owners
            ].astype(np.int32),
            starts=repeats.starts.astype(np.int32),
            ends=repeats.ends.astype(np.int32),
        )

    def cut(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = self._block(rows, responses)
        indices = block.outgoing()[-1][_unpack_column(responses, "numbers")]
        matches = np.stack(
            [
                indices,
                _unpack_column(responses, "starts"),
                _unpack_column(responses, "ends"),
            ]
        )
        windows, starts, ends = matches[:, indices < 0]
        parent_excerpts, starts, ends = block.windows.spread(
            Spans(~windows, starts, ends)
        )
        offsets = block.excerpts.spans.starts[parent_excerpts]
        repeats = Spans(
            *np.hstack(
                [
                    matches[:, indices >= 0],
                    [parent_excerpts, starts - offsets, ends - offsets],
                ]
            )
        )
        report = self.finder.report(
            block.symbols, merged(block.excerpts.spread(repeats))
        )
        passthrough_cols = block.rows.drop_columns(["doc_id", "text", "block"]).columns
        return pa.table(
            [
                *passthrough_cols,
                *[report[name] for name in self.names[len(passthrough_cols) :]],
            ],
            self.names,
        )

    def _block(self, rows: pa.Table, totals: pa.Table) -> _Block:
        """Build a block deterministically, regardless of row order after the shuffle."""
        rows = _sort_deterministically(rows)
        texts = RaggedArray.from_bytes(rows["text"])
        symbols = self.finder.symbols(texts)
        starts, ends, anchors, keys, fingerprints = np.hstack(
            [np.zeros((5, 0), np.int64), *self._excerpts(symbols.sequences, totals)]
        )
        owners = symbols.sequences.owners_at(starts)
        doc_ids = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()[owners]
        excerpts = _BlockExcerpts(
            Spans(owners, starts, ends),
            doc_ids,
            anchors,
            keys,
            _select_representatives(fingerprints, doc_ids),
        )
        return _Block(
            rows,
            texts,
            symbols,
            excerpts,
            self._single_windows(symbols.sequences, excerpts),
        )

    def _excerpts(
        self, sequences: RaggedArray, totals: pa.Table
    ) -> Iterator[np.ndarray]:
        """Yield the start, end, anchor, key and fingerprint of the excerpts that may contain a repeat."""
        low_bits = RaggedArray.from_lists(totals["keys"])
        high_bits = np.repeat(
            totals["sender"].to_numpy().astype(np.int64), low_bits.lengths
        )
        repeated_keys = pd.Index(high_bits << 32 | low_bits.values.view(np.uint32))
        counts = np.append(_unpack_column(totals, "counts"), np.int32(1))
        for offset, hashes, windows in self._windows(sequences):
            anchors = windows
            keys = np.full(len(windows), _OVERSIZED_GROUP)
            for length in sorted(self.finder.anchor_lengths, reverse=True):
                candidates = self._anchors(hashes, length)[windows]
                runs = run_bounds(candidates)
                candidate_keys = self._keys(
                    hashes.between(
                        candidates[runs[:-1]], candidates[runs[:-1]] + length
                    )
                )
                frequencies = counts[repeated_keys.get_indexer(candidate_keys)]
                sizes = np.diff(runs) * (frequencies > 1)
                remaining = concat_ranges(runs[:-1], sizes)
                within_limit = np.repeat(frequencies <= self.group_size, sizes)
                windows = windows[remaining]
                keys = np.where(
                    within_limit, np.repeat(candidate_keys, sizes), keys[remaining]
                )
                anchors = np.where(
                    within_limit | (keys == _OVERSIZED_GROUP),
                    candidates[remaining],
                    anchors[remaining],
                )
            runs = run_bounds(anchors, keys, windows - np.arange(len(windows)))
            starts = windows[runs[:-1]]
            ends = windows[runs[1:] - 1] + self.finder.window
            fingerprints = hashes.between(starts, ends).view(np.int64)
            yield np.stack(
                [
                    starts + offset,
                    ends + offset,
                    anchors[runs[:-1]] - starts,
                    keys[runs[:-1]],
                    fingerprints,
                ]
            )

    def _single_windows(
        self, sequences: RaggedArray, excerpts: _BlockExcerpts
    ) -> _BlockExcerpts:
        """Split the distinct excerpts of oversized groups into single-window excerpts, each owned by its parent."""
        oversized = np.flatnonzero(
            excerpts.distinct & (excerpts.keys == _OVERSIZED_GROUP)
        )
        window_size = self.finder.window
        _, starts, ends = (values[oversized] for values in excerpts.spans)
        window_hashes = shingles(
            gather_slices(sequences.values, starts, ends), window_size
        )
        owners = oversized[window_hashes.owners]
        starts = concat_ranges(starts, window_hashes.lengths)
        spans = Spans(owners, starts, starts + window_size)
        doc_ids = excerpts.doc_ids[owners]
        representatives = _select_representatives(window_hashes.values, doc_ids)
        return _BlockExcerpts(
            spans,
            doc_ids,
            np.zeros_like(starts),
            self._keys(window_hashes.values),
            representatives,
        )

    def _windows(
        self, sequences: RaggedArray
    ) -> Iterator[tuple[int, RollingHash, np.ndarray]]:
        """Yield overlapping batches as (offset, rolling hash, window starts), skipping windows that cross a text boundary."""
        window_size = self.finder.window
        tail_lengths = np.minimum(sequences.lengths, window_size - 1)
        is_start = np.ones(len(sequences.values), bool)
        is_start[concat_ranges(sequences.bounds[1:] - tail_lengths, tail_lengths)] = (
            False
        )
        hashes = None
        for offset in range(0, len(is_start) - window_size + 1, _WINDOW_BATCH_SIZE):
            end = offset + _WINDOW_BATCH_SIZE
            hashes = RollingHash(
                sequences.values[offset : end + window_size - 1], longer=hashes
            )
            yield offset, hashes, np.flatnonzero(is_start[offset:end])

    def _anchors(self, hashes: RollingHash, length: int) -> np.ndarray:
        """Return the start of each window's minimizer of the given length, taking the leftmost on ties."""
        # Use the same position bits in every batch, or identical windows could break ties differently.
        position_mask = np.uint32(
            (1 << (_WINDOW_BATCH_SIZE + self.finder.window).bit_length()) - 1
        )
        min_hashes = hashes.draws(length) & ~position_mask
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint32)
        covered = 1
        num_candidates = self.finder.window - length + 1
        while step := min(covered, num_candidates - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        return (min_hashes & position_mask).astype(np.int64)

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) % self.blocks << 32 | hashes & _LOW_32_MASK).view(
            np.int64
        )


def _sort_deterministically(rows: pa.Table) -> pa.Table:
    """Sort rows so that a retried task, which may receive them in another order, produces the same counts and indices."""
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _select_representatives(content_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the index of the representative that is searched in place of each excerpt.

    Identical excerpts fall into three classes: the first occurrence, other occurrences in the first
    document, and occurrences in later documents. Each class has one representative.
    """
    order = np.lexsort((doc_ids, content_ids))
    first_indices = run_start_indices(content_ids[order])
    doc_ids = doc_ids[order]
    representatives = np.empty_like(order)
    representatives[order] = order[
        run_start_indices(
            first_indices,
            first_indices == np.arange(len(order)),
            doc_ids == doc_ids[first_indices],
        )
    ]
    return representatives


def _propagate_repeats(repeats: Spans, representatives: np.ndarray) -> Spans:
    """Return one span per excerpt whose representative has repeats. These all contain the anchor, so they merge into one."""
    starts = np.full(len(representatives), np.iinfo(np.int64).max)
    ends = np.zeros(len(representatives), np.int64)
    np.minimum.at(starts, repeats.owners, repeats.starts)
    np.maximum.at(ends, repeats.owners, repeats.ends)
    matched = np.flatnonzero(ends[representatives])
    return Spans(
        matched, starts[representatives[matched]], ends[representatives[matched]]
    )


def _pack_messages(
    addresses: np.ndarray, sender: pa.Scalar, **columns: np.ndarray
) -> pa.Table:
    """Pack each run of records with the same address into one row of array columns."""
    bounds = run_bounds(addresses)
    headers = {
        "address": addresses[bounds[:-1]].astype(np.int32),
        "sender": pa.repeat(sender, len(bounds) - 1),
    }
    return pa.table(
        headers
        | {
            name: RaggedArray(values, bounds).to_lists()
            for name, values in columns.items()
        }
    )


def _unpack_column(messages: pa.Table, name: str) -> np.ndarray:
    return RaggedArray.from_lists(messages[name]).values
