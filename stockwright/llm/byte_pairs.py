"""Byte-level BPE encoding and decoding with a given ranked vocabulary.

The ``pretokenizer`` splits texts into pieces. Within a piece, the adjacent pair that forms the lowest-ranked
token is merged repeatedly until no pair forms a token. Most pieces repeat, so each task encodes a distinct
piece once and caches the result. No shuffle is required.
"""

from __future__ import annotations

import heapq
from base64 import b64decode
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stockwright.llm.arrays import RaggedArray, lengths_to_bounds, run_bounds
from stockwright.llm.pretokenizer import Pretokenizer
from stockwright.llm.texts import (
    Columns,
    passthrough_columns,
    quoted_column,
    map_texts,
    sanitize_utf8,
)
from stockwright.sources.files import Folder

_PIECE_CACHE_SIZE = 300_000
# Longer pieces are merged individually with a heap, because the vectorized path needs one pass per merge.
_MAX_VECTORIZED_PIECE_BYTES = 48
_NO_TOKEN = (1 << 31) - 1
_DECODE_BATCH_SIZE = 256


class Vocabulary:
    """A BPE vocabulary built from tokens in rank order. A token's rank is also its id."""

    def __init__(self, tokens: Sequence[bytes]):
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each single byte"
            )
        self._tokens = pa.array(tokens, pa.large_binary())
        self._sizes = np.array([len(token) for token in tokens])
        self._byte_ids = np.array([self._ranks[bytes([byte])] for byte in range(256)])
        pairs = {
            self._ranks[token[:split]] << 32 | self._ranks[token[split:]]: rank
            for token, rank in self._ranks.items()
            for split in range(1, len(token))
            if token[:split] in self._ranks and token[split:] in self._ranks
        }
        self._pairs = pd.Index(list(pairs), "int64")
        self._pair_ranks = np.array([*pairs.values(), _NO_TOKEN])
        self._pretokenizer = Pretokenizer()
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode valid UTF-8 texts as token ids."""
        pieces = self._pretokenizer.split(texts)
        dict_array = pieces.to_binary().dictionary_encode()
        packed = RaggedArray.from_bytes(
            self._packed_ids(dict_array.dictionary.to_pylist()).take(dict_array.indices)
        )
        ids = packed.values.view(np.int32)
        return RaggedArray(
            ids,
            packed.bounds[np.searchsorted(pieces.bounds, texts.bounds)] // ids.itemsize,
        )

    def offsets(self, ids: RaggedArray) -> RaggedArray:
        """Return the starting byte offset of each token within its text."""
        starts = lengths_to_bounds(self._sizes[ids.values])
        return RaggedArray(
            (starts[:-1] - np.repeat(starts[ids.bounds[:-1]], ids.lengths)).astype(
                np.int32
            ),
            ids.bounds,
        )

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode sequences of token ids to bytes. Unknown ids raise an error."""
        tokens = RaggedArray.from_bytes(self._tokens.take(ids.values))
        return RaggedArray(tokens.values, tokens.bounds[ids.bounds])

    def _packed_ids(self, pieces: list[bytes]) -> pa.Array:
        """Return each piece's int32 token ids packed as bytes, encoding any pieces not yet cached."""
        cache = self._cache
        if len(cache) > _PIECE_CACHE_SIZE:
            cache.clear()
        short_pieces = []
        for piece in [piece for piece in pieces if piece not in cache]:
            if piece in self._ranks:
                cache[piece] = np.int32(self._ranks[piece]).tobytes()
            elif len(piece) > _MAX_VECTORIZED_PIECE_BYTES:
                cache[piece] = np.array(self._merge_long(piece), np.int32).tobytes()
            else:
                short_pieces.append(piece)
        if short_pieces:
            ids = self._merge_in_step(RaggedArray.from_bytes(pa.array(short_pieces)))
            packed = RaggedArray(
                ids.values.view(np.uint8), ids.bounds * ids.values.itemsize
            )
            cache.update(zip(short_pieces, packed.to_binary().to_pylist()))
        return pa.array([cache[piece] for piece in pieces], pa.large_binary())

    def _merge_in_step(self, pieces: RaggedArray) -> RaggedArray:
        """Apply BPE merges in vectorized passes. Each pass merges the leftmost lowest-ranked pair of every piece."""
        ids = self._byte_ids[pieces.values]
        piece_idx = pieces.owners
        finished = []
        while len(ids):
            bounds = run_bounds(piece_idx)
            ranks = self._pair_ranks[
                self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))
            ]
            ranks[bounds[1:] - 1] = _NO_TOKEN
            min_ranks, positions = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), bounds[:-1]),
                1 << 32,
            )
            can_merge = min_ranks != _NO_TOKEN
            is_active = np.repeat(can_merge, np.diff(bounds))
            finished.append(np.stack([piece_idx[~is_active], ids[~is_active]]))
            ids[positions[can_merge]], is_active[positions[can_merge] + 1] = (
                min_ranks[can_merge],
                False,
            )
            ids = ids[is_active]
            piece_idx = piece_idx[is_active]
        piece_idx, ids = np.hstack(finished)
        return RaggedArray(
            ids[np.argsort(piece_idx, kind="stable")].astype(np.int32),
            lengths_to_bounds(np.bincount(piece_idx)),
        )

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one piece in ``O(n log n)``, using a linked list of tokens and a heap of candidate pairs."""
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap = []

        def push_candidate(middle: int) -> None:
            if middle in start_by_end and middle in end_by_start:
                start = start_by_end[middle]
                end = end_by_start[middle]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, middle, end))

        for middle in range(1, len(piece)):
            push_candidate(middle)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self._ranks[piece[start:end]] for start, end in end_by_start.items()]


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a rank file from any file system Spark can access. Each line holds a base64-encoded token and its rank."""
    directory, _, filename = str(path).rpartition("/")
    lines = [
        line.split()
        for line in Folder(spark, directory or ".").read_text(filename).splitlines()
        if line
    ]
    tokens = {int(rank): b64decode(token) for token, rank in lines}
    if tokens.keys() != set(range(len(lines))):
        raise ValueError(f"the ranks in {path} do not count up from 0")
    return Vocabulary([tokens[rank] for rank in range(len(tokens))])


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    round_trip: bool = False,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row, returning its ``keep`` columns, ``token_ids`` and the tokens' starting byte ``offsets``.

    With ``round_trip``, the same task also decodes the ids into ``decoded``. There are no special tokens. Null or
    empty texts produce no tokens, long texts are not truncated, and invalid UTF-8 is replaced with U+FFFD.
    Rows are encoded independently, so null ids and duplicate rows are allowed. An output column replaces a
    ``keep`` column of the same name.
    """

    def encode_batch(texts: RaggedArray) -> Columns:
        ids = vocabulary.encode(texts)
        encoded = {
            "token_ids": ids.to_lists(),
            "offsets": vocabulary.offsets(ids).to_lists(),
        }
        return encoded | (
            {"decoded": vocabulary.decode(ids).to_binary()} if round_trip else {}
        )

    result_schema = "token_ids ARRAY<INT>, offsets ARRAY<INT>" + (
        ", decoded BINARY" if round_trip else ""
    )
    return map_texts(docs, sanitize_utf8(text_col), encode_batch, result_schema, keep)


def decode_tokens(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_col: str = "token_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and ``decoded`` bytes (empty for a null list). Unknown ids raise an error."""
    passthrough, schema = passthrough_columns(df, keep, "decoded BINARY")

    def decode_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                ids, *other_cols = batch.slice(start, _DECODE_BATCH_SIZE).columns
                yield pa.record_batch(
                    [
                        *other_cols,
                        vocabulary.decode(RaggedArray.from_lists(ids)).to_binary(),
                    ],
                    schema.names,
                )

    return df.select(
        quoted_column(ids_col).cast("array<int>").alias("ids"), *passthrough
    ).mapInArrow(decode_partition, schema)
