"""Utilities for processing DataFrame text columns as arrays of bytes, words or code points."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stockwright.functions.columns import quoted
from stockwright.llm.arrays import (
    RaggedArray,
    RollingHash,
    batches,
    lengths_to_bounds,
    mix64,
    concat_ranges,
)

Columns = Mapping[str, np.ndarray | pa.Array]

# Lookup table by byte value: True for everything except ASCII whitespace.
NOT_BLANK = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])

_CHUNK_BYTES = 1 << 20
# Assumed per-row overhead on top of the text, which caps the number of rows in a chunk.
_ROW_BYTES = 512
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def quoted_column(name: str) -> Column:
    """Return the named column, quoting the name so that special characters are safe."""
    return F.col(quoted(name))


def sanitize_utf8(name: str) -> Column:
    """Cast a column to string and replace invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(quoted_column(name).cast("string"))


def passthrough_columns(
    docs: DataFrame, keep: Sequence[str], added_ddl: str
) -> tuple[list[Column], StructType]:
    """Return the ``keep`` columns under positional aliases, and their schema followed by the ``added_ddl`` fields.

    As in ``withColumn``, an added column replaces a passthrough column of the same name.
    """
    added_schema = StructType.fromDDL(added_ddl)
    keep_schema = docs.select(
        *[
            quoted_column(name)
            for name in keep
            if name.lower() not in added_schema.names
        ]
    ).schema
    aliased_cols = [
        quoted_column(name).alias(f"carried_{i}")
        for i, name in enumerate(keep_schema.names)
    ]
    return aliased_cols, StructType(
        [
            *[StructField(field.name, field.dataType) for field in keep_schema],
            *added_schema,
        ]
    )


def map_texts(
    docs: DataFrame,
    text: Column,
    func: Callable[[RaggedArray], Columns],
    added_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns plus the ``added_ddl`` columns, which ``func`` computes from the text bytes."""
    passthrough_cols, schema = passthrough_columns(docs, keep, added_ddl)

    def map_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(record_batches):
            result = func(RaggedArray.from_bytes(chunk["text"]))
            added_cols = [
                result[name] for name in schema.names[chunk.num_columns - 1 :]
            ]
            yield pa.record_batch([*chunk.columns[1:], *added_cols], schema.names)

    return docs.select(text.cast("string").alias("text"), *passthrough_cols).mapInArrow(
        map_batches, schema
    )


def split_batches(
    record_batches: Iterable[pa.RecordBatch],
    text_cols: Sequence[str] = ("text",),
    size: int = _CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches at row boundaries into chunks with about ``size`` bytes in ``text_cols``."""
    for batch in record_batches:
        lengths = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in text_cols
        )
        for row_slice in batches(lengths + _ROW_BYTES, size):
            yield batch[row_slice]


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    """Lowercase the ASCII letters A to Z, leaving other bytes unchanged."""
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return RaggedArray(
        texts.values + is_upper.view(np.uint8) * np.uint8(32), texts.bounds
    )


def decode_code_points(texts: RaggedArray) -> RaggedArray:
    """Decode valid UTF-8 texts into sequences of code points."""
    code_points = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return RaggedArray(
        code_points,
        texts.bounds
        - lengths_to_bounds(texts.count(is_continuation_byte(texts.values))),
    )


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes, i.e. those that do not start a character."""
    return data & 0xC0 == 0x80


def classify_code_points(
    code_points: np.ndarray, classify: Callable[[str], int], dtype: type = np.uint8
) -> np.ndarray:
    """Apply ``classify`` to each code point, calling it only once per distinct character."""
    is_present = np.bincount(code_points) > 0
    lookup = np.zeros(len(is_present), dtype)
    lookup[is_present] = [
        classify(chr(code_point)) for code_point in np.flatnonzero(is_present).tolist()
    ]
    return lookup.take(code_points)


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts. Text ``i`` contains the words ``bounds[i]:bounds[i + 1]``."""

    texts: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def find(cls, texts: RaggedArray, in_word: np.ndarray) -> Words:
        """Find the maximal runs of symbols within each text where ``in_word`` is True."""
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
        return cls(
            texts, starts, inclusive_ends + 1, np.searchsorted(starts, texts.bounds)
        )

    @classmethod
    def split(cls, texts: RaggedArray, is_word_byte: np.ndarray = NOT_BLANK) -> Words:
        """Split UTF-8 texts into words, using a lookup table that marks the byte values that belong to a word."""
        return cls.find(texts, is_word_byte.take(texts.values))

    def fingerprints(self) -> RaggedArray:
        """Return the 64-bit word fingerprints of each UTF-8 text."""
        padded = np.concatenate([self.texts.values, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        hashes = np.empty(len(self.starts), np.uint64)
        for word_slice in batches(self.ends - self.starts, 1 << 18):
            hashes[word_slice] = _hash_words(
                uint64_windows, self.starts[word_slice], self.ends[word_slice]
            )
        return RaggedArray(hashes, self.bounds)


def shingles(sequences: RaggedArray, size: int) -> RaggedArray:
    """Hash each sequence's shingles of ``size`` symbols, in order. A shorter, non-empty sequence is one shingle."""
    sizes = np.minimum(sequences.lengths, size)
    counts = np.where(sizes > 0, sequences.lengths - sizes + 1, 0)
    starts = concat_ranges(sequences.bounds[:-1], counts)
    return RaggedArray(
        RollingHash(sequences.values).between(
            starts, starts + np.repeat(sizes, counts)
        ),
        lengths_to_bounds(counts),
    )


def _hash_words(
    uint64_windows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte lanes, each mixed with its offset from the word's end."""
    lane_counts = (ends - starts + 7) >> 3
    lane_bounds = lengths_to_bounds(lane_counts)
    word_idx = np.repeat(np.arange(len(lane_counts)), lane_counts)
    positions = (starts - 8 * lane_bounds[:-1])[word_idx] + 8 * np.arange(len(word_idx))
    remaining = ends[word_idx] - positions
    lane_hashes = mix64(
        mix64(uint64_windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        + remaining.view(np.uint64)
    )
    return np.diff(lane_hashes.cumsum()[lane_bounds[1:] - 1], prepend=np.uint64(0))
