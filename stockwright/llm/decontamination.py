"""Detect benchmark contamination in a corpus using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of word shingles tagged with their offsets, sorted by ascending
corpus frequency. A passage that matches the window can miss only a bounded number of shingles, so it
must contain one of the first few. These form the window's prefix, which for an exact match is just the
rarest shingle (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
Only prefixes are joined. Length and positional filters then prune the candidates, and the rest are
verified word by word.

The corpus is scanned twice and never shuffled. The benchmark stays distributed and can be any size:
only a fixed-size Bloom filter is broadcast, to drop shingles that cannot match before the join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import named_exprs
from stockwright.llm.arrays import (
    RaggedArray,
    RollingHash,
    gather_slices,
    build_struct_lists,
)
from stockwright.llm.texts import (
    Columns,
    Words,
    passthrough_columns,
    quoted_column,
    lower_ascii,
    map_texts,
    split_batches,
    shingles,
)
from stockwright.operators.joins import lookup_join, pair_join
from stockwright.sources.workspace import materialize

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

# The Bloom filter has 2^20 64-bit cells (8 MB). Each token sets three bits in one cell, selected using these shifts.
_FILTER_CELLS = 1 << 20
_FILTER_SHIFTS = (32, 40, 48)

_PROBES_SCHEMA = "n_words BIGINT, probes ARRAY<STRUCT<token: BIGINT, position: BIGINT, lead: BIGINT, context: STRING>>"
_RESULT_SCHEMA = "n_words BIGINT, n_hit BIGINT, hit_words ARRAY<BIGINT>, item_ids ARRAY<STRING>, contaminated BOOLEAN"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    *,
    tolerance: int = 0,
    shingle: int = 3,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Find the words in each document that are covered by a match with a benchmark window.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A window is ``window`` consecutive words of an item, or
    the whole item if it is shorter. Matching ignores ASCII case and ASCII punctuation. A match may differ in up to
    ``tolerance`` words, capped so that at least one of the window's shingles stays intact.

    Each output row has the ``keep`` columns, ``n_words``, ``n_hit``, the matched positions ``hit_words``, the sorted
    ``item_ids`` as strings, and ``contaminated``: true if at least one word and ``min_percent`` percent of words match.

    Null and empty texts have no words, and long texts are not truncated. Rows are evaluated independently, so null
    ids and duplicate rows are allowed. Item ids are deduplicated; an item with a null id still matches but is not
    listed. An output column replaces a ``keep`` column of the same name. An empty benchmark produces no matches.
    """
    if min(window, shingle) < 1 or tolerance < 0:
        raise ValueError(
            "window and shingle must be positive, and tolerance must not be negative"
        )
    shingle = min(shingle, window)
    windows = materialize(_build_item_windows(benchmark, window, shingle))
    # An item with fewer than `shingle` words produces a shingle of its own length.
    shingle_sizes = windows.selectExpr(
        f"collect_set(least(size(words), {shingle}))"
    ).first()[0]
    tokens = windows.selectExpr("window_id", "posexplode(tokens) AS (offset, token)")
    counts = _count_corpus_tokens(
        docs.select(quoted_column(text_col).cast("string").alias("text")),
        _build_bloom_filter(tokens, shingle_sizes),
    )
    prefixes = materialize(
        _select_prefix_tokens(windows, tokens.distinct(), counts, shingle, tolerance)
    )

    passthrough, schema = passthrough_columns(docs, keep, _RESULT_SCHEMA)
    input_df = docs.select(quoted_column(text_col).alias("text"), *passthrough)
    probe_fn = partial(
        _build_probes,
        sieve=_build_bloom_filter(prefixes, shingle_sizes),
        window=window,
        shingle=shingle,
    )
    doc_probes = map_texts(
        input_df, F.col("text"), probe_fn, _PROBES_SCHEMA, input_df.columns[1:]
    )
    doc_probes = materialize(
        doc_probes.withColumn("row", F.monotonically_increasing_id())
    )

    items = windows.select("window_id", "item_id")
    hits = pair_join(
        materialize(_find_occurrences(doc_probes, prefixes)),
        items,
        ["window_id"],
        "row",
        "item_id",
    )
    hits_per_row = hits.groupBy("row").agg(
        *named_exprs(
            hit_words="sort_array(array_distinct(flatten(collect_set(sequence(start, start + length - 1)))))",
            item_ids="sort_array(collect_set(item_id))",
        )
    )
    result_df = (
        doc_probes.drop("probes")
        .join(hits_per_row, "row", "left")
        .selectExpr(
            *input_df.columns[1:],
            "n_words",
            "bigint(coalesce(array_size(hit_words), 0)) AS n_hit",
            "coalesce(hit_words, array())",
            "coalesce(item_ids, array())",
            f"n_hit > 0 AND 100 * n_hit >= {min_percent:d} * n_words",
        )
    )
    return result_df.toDF(*schema.names)


@dataclass(frozen=True)
class _BloomFilter:
    """A broadcast Bloom filter over tokens (shingle hashes), with rare false positives and no false negatives."""

    cells: Broadcast
    sizes: Sequence[int]

    def passing(self, words: Words) -> np.ndarray:
        """Return the text index, first word index, size and token of each shingle that passes, sorted by text index."""
        sequences = words.fingerprints()
        rolling_hash = RollingHash(sequences.values)
        matches = [np.zeros((4, 0), np.int64)]
        for size in self.sizes:
            tokens = rolling_hash.sliding(size).view(np.int64)
            cells = self.cells.value[tokens & _FILTER_CELLS - 1]
            word_idx = np.flatnonzero(cells)
            for shift in _FILTER_SHIFTS:
                word_idx = word_idx[
                    cells[word_idx] >> (tokens[word_idx] >> shift & 63) & 1 == 1
                ]
            text_idx = sequences.owners_at(word_idx)
            candidates = np.stack(
                [text_idx, word_idx, np.full(len(word_idx), size), tokens[word_idx]]
            )
            matches.append(candidates[:, word_idx + size <= words.bounds[text_idx + 1]])
        matches = np.hstack(matches)
        return matches[:, np.argsort(matches[0])]


def _build_bloom_filter(
    tokens: DataFrame, shingle_sizes: Sequence[int]
) -> _BloomFilter:
    """Build the Bloom filter in Spark and broadcast it. At most one row per cell is collected to the driver."""
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(token, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    cell_bits = (
        tokens.groupBy(*named_exprs(cell=f"token & {_FILTER_CELLS - 1}"))
        .agg(*named_exprs(bits=f"bit_or({bits})"))
        .toArrow()
    )
    cells = np.zeros(_FILTER_CELLS, np.int64)
    cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return _BloomFilter(
        tokens.sparkSession.sparkContext.broadcast(cells), shingle_sizes
    )


def _words(texts: RaggedArray) -> Words:
    return Words.split(lower_ascii(texts), _WORD_BYTES)


def _extract_words(lowercase_col: str) -> Column:
    return F.regexp_extract_all(lowercase_col, F.lit(_WORD_PATTERN), 0)


def _build_item_windows(benchmark: DataFrame, window: int, shingle: int) -> DataFrame:
    """Explode benchmark items into sliding windows, each with its ``words`` and shingle ``tokens``."""

    def tokenize_batch(texts: RaggedArray) -> Columns:
        words = _words(texts)
        tokens = shingles(words.fingerprints(), shingle)
        signed_tokens = RaggedArray(tokens.values.view(np.int64), tokens.bounds)
        return {
            "lowered": words.texts.to_binary().view(pa.string()),
            "tokens": signed_tokens.to_lists(),
        }

    items = map_texts(
        benchmark,
        F.col("text"),
        tokenize_batch,
        "lowered STRING, tokens ARRAY<BIGINT>",
        ["item_id"],
    )
    slice_expr = f"struct(slice(words, first, {window}) AS words, slice(tokens, first, {window - shingle + 1}) AS tokens)"
    windows_expr = f"transform(sequence(1, greatest(1, size(words) - {window - 1})), first -> {slice_expr})"
    return (
        items.filter("size(tokens) > 0")
        .withColumn("words", _extract_words("lowered"))
        .selectExpr("string(item_id) AS item_id", f"inline({windows_expr})")
        .withColumn("window_id", F.expr("unhex(md5(array_join(words, ' ')))"))
    )


def _count_corpus_tokens(texts: DataFrame, sieve: _BloomFilter) -> DataFrame:
    """Compute the corpus frequency of each token that passes the Bloom filter."""

    def count_tokens(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(record_batches):
            *_, tokens = sieve.passing(_words(RaggedArray.from_bytes(batch["text"])))
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "uses"]
            )

    return (
        texts.mapInArrow(count_tokens, "token BIGINT, uses BIGINT")
        .groupBy("token")
        .agg(*named_exprs(uses="sum(uses)"))
    )


def _select_prefix_tokens(
    windows: DataFrame,
    tokens: DataFrame,
    counts: DataFrame,
    shingle: int,
    tolerance: int,
) -> DataFrame:
    """Select the rarest tokens of each distinct window, one more than the allowed word mismatches can invalidate."""
    tokens_with_counts = lookup_join(tokens, counts, ["token"], spread_by="window_id")
    sorted_tokens = tokens_with_counts.groupBy("window_id").agg(
        *named_exprs(
            by_rarity="sort_array(collect_list(struct(coalesce(uses, 0) AS uses, token, offset)))"
        )
    )
    return (
        sorted_tokens.join(windows.select("window_id", "words").distinct(), "window_id")
        .withColumn(
            "tolerated",
            F.expr(f"int(least({tolerance}, (size(by_rarity) - 1) DIV {shingle}))"),
        )
        .selectExpr(
            "window_id",
            "words",
            "tolerated",
            f"inline(slice(by_rarity, 1, tolerated * {shingle} + 1))",
        )
    )


def _build_probes(
    texts: RaggedArray, sieve: _BloomFilter, window: int, shingle: int
) -> Columns:
    """Build a join probe for each shingle that may be in a prefix, with the surrounding words a window could cover."""
    words = _words(texts)
    text_idx, word_idx, sizes, tokens = sieve.passing(words)
    margin = np.where(sizes == shingle, window - shingle, 0)
    starts = np.maximum(word_idx - margin, words.bounds[text_idx])
    ends = np.minimum(word_idx + sizes + margin, words.bounds[text_idx + 1])
    contexts = (
        gather_slices(words.texts.values, words.starts[starts], words.ends[ends - 1])
        .to_binary()
        .view(pa.string())
    )
    positions = word_idx - words.bounds[text_idx]
    probes = build_struct_lists(
        text_idx,
        len(texts),
        token=tokens,
        position=positions,
        lead=word_idx - starts,
        context=contexts,
    )
    return {"n_words": np.diff(words.bounds), "probes": probes}


def _find_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join probes to prefixes, apply the length and positional filters, and verify the candidates word by word."""
    probes = doc_probes.selectExpr("row", "n_words", "inline(probes)").withColumn(
        "context", _extract_words("context")
    )
    matches_expr = "zip_with(words, slice(context, int(lead - offset + 1), length), (wanted, found) -> wanted = found)"
    return (
        pair_join(probes, prefixes, ["token"], "row", "window_id")
        .withColumns({"start": F.expr("position - offset"), "length": F.size("words")})
        .filter("length <= n_words AND start >= 0 AND start + length <= n_words")
        .filter(
            f"if(offset <= lead, size(array_remove({matches_expr}, true)) <= tolerated, false)"
        )
        .select("row", "window_id", "start", "length")
    )
