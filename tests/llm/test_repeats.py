"""Test repeated-passage and copied-byte removal against brute force, along with their underlying indexes."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockwright.llm.arrays import RaggedArray, RollingHash
from stockwright.llm.copied_bytes import _DuplicateBytesFinder, remove_copied_bytes
from stockwright.llm.excerpts import _DedupStages
from stockwright.llm.repeated_passages import SuffixTree, remove_repeated_passages
from stockwright.llm.run_length_index import RunLengthIndex, build_suffix_array
from tests.llm.corpus import (
    split_on_whitespace,
    copied_byte_positions,
    documents,
    make_overlapping_corpus,
    prose,
    repeated_word_positions,
    runs,
)
from tests.support import assert_same_rows, collect_by_key, physical_plan

OPERATORS = [remove_repeated_passages, remove_copied_bytes]
_SECTIONED = st.lists(
    st.tuples(st.integers(0, 2), st.text("ab\x00é", min_size=1, max_size=25)),
    min_size=1,
    max_size=8,
)


def assert_repeated_passages_removed(spark, rows, size, **options):
    expected = []
    for (doc_id, text), removed in zip(
        rows, repeated_word_positions([text for _, text in rows], size)
    ):
        words = split_on_whitespace(text)
        kept_words = [word for pos, word in enumerate(words) if pos not in removed]
        expected.append((doc_id, len(words), len(removed), runs(removed), kept_words))
    actual = remove_repeated_passages(documents(spark, rows), size, **options).collect()
    assert_same_rows(
        [
            (*row[:3], [*map(tuple, row.removed)], split_on_whitespace(row.kept_text))
            for row in actual
        ],
        expected,
    )


def assert_copied_bytes_removed(spark, rows, size, **options):
    expected = []
    for (doc_id, text), removed in zip(rows, copied_byte_positions(rows, size)):
        text_bytes = (text or "").encode()
        kept_bytes = bytes(
            byte for pos, byte in enumerate(text_bytes) if pos not in removed
        )
        expected.append(
            (doc_id, len(text_bytes), len(removed), runs(removed), kept_bytes)
        )
    actual = remove_copied_bytes(documents(spark, rows), size, **options).collect()
    assert_same_rows(
        [
            (*row[:3], [*map(tuple, row.removed)], bytes(row.kept_bytes))
            for row in actual
        ],
        expected,
    )


@pytest.mark.parametrize(
    "size, most, block",
    [(35, 4096, 1 << 20), (35, 12, 9000), (35, 1, 30000), (6, 5, 20000), (1, 9, 50000)],
)
def test_repeated_passage_removal_is_independent_of_suffix_partitioning(
    spark, size, most, block
):
    assert_repeated_passages_removed(
        spark,
        make_overlapping_corpus(size + most),
        size,
        subtree_size=most,
        block_bytes=block,
    )


@pytest.mark.parametrize(
    "size, most, block",
    [
        (50, 4096, 1 << 20),
        (50, 20, 9000),
        (50, 1, 30000),
        (9, 40, 20000),
        (1, 9, 50000),
    ],
)
def test_copied_byte_removal_is_independent_of_excerpt_grouping(
    spark, size, most, block
):
    assert_copied_bytes_removed(
        spark,
        make_overlapping_corpus(size + most),
        size,
        group_size=most,
        block_bytes=block,
    )


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    text_a, text_b = (" ".join(prose(random.Random(seed), 50)) for seed in (1, 2))
    rows = [
        (3, text_a),
        (3, text_a),
        (3, text_b),
        (None, text_b),
        (None, text_b),
        (None, None),
        (4, text_a[:200]),
    ]
    assert_repeated_passages_removed(spark, rows, 35)
    assert_copied_bytes_removed(spark, rows, 50)


def test_detects_repeat_at_end_of_long_text(spark):
    words = prose(random.Random(3), 200_000)
    tail = " ".join(words[-35:])
    docs = documents(
        spark, [(1, tail), (2, " ".join(words)), (3, " ".join(words[65_520:65_554]))]
    )
    passage_rows, byte_rows = (
        collect_by_key(operator(docs), "doc_id") for operator in OPERATORS
    )
    assert [passage_rows[doc_id].n_removed for doc_id in (1, 2, 3)] == [35, 35, 0]
    assert [byte_rows[doc_id].n_removed for doc_id in (1, 2, 3)] == [
        0,
        len(tail.encode()),
        byte_rows[3].n_bytes,
    ]


def test_anchor_counts_are_independent_of_row_order():
    texts = [" ".join(prose(random.Random(seed), 500)) for seed in range(100)]
    table = pa.table(
        {"doc_id": range(100), "text": texts, "block": np.zeros(100, np.int32)}
    )
    stages = _DedupStages(
        _DuplicateBytesFinder(50, whole_characters=False),
        blocks=1,
        group_size=4096,
        names=[],
    )
    assert stages.count_anchors(table).equals(stages.count_anchors(table[::-1]))


def test_kept_text_preserves_whitespace(spark):
    cleaned = collect_by_key(
        remove_repeated_passages(
            documents(spark, [(1, " A\n\nb c d\tE "), (2, "b  c d")]), 3
        ),
        "doc_id",
    )
    assert (cleaned[1].kept_text, cleaned[2].kept_text) == (" A\n\nE ", "")


def test_whole_characters_option_preserves_valid_utf8(spark):
    docs = documents(spark, [(1, "éshared partè"), (2, "<©shared parté>")])
    assert (
        bytes(collect_by_key(remove_copied_bytes(docs, 8), "doc_id")[2].kept_bytes)
        == b"<\xc2\xa9>"
    )
    assert (
        bytes(
            collect_by_key(
                remove_copied_bytes(docs, 8, whole_characters=True), "doc_id"
            )[2].kept_bytes
        )
        == b"<>"
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_empty_input_and_column_collisions(spark, operator):
    assert operator(documents(spark, [])).count() == 0
    docs = documents(spark, [(1, None)]).withColumns(
        {name: F.lit("mine") for name in ("block", "n_removed", "a.b")}
    )
    row = operator(docs, keep=["block", "n_removed", "a.b"]).first()
    assert (row["block"], row["a.b"], row["n_removed"]) == ("mine", "mine", 0)


@pytest.mark.parametrize("operator", OPERATORS)
def test_text_is_shuffled_once(spark, operator):
    cleaned = operator(
        documents(spark, make_overlapping_corpus(1, 10)), block_bytes=5000
    )
    cleaned.collect()
    assert (
        physical_plan(cleaned)
        .partition("== Initial Plan ==")[0]
        .count("Scan ExistingRDD")
        == 1
    )
    assert "ENSURE_REQUIREMENTS" not in physical_plan(cleaned)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=80))
def test_suffix_array(symbols):
    text = [*symbols, 0] * 2
    sections = np.repeat([0, 1], len(symbols) + 1)
    expected = sorted(
        range(len(text)), key=lambda start: (sections[start], text[start:])
    )
    assert build_suffix_array(np.array(text), sections).tolist() == expected


@settings(deadline=None, database=None, max_examples=300)
@given(_SECTIONED, _SECTIONED, st.integers(1, 6))
def test_matching_statistics(texts, patterns, min_length):
    def to_arrays(rows):
        return RaggedArray.from_bytes(pa.array([text for _, text in rows])), np.array(
            [section for section, _ in rows]
        )

    def longest_match(section, suffix):
        candidates = [
            b"",
            *[text.encode() for text_section, text in texts if text_section == section],
        ]
        return max(
            size
            for size in range(len(suffix) + 1)
            if any(suffix[:size] in text for text in candidates)
        )

    expected = [
        longest_match(section, text.encode()[i:])
        for section, text in patterns
        for i in range(len(text.encode()))
    ]
    index = RunLengthIndex(*to_arrays(sorted(texts)))
    assert index.matching_statistics(*to_arrays(patterns)).tolist() == expected
    for actual, length in zip(
        index.matching_statistics(*to_arrays(patterns), min_length),
        expected,
        strict=True,
    ):
        assert actual == length or (actual == 0 and length < min_length)


def test_rolling_hash_is_consistent_when_reusing_powers():
    symbols = np.random.default_rng(1).integers(256, size=500, dtype=np.uint8)
    full_hash = RollingHash(symbols)
    tail_hash = RollingHash(symbols[200:], longer=full_hash)
    assert (
        tail_hash.sliding(9).tolist()
        == full_hash.between(np.arange(200, 492), np.arange(209, 501)).tolist()
    )
    assert tail_hash.draws(9).tolist() == full_hash.draws(9)[200:].tolist()


def test_extra_duplicates_add_no_runs_to_index():
    text = " ".join(prose(random.Random(4), 20))
    small_index, large_index = (
        RunLengthIndex(RaggedArray.from_bytes(pa.array([text] * n)), np.zeros(n, int))
        for n in (2, 200)
    )
    assert large_index.runs == small_index.runs < len(text)


def test_suffix_tree_internal_nodes():
    text = b"mississippi"
    suffixes = np.array(
        [[*text[start:], *[-1 - start] * (start + 1)] for start in range(len(text))],
        np.int32,
    )
    tree = SuffixTree.build(suffixes, 1)
    nodes = {
        text[tree.leaves[first_leaf] :][:depth]: size
        for depth, first_leaf, size in zip(*tree[1:])
    }
    assert nodes == {b"i": 4, b"issi": 2, b"p": 2, b"s": 4, b"si": 2, b"ssi": 2}
