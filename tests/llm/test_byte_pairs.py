"""Test byte-level BPE against the reference regex and tiktoken."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockwright.llm.arrays import RaggedArray
from stockwright.llm.byte_pairs import Vocabulary, decode_tokens, encode_texts
from stockwright.llm.pretokenizer import Pretokenizer
from stockwright.llm.queries import load_corpus_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SPLIT_PATTERN,
    documents,
    make_overlapping_corpus,
)
from tests.support import assert_same_rows

_EDGE_CASE_TEXTS = st.lists(
    st.text("'''strevmld  \n\t\x1c\x85 　S7½!é字🙂́", max_size=30),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_corpus_vocabulary(spark)


@settings(deadline=None, database=None, max_examples=1000)
@given(_EDGE_CASE_TEXTS)
def test_pretokenizer_matches_regex(pretokenizer, texts):
    pieces = (
        pretokenizer.split(RaggedArray.from_bytes(pa.array(texts)))
        .to_binary()
        .to_pylist()
    )
    assert pieces == [
        piece.encode() for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


def test_encoding_matches_tiktoken_across_code_points(vocabulary, library):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"a{char}'s 1{char}1" for char in characters]
    token_ids = (
        vocabulary.encode(RaggedArray.from_bytes(pa.array(texts)))
        .to_lists()
        .to_pylist()
    )
    assert not [
        hex(ord(text[1]))
        for text, ids in zip(texts, token_ids)
        if ids != library.encode_ordinary(text)
    ]


def test_token_ids_offsets_and_round_trip(spark, vocabulary, library):
    long_piece = "".join(random.Random(1).choices("abcdeé字", k=30_000))
    rows = [
        *make_overlapping_corpus(1, 20),
        (None, "it's <|endoftext|>"),
        (1, long_piece),
        (1, long_piece),
    ]
    rows.append((2, "we'll go  " * 150_000))
    encoded = encode_texts(
        documents(spark, rows), vocabulary, round_trip=True, keep=["doc_id", "text"]
    )
    for row in encoded.collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        tokens = [
            row.decoded[start:end]
            for start, end in zip(row.offsets, [*row.offsets[1:], None])
        ]
        assert tokens == library.decode_tokens_bytes(row.token_ids)
    decoded = [
        (row.doc_id, row.decoded.decode())
        for row in decode_tokens(encoded, vocabulary).collect()
    ]
    assert_same_rows(decoded, [(doc_id, text or "") for doc_id, text in rows])


def test_handles_empty_input_invalid_utf8_and_column_collisions(spark, vocabulary):
    assert encode_texts(documents(spark, []), vocabulary).count() == 0
    assert (
        encode_texts(documents(spark, enumerate(EDGE_CASE_TEXTS[:2])), vocabulary)
        .first()
        .token_ids
        == []
    )
    # This text is deliberately invalid UTF-8.
    docs = spark.range(1).select(
        F.lit(b"a\xffb").cast("string").alias("text"), F.lit("mine").alias("decoded")
    )
    assert (
        encode_texts(docs, vocabulary, round_trip=True, keep=["decoded"])
        .first()
        .decoded.decode()
        == "a�b"
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="single byte"):
        Vocabulary([b"a", b"b"])
