"""Test language profiles against their definition, and predictions on held-out texts in synthetic languages."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockwright.llm.arrays import RaggedArray
from stockwright.llm.language import NgramVectorizer, fit_languages, identify_languages
from tests.llm.corpus import documents, windows
from tests.support import assert_same_rows, collect_by_key

# The first two languages share an alphabet and differ only in letter order.
SYLLABLES = {
    "north": ["kat", "rin", "sol"],
    "south": ["tak", "nir", "los"],
    "east": ["山", "水風", "火"],
}


def random_text(rng: random.Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(list(rows), "lang STRING, text STRING")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (language, random_text(rng, language, 40))
        for language in ["north"] * 60 + ["south", "east"] * 5
    ]
    return fit_languages(
        make_labelled_df(
            spark, [*rows, (None, "unlabelled"), ("mute", None), ("mute", "123")]
        )
    )


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    vectorizer = NgramVectorizer(dimensions=256)
    text = "".join(random.Random(2).choices("abcdefghijklmé字", k=3000))
    alphabet = sorted({*text, " "})
    vectors = 1 - 2 * np.unpackbits(
        vectorizer.letter_vectors(np.array([*map(ord, alphabet)])), axis=1
    ).astype(int)

    def encode_ngram(gram: tuple) -> np.ndarray:
        return np.prod(
            [
                np.roll(vectors[alphabet.index(char)], 8 * pos)
                for pos, char in enumerate(gram)
            ],
            axis=0,
        )

    def compute_profile(letters: str) -> np.ndarray:
        return sum(map(encode_ngram, windows(letters, 3)))

    profiles = vectorizer.profiles(
        RaggedArray.from_bytes(pa.array([text, "42", " AB, 7 É!"])), np.arange(3)
    )
    assert np.array_equal(
        profiles,
        [compute_profile(f"  {text}"), np.zeros(256), compute_profile("  ab é ")],
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rng = random.Random(3)
    docs = make_labelled_df(
        spark,
        [
            (language, random_text(rng, language, 5).upper())
            for language in [*SYLLABLES] * 100
        ],
    )
    predictions = identify_languages(docs, model, keep=["lang"]).collect()
    assert model.languages == sorted(SYLLABLES)
    assert all(row.lang_pred == row.lang and 0 < row.score <= 1 for row in predictions)


def test_handles_edge_cases_long_texts_and_column_collisions(spark, model):
    rng = random.Random(4)
    long_text = (
        f"{random_text(rng, 'north', 60_000)} {random_text(rng, 'south', 140_000)}"
    )
    docs = documents(
        spark, [(None, None), (1, ""), (2, "12 !? 🙂"), (3, "山"), (4, long_text)]
    )
    rows_by_id = collect_by_key(
        identify_languages(
            docs.withColumn("score", F.lit("x")), model, keep=["doc_id", "score"]
        ),
        "doc_id",
    )
    assert [rows_by_id[doc_id][1:] for doc_id in (None, 1, 2)] == [("und", 0)] * 3
    assert (rows_by_id[3].lang_pred, rows_by_id[4].lang_pred) == ("east", "south")
    assert identify_languages(documents(spark, []), model).count() == 0


def test_handles_ties_duplicate_rows_and_empty_model(spark):
    docs = documents(spark, [(1, "same"), (1, "same")])
    tied_model, empty_model = (
        fit_languages(make_labelled_df(spark, rows))
        for rows in ([("b", "same"), ("a", "same")], [])
    )
    assert_same_rows(
        identify_languages(docs, tied_model).collect(), [(1, "a", 1.0)] * 2
    )
    assert_same_rows(
        identify_languages(docs, empty_model).collect(), [(1, "und", 0.0)] * 2
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 "):
        fit_languages(
            make_labelled_df(spark, [("a", "x"), ("b", "y")]), max_languages=1
        )
