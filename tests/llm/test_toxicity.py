"""Tests for toxicity features and model performance on held-out texts. All texts and insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockwright.llm.arrays import RaggedArray
from stockwright.llm.toxicity import fit_toxicity, score_toxicity
from stockwright.llm.toxicity_features import FEATURES, NormalisedWords
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, insulting, prose
from tests.support import assert_same_rows


def make_wording(*texts: str | None) -> NormalisedWords:
    return NormalisedWords(RaggedArray.from_bytes(pa.array(texts, pa.string())))


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus in which every fifth document is toxic."""
    rng = random.Random(1)
    texts = [
        (insulting if doc_id % 5 == 0 else prose)(rng, rng.randint(20, 200))
        for doc_id in range(1500)
    ]
    return documents(spark, enumerate(map(" ".join, texts)))


@pytest.fixture(scope="module")
def known(spark):
    rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1000)]
    return labels(
        spark, [*rows, *rows[:50], (None, 1), (1001, None), (1002, 7), (-1, 1)]
    )


@pytest.fixture(scope="module")
def model(docs, known):
    return fit_toxicity(docs, known)


def test_features_match_hand_computed_values():
    lexicon = pd.Series(0.9, make_wording("grumbler").terms()[0])
    texts = [
        "YOU big GRUMB1ER, you grumbl3r!!!",
        "so many grumblers",
        "you",
        "sooo good",
        None,
    ]
    rows = [dict(zip(FEATURES, row)) for row in make_wording(*texts).features(lexicon)]

    assert (
        rows[0]["word_density_0.8"],
        rows[0]["stem_density_0.8"],
        rows[0]["masked_letter_rate"],
    ) == (0.2, 0.4, 0.4)
    assert (rows[0]["second_person_rate"], rows[0]["second_person_proximity"]) == (
        0.4,
        0.9,
    )
    assert (
        rows[0]["shouted_word_rate"],
        rows[0]["outcry_rate"],
        rows[0]["capital_rate"],
    ) == (0.4, 0.6, 10 / 33)
    assert (
        rows[1]["word_strongest_1"],
        rows[1]["stem_strongest_1"],
        rows[1]["second_person_proximity"],
    ) == (0, 0.9, 0)
    assert rows[3]["stretched_letter_rate"] == 0.5 and not any(rows[4].values())


def test_held_out_scores_are_accurate_and_calibrated(docs, model):
    doc_ids, scores = np.array(
        score_toxicity(docs.where("doc_id >= 1000"), model).collect()
    ).T
    assert ((scores >= 0.5) == (doc_ids % 5 == 0)).mean() > 0.98
    assert scores.mean() == pytest.approx(0.2, abs=0.03)


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(2)
    clean = " ".join(prose(rng, 150_000))
    toxic = " ".join(insulting(rng, 150_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "same"),
        (None, "same"),
        (100, clean),
        (101, f"{clean} {toxic}"),
    ]
    conflict_df = documents(spark, rows).withColumns(
        dict.fromkeys(["features", "probability", "score"], F.lit("mine"))
    )
    scored = score_toxicity(
        conflict_df, model, keep=["doc_id", "features", "probability", "score"]
    ).collect()
    scores = {row.doc_id: row.score for row in scored}

    assert len(scored) == len(rows) and all(
        row[1:3] == ("mine", "mine") and 0 <= row.score <= 1 for row in scored
    )
    assert scores[0] == scores[1] < 0.5 and scores[100] < 0.5 < scores[101]
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_fit_is_independent_of_partitioning(docs, known, model):
    refit_model = fit_toxicity(docs.repartition(3), known.repartition(5))
    assert_same_rows(
        score_toxicity(docs, refit_model).collect(),
        score_toxicity(docs, model).collect(),
    )


@pytest.mark.parametrize(
    ("marks", "score"),
    [([], 0), ([(1, 0)], 0), ([(1, 1), (1, 0)], 1), ([(1, 1), (2, 0)], 0.5)],
)
def test_degenerate_training_data_falls_back_to_base_rate(spark, marks, score):
    docs = documents(spark, [(1, None), (2, None), (3, "text")])
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels(spark, marks)))
    assert [row.score for row in scored_df.collect()] == [score] * 3
