"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon behind the features is learned from the labels, so it supports whatever languages they cover.
Training features use out-of-fold lexicons to prevent target leakage; otherwise the trees would overfit to
rare words that only identify one example. One fold is also held out from tree training for calibration.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.llm.arrays import RaggedArray, flag_run_starts
from stockwright.llm.minhash import build_shingle_sets, compute_signatures
from stockwright.llm.texts import (
    Columns,
    passthrough_columns,
    quoted_column,
    map_texts,
    split_batches,
    sanitize_utf8,
)
from stockwright.llm.toxicity_features import NormalisedWords
from stockwright.sources.workspace import materialize

_FOLDS = 5
_CALIBRATION_FOLD = 0
# During calibration, the total weight of the training set is capped at this many held-out examples.
# This stabilises the curve when the holdout set is small and has little effect when it is large.
_PRIOR_EXAMPLES = 100
_MIN_TERM_STRENGTH = 0.2
# Z-score for the Wilson lower bound of a term's toxic rate.
_WILSON_Z = 2.0
_COUNT_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of term strengths and a pipeline of boosted trees followed by calibration.

    If the training data has only one class, ``scorer`` is None and every text scores ``base_rate``.
    """

    lexicon: pd.Series
    scorer: PipelineModel | None
    base_rate: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 40_000,
    lexicon_size: int = 1000,
    trees: int = 20,
    depth: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 1 or 0 in ``labels``.

    At most ``max_examples`` labels are sampled by id hash, and near-duplicate texts are deduplicated.
    Null labels and labels with a null or unknown id are ignored; an id with both labels is treated as toxic.
    If there are no examples, every text scores 0.
    """
    valid_labels = labels.select(
        quoted_column(id_col).alias("id"),
        quoted_column(label_col).cast("int").alias("label"),
    )
    valid_labels = (
        valid_labels.where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(*named_exprs(label="max(label)"))
    )
    sampled_labels = F.broadcast(
        valid_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    )
    labelled_docs = docs.select(
        quoted_column(id_col).alias("id"), quoted_column(text_col).alias("text")
    ).join(sampled_labels, "id")
    examples = materialize(
        _deduplicate_examples(labelled_docs.withColumn("text", sanitize_utf8("text")))
    )

    base_rate = examples.selectExpr("coalesce(avg(label), 0D)").first()[0]
    if base_rate in (0, 1):
        return ToxicityModel(
            pd.Series([], pd.Index([], "int64"), float), None, base_rate
        )
    *fold_lexicons, lexicon = _build_lexicons(examples, base_rate, lexicon_size)
    features_df = materialize(_extract_example_features(examples, fold_lexicons))
    return ToxicityModel(lexicon, _fit_scorer(features_df, trees, depth), base_rate)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and ``score``, the probability that its text is toxic.

    The score depends only on the full text, so duplicate rows get the same score and other columns may be null.
    Null text is scored as empty. A passthrough column named ``score`` is replaced. No shuffle is required.
    """
    passthrough_cols, schema = passthrough_columns(docs, keep, "score DOUBLE")
    if model.scorer is None:
        return docs.select(*passthrough_cols, F.lit(model.base_rate)).toDF(
            *schema.names
        )
    lexicon = model.lexicon

    def extract_features(texts: RaggedArray) -> Columns:
        return {
            "features": RaggedArray.from_rows(
                NormalisedWords(texts).features(lexicon)
            ).to_lists()
        }

    input_df = docs.select(sanitize_utf8(text_col).alias("text"), *passthrough_cols)
    features_df = map_texts(
        input_df,
        F.col("text"),
        extract_features,
        "features ARRAY<DOUBLE>",
        input_df.columns[1:],
    )
    scored_df = model.scorer.transform(
        features_df.withColumn("features", array_to_vector("features"))
    )
    return scored_df.select(*input_df.columns[1:], "score").toDF(*schema.names)


def _deduplicate_examples(labelled_docs: DataFrame) -> DataFrame:
    """Keep one text per label and ``family`` (a MinHash that near-duplicates usually share) and assign its ``fold``."""

    def compute_minhash(texts: RaggedArray) -> Columns:
        return {
            "family": compute_signatures(build_shingle_sets(texts, 3), 1)
            .ravel()
            .view(np.int64)
        }

    hashed_docs = map_texts(
        labelled_docs,
        F.col("text"),
        compute_minhash,
        "family BIGINT",
        ["label", "text"],
    )
    deduplicated = hashed_docs.groupBy("family", "label").agg(
        *named_exprs(text="min(text)")
    )
    return deduplicated.withColumn("fold", F.expr(f"pmod(family, {_FOLDS})"))


def _build_lexicons(
    examples: DataFrame, base_rate: float, lexicon_size: int
) -> list[pd.Series]:
    """Build an out-of-fold lexicon of the strongest terms for each fold, followed by one from all folds.

    A term's strength is the Wilson lower bound of its toxic rate, rescaled from [base_rate, 1] to [0, 1].
    """
    count_cols = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_FOLDS)
    ]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=_COUNT_CHUNK_BYTES):
            normalised = NormalisedWords(RaggedArray.from_bytes(batch["text"]))
            terms, word_indices = normalised.terms()
            term_indices, terms = pd.factorize(terms)
            term_doc_keys = np.sort(
                term_indices * len(batch) + normalised.words.owners[word_indices]
            )
            term_indices, doc_indices = np.divmod(
                term_doc_keys[flag_run_starts(term_doc_keys)], len(batch)
            )
            col_indices = (
                batch["label"].to_numpy() * _FOLDS + batch["fold"].to_numpy()
            )[doc_indices]
            counts = np.bincount(
                col_indices * len(terms) + term_indices,
                minlength=len(count_cols) * len(terms),
            )
            yield pa.record_batch(
                [terms, *counts.reshape(len(count_cols), -1)], ["term", *count_cols]
            )

    term_counts = examples.mapInArrow(
        count_terms, ", ".join(f"{name} BIGINT" for name in ["term", *count_cols])
    )
    clean_sum = " + ".join(count_cols[:_FOLDS])
    toxic_sum = " + ".join(count_cols[_FOLDS:])
    out_of_fold_counts = ", ".join(
        f"{fold}, {toxic_sum} - toxic_{fold}, {clean_sum} - clean_{fold}"
        for fold in range(_FOLDS)
    )
    margin = f"{_WILSON_Z} * sqrt(toxic * clean / greatest(toxic + clean, 1) + {_WILSON_Z**2 / 4})"
    lower_bound = (
        f"(toxic + {_WILSON_Z**2 / 2} - {margin}) / (toxic + clean + {_WILSON_Z**2})"
    )
    rank = F.row_number().over(
        Window.partitionBy("left_out").orderBy(F.desc("strength"), "term")
    )
    top_terms = (
        term_counts.groupBy("term")
        .agg(*sum_columns(*count_cols))
        .where(f"{toxic_sum} > 1")
        .selectExpr(
            "term",
            f"stack({_FOLDS + 1}, {out_of_fold_counts}, {_FOLDS}, {toxic_sum}, {clean_sum}) AS (left_out, toxic, clean)",
        )
        .selectExpr(
            "left_out",
            "term",
            f"({lower_bound} - {base_rate}D) / {1 - base_rate}D AS strength",
        )
        .where(f"strength >= {_MIN_TERM_STRENGTH}")
        .withColumn("place", rank)
        .where(f"place <= {lexicon_size:d}")
    )
    terms = top_terms.toArrow().to_pandas().set_index("term")
    return [terms["strength"][terms["left_out"] == fold] for fold in range(_FOLDS + 1)]


def _extract_example_features(
    examples: DataFrame, lexicons: Sequence[pd.Series]
) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=_COUNT_CHUNK_BYTES):
            for fold, lexicon in enumerate(lexicons):
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                features = RaggedArray.from_rows(
                    NormalisedWords(
                        RaggedArray.from_bytes(fold_batch["text"])
                    ).features(lexicon)
                )
                yield fold_batch.select(["family", "label", "fold"]).append_column(
                    "features", features.to_lists()
                )

    return examples.mapInArrow(
        extract_features,
        "family BIGINT, label INT, fold BIGINT, features ARRAY<DOUBLE>",
    )


def _fit_scorer(examples: DataFrame, trees: int, depth: int) -> PipelineModel:
    # The sample is bounded. One sorted partition makes training reproducible across clusters and each iteration cheap.
    examples = examples.coalesce(1).sortWithinPartitions("family", "label")
    examples = examples.select(
        "fold", "label", array_to_vector("features").alias("features")
    )
    is_holdout = F.col("fold") == _CALIBRATION_FOLD
    train_count, class_count = (
        examples.where(~is_holdout)
        .selectExpr("count(*)", "count(DISTINCT label)")
        .first()
    )
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.3,
        maxBins=64,
        minInstancesPerNode=4,
        seed=0,
    )
    gbt_model = gbt.fit(examples.where(~is_holdout) if class_count == 2 else examples)

    weight = F.when(is_holdout, 1.0).otherwise(
        _PRIOR_EXAMPLES / max(train_count, _PRIOR_EXAMPLES)
    )
    isotonic = IsotonicRegression(
        featuresCol="probability",
        featureIndex=1,
        weightCol="weight",
        predictionCol="score",
    )
    return PipelineModel(
        [
            gbt_model,
            isotonic.fit(gbt_model.transform(examples).withColumn("weight", weight)),
        ]
    )
