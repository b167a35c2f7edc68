"""Language identification using hyperdimensional n-gram profiles.

The method is from Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter
maps to a random vector of +1 and -1. An n-gram vector is the element-wise product of its letter vectors, each
rotated by its position, and a text's profile is the sum of its n-gram vectors. A language's prototype is the sum
of its texts' profiles, and a text is assigned to the prototype with the highest cosine similarity.

Letter vectors are derived from code points, so there is no vocabulary to fit, and the model stores one vector
per language regardless of corpus size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.llm.arrays import (
    RaggedArray,
    RollingHash,
    lengths_to_bounds,
    mix64,
    concat_ranges,
)
from stockwright.llm.texts import (
    Columns,
    classify_code_points,
    decode_code_points,
    quoted_column,
    map_texts,
    split_batches,
    sanitize_utf8,
)

UNDETERMINED = "und"

_WORD_SEPARATOR = ord(" ")
_NGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class NgramVectorizer:
    """Encodes texts as vectors of size ``dimensions``, using character n-grams of length ``gram``."""

    dimensions: int = 2048
    gram: int = 3

    def __post_init__(self):
        if self.gram < 1 or self.dimensions < 1 or self.dimensions % 64:
            raise ValueError(
                f"gram must be positive, and dimensions a positive multiple of 64: {self}"
            )

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return the bit-packed random vector for each code point. One rotation shifts a vector by one byte."""
        seeds = code_points.astype(np.uint64)[:, None] << 32 | np.arange(
            self.dimensions // 64, dtype=np.uint64
        )
        return mix64(mix64(seeds)).view(np.uint8)

    def profiles(self, texts: RaggedArray, group_ids: np.ndarray) -> np.ndarray:
        """Sum the n-gram vectors per group, where ``group_ids`` gives the group index of each text."""
        letters = self._letters(texts)
        ngram_counts = np.maximum(letters.lengths - self.gram + 1, 0)
        starts = concat_ranges(letters.bounds[:-1], ngram_counts)
        ngram_ids, unique_ngrams = pd.factorize(
            RollingHash(letters.values).sliding(self.gram)[starts]
        )
        ngram_starts = np.empty(len(unique_ngrams), np.int64)
        ngram_starts[ngram_ids] = starts
        alphabet, letter_ids = np.unique(
            letters.values[ngram_starts[:, None] + np.arange(self.gram)],
            return_inverse=True,
        )
        rotated = np.stack(
            [
                np.roll(self.letter_vectors(alphabet), position, axis=1)
                for position in range(self.gram)
            ]
        )

        num_groups = int(group_ids.max()) + 1
        occurrences = np.sort(
            ngram_ids * num_groups + np.repeat(group_ids, ngram_counts)
        )
        negative_counts = np.zeros((num_groups, self.dimensions))
        for offset in range(0, len(unique_ngrams), _NGRAM_BATCH_SIZE):
            batch = letter_ids[offset : offset + _NGRAM_BATCH_SIZE]
            # A set bit encodes -1, so XOR is equivalent to element-wise multiplication.
            ngram_vectors = np.unpackbits(
                np.bitwise_xor.reduce(rotated[np.arange(self.gram), batch], axis=1),
                axis=1,
            )
            batch_occurrences = (
                occurrences[
                    slice(
                        *np.searchsorted(
                            occurrences,
                            [offset * num_groups, (offset + len(batch)) * num_groups],
                        )
                    )
                ]
                - offset * num_groups
            )
            weights = np.bincount(
                batch_occurrences, minlength=len(batch) * num_groups
            ).reshape(-1, num_groups)
            active_groups = np.flatnonzero(weights.any(axis=0))
            negative_counts[active_groups] += weights[:, active_groups].T.astype(
                np.float32
            ) @ ngram_vectors.astype(np.float32)
        return np.bincount(group_ids, ngram_counts)[:, None] - 2 * negative_counts

    def _letters(self, texts: RaggedArray) -> RaggedArray:
        """Lowercase each text, collapse non-letters into single spaces, and pad with spaces to fill an n-gram."""
        characters = decode_code_points(texts)
        lowercased = classify_code_points(
            characters.values,
            lambda char: ord(char.lower()[0]) if char.isalpha() else _WORD_SEPARATOR,
            np.uint32,
        )
        follows_letter = np.append(False, lowercased != _WORD_SEPARATOR)
        follows_letter[characters.bounds] = False
        is_extra_separator = (lowercased == _WORD_SEPARATOR) & ~follows_letter[:-1]
        lengths = characters.lengths - characters.count(is_extra_separator)
        pad_lengths = np.where(lengths > 0, self.gram - 1, 0)
        padded = np.insert(
            lowercased[~is_extra_separator],
            np.repeat(lengths_to_bounds(lengths)[:-1], pad_lengths),
            _WORD_SEPARATOR,
        )
        return RaggedArray(padded, lengths_to_bounds(lengths + pad_lengths))


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and an L2-normalised prototype vector for each."""

    profiler: NgramVectorizer
    languages: list[str]
    prototypes: np.ndarray


def fit_languages(
    docs: DataFrame,
    vectorizer: NgramVectorizer = NgramVectorizer(),
    *,
    text_col: str = "text",
    language_col: str = "lang",
    max_languages: int = 2000,
) -> LanguageModel:
    """Fit one prototype per language from all its texts, in a single pass that shuffles only partial sums.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. Raises ``ValueError``
    if there are more than ``max_languages`` languages, because the prototypes are sent to every task.
    """

    def sum_partition_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in split_batches(batches):
            languages = batch["language"].dictionary_encode()
            profiles = vectorizer.profiles(
                RaggedArray.from_bytes(batch["text"]), languages.indices.to_numpy()
            )
            for language, profile in zip(languages.dictionary.to_pylist(), profiles):
                sums[language] += profile
        for language, profile in sums.items():
            if profile.any():
                yield pa.record_batch({"language": [language], "profile": [profile]})

    labelled = docs.select(
        quoted_column(language_col).cast("string").alias("language"),
        sanitize_utf8(text_col).alias("text"),
    )
    prototype_table = (
        labelled.where("language IS NOT NULL")
        .mapInArrow(sum_partition_profiles, "language STRING, profile ARRAY<DOUBLE>")
        .selectExpr("language", "posexplode(profile) AS (dimension, amount)")
        .groupBy("language", "dimension")
        .agg(*sum_columns("amount"))
        .groupBy("language")
        .agg(
            *named_exprs(
                prototype="sort_array(collect_list(struct(dimension, amount))).amount"
            )
        )
        .orderBy("language")
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(prototype_table) > max_languages:
        raise ValueError(f"{language_col} has more than {max_languages} languages")
    prototypes = RaggedArray.from_lists(prototype_table["prototype"]).values.reshape(
        -1, vectorizer.dimensions
    )
    return LanguageModel(
        vectorizer, prototype_table["language"].to_pylist(), _l2_normalise(prototypes)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, ``lang_pred`` and ``score`` (cosine similarity, floored at 0).

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Predictions depend only on the text, which is never truncated, so
    duplicate rows get the same result. Output columns replace ``keep`` columns of the same name. Does not shuffle.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: RaggedArray) -> Columns:
        profiles = model.profiler.profiles(texts, np.arange(len(texts)))
        similarities = _l2_normalise(profiles) @ model.prototypes.T
        label_indices = np.column_stack(
            [similarities, np.where(profiles.any(axis=1), -np.inf, np.inf)]
        ).argmax(axis=1)
        return {
            "lang_pred": labels.take(label_indices),
            "score": similarities.max(axis=1, initial=0).round(12).clip(max=1),
        }

    return map_texts(
        docs,
        sanitize_utf8(text_col),
        predict_batch,
        "lang_pred STRING, score DOUBLE",
        keep,
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued vectors to unit length, leaving zero vectors unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
