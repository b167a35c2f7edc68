"""Dense feature extraction for toxicity scoring, and term extraction for building lexicons."""

from __future__ import annotations

import unicodedata
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa

from stockwright.llm.arrays import RaggedArray, RollingHash, run_start_indices
from stockwright.llm.texts import Words, classify_code_points, decode_code_points

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves u ur
    du dich dir dein deine deinen deinem deiner euch euer eure
    tu toi te ton ta tes vous votre vos
    tú ti tus usted ustedes vosotros contigo
"""
# Leetspeak substitutions: digits and symbols used in place of letters.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# Words are looked up both in full and by prefix, so that inflected forms match.
_STEM_LENGTHS = (5, 7)
_STRENGTH_THRESHOLDS = (0.2, 0.4, 0.6, 0.8)
_TOP_K_TERMS = 3
_PROXIMITY_WORDS = 5
_BLANK, _PUNCTUATION, _OUTCRY, _MASK, _DIGIT, _SMALL, _CAPITAL = range(7)

# Trees break ties between splits by feature order, so features that are not diluted by text length come first.
FEATURES = [
    *(
        f"{term_type}_strongest_{rank + 1}"
        for term_type, rank in product(("word", "stem"), range(_TOP_K_TERMS))
    ),
    *(
        f"{term_type}_density_{threshold}"
        for term_type, threshold in product(("word", "stem"), _STRENGTH_THRESHOLDS)
    ),
    "second_person_rate",
    "second_person_proximity",
    "addressed_density",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "outcry_rate",
    "masked_letter_rate",
    "stretched_letter_rate",
    "log_words",
]


class NormalisedWords:
    """Words from a batch of valid UTF-8 texts, lowercased and with lookalike characters mapped to letters."""

    def __init__(self, texts: RaggedArray):
        self._characters = decode_code_points(texts)
        self._kinds = classify_code_points(self._characters.values, _classify_character)
        self._folded = classify_code_points(
            self._characters.values, _normalise_character, np.uint32
        )
        self._is_letter = self._kinds >= _SMALL
        self._stands_for_letter = (
            (self._kinds >= _MASK) & ~self._is_letter & self._next(self._is_letter)
        )
        self._words = Words.find(
            self._characters, (self._kinds >= _DIGIT) | self._stands_for_letter
        )
        self._hashes = RollingHash(self._folded)
        self.words = RaggedArray(
            self._hashes.between(self._words.starts, self._words.ends),
            self._words.bounds,
        )

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the term hashes (all words, then all stems) and the word index of each term."""
        starts = self._words.starts
        lengths = self._words.ends - self._words.starts
        terms = [self.words.values]
        word_indices = [np.arange(len(starts))]
        for length in _STEM_LENGTHS:
            word_indices.append(np.flatnonzero(lengths > length))
            terms.append(
                ~self._hashes.between(
                    starts[word_indices[-1]], starts[word_indices[-1]] + length
                )
            )
        return np.concatenate(terms).view(np.int64), np.concatenate(word_indices)

    def features(self, lexicon: pd.Series) -> np.ndarray:
        """Return one row of ``FEATURES`` per text, given a lexicon of term strengths between 0 and 1."""
        terms, word_indices = self.terms()
        strengths = np.append(lexicon.to_numpy(), 0.0)[lexicon.index.get_indexer(terms)]
        word_count = len(self.words.values)
        word_strengths = strengths[:word_count]
        stem_strengths = strengths[:word_count].copy()
        matches = np.flatnonzero(strengths)
        np.maximum.at(stem_strengths, word_indices[matches], strengths[matches])
        match_counts = [
            self.words.count(values >= threshold)
            for values, threshold in product(
                (word_strengths, stem_strengths), _STRENGTH_THRESHOLDS
            )
        ]
        return np.column_stack(
            [
                self._strongest(word_strengths),
                self._strongest(stem_strengths),
                *map(self._per_word, match_counts),
                *self._address(stem_strengths),
                *self._style(),
                np.log1p(self.words.lengths),
            ]
        )

    def _strongest(self, strengths: np.ndarray) -> np.ndarray:
        """Return the top-k term strengths per text, which are not diluted by text length."""
        matches = np.flatnonzero(strengths)
        doc_indices = self.words.owners_at(matches)
        sorted_strengths = strengths[matches][
            np.lexsort((-strengths[matches], doc_indices))
        ]
        ranks = np.arange(len(matches)) - run_start_indices(doc_indices)
        top_strengths = np.zeros((len(self.words), _TOP_K_TERMS))
        is_top_k = ranks < _TOP_K_TERMS
        top_strengths[doc_indices[is_top_k], ranks[is_top_k]] = sorted_strengths[
            is_top_k
        ]
        return top_strengths

    def _address(self, strengths: np.ndarray) -> list[np.ndarray]:
        """Compute the second-person pronoun rate and the proximity and density of nearby lexicon matches."""
        pronouns = NormalisedWords(
            RaggedArray.from_bytes(pa.array([SECOND_PERSON]))
        ).words.values
        is_pronoun = pd.Index(self.words.values).isin(pronouns)
        matches = np.flatnonzero(strengths)
        doc_indices = self.words.owners_at(matches)
        pronoun_pos = np.concatenate(
            [[-1], np.flatnonzero(is_pronoun), [len(is_pronoun)]]
        )
        next_idx = np.searchsorted(pronoun_pos, matches)
        distances = np.minimum(
            np.where(
                pronoun_pos[next_idx - 1] >= self.words.bounds[doc_indices],
                matches - pronoun_pos[next_idx - 1],
                np.inf,
            ),
            np.where(
                pronoun_pos[next_idx] < self.words.bounds[doc_indices + 1],
                pronoun_pos[next_idx] - matches,
                np.inf,
            ),
        )
        proximity = np.zeros(len(self.words))
        np.maximum.at(
            proximity, doc_indices, strengths[matches] / np.maximum(distances, 1)
        )
        nearby_strength = np.bincount(
            doc_indices,
            strengths[matches] * (distances <= _PROXIMITY_WORDS),
            len(self.words),
        )
        return [
            self._per_word(self.words.count(is_pronoun)),
            proximity,
            self._per_word(nearby_strength),
        ]

    def _style(self) -> list[np.ndarray]:
        """Compute the rates of capitalisation, punctuation and obfuscated spelling."""
        count = self._characters.count
        is_upper = self._kinds == _CAPITAL
        text_lengths = np.maximum(self._characters.lengths, 1)
        is_all_caps = (is_upper & self._next(is_upper))[self._words.starts] & is_upper[
            self._words.ends - 1
        ]
        is_repeated = self._is_letter & (self._folded == self._next(self._folded))
        return [
            count(is_upper) / text_lengths,
            self._per_word(self.words.count(is_all_caps)),
            count((self._kinds >= _PUNCTUATION) & (self._kinds <= _MASK))
            / text_lengths,
            self._per_word(count(self._kinds == _OUTCRY)),
            self._per_word(count(self._stands_for_letter)),
            self._per_word(count(is_repeated & self._next(is_repeated))),
        ]

    def _per_word(self, totals: np.ndarray) -> np.ndarray:
        return totals / np.maximum(self.words.lengths, 1)

    def _next(self, values: np.ndarray) -> np.ndarray:
        """Shift per-character values left by one, filling with zero at the end of each text."""
        shifted = np.append(values, values.dtype.type(0))
        shifted[self._characters.bounds] = 0
        return shifted[1:]


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category in "LM":
        return _CAPITAL if character.isupper() else _SMALL
    if category == "N":
        return _DIGIT
    if character in "@$*":
        return _MASK
    if character in "!?":
        return _OUTCRY
    return _PUNCTUATION if category in "PS" else _BLANK


def _normalise_character(character: str) -> int:
    return ord(LOOKALIKES.get(character, character).lower()[0])
