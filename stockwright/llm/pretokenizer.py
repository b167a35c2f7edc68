r"""Regex-free pre-tokenizer that splits texts into the pre-tokens that byte-level BPE encodes independently.

The pre-tokens are the matches of the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that encodes the pattern's lookahead, and each class defines
a state transition function. Function composition is associative, so a prefix scan computes all states
with a few vectorized table lookups (Hillis and Steele, "Data Parallel Algorithms", 1986).
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockwright.llm.arrays import RaggedArray
from stockwright.llm.texts import decode_code_points, is_continuation_byte

# Contraction suffixes that form a separate pre-token together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Unicode whitespace code points.
_WHITE_SPACE = [
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

# _LAST_* is whitespace directly before non-whitespace. _APOSTROPHE_n starts a contraction of n letters.
_CLASSES = (
    _LETTER,
    _NUMBER,
    _SIGN,
    _BLANK,
    _LAST_SPACE,
    _LAST_BLANK,
    _APOSTROPHE_1,
    _APOSTROPHE_2,
) = range(8)
_STATES = (
    _BETWEEN,
    _IN_LETTERS,
    _IN_NUMBER,
    _IN_SIGNS,
    _IN_BLANKS,
    _AFTER_SPACE,
    _OWED_1,
    _OWED_2,
) = range(8)


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a character class, and whether the character starts a pre-token."""
    if char_class == _LETTER and state in (_OWED_1, _OWED_2):
        return (_BETWEEN if state == _OWED_1 else _OWED_1), False
    if char_class in (_APOSTROPHE_1, _APOSTROPHE_2) and state not in (
        _IN_SIGNS,
        _AFTER_SPACE,
    ):
        return (_OWED_1 if char_class == _APOSTROPHE_1 else _OWED_2), True
    if char_class in (_LAST_SPACE, _LAST_BLANK):
        return (_AFTER_SPACE if char_class == _LAST_SPACE else _BETWEEN), True
    if char_class == _BLANK:
        return _IN_BLANKS, state != _IN_BLANKS
    next_state = {_LETTER: _IN_LETTERS, _NUMBER: _IN_NUMBER}.get(char_class, _IN_SIGNS)
    return next_state, state not in (next_state, _AFTER_SPACE)


class Pretokenizer:
    """Finite-state pre-tokenizer with a precomputed composition table of all reachable transition functions."""

    def __init__(self):
        self._plain_classes = _plain_classes()
        transitions = np.array(
            [
                [_transition(state, char_class) for state in _STATES]
                for char_class in _CLASSES
            ],
            np.uint8,
        )
        self._next_states = transitions[..., 0]
        self._starts_piece = transitions[..., 1].astype(bool)
        class_funcs = [tuple(row) for row in self._next_states.tolist()]
        # Function id s is the constant function returning state s, i.e. a prefix that fully determines the state.
        funcs = list(
            dict.fromkeys(
                [*[(state,) * len(_STATES) for state in _STATES], *class_funcs]
            )
        )
        while new_funcs := {
            _compose_transitions(first, second)
            for first in funcs
            for second in class_funcs
        } - set(funcs):
            funcs += sorted(new_funcs)
        func_to_id = {func: func_id for func_id, func in enumerate(funcs)}
        self._of_class = np.array([func_to_id[func] for func in class_funcs], np.uint16)
        self._compose = np.array(
            [[func_to_id[_compose_transitions(a, b)] for b in funcs] for a in funcs],
            np.uint16,
        )

    def split(self, texts: RaggedArray) -> RaggedArray:
        """Split the bytes of valid UTF-8 texts into pre-tokens, which never cross a text boundary."""
        characters = decode_code_points(texts)
        text_starts = characters.bounds[:-1][characters.lengths > 0]
        classes = _with_lookahead(
            self._plain_classes.take(characters.values), characters
        )
        prev_states = np.roll(self._states_after(classes, text_starts), 1)
        prev_states[text_starts] = _BETWEEN
        is_boundary = np.ones(len(texts.values) + 1, bool)
        is_boundary[:-1] = is_char_start = ~is_continuation_byte(texts.values)
        is_boundary[:-1][is_char_start] = self._starts_piece.take(
            classes * len(_STATES) + prev_states
        )
        return RaggedArray(texts.values, np.flatnonzero(is_boundary))

    def _states_after(self, classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the state after each character, doubling the scan stride until every function is constant."""
        func_ids = self._of_class.take(classes)
        func_ids[text_starts] = self._next_states[classes[text_starts], _BETWEEN]
        stride = 1
        while func_ids.max(initial=0) >= len(_STATES):
            func_ids[stride:] = self._compose.take(
                func_ids[:-stride] * len(self._compose) + func_ids[stride:]
            )
            stride *= 2
        return func_ids


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _with_lookahead(classes: np.ndarray, characters: RaggedArray) -> np.ndarray:
    """Reclassify whitespace and apostrophes in place, based on the following characters in the same text."""
    code_points = characters.values
    is_non_whitespace = np.append(classes != _BLANK, False)
    is_non_whitespace[characters.bounds] = False
    last_whitespace = np.flatnonzero((classes == _BLANK) & is_non_whitespace[1:])
    classes[last_whitespace] = np.where(
        code_points[last_whitespace] == ord(" "), _LAST_SPACE, _LAST_BLANK
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    remaining_chars = (
        characters.bounds[characters.owners_at(apostrophes) + 1] - apostrophes - 1
    )
    for suffix in _CONTRACTIONS:
        positions = apostrophes[remaining_chars >= len(suffix)]
        for offset, letter in enumerate(suffix, start=1):
            positions = positions[code_points[positions + offset] == ord(letter)]
        classes[positions] = _APOSTROPHE_1 if len(suffix) == 1 else _APOSTROPHE_2
    return classes


def _plain_classes() -> np.ndarray:
    """Classify every code point without lookahead, using Arrow's Unicode tables, which are newer than Python's."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = pa.array(
        list(code_points.tobytes().decode("utf-32-le", errors="replace"))
    )
    masks = [
        np.asarray(predicate(characters))
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric)
    ]
    return np.select(
        [np.isin(code_points, _WHITE_SPACE), *masks], [_BLANK, _LETTER, _NUMBER], _SIGN
    ).astype(np.uint8)
