"""A run-length compressed Burrows-Wheeler transform (BWT) for streaming matching statistics.

The index stores one entry per BWT run, with the suffix array sampled at both ends of the run
(Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs
Bounded Space", 2020). Patterns are scanned backwards as in Boucher et al., "PHONI" (2021), vectorized
here across thousands of patterns.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stockwright.llm.arrays import (
    RaggedArray,
    flag_run_starts,
    common_prefix_lengths,
    run_bounds,
)

# The 9-bit alphabet, in order: the section terminator, the terminator for other texts, then the byte values.
_SYMBOL_BITS = 9
_SECTION_END, _TEXT_END, _FIRST_BYTE = range(3)
_ROW_BITS = 32
_ROW_MASK = (1 << _ROW_BITS) - 1


class RunLengthIndex:
    """An index of short texts sorted by section id. Each pattern is matched against the texts of one section."""

    def __init__(self, texts: RaggedArray, sections: np.ndarray):
        terminators = np.where(
            np.roll(flag_run_starts(sections), -1), _SECTION_END, _TEXT_END
        )
        text = np.insert(
            texts.values.astype(np.int16) + _FIRST_BYTE, texts.bounds[1:], terminators
        )
        max_length = int(texts.lengths.max())
        self._text_from = sliding_window_view(np.pad(text, (0, max_length)), max_length)

        section_ids = np.repeat(sections.astype(np.int64), texts.lengths + 1)
        suffix_array = build_suffix_array(text, section_ids)
        bwt = section_ids << _SYMBOL_BITS | text[suffix_array - 1]

        # LF mapping: sorted by symbol and row, the runs map to consecutive rows of the first column.
        first_column = np.sort(bwt << _ROW_BITS | np.arange(len(text)))
        bounds = run_bounds(first_column - np.arange(len(text)))
        self._keys = first_column[bounds[:-1]]
        self._first_rows = self._keys & _ROW_MASK
        self._last_rows = first_column[bounds[1:] - 1] & _ROW_MASK
        self._symbols = self._keys >> _ROW_BITS
        self._first_samples, self._last_samples = (
            suffix_array[self._first_rows],
            suffix_array[self._last_rows],
        )
        self._shifts = bounds[:-1] - self._first_rows

    @property
    def runs(self) -> int:
        """The number of BWT runs, which is the size of the index."""
        return len(self._keys)

    def matching_statistics(
        self, patterns: RaggedArray, sections: np.ndarray, least: int = 0
    ) -> np.ndarray:
        """Return the length of the longest match starting at each byte of the patterns.

        Lengths below ``least`` may be reported as 0, because a scan stops once its match cannot reach that length.
        """
        statistics = np.zeros(len(patterns.values), np.int64)
        starts, cursor = patterns.bounds[:-1], patterns.bounds[1:]
        bases = (sections.astype(np.int64) << _SYMBOL_BITS) + _FIRST_BYTE
        # Current match of each pattern: BWT row, text position and length.
        row, pos, length = np.zeros((3, len(patterns)), np.int64)
        for _ in range(patterns.lengths.max(initial=0)):
            if not (active := cursor - starts >= np.maximum(least - length, 1)).all():
                starts, cursor, bases, row, pos, length = (
                    x[active] for x in (starts, cursor, bases, row, pos, length)
                )
            cursor = cursor - 1
            symbol = bases + patterns.values[cursor]
            run = np.searchsorted(self._keys, symbol << _ROW_BITS | row, "right") - 1
            unmatched = np.flatnonzero(
                (self._symbols[run] != symbol)
                | (row > self._last_rows[run])
                | (length == 0)
            )
            run[unmatched], row[unmatched], pos[unmatched], length[unmatched] = (
                self._jump(
                    run[unmatched], symbol[unmatched], pos[unmatched], length[unmatched]
                )
            )
            row, pos, length = row + self._shifts[run], pos - 1, length + 1
            statistics[cursor] = length
        return statistics

    def _jump(
        self,
        prev_run: np.ndarray,
        symbol: np.ndarray,
        pos: np.ndarray,
        length: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Move matches that ``symbol`` cannot extend to the nearest boundary of its previous or next run.

        Picks the boundary whose sample shares the longer prefix with the match. Length is -1 if the symbol has no run.
        """
        next_run = (prev_run + 1) % self.runs
        matched_text = self._text_from[pos]

        def sample_lcp(run: np.ndarray, samples: np.ndarray) -> np.ndarray:
            lcp = np.minimum(
                length,
                common_prefix_lengths(matched_text, self._text_from[samples[run]]),
            )
            return np.where(self._symbols[run] == symbol, lcp, -1)

        prev_lcp = sample_lcp(prev_run, self._last_samples)
        next_lcp = sample_lcp(next_run, self._first_samples)
        use_prev = prev_lcp >= next_lcp
        return (
            np.where(use_prev, prev_run, next_run),
            np.where(use_prev, self._last_rows[prev_run], self._first_rows[next_run]),
            np.where(
                use_prev, self._last_samples[prev_run], self._first_samples[next_run]
            ),
            np.maximum(prev_lcp, next_lcp),
        )


def build_suffix_array(text: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """Build the suffix array of each section by prefix doubling, re-sorting only the suffixes that are still tied.

    Symbols must fit in nine bits, and each section must end with a terminator that occurs nowhere else in it.
    """
    size, pos_bits = len(text), len(text).bit_length()
    depth = (63 - pos_bits - int(sections[-1]).bit_length()) // _SYMBOL_BITS
    padded = np.pad(text, (0, depth))
    keys = sections.copy()
    rows = np.arange(size)
    for offset in range(depth):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]
    # Pack the position into the key to allow a plain sort, which is several times faster than an argsort.
    keys = np.sort(keys << pos_bits | rows)
    suffix_array = keys & (1 << pos_bits) - 1
    keys = keys >> pos_bits
    ranks = np.empty(size, np.int64)
    suffixes = suffix_array
    while len(rows):
        is_run_start = flag_run_starts(keys)
        ranks[suffixes] = np.maximum.accumulate(rows * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[suffixes] << _ROW_BITS | ranks[suffixes + depth]
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        depth = 2 * depth
        suffix_array[rows] = suffixes
    return suffix_array
