"""MinHash signatures using one-permutation hashing, and exact intersection sizes of shingle sets.

Each shingle is hashed once. The hash range is split into bins, and a set's signature is its minimum hash per
bin. An empty bin copies the first non-empty bin in a random probe sequence shared by all sets
(Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). The probability that two
signatures collide in a bin therefore equals the sets' Jaccard similarity, even for very small sets.
"""

from __future__ import annotations

from itertools import count, pairwise

import numpy as np
import pandas as pd

from stockwright.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    flag_run_starts,
    mix64,
    run_bounds,
)
from stockwright.llm.texts import Words, lower_ascii, shingles

_ATTEMPT_BATCH_SIZE = 16
_SHINGLE_BATCH_SIZE = 512


def build_shingle_sets(texts: RaggedArray, shingle_size: int) -> RaggedArray:
    """Return each text's distinct word shingles as sorted 64-bit fingerprints, after ASCII lowercasing."""
    hashes = shingles(Words.split(lower_ascii(texts)).fingerprints(), shingle_size)
    for start, end in pairwise(hashes.bounds.tolist()):
        hashes.values[start:end].sort()
    is_first = flag_run_starts(hashes.owners, hashes.values)
    return RaggedArray(
        hashes.values[is_first], lengths_to_bounds(hashes.count(is_first))
    )


def compute_signatures(sets: RaggedArray, num_bins: int) -> np.ndarray:
    """Return a signature of ``num_bins`` minimum hashes for each sorted set, or zeros for an empty set."""
    slots = sets.owners * num_bins + ((sets.values >> 32) * num_bins >> 32).view(
        np.int64
    )
    is_min = flag_run_starts(slots)
    min_hashes = np.zeros(len(sets) * num_bins, np.uint64)
    is_filled = np.zeros(len(sets) * num_bins, bool)
    min_hashes[slots[is_min]], is_filled[slots[is_min]] = sets.values[is_min], True

    empty_slots = np.flatnonzero(~is_filled & np.repeat(sets.lengths > 0, num_bins))
    for seed in count(1, num_bins * _ATTEMPT_BATCH_SIZE):
        if not len(empty_slots):
            return min_hashes.reshape(-1, num_bins)
        probe_hashes = mix64(
            np.arange(seed, seed + num_bins * _ATTEMPT_BATCH_SIZE, dtype=np.uint64)
        )
        probe_sequences = (probe_hashes % num_bins).view(np.int64).reshape(num_bins, -1)
        bin_indices = empty_slots % num_bins
        probed_slots = (empty_slots - bin_indices)[:, None] + probe_sequences[
            bin_indices
        ]
        source_slots = probed_slots[
            np.arange(len(empty_slots)), is_filled[probed_slots].argmax(axis=1)
        ]
        min_hashes[empty_slots] = min_hashes[source_slots]
        empty_slots = empty_slots[~is_filled[source_slots]]


def compute_band_buckets(
    sets: RaggedArray, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return the LSH bucket for each set and band: a hash of the band index and its ``rows_per_band`` signature values."""
    signatures = compute_signatures(sets, num_bands * rows_per_band).reshape(
        len(sets), rows_per_band, num_bands
    )
    buckets = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(rows_per_band):
        buckets = mix64(buckets + signatures[:, row])
    return buckets.view(np.int64)


def intersection_sizes(
    sets: RaggedArray, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each given pair of sets."""
    members = np.split(sets.values, sets.bounds[1:-1])
    sizes = [
        len(np.intersect1d(members[left], members[right], assume_unique=True))
        for left, right in zip(left_indices, right_indices)
    ]
    return np.array(sizes, np.int64)


def cross_group_intersection_sizes(sets: RaggedArray, groups: np.ndarray) -> np.ndarray:
    """Return a matrix of pairwise intersection sizes: exact across groups, and a lower bound within a group.

    Builds a binary indicator matrix of only the shingles found in multiple groups and multiplies it by its transpose.
    """
    (shingle_ids, unique_shingles), owners = pd.factorize(sets.values), sets.owners
    reference_group = np.empty(len(unique_shingles), np.int64)
    is_cross_group = np.zeros(len(unique_shingles), bool)
    reference_group[shingle_ids] = groups[owners]
    is_cross_group[shingle_ids[reference_group[shingle_ids] != groups[owners]]] = True
    entries = (np.cumsum(is_cross_group)[shingle_ids] * len(sets) + owners)[
        is_cross_group[shingle_ids]
    ]
    columns, owners = np.divmod(np.sort(entries), len(sets))

    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start, end in pairwise(run_bounds(columns // _SHINGLE_BATCH_SIZE)):
        set_indices, rows = np.unique(owners[start:end], return_inverse=True)
        indicators = np.zeros((len(set_indices), _SHINGLE_BATCH_SIZE), np.float32)
        indicators[rows, columns[start:end] % _SHINGLE_BATCH_SIZE] = 1
        sizes[np.ix_(set_indices, set_indices)] += (indicators @ indicators.T).astype(
            np.int64
        )
    return sizes
