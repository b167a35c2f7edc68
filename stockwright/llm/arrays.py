"""NumPy helpers for ragged arrays: many short sequences stored in one flat buffer."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# 64-bit golden ratio constant. It is odd, and therefore invertible modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences, where sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_bytes(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from the bytes of a string or binary column. Nulls become empty sequences."""
        column = _to_contiguous(column.cast(pa.large_binary())).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from a numeric list column. Nulls become empty sequences."""
        column = _to_contiguous(column)
        return cls(
            column.flatten().to_numpy(),
            lengths_to_bounds(column.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def from_rows(cls, matrix: np.ndarray) -> RaggedArray:
        """Build from a matrix, with one sequence per row."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the sequence index for each of the given positions in ``values``."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each sequence."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the sequences at ``indices``, in that order."""
        return gather_slices(
            self.values, self.bounds[indices], self.bounds[indices + 1]
        )

    def to_binary(self) -> pa.Array:
        """Convert byte sequences to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int64)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Convert numeric sequences to an Arrow list array."""
        return pa.ListArray.from_arrays(self.bounds, self.values)


class RollingHash:
    """Polynomial rolling hash over unsigned integers, giving a 64-bit fingerprint of any short slice in constant time.

    Pass the hash of a sequence that is at least as long as ``longer`` to reuse its power tables.
    """

    def __init__(self, symbols: np.ndarray, longer: RollingHash | None = None):
        if longer is None:
            self._powers = np.full(len(symbols), _BASE, np.uint64).cumprod()
            self._rewind = np.full(len(symbols), _INVERSE_BASE, np.uint64)
            self._rewind[:1] = 1
            np.cumprod(self._rewind, out=self._rewind)
        else:
            self._powers = longer._powers
            self._rewind = longer._rewind
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.multiply(self._powers[: len(symbols)], symbols, out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the fingerprint of each ``[start, end)`` slice. Slices must not be empty."""
        lengths = (ends - starts).astype(np.uint64)
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._rewind[starts] + lengths
        )

    def sliding(self, length: int) -> np.ndarray:
        """Return the fingerprint of every sliding window of the given length, from left to right."""
        return mix64(self._polynomials(length) + length)

    def draws(self, length: int) -> np.ndarray:
        """Return a 32-bit hash per sliding window: cheaper than a fingerprint, and enough for pseudorandom ordering."""
        return (self._polynomials(length) >> 32).astype(np.uint32)

    def _polynomials(self, length: int) -> np.ndarray:
        sums = self._sums[length:] - self._sums[:-length]
        sums *= self._rewind[: len(sums)]
        return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def gather_slices(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> RaggedArray:
    """Copy possibly overlapping slices of ``values`` into a ragged array."""
    lengths = ends - starts
    chunks = [
        values[concat_ranges(starts[batch], lengths[batch])]
        for batch in batches(lengths, 1 << 17)
    ]
    return RaggedArray(
        np.concatenate([values[:0], *chunks]), lengths_to_bounds(lengths)
    )


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    return np.append(np.flatnonzero(flag_run_starts(*columns)), len(columns[0]))


def run_start_indices(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the index at which its run of equal rows starts."""
    bounds = run_bounds(*columns)
    return np.repeat(bounds[:-1], np.diff(bounds))


def batches(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_size``. An oversized item gets its own batch."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of corresponding rows in two matrices."""
    equal = np.zeros((len(left), left.shape[1] + 1), bool)
    np.equal(left, right, out=equal[:, :-1])
    return equal.argmin(axis=1)


def build_struct_lists(
    list_indices: np.ndarray, num_lists: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build ``num_lists`` lists of structs. ``list_indices`` maps each struct to its list and must be sorted ascending."""
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(list_indices, np.arange(num_lists + 1)), records
    )


def _to_contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
