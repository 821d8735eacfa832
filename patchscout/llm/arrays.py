"""Ragged array and hashing utilities for vectorised processing of row batches within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MIXER, SECOND_MIXER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed unsigned 64-bit hashes."""
    hashes = values.astype(np.uint64, copy=False) + GOLDEN
    hashes ^= hashes >> 30
    hashes *= FIRST_MIXER
    hashes ^= hashes >> 27
    hashes *= SECOND_MIXER
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return (starts - offsets[:-1]).repeat(lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total weight, excluding the last row, is at most ``limit``."""
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance, and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored as a flat array of values with row offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray], dtype: type) -> RaggedArray:
        """Build from a sequence of arrays, one per row."""
        return cls(
            np.concatenate([np.empty(0, dtype), *rows]),
            lengths_to_offsets([len(row) for row in rows]),
        )

    @classmethod
    def of_lists(cls, column: pa.Array) -> RaggedArray:
        """Build from an Arrow list column. Nulls become empty rows."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls(
            column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: type | str = np.uint8) -> RaggedArray:
        """Build from a string or binary column, read as fixed-width values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list column. Hashes are reinterpreted as int64 since Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary column containing each row's raw bytes."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return self.offsets[1:] - self.offsets[:-1]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.arange(len(self)).repeat(self.lengths)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def between(self, start: int, stop: int) -> RaggedArray:
        """Return rows ``start:stop`` without copying their values."""
        offsets = self.offsets[start : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at the given indices."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each row to the values where ``mask`` is true."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def ending_with(self, value: int, count: int = 1) -> RaggedArray:
        """Return a copy with ``value`` appended to each row ``count`` times."""
        values = np.insert(self.values, self.offsets[1:].repeat(count), value)
        return RaggedArray(values, self.offsets + count * np.arange(len(self.offsets)))

    def sums(self, dtype: type | None = None) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row. Sums of hashes wrap on overflow."""
        non_empty = self.lengths > 0
        reduced = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        sums = np.zeros((len(self), *reduced.shape[1:]), reduced.dtype)
        sums[non_empty] = reduced
        return sums

    def sorted_sets(self) -> RaggedArray:
        """Return a copy with each row deduplicated and sorted in ascending order."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(sorted_rows.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])


class HashIndex:
    """A lookup index over distinct, uniformly distributed hashes, bucketed by their high bits."""

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys)
        prefix_bits = len(keys).bit_length() + 1
        self._shift = 64 - prefix_bits
        self._keys = np.append(keys[order], ~np.uint64(0))
        self._rows = np.append(order, -1).astype(np.int32)
        bucket_sizes = np.bincount(
            (keys >> self._shift).view(np.int64), minlength=1 << prefix_bits
        )
        self._first = lengths_to_offsets(bucket_sizes).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in the original ``keys`` array, or -1 if it is missing."""
        slots = self._first[(hashes >> self._shift).view(np.int64)].astype(np.int64)
        probing = np.flatnonzero(self._keys[slots] < hashes)
        while probing.size:
            slots[probing] += 1
            probing = probing[self._keys[slots[probing]] < hashes[probing]]
        return np.where(self._keys[slots] == hashes, self._rows[slots], -1)
