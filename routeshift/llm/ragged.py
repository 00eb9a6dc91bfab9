"""Variable-length rows stored in one flat NumPy array, with vectorized conversion to and from Arrow."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: ArrayLike) -> Self:
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype: DTypeLike) -> Self:
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(rows), dtype),
            np.fromiter(map(len, rows), np.int64),
        )

    @classmethod
    def of_ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Build an array in which row ``i`` holds ``lengths[i]`` consecutive integers starting at ``starts[i]``."""
        shifts = starts - (np.cumsum(lengths) - lengths)
        return cls.of_lengths(
            np.repeat(shifts, lengths) + np.arange(lengths.sum()), lengths
        )

    @classmethod
    def of_bytes(cls, array: pa.Array, dtype: DTypeLike = np.uint8) -> Self:
        """Return a view of the bytes of a string or binary array. The array must not contain nulls."""
        if not len(array):
            return cls.of_lists([], dtype)
        large_binary = array.cast(pa.large_binary())
        _, offsets, data = large_binary.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def owners_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def translate(self, table: np.ndarray) -> "Ragged":
        """Map each value through a lookup table, preserving row boundaries."""
        return Ragged(table[self.values], self.bounds)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, accumulated in 64 bits."""
        totals = np.zeros(
            len(self), np.float64 if self.values.dtype.kind == "f" else np.int64
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_lists(self) -> pa.Array:
        return split_into_lists(pa.array(self.values), self.bounds)


def split_into_lists(items: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Split ``items`` into consecutive lists at the offsets in ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
