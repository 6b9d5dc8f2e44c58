"""Ragged arrays backed by flat values and offsets, used in tasks for words, tokens and postings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: ArrayLike) -> RaggedArray:
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def from_lists(cls, rows: Sequence[Sequence[int]], dtype: DTypeLike) -> RaggedArray:
        """Build a ragged array from Python lists."""
        values = np.fromiter(chain.from_iterable(rows), dtype)
        return cls.from_lengths(
            values, np.fromiter(map(len, rows), np.int64, len(rows))
        )

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> RaggedArray:
        """Build a ragged array from an Arrow list array, which must not contain nulls."""
        return cls.from_lengths(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    @classmethod
    def concatenate(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of all arrays, preserving order."""
        values = np.concatenate([array.values for array in arrays])
        return cls.from_lengths(
            values, np.concatenate([array.lengths for array in arrays])
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def row_of_value(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index. Indices may repeat."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray.from_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array of each row's bytes, without copying the values."""
        buffers = map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values))
        return pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])


def concat_ranges(starts: ArrayLike, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
