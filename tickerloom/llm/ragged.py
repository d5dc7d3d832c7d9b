"""Ragged arrays: variable-length rows in one flat NumPy array, used by tasks to hold a batch's words or IDs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * run_starts(values))


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a contiguous Arrow array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]`` and has length ``sizes[i]``."""

    def __init__(self, values: np.ndarray, sizes: Sequence[int] | np.ndarray):
        self.values = values
        self.sizes = np.asarray(sizes, np.int64)
        self.offsets = np.concatenate(([0], np.cumsum(self.sizes)))

    @classmethod
    def of(cls, rows: Sequence[Sequence[int]], dtype: type) -> Ragged:
        """Build a ragged array from nested Python lists."""
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype), [len(row) for row in rows]
        )

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> Ragged:
        """Build a ragged array from an Arrow list column, which must not contain nulls."""
        list_array = to_contiguous_array(column)
        return cls(
            list_array.flatten().to_numpy(), np.diff(list_array.offsets.to_numpy())
        )

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> Ragged:
        """Return a view of the bytes of an Arrow binary or string column, which must not contain nulls."""
        array = to_contiguous_array(column.cast(pa.large_binary()))
        if not len(array):
            return cls(np.empty(0, dtype), [])
        _, offsets_buffer, data_buffer = array.buffers()
        byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ].view(dtype)
        return cls(values, np.diff(byte_offsets) // values.itemsize)

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow array with one list per row."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.BinaryArray:
        """Serialize each row to a binary value. Spark copies binary values in bulk, but arrays element by element."""
        offsets_buffer = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets_buffer, data_buffer]
        )

    def __len__(self) -> int:
        return len(self.sizes)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> Ragged:
        """Select rows by index, in the given order."""
        sizes = self.sizes[indices]
        return Ragged(
            self.values.take(concat_ranges(self.offsets[indices], sizes), axis=0), sizes
        )

    def keep(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values.compress(mask, axis=0), self.total(mask))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Return per-row sums of an array aligned with ``self.values``."""
        return self.reduce(np.add, values, 0)

    def reduce(
        self, ufunc: np.ufunc, values: np.ndarray, fill_value: float
    ) -> np.ndarray:
        """Return per-row reductions of an array aligned with ``self.values``, using ``fill_value`` for empty rows."""
        non_empty = self.sizes > 0
        reduced = ufunc.reduceat(values, self.offsets[:-1][non_empty])
        result = np.full((len(self), *values.shape[1:]), fill_value, reduced.dtype)
        result[non_empty] = reduced
        return result
