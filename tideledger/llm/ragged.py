"""Ragged arrays: variable-length rows stored in one flat array for vectorized batch processing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        bounds = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, out=bounds[1:])
        return cls(values, bounds)

    @classmethod
    def from_ranges(cls, starts: np.ndarray | int, lengths: np.ndarray) -> "Ragged":
        """Build an array whose row ``i`` holds ``lengths[i]`` consecutive integers starting at ``starts[i]``."""
        indices = cls.from_lengths(np.arange(lengths.sum(dtype=np.int64)), lengths)
        return indices.holding(
            indices.values + np.repeat(starts - indices.starts, lengths)
        )

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Ragged":
        """Convert an Arrow list array, treating null lists as empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.from_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    @classmethod
    def from_bytes(
        cls, strings: pa.Array, dtype: np.dtype | type | str = np.uint8
    ) -> "Ragged":
        """Reinterpret an Arrow string or binary array as rows of ``dtype``, treating nulls as empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_bytes(self) -> pa.Array:
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def starts(self) -> np.ndarray:
        return self.bounds[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once for every value in the corresponding row."""
        return np.repeat(per_row, self.lengths, axis=0)

    def row_numbers(self) -> np.ndarray:
        return self.spread(np.arange(len(self)))

    def positions(self) -> np.ndarray:
        """Return each value's index within its row."""
        return np.arange(len(self.values)) - self.spread(self.starts)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return an array with the given values and the same row boundaries."""
        return Ragged(values, self.bounds)

    def take(self, rows: np.ndarray) -> "Ragged":
        starts = self.bounds[rows]
        indices = Ragged.from_ranges(starts, self.bounds[1:][rows] - starts)
        return indices.holding(self.values[indices.values])

    def expand(self, table: "Ragged") -> "Ragged":
        """Use each value as a row index into ``table`` and concatenate the results within each row."""
        gathered = table.take(self.values)
        return Ragged(gathered.values, gathered.bounds[self.bounds])

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def sums(self) -> np.ndarray:
        """Sum each row, returning 0 for empty rows. Values may be vectors."""
        dtype = self.values.dtype if self.values.dtype.kind == "f" else np.int64
        totals = np.zeros((len(self), *self.values.shape[1:]), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.starts[non_empty], dtype=dtype
        )
        return totals

    def sorted(self) -> "Ragged":
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        return sorted_rows

    def run_starts(self) -> np.ndarray:
        """Return a mask of values that start a row or differ from the previous value."""
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = self.values[1:] != self.values[:-1]
        is_run_start[self.bounds] = True
        return is_run_start[:-1]

    def runs(self) -> "Ragged":
        """Split rows so that each run of consecutive equal values becomes its own row."""
        return Ragged(
            self.values, np.append(np.flatnonzero(self.run_starts()), len(self.values))
        )

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values in each row."""
        sorted_rows = self.sorted()
        return sorted_rows.where(sorted_rows.run_starts())
