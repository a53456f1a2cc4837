"""Ragged arrays: variable-length lists stored as a flat values array and start offsets."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillstock.llm.batches import whole


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.add.accumulate(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(sizes)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, array: pa.Array | pa.ChunkedArray, dtype: str = "u1"
    ) -> "Ragged":
        """Interpret each string or binary value as a list of ``dtype``; nulls become empty lists."""
        array = whole(array).cast(pa.large_binary())
        if array.null_count:
            array = array.fill_null(b"")
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        buffers = map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values))
        return pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[index] for index in range(len(self)))

    @cached_property
    def sizes(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @cached_property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @cached_property
    def places(self) -> np.ndarray:
        """The position of each value within its list."""
        return ranges(0, self.sizes)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], sizes_to_offsets(self.holding(mask).sums()))

    def sums(self) -> np.ndarray:
        """Return the sum of each list. For booleans, this is the count of true values."""
        return self.reduce(np.add)

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each list with ``ufunc``, returning 0 for empty lists."""
        dtype = {"b": np.int64, "f": np.float64}.get(
            self.values.dtype.kind, self.values.dtype
        )
        results = np.zeros(len(self), dtype)
        non_empty = self.sizes > 0
        results[non_empty] = ufunc.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return results

    def shifted(self, lag: int, fill_value: int) -> np.ndarray:
        """Lag values by ``lag`` within each list (lead if negative), padding with ``fill_value``."""
        values = np.roll(self.values, lag)
        pad_sizes = np.minimum(self.sizes, abs(lag))
        values[
            ranges(
                self.offsets[:-1] if lag > 0 else self.offsets[1:] - pad_sizes,
                pad_sizes,
            )
        ] = fill_value
        return values
