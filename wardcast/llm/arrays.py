"""Flat NumPy views of Arrow columns for vectorised processing of text batches, avoiding per-word Python loops."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged byte array from a string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Ragged":
        """Build a ragged array from a numeric list array, which must not contain nulls."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def reduce(self, terms: np.ndarray, operation: np.ufunc = np.add) -> np.ndarray:
        """Reduce ``terms``, aligned with ``values``, within each row. Empty rows reduce to zero."""
        non_empty = self.lengths > 0
        reduced = operation.reduceat(terms, self.offsets[:-1][non_empty], axis=0)
        result = np.zeros((len(self), *terms.shape[1:]), reduced.dtype)
        result[non_empty] = reduced
        return result

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Serialise each row as the raw bytes of its values."""
        values = np.ascontiguousarray(self.values)
        bytes_per_value = values.itemsize * int(np.prod(values.shape[1:]))
        offsets = pa.array(self.offsets * bytes_per_value).cast(pa.int32())
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets.buffers()[1], pa.py_buffer(values)]
        )


def from_binary(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialise a column produced by ``Ragged.to_binary`` into one flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def runs(*columns: np.ndarray) -> Ragged:
    """Split the first column into runs, starting a new row wherever any column changes value."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return Ragged(columns[0], np.flatnonzero(is_boundary))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine_hashes(prefix_hash: np.ndarray, element_hash: np.ndarray) -> np.ndarray:
    """Compute a sequence's hash from the hashes of its prefix and its last element."""
    return mix64(prefix_hash * 0x9E3779B97F4A7C15 + element_hash)
