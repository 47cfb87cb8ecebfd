"""Variable-length sequences stored in a flat NumPy array, for vectorised processing of text batches."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use roughly a dozen bytes per byte of text, so batches are split to about this size.
SLICE_BYTES = 2 << 20


class RaggedArray:
    """Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The offsets start at 0 and cover all values."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def from_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_bytes(cls, texts: pa.Array) -> Self:
        """Create a zero-copy view of the bytes in an Arrow string or binary array without nulls."""
        binary_array = texts.cast(pa.large_binary())
        _, offsets, data = binary_array.buffers()
        offsets = np.frombuffer(
            offsets,
            np.int64,
            count=len(binary_array) + 1,
            offset=8 * binary_array.offset,
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def from_lists(cls, lists: pa.Array) -> Self:
        """Create a ragged array from a numeric Arrow list array without nulls."""
        return cls.from_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def reduce(self, operation: np.ufunc, operands: np.ndarray) -> np.ndarray:
        """Reduce integer ``operands``, one per value, within each sequence. Empty sequences reduce to 0."""
        is_non_empty = self.lengths > 0
        result = np.zeros(len(self), np.int64)
        result[is_non_empty] = operation.reduceat(
            operands, self.offsets[:-1][is_non_empty], dtype=np.int64
        )
        return result

    def sums(self, operands: np.ndarray) -> np.ndarray:
        return self.reduce(np.add, operands)

    def take(self, indexes: np.ndarray) -> Self:
        """Return the sequences at ``indexes``, in that order."""
        starts = self.offsets[indexes]
        lengths = self.offsets[1:][indexes] - starts
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        positions = np.repeat(starts - offsets[:-1], lengths)
        positions += np.arange(len(positions))
        return type(self)(self.values[positions], offsets)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices of at most ``target_size``, not counting the last row of each slice."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def text_slices(*texts: pa.Array) -> Iterator[slice]:
    """Split rows into contiguous slices with about ``SLICE_BYTES`` of text across all given columns."""
    return slices_by_size(
        sum(pc.binary_length(column).to_numpy() for column in texts), SLICE_BYTES
    )


def to_python_list(array: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space: a space, or tab to carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split texts on ASCII whitespace, returning each text's word indexes and the dictionary of distinct words."""
    data = RaggedArray.from_bytes(texts)
    in_word = ~is_space(data.values)
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[data.offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = data.values[in_word]
    encoded = (
        RaggedArray(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes)),
        )
        .to_binary()
        .dictionary_encode()
    )
    return (
        RaggedArray(
            encoded.indices.to_numpy(),
            np.searchsorted(np.flatnonzero(is_word_start), data.offsets),
        ),
        encoded.dictionary,
    )
