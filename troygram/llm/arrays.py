"""NumPy views of Arrow batches for vectorized text processing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2**19

# Odd multipliers with well-distributed bits, as in the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> "Ragged":
        """View a string or binary column as ``dtype`` elements. Nulls become empty rows."""
        column = combine_chunks(column).cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from a numeric list column. Nulls become empty rows."""
        column = combine_chunks(column)
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(column.flatten().to_numpy(), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Ragged":
        """Build a ragged array with one row per ``[start, end)`` slice of the values."""
        return Ragged.of_lengths(
            self.values[concat_ranges(starts, ends - starts)], ends - starts
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        return Ragged.of_bytes(self.to_binary().take(indices), self.values.dtype)

    def astype(self, dtype) -> "Ragged":
        return Ragged(self.values.astype(dtype), self.offsets)

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def objects(column: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary column to a list, several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of identical rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def iter_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. An oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    return iter_slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    )


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by text size to limit the memory used by per-byte arrays."""
    for batch in batches:
        for row_slice in iter_text_slices(batch[column], max_bytes):
            yield batch[row_slice]


def key_bounds(
    sorted_keys: np.ndarray, probe_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each probe key's matches in ``sorted_keys``."""
    return np.searchsorted(sorted_keys, probe_keys), np.searchsorted(
        sorted_keys, probe_keys, "right"
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers."""
    mixed = values.astype(np.uint64) + _GOLDEN
    mixed = (mixed ^ (mixed >> 30)) * _MIX_A
    mixed = (mixed ^ (mixed >> 27)) * _MIX_B
    return mixed ^ (mixed >> 31)


def combine_hashes(prefix_hashes: np.ndarray, suffix_hashes: np.ndarray) -> np.ndarray:
    """Combine prefix and suffix hashes into a hash of the whole sequence."""
    mixed = prefix_hashes * _MIX_A
    mixed ^= mixed >> 29
    mixed += suffix_hashes
    return mixed


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each window of ``width`` items by doubling shorter windows."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    hashed_width = 8 // values.itemsize
    if hashed_width <= width:
        hashes = np.ndarray(
            len(values) - hashed_width + 1, "<u8", values, 0, values.strides
        ).copy()
    else:
        hashes, hashed_width = values.astype(np.uint64), 1
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = combine_hashes(hashes[:-step] + np.uint64(hashed_width), hashes[step:])
        hashed_width += step
    return hashes * _GOLDEN


def split_words(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Split on ASCII whitespace and return the words and the word count of each text."""
    in_word = (texts.values != 32) & (texts.values - np.uint8(9) > 4)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = Ragged.of_lengths(texts.values[in_word], ends - starts)
    return words, np.diff(np.searchsorted(starts, texts.offsets))
