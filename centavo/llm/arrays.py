"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Odd-valued constants from the SplitMix64 generator.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in one flat array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, sizes_to_offsets(sizes))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        sizes = self.offsets[row_indices + 1] - starts
        return Ragged.of_sizes(self.values[index_ranges(starts, sizes)], sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = is_run_start(sorted_rows.values)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_rows.where(is_first)

    def sums(self, weights: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Return the per-row sums of ``weights``, which must have one entry per value."""
        totals = np.zeros(len(self), dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def index_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return is_first


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in sorted ``keys``, or -1 if absent. Searches in ascending order for speed."""
    if not len(keys):
        return np.full(len(queries), -1)
    order = np.argsort(queries)
    indices = np.empty(len(queries), np.int64)
    indices[order] = np.searchsorted(keys[:-1], queries[order])
    return np.where(keys[indices] == queries, indices, -1)


def sliding_uint_view(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view of the ``width``-byte little-endian unsigned integer at each byte offset."""
    return np.ndarray(max(len(data) - width + 1, 0), f"<u{width}", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective uint64 hash in which every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * _MIX_FACTORS[0]
    values = (values ^ (values >> 27)) * _MIX_FACTORS[1]
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of ``window_size`` hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for shift in range(1, window_size):
        window_hashes *= HASH_BASE
        window_hashes += hashes[shift : shift + n_windows]
    return window_hashes


def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and their counts."""
    keys = np.sort(keys)
    starts = np.flatnonzero(is_run_start(keys))
    return keys[starts], np.diff(starts, append=len(keys))


def preaggregate_counts(
    batches: Iterable[tuple[np.ndarray, np.ndarray]], capacity: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate (keys, counts) batches into ``key`` and ``count`` rows before the shuffle.

    The buffer is flushed whenever the merged counts fill over half of ``capacity``, so a key may be emitted repeatedly.
    """

    def merge_counts(
        buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*buffer))
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(is_run_start(keys[order]))
        return keys[order[starts]], np.add.reduceat(counts[order], starts)

    def to_record_batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"key": keys.view(np.int64), "count": counts})

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(len(keys) for keys, _ in buffer) > capacity:
            buffer = [merge_counts(buffer)]
            if len(buffer[0][0]) > capacity // 2:
                yield to_record_batch(*buffer.pop())
    if buffer:
        yield to_record_batch(*merge_counts(buffer))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
