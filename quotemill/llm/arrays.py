"""NumPy helpers for ragged arrays, stored as flat values and row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The golden ratio as a 64-bit fraction, and the multipliers of the SplitMix64 finaliser.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row ``lengths`` to start offsets, followed by the last row's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row independently, so rounding errors do not carry across rows."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    totals = np.zeros(len(offsets) - 1, dtype)
    totals[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows], dtype=dtype)
    return totals


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices whose ``sizes`` total at most ``limit``. A larger row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection with full avalanche, to uint64 ``values``."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def window_starts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a start mask and row offsets for the windows of ``size`` values that fit in a row."""
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - size + 1, 0)
    is_start = np.ones(offsets[-1], bool)
    is_start[concat_ranges(offsets[:-1] + counts, lengths - counts)] = False
    return is_start, lengths_to_offsets(counts)


def window_hashes(
    values: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each row's sliding windows of ``size`` unsigned values, returning hashes and offsets.

    The hashes have the same bit width as the values, and only their high bits are well mixed.
    """
    multiplier = values.dtype.type(_GOLDEN_GAMMA >> (64 - 8 * values.itemsize))
    hashes = values * multiplier
    for step in range(1, size):
        hashes[:-step] += values[step:]
        hashes *= multiplier
    is_start, window_offsets = window_starts(offsets, size)
    return hashes[is_start], window_offsets


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert ``logits`` to probabilities along the last axis."""
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
