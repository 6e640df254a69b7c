"""Word shingles and their HyperMinHash sketches (Yu and Weber, "MinHash in LogLog space").

Each shingle is hashed into one of ``BUCKETS`` buckets. A 16-bit register stores a bucket's minimum
hash as its leading-zero count and the ten bits after the first set bit. Empty buckets store 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    window_hashes,
)
from quotemill.llm.strings import words

_BUCKET_BITS = 8
_FRACTION_BITS = 52
_MANTISSA_BITS = 10
BUCKETS = 1 << _BUCKET_BITS


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct 64-bit hashes of each text's ``size``-word shingles, and row offsets.

    ASCII is lowercased. A text under ``size`` words yields one shingle, or none if it has no words.
    """
    tokens = words(pc.ascii_lower(texts))
    counts = np.diff(tokens.offsets)
    padding = np.where(counts, np.maximum(size - counts, 0), 0)
    padded = np.insert(tokens.hashes(), np.repeat(tokens.offsets[1:], padding), 0)
    windows, offsets = window_hashes(padded, lengths_to_offsets(counts + padding), size)
    hashes = mix64(windows)
    for row_hashes in np.split(hashes, offsets[1:-1]):
        row_hashes.sort()
    is_first = np.append(hashes != np.roll(hashes, 1), True)
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(row_sums(is_first[:-1], offsets))


def sketch(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the HyperMinHash registers of each shingle set, with shape (set, bucket)."""
    min_hashes = np.full((len(offsets) - 1) * BUCKETS, np.inf)
    flat_indices = offsets_to_row_indices(offsets) * BUCKETS + (
        shingles >> 64 - _BUCKET_BITS
    ).astype(np.int64)
    fractions = ((shingles & (1 << _FRACTION_BITS) - 1) + 0.5) / (1 << _FRACTION_BITS)
    np.minimum.at(min_hashes, flat_indices, fractions)

    filled = np.isfinite(min_hashes)
    significands, exponents = np.frexp(min_hashes[filled])
    mantissas = ((2 * significands - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(len(min_hashes), np.uint16)
    registers[filled] = (1 - exponents) << _MANTISSA_BITS | mantissas
    return registers.reshape(-1, BUCKETS)


def choose_rows_per_band(similarity: float, max_miss_rate: float) -> int:
    """Return the largest LSH band size whose miss rate at ``similarity`` is within the limit, or 1."""
    candidates = (
        rows
        for rows in range(1, BUCKETS + 1)
        if (1 - similarity**rows) ** (BUCKETS // rows) <= max_miss_rate
    )
    return max(candidates, default=1)


def band_keys(registers: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of registers to a 64-bit key. The result has shape (set, band)."""
    num_bands = BUCKETS // rows_per_band
    bands = _densify(registers)[:, : num_bands * rows_per_band].reshape(
        -1, num_bands, rows_per_band
    )
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def estimate_jaccard(
    query: np.ndarray,
    query_size: int,
    candidates: np.ndarray,
    candidate_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's estimated Jaccard similarity to ``query``, and the bucket count used.

    Registers of different shingles collide when both minima have the same exponent and the same one
    of 1,024 mantissas. The expected number of collisions is subtracted from the matches.
    """
    query_filled = query > 0
    candidate_filled = candidates > 0
    matches = np.count_nonzero((candidates == query) & query_filled, axis=1)
    shared_buckets = np.count_nonzero(candidate_filled & query_filled, axis=1)
    union_buckets = np.maximum(
        np.count_nonzero(candidate_filled | query_filled, axis=1), 1
    )
    query_load = query_size / max(np.count_nonzero(query_filled), 1)
    loads = candidate_sizes / np.maximum(np.count_nonzero(candidate_filled, axis=1), 1)
    overlap = (
        query_load
        * loads
        / np.maximum((query_load + loads) * (query_load + loads - 1), 1)
    )
    collision_prob = overlap / (2 * np.log(2)) / (1 << _MANTISSA_BITS)
    return (matches - collision_prob * shared_buckets) / (
        1 - collision_prob
    ) / union_buckets, union_buckets


def _densify(registers: np.ndarray) -> np.ndarray:
    """Tag each register with its bucket index, and fill empty buckets from non-empty ones.

    All sets probe buckets in the same random order, so copied registers match as often as original
    ones (Shrivastava, "Optimal Densification"), and short texts get equally selective bands.
    """
    tagged = np.where(
        registers, registers | np.arange(BUCKETS, dtype=np.uint32) << 16, 0
    ).ravel()
    dense = tagged.copy()
    empty = np.flatnonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    attempt = 0
    while len(empty):
        attempt += 1
        probes = (
            mix64(np.arange(BUCKETS, dtype=np.uint64) + BUCKETS * attempt) % BUCKETS
        )
        probe_offsets = probes.astype(np.int64) - np.arange(BUCKETS)
        dense[empty] = copied = tagged[empty + probe_offsets[empty % BUCKETS]]
        empty = empty[copied == 0]
    return dense.reshape(registers.shape)
