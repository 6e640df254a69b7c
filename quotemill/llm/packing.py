"""Sequence packing with the minimum bin slack heuristic, to minimize the number of sequences.

Each sequence starts with the longest remaining chunk. A subset-sum table, stored as an integer
bitset, selects the available lengths that best fill the remaining capacity, and those chunks are
removed (Gupta and Ho; Fleszar and Hindi). The packer receives only lengths, hash-partitioned into
shards that are packed in parallel. Chunks from underfilled sequences are then pooled and repacked
until they fit in one shard. If the lengths leave most sequences underfilled under any packing, the
pool stops shrinking, and later passes repack only the least-filled sequence of each shard.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from quotemill.operators.partitioning import repartition_across_tasks
from quotemill.sources.scratch import materialize

_PLACEMENT_SCHEMA = "row long, size long, sequence_id long, offset long, underfilled boolean, emptiest boolean"


def pack(
    chunks: DataFrame,
    capacity: int,
    *,
    pieces_per_shard: int = 50_000,
    length: str = "length",
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Every row is assigned, including duplicates, and chunks of equal length are interchangeable. A
    null length counts as 0. A length that is negative or above ``capacity`` raises ``ValueError``.
    Existing output columns are overwritten, and empty input returns no rows.
    """
    size = F.zeroifnull(F.col(length).cast("long")).alias("size")
    # Materializing fixes the generated row IDs, so both sides of the join see the same values.
    row_id = F.monotonically_increasing_id().alias("row")
    indexed = materialize(chunks.select(row_id, size, F.struct("*").alias("piece")))
    is_invalid = ~F.col("size").between(0, capacity)
    num_rows, num_invalid = indexed.agg(F.count("*"), F.count_if(is_invalid)).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have a length outside 0 to {capacity}")

    singletons = indexed.selectExpr("row", "size", "row AS sequence_id", "0L AS offset")
    placements = _pack_in_passes(singletons, num_rows, capacity, pieces_per_shard)
    passthrough_cols = [
        name for name in chunks.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return indexed.join(placements, "row").select(
        *(F.col("piece")[name].alias(name) for name in passthrough_cols),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame, *, ids: str = "ids") -> DataFrame:
    """Return each sequence's concatenated ``ids`` and the start ``offsets`` of its chunks."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", F.col(ids).alias("ids"))))
    return packed.groupBy("sequence_id").agg(
        F.flatten(chunks["ids"]).alias("ids"), chunks["offset"].alias("offsets")
    )


def bin_pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence and offset for each length. Empty chunks get sequence 0, offset 0."""
    nonempty = np.flatnonzero(lengths)
    bins = list(_fill_sequences(Counter(lengths[nonempty].tolist()), capacity))
    slot_lengths = np.array(
        [length for bin_lengths in bins for length in bin_lengths], np.int64
    )
    first_slots = lengths_to_offsets([len(bin_lengths) for bin_lengths in bins])
    slot_sequences = offsets_to_row_indices(first_slots)
    starts = lengths_to_offsets(slot_lengths)
    slot_offsets = starts[:-1] - starts[first_slots[slot_sequences]]

    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    chunk_order = nonempty[np.argsort(lengths[nonempty], kind="stable")]
    slot_order = np.argsort(slot_lengths, kind="stable")
    sequences[chunk_order], offsets[chunk_order] = (
        slot_sequences[slot_order],
        slot_offsets[slot_order],
    )
    return sequences, offsets


def solve_subset_sum(
    lengths: list[int], available: Counter, capacity: int
) -> list[int]:
    """Select the ``available`` lengths with the largest sum that fits within ``capacity``.

    ``lengths`` must be ascending. Bit ``s`` of ``reachable`` is set if some subset sums to ``s``.
    Long chunks are tried first and the search stops at an exact fit, which saves short chunks for
    the gaps that need them.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    history = []
    for i in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[i]
        remaining = min(available[length], capacity // length)
        group_size = 1
        # Binary decomposition: groups of 1, 2, 4, ... can sum to any number of copies.
        while remaining:
            copies = min(group_size, remaining)
            history.append((reachable, length, copies))
            reachable |= reachable << length * copies & mask
            remaining = remaining - copies
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    selected, total = [], reachable.bit_length() - 1
    for prev_reachable, length, copies in reversed(history):
        if not prev_reachable >> total & 1:
            selected += [length] * copies
            total -= length * copies
    return selected


def _pack_in_passes(
    pending: DataFrame, num_rows: int, capacity: int, rows_per_shard: int
) -> DataFrame:
    """Repack iteratively and return the sequence and offset of each row of ``pending``."""
    finalized, first_shard, is_shrinking = [], 0, True
    num_shards = max(1, math.ceil(num_rows / rows_per_shard))
    while num_shards > 1:
        placements = materialize(_repack(pending, capacity, first_shard, num_shards))
        first_shard += num_shards
        needs_repack = F.col("underfilled") & (F.lit(is_shrinking) | F.col("emptiest"))
        finalized.append(placements.filter(~needs_repack))
        pending = placements.filter(needs_repack)
        required_shards = math.ceil(pending.count() / rows_per_shard)
        if is_shrinking:
            is_shrinking = required_shards <= math.ceil(num_shards / 2)
            num_shards = required_shards
        else:
            num_shards = min(required_shards, num_shards // 2)
    finalized.append(_repack(pending, capacity, first_shard, 1))
    return reduce(DataFrame.union, finalized).select("row", "sequence_id", "offset")


def _repack(
    pending: DataFrame, capacity: int, first_shard: int, num_shards: int
) -> DataFrame:
    """Hash-partition by sequence and repack each shard, unless that would use more sequences."""

    def pack_shard(group_key: tuple, shard_rows: pa.Table) -> pa.Table:
        shard_rows = shard_rows.sort_by("row")
        sizes = shard_rows["size"].to_numpy()
        sequences, offsets = bin_pack(sizes, capacity)
        _, prev_sequences = np.unique(
            shard_rows["sequence_id"].to_numpy(), return_inverse=True
        )
        if sequences.max() > prev_sequences.max():
            sequences = prev_sequences
            offsets = shard_rows["offset"]
        sequence_lengths = np.bincount(sequences, sizes)
        return pa.table(
            {
                "row": shard_rows["row"],
                "size": sizes,
                "sequence_id": sequences + (group_key[0].as_py() << 32),
                "offset": offsets,
                "underfilled": sequence_lengths[sequences] < capacity,
                "emptiest": sequences == sequence_lengths.argmin(),
            }
        )

    shard = first_shard + F.pmod(F.xxhash64("sequence_id"), F.lit(num_shards))
    groups = repartition_across_tasks(
        pending.withColumn("shard", shard), "shard"
    ).groupBy("shard")
    return groups.applyInArrow(pack_shard, _PLACEMENT_SCHEMA)


def _fill_sequences(available: Counter, capacity: int) -> Iterator[list[int]]:
    """Yield the chunk lengths of each sequence, reusing a pattern while enough chunks remain."""
    lengths = sorted(available)
    while lengths:
        longest = lengths[-1]
        available[longest] -= 1
        pattern = [
            longest,
            *reversed(solve_subset_sum(lengths, available, capacity - longest)),
        ]
        available[longest] += 1
        required = Counter(pattern)
        repeats = min(
            available[length] // copies for length, copies in required.items()
        )
        for length, copies in required.items():
            available[length] -= repeats * copies
            if not available[length]:
                del lengths[bisect_left(lengths, length)]
        yield from [pattern] * repeats
