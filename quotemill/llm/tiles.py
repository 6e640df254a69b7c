"""Verify near-duplicates within candidate groups, split into tiles of bounded size.

Each tile compares sketches first, and compares full shingle sets only for pairs that could meet the
threshold. It skips already connected pairs and returns at most one edge per member, not all pairs.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from quotemill.llm.hyperminhash import BUCKETS, estimate_jaccard
from quotemill.llm.strings import to_bytes
from quotemill.operators.partitioning import repartition_across_tasks

# Skip verifying pairs whose Jaccard estimate is over this many standard errors below the threshold.
_STANDARD_ERRORS = 5


def assign_leader_tiles(members_df: DataFrame) -> DataFrame:
    """Hash each group's nodes into ``blocks`` tiles, replicating the group leader to all of them."""
    n_blocks = F.col("blocks")
    is_leader = F.col("node") == F.col("group")
    tile_ids = F.when(is_leader, _all_block_ids(n_blocks)).otherwise(
        F.array(_block_id(n_blocks))
    )
    return members_df.select(
        "group",
        F.explode(tile_ids).alias("tile"),
        "node",
        F.col("node").alias("root"),
        F.lit(True).alias("probing"),
    )


def assign_grid_tiles(members_df: DataFrame) -> DataFrame:
    """Assign each group's nodes to a grid of tiles for pairwise comparison.

    The grid crosses ``lefts`` blocks of the nodes outside the ``main`` component with ``rights``
    blocks of all nodes.
    """
    n_left, n_right = F.col("lefts"), F.col("rights")
    column_tiles = F.transform(
        _all_block_ids(n_left), lambda left: left * n_right + _block_id(n_right)
    )
    row_tiles = F.transform(
        _all_block_ids(n_right), lambda right: _block_id(n_left) * n_right + right
    )

    def assign_tiles(
        nodes_df: DataFrame, tile_ids: Column, is_probe: bool
    ) -> DataFrame:
        tile = F.explode(tile_ids).alias("tile")
        return nodes_df.select(
            "group", tile, "node", "root", F.lit(is_probe).alias("probing")
        )

    probes_df = members_df.filter(F.col("root") != F.col("main"))
    return assign_tiles(members_df, column_tiles, False).union(
        assign_tiles(probes_df, row_tiles, True)
    )


def find_verified_edges(
    assignments_df: DataFrame, shingles_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``root`` connecting all near-duplicates in each tile.

    ``assignments_df`` maps each ``node`` to its tiles and the ``root`` of its current component.
    Nodes flagged as ``probing`` are compared with all other nodes in the tile. ``shingles_df``
    provides each node's ``shingles`` and ``registers``. The edges connect component roots.
    """

    def find_tile_edges(members: pa.Table) -> pa.Table:
        roots = members["root"].to_numpy()
        new_roots = _Tile(members, threshold).join(roots, members["probing"].to_numpy())
        changed = new_roots != roots
        return pa.table({"node": roots[changed], "root": new_roots[changed]})

    tiles = repartition_across_tasks(
        assignments_df.join(shingles_df, "node"), "group", "tile"
    ).groupBy("group", "tile")
    return tiles.applyInArrow(find_tile_edges, "node long, root long")


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("group", "node"), n_blocks)


def _all_block_ids(n_blocks: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), n_blocks - 1)


class _Tile:
    def __init__(self, members: pa.Table, threshold: Fraction) -> None:
        shingle_sets = members["shingles"].combine_chunks()
        registers, _ = to_bytes(members["registers"].combine_chunks())
        self.shingles = shingle_sets.flatten().to_numpy().view(np.uint64)
        self.registers = registers.view(np.uint16).reshape(-1, BUCKETS)
        self.offsets = lengths_to_offsets(shingle_sets.value_lengths().to_numpy())
        self.sizes = np.diff(self.offsets)
        self.threshold = threshold

    def join(self, roots: np.ndarray, is_probe: np.ndarray) -> np.ndarray:
        """Merge probes with their near-duplicates and return each member's smallest reachable root."""
        roots, unvisited = roots.copy(), np.ones(len(roots), bool)
        for probe in np.flatnonzero(is_probe):
            unvisited[probe] = False
            candidates = np.flatnonzero(unvisited & (roots != roots[probe]))
            for predicate in (self._plausible, self._confirmed):
                if len(candidates):
                    candidates = candidates[predicate(probe, candidates)]
            if len(candidates):
                merged_roots = np.append(roots[candidates], roots[probe])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
        return roots

    def _plausible(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        estimates, n_buckets = estimate_jaccard(
            self.registers[probe],
            self.sizes[probe],
            self.registers[candidates],
            self.sizes[candidates],
        )
        threshold = float(self.threshold)
        std_errors = np.sqrt(threshold * (1 - threshold) / n_buckets)
        return estimates + _STANDARD_ERRORS * std_errors + 1 / n_buckets >= threshold

    def _confirmed(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_set = self.shingles[self.offsets[probe] : self.offsets[probe + 1]]
        sizes = self.sizes[candidates]
        candidate_sets = self.shingles[concat_ranges(self.offsets[candidates], sizes)]
        is_shared = (
            probe_set.take(np.searchsorted(probe_set, candidate_sets), mode="clip")
            == candidate_sets
        )
        intersection = row_sums(is_shared, lengths_to_offsets(sizes))
        union = len(probe_set) + sizes - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
