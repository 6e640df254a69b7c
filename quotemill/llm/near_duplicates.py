"""Near-duplicate detection with HyperMinHash.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Nodes that match on a band of registers share an LSH bucket. Full shingle sets are loaded only
   for these candidates.
3. Buckets are grouped by their minimum node, the leader. Members are compared with the leader and
   with each other in tiles. The work is linear in the group size, and any group that fits in one
   tile is fully resolved.
4. If a bucket of a larger group still spans several components, nodes outside its largest component
   are compared with the whole bucket, block by block. No candidate is dropped.

Edges and components stay in distributed tables throughout.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm import hyperminhash
from quotemill.llm.arrays import to_list_array, mix64, row_sums
from quotemill.llm.columns import map_texts, to_struct_array, text_or_empty
from quotemill.llm.components import connected_components
from quotemill.llm.tiles import (
    find_verified_edges,
    assign_grid_tiles,
    assign_leader_tiles,
)
from quotemill.operators.partitioning import max_broadcast_rows
from quotemill.sources.scratch import ScratchSpace, materialize

_FINGERPRINT_COLUMNS = ["low", "high"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their word shingles is at least ``threshold``.

    LSH bands are sized so that a pair exactly at the threshold is missed with probability at most
    ``miss_chance``. More similar pairs are missed far less often, and there are no false positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, without floating-point representation error."""
        return Fraction(self.threshold).limit_denominator(10**6)


@dataclass(frozen=True)
class BlockSize:
    """Approximate limits on the documents and shingles a task holds for one block of a group."""

    documents: int = 256
    shingles: int = 2_000_000

    def load(self) -> Column:
        """Return the block capacity that a row uses, measured in shingles."""
        return F.greatest("n_shingles", F.lit(self.shingles // self.documents))

    def blocks(self, load: Column) -> Column:
        """Return the number of blocks needed to hold ``load``."""
        return F.ceil(load / self.shingles)


def near_duplicate_classes(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_size: BlockSize = BlockSize(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``documents``.

    ``component_id`` is the minimum key in the connected component, and ``kept`` marks rows with
    that key. Null, empty and wordless texts have no shingles and never match. Rows are identified
    by key and text, so keys may repeat; a component's ID is null only if all its keys are null.
    Other columns are ignored, texts are not truncated, and empty input returns no rows.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        rows = _DuplicateSearch(
            documents, similarity, block_size, key, text, scratch
        ).classified()
        row_key = F.col("identity.key")
        component_id = F.coalesce("first", "identity")["key"]
        is_kept = row_key.eqNullSafe(component_id).alias("kept")
        return materialize(
            rows.select(
                row_key.alias(key),
                "n_shingles",
                component_id.alias("component_id"),
                is_kept,
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_size: BlockSize = BlockSize(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per component of ``near_duplicate_classes``, preserving all columns.

    If several rows share the minimum key, only one is kept. Texts with no words are always kept.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        rows = _DuplicateSearch(
            documents, similarity, block_size, key, text, scratch
        ).classified()
        is_canonical = (F.col("identity") == F.col("first")).alias("leading")
        counts = (
            rows.filter(F.isnotnull("first")).groupBy("identity", is_canonical).count()
        )
        duplicates = materialize(
            counts.filter(~F.col("leading") | (F.col("count") > 1))
        )

    identity = _row_identity(key, text)
    unique_rows = _filter_by_identity(documents, identity, duplicates, "left_anti")
    if duplicates.filter("leading").isEmpty():
        return unique_rows
    repeated_rows = _filter_by_identity(
        documents, identity, duplicates.filter("leading"), "left_semi"
    )
    deduplicated = repeated_rows.groupBy(identity).agg(
        F.first(F.struct("*")).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


@dataclass(frozen=True)
class _DuplicateSearch:
    """The stages of one search. Join inputs are materialized so Spark can split skewed keys."""

    documents: DataFrame
    similarity: SimilarityConfig
    block_size: BlockSize
    key: str
    text: str
    scratch: ScratchSpace

    def classified(self) -> DataFrame:
        """Return ``identity``, ``n_shingles`` and ``first`` for each row.

        ``first`` is the minimum identity in the row's component, or null if it has no duplicates.
        """
        checkpoint = self.scratch.keep
        rows = checkpoint("rows", self._sketched())
        by_fingerprint = rows.filter(F.col("n_shingles") > 0).groupBy(
            *_FINGERPRINT_COLUMNS, "n_shingles"
        )
        nodes = by_fingerprint.agg(
            F.min("identity").alias("identity"),
            F.count("*").alias("copies"),
            F.first("bands").alias("bands"),
        )
        nodes = checkpoint(
            "nodes", nodes.withColumn("node", F.monotonically_increasing_id())
        )

        node_roots = nodes.drop("bands").join(self._components(nodes), "node", "left")
        node_roots = checkpoint(
            "rooted", node_roots.withColumn("root", F.coalesce("root", "node"))
        )
        components = node_roots.groupBy("root").agg(
            F.min("identity").alias("first"), F.sum("copies").alias("rows")
        )
        components = checkpoint("classes", components.filter(F.col("rows") > 1))
        canonical_ids = node_roots.join(components, "root").select(
            *_FINGERPRINT_COLUMNS, "first"
        )
        return rows.join(canonical_ids, _FINGERPRINT_COLUMNS, "left").select(
            "identity", "n_shingles", "first"
        )

    def _sketched(self) -> DataFrame:
        """Compute each row's identity, shingle count, 128-bit set fingerprint and LSH band keys."""
        shingle_size = self.similarity.shingle_words
        rows_per_band = hyperminhash.choose_rows_per_band(
            self.similarity.threshold, self.similarity.miss_chance
        )

        def compute_sketches(texts: pa.Array) -> pa.Array:
            shingles, offsets = hyperminhash.shingle_sets(texts, shingle_size)
            bands = hyperminhash.band_keys(
                hyperminhash.sketch(shingles, offsets), rows_per_band
            )
            return to_struct_array(
                n_shingles=np.diff(offsets),
                low=row_sums(shingles.view(np.int64), offsets),
                high=row_sums(mix64(shingles).view(np.int64), offsets),
                bands=_matrix_to_list_array(bands),
            )

        schema = "n_shingles long, low long, high long, bands array<long>"
        sketch_col = map_texts(compute_sketches, schema, self.text).alias("sketch")
        identity = _row_identity(self.key, self.text).alias("identity")
        return self.documents.select(identity, sketch_col).select(
            "identity", "sketch.*"
        )

    def _full_sets(self, nodes: DataFrame) -> DataFrame:
        """Rescan the texts to compute the shingle sets and registers of ``nodes``."""
        shingle_size = self.similarity.shingle_words

        def compute_sets(texts: pa.Array) -> pa.Array:
            shingles, offsets = hyperminhash.shingle_sets(texts, shingle_size)
            return to_struct_array(
                shingles=to_list_array(shingles.view(np.int64), offsets),
                registers=pa.array(
                    map(bytes, hyperminhash.sketch(shingles, offsets)), pa.binary()
                ),
            )

        candidates = self.scratch.keep("wanted", nodes.select("identity", "node"))
        identity = _row_identity(self.key, self.text).alias("identity")
        texts = self.documents.select(identity, F.col(self.text).alias("text"))
        node_texts = texts.join(
            _broadcast_if_small(candidates), "identity"
        ).dropDuplicates(["node"])
        set_col = map_texts(
            compute_sets, "shingles array<long>, registers binary", "text"
        )
        return node_texts.select("node", set_col.alias("set")).select("node", "set.*")

    def _components(self, nodes: DataFrame) -> DataFrame:
        """Return the component ``root`` of each ``node`` connected to one with a smaller ID."""
        checkpoint = self.scratch.keep
        threshold = self.similarity.exact_threshold
        bands = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
        buckets = bands.groupBy("band").agg(
            F.min("node").alias("group"), F.count("*").alias("n")
        )
        buckets = checkpoint("buckets", buckets.filter(F.col("n") > 1).drop("n"))
        members = checkpoint("members", bands.join(buckets, "band"))
        group_members = members.select("group", "node", "n_shingles").distinct()
        num_blocks = self.block_size.blocks(F.sum(self.block_size.load()))
        groups = checkpoint(
            "groups", group_members.groupBy("group").agg(num_blocks.alias("blocks"))
        )
        shingle_sets = checkpoint(
            "sets", self._full_sets(nodes.join(members, "node", "left_semi"))
        )

        edges = find_verified_edges(
            assign_leader_tiles(group_members.join(groups, "group")),
            shingle_sets,
            threshold,
        )
        roots = connected_components(edges, self.scratch, "led")
        large_groups = groups.filter(F.col("blocks") > 1)
        if large_groups.isEmpty():
            return roots

        candidates = members.join(large_groups, "group", "left_semi").join(
            roots, "node", "left"
        )
        root = F.coalesce("root", "node").alias("root")
        candidates = candidates.select(
            F.col("band").alias("group"), "node", "n_shingles", root
        )
        return self._settled(checkpoint("suspects", candidates), shingle_sets, roots)

    def _settled(
        self, members: DataFrame, shingle_sets: DataFrame, roots: DataFrame
    ) -> DataFrame:
        """Compare each group's ``members`` across components and return the updated ``roots``."""
        checkpoint = self.scratch.keep
        threshold = self.similarity.exact_threshold
        groups = checkpoint(
            "unsettled", _find_unresolved_groups(members, self.block_size)
        )
        max_blocks = groups.agg(F.max("lefts")).first()[0]
        if max_blocks is None:
            return roots
        if max_blocks > 1:
            large_group_members = members.join(
                groups.filter(F.col("lefts") > 1), "group", "left_semi"
            )
            isolated_nodes = _find_isolated_nodes(
                shingle_sets.join(large_group_members, "node", "left_semi"), threshold
            )
            pruned = large_group_members.join(isolated_nodes, "node", "left_semi")
            members = checkpoint(
                "linkable", members.join(pruned, ["group", "node"], "left_anti")
            )
            groups = checkpoint(
                "still-unsettled", _find_unresolved_groups(members, self.block_size)
            )

        tile_assignments = assign_grid_tiles(members.join(groups, "group"))
        edges = checkpoint(
            "late-links", find_verified_edges(tile_assignments, shingle_sets, threshold)
        )
        if edges.isEmpty():
            return roots
        merged_roots = connected_components(edges, self.scratch, "late")
        root_map = merged_roots.select(
            F.col("node").alias("root"), F.col("root").alias("merged")
        )
        remapped = roots.join(root_map, "root", "left").select(
            "node", F.coalesce("merged", "root")
        )
        return merged_roots.union(remapped)


def _row_identity(key: str, text: str) -> Column:
    """Build a row identifier from the key and text hash. It sorts by key, with nulls last."""
    key_col = F.col(key)
    digest = F.xxhash64(text_or_empty(text))
    return F.struct(
        key_col.isNull().alias("keyless"), key_col.alias("key"), digest.alias("digest")
    )


def _broadcast_if_small(identities: DataFrame) -> DataFrame:
    """Count the rows and add a broadcast hint if within the limit. Assumes narrow rows."""
    is_small = identities.count() <= max_broadcast_rows(identities.sparkSession)
    return F.broadcast(identities) if is_small else identities


def _filter_by_identity(
    documents: DataFrame, identity: Column, identities: DataFrame, how: str
) -> DataFrame:
    identities = _broadcast_if_small(identities.select("identity"))
    return documents.join(identities, identity == identities["identity"], how)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def _find_isolated_nodes(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find nodes with too many unshared shingles to match any other node in ``shingle_sets``.

    Pages generated from one template share buckets without being near-duplicates. Pruning them
    avoids pairwise comparisons.
    """
    shingles = shingle_sets.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles")
    )
    frequencies = shingles.groupBy("col").agg(
        F.count("*").alias("holders"),
        F.min("node").alias("node"),
        F.sum("size").alias("size"),
    )
    unshared_counts = (
        frequencies.filter(F.col("holders") == 1).groupBy("node", "size").count()
    )
    num_shared = F.col("size") - F.col("count")
    return unshared_counts.filter(
        num_shared * threshold.denominator < F.col("size") * threshold.numerator
    )


def _find_unresolved_groups(members: DataFrame, block_size: BlockSize) -> DataFrame:
    """Find groups that span multiple components.

    ``main`` is the root of the largest component. ``lefts`` is the block count for the other
    components, and ``rights`` is the block count for the whole group.
    """
    component_loads = members.groupBy("group", "root").agg(
        F.sum(block_size.load()).alias("load")
    )
    total_load = F.sum("load")
    non_main_load = F.sum("load") - F.max("load")
    groups = component_loads.groupBy("group").agg(
        F.max_by("root", "load").alias("main"),
        block_size.blocks(non_main_load).alias("lefts"),
        block_size.blocks(total_load).alias("rights"),
    )
    return groups.filter(F.col("lefts") > 0)
