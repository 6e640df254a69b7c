"""Approximate nearest neighbour search by inner product, using an LSH forest.

Each tree is a sorted array of 32-bit random hyperplane hashes. A query descends to its longest
matching prefix, then ascends all trees in step (Bawa et al., "LSH Forest") until a row as close as
its k-th best result is unlikely to have been missed (Aumüller et al., "PUFFINN").

Rows are hash-partitioned by ID into shards of bounded size, each with its own forest, so duplicate
vectors do not cause skew. Every query block is run against every shard in two passes. The first
scores only the longest prefix matches, giving each query a lower bound on its k-th best score. The
second ascends only as far as that bound requires, which avoids a full local top-k search in shards
that contain none of the query's neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.arrays import lengths_to_offsets, concat_ranges
from quotemill.operators.partitioning import repartition_across_tasks
from quotemill.sources.scratch import materialize

_BITS = 32
# Minimum number of longest-prefix matches to score in each shard.
_FIRST_CANDIDATES = 64
# Vectors with norms in this range can be multiplied in float32 without overflow or underflow.
_SHORTEST, _LONGEST = 1e-15, 1e15
_EPSILON = float(np.finfo(np.float32).eps)
_INDEX = (
    "dimensions int, shard long, trees int, longest double, "
    "ids binary, vectors binary, hashes binary, leaves binary"
)


class LSHForest:
    """The LSH trees of one shard, stored as concatenated arrays.

    Within a tree, hashes that share their first ``bucket_bits`` bits form a bucket, which holds a
    few entries on average. ``starts`` gives the offset of each bucket, and therefore of any shorter
    prefix.
    """

    def __init__(self, shard: dict) -> None:
        self.trees = shard["trees"]
        self.longest = shard["longest"]
        self.ids = np.frombuffer(shard["ids"], np.int64)
        itemsize = len(shard["vectors"]) // (len(self.ids) * shard["dimensions"])
        self.vectors = np.frombuffer(shard["vectors"], f"f{itemsize}").reshape(
            len(self.ids), -1
        )
        self.leaves = np.frombuffer(shard["leaves"], np.min_scalar_type(len(self.ids)))
        self.strings = np.frombuffer(shard["hashes"], np.uint32)
        self.bucket_bits = bits = max(len(self.ids).bit_length() - 2, 1)
        prefixes = (
            tree >> _BITS - bits for tree in self.strings.reshape(self.trees, -1)
        )
        self.starts = lengths_to_offsets(
            np.hstack([np.bincount(p, minlength=1 << bits) for p in prefixes])
        )

    def hashes(self, queries: np.ndarray) -> np.ndarray:
        """Return the hash of each query for each tree."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return _hash_vectors(np.pad(scaled, [(0, 0), (0, 1)]), self.trees).T

    def nearest(
        self,
        query: np.ndarray,
        hashes: np.ndarray,
        visited: np.ndarray,
        k: int,
        recall: float,
        *,
        floor: float = -math.inf,
        min_candidates: int = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` rows found that score at least ``floor``.

        Rows marked in ``visited`` are skipped, and the mask is updated in place. If ``recall`` is
        0, the search stops once it has examined ``min_candidates`` rows.
        """
        rows = np.empty(0, np.intp)
        scores = np.empty(0)
        num_candidates = 0
        query_norm = math.hypot(*query.tolist())
        threshold = np.float64(floor)
        max_score = self.longest * query_norm
        fits_float32 = (
            _SHORTEST < query_norm < _LONGEST and _SHORTEST < self.longest < _LONGEST
        )
        for depth, matched_rows in self._ascent(hashes, min_candidates):
            previously_visited = visited.copy()
            visited[matched_rows.astype(np.intp)] = True
            (new_rows,) = (visited ^ previously_visited).nonzero()
            num_candidates += len(new_rows)
            if fits_float32 and threshold > -math.inf:
                new_rows = self._contenders(new_rows, query, threshold, max_score)
            if len(new_rows):
                vectors = self.vectors.take(new_rows, 0).astype(np.float64, copy=False)
                # Unlike matmul, einsum rounds the same at any row position, so duplicates tie.
                products = np.einsum("rd,d->r", vectors, query)
                mask = ~(products < floor)
                rows = np.append(rows, new_rows[mask])
                scores = np.append(scores, products[mask])
                rows, scores = _best(rows, scores, k)
                if len(rows) == k:
                    threshold = scores[-1]
            if num_candidates < min_candidates:
                continue
            if not recall or self._chance_seen(threshold / max_score, depth) > recall:
                break
        return self.ids[rows], scores

    def _ascent(
        self, hashes: np.ndarray, min_leaves: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each depth up to the root, with the leaves that first match ``hashes`` there.

        No leaf is repeated. Within the query's buckets, traversal starts at the depth where at
        least ``min_leaves`` leaves match. Above the buckets, each step adds the sibling subtree.
        """
        bits = self.bucket_bits
        buckets = np.arange(self.trees) << bits | hashes >> _BITS - bits
        start = self.starts.take(buckets)
        end = self.starts.take(buckets + 1)
        positions = concat_ranges(start, end - start)
        _, differing_bits = np.frexp(
            self.strings.take(positions) ^ hashes.repeat(end - start)
        )
        leaves = self.leaves.take(positions)
        prefix_lengths = _BITS - differing_bits
        start_depth = _BITS
        if min_leaves:
            start_depth = (
                int(np.sort(prefix_lengths)[-min_leaves])
                if min_leaves <= len(prefix_lengths)
                else bits
            )
        yield start_depth, leaves[prefix_lengths >= start_depth]
        for depth in reversed(range(bits, start_depth)):
            yield depth, leaves[prefix_lengths == depth]

        widths = 1 << np.arange(bits)[:, None]
        siblings = (buckets & -widths) ^ widths
        sibling_starts = self.starts.take(siblings)
        sizes = self.starts.take(siblings + widths) - sibling_starts
        for depth, start, size in zip(reversed(range(1, bits)), sibling_starts, sizes):
            yield depth, self.leaves.take(concat_ranges(start, size))
        yield 0, np.arange(len(self.ids))

    def _contenders(
        self, rows: np.ndarray, query: np.ndarray, threshold: float, max_score: float
    ) -> np.ndarray:
        """Return the ``rows`` that may reach ``threshold``, using a fast product in their dtype.

        Rounding error is at most half an epsilon of ``max_score``, the highest possible score, per
        dimension. The margin is twice that, so no row at or above the threshold is dropped.
        """
        approx_scores = self.vectors.take(rows, 0) @ query.astype(self.vectors.dtype)
        margin = (len(query) + 2) * _EPSILON * max_score
        return rows[approx_scores >= threshold - margin]

    def _chance_seen(self, cosine: float, depth: int) -> float:
        """Return the probability of a ``depth``-bit prefix collision in any tree at this angle."""
        bit_collision_prob = 1 - math.acos(max(-1.0, min(cosine, 1.0))) / math.pi
        return 1 - (1 - bit_collision_prob**depth) ** self.trees


def build_index(
    rows: DataFrame,
    *,
    trees: int = 64,
    rows_per_shard: int = 16_384,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Build an LSH forest for each shard of ``rows``, as a storable table with one row per forest.

    Rows are skipped if their key is null, or their vector is null, empty, zero or has a null or
    non-finite component. Rows are deduplicated by key, keeping the maximum vector.
    """
    num_shards = max(1, math.ceil(rows.count() / rows_per_shard))

    def build_shard(group_key: tuple, shard_rows: pa.Table) -> pa.Table:
        shard_rows = shard_rows.sort_by("id")
        vectors = _to_matrix(shard_rows)
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        max_norm = norms.max()
        # Add a coordinate that equalizes the norms, so ranking by angle ranks by inner product.
        augmented = np.column_stack(
            [vectors / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)]
        )
        hashes = _hash_vectors(augmented, trees)
        leaves = np.argsort(hashes, axis=1).astype(np.min_scalar_type(len(shard_rows)))
        is_float32 = shard_rows["vector"].type.value_type == pa.float32()
        arrays = {
            "ids": shard_rows["id"].to_numpy(),
            "vectors": vectors.astype(np.float32) if is_float32 else vectors,
            "hashes": np.take_along_axis(hashes, leaves, axis=1),
            "leaves": leaves,
        }
        metadata = {
            "dimensions": group_key[0],
            "shard": group_key[1],
            "trees": np.int32(trees),
        }
        serialized = {name: array.tobytes() for name, array in arrays.items()}
        return pa.Table.from_pylist([metadata | {"longest": max_norm} | serialized])

    sharded = _filter_valid_vectors(rows, key, vector).withColumn(
        "shard", _hash_bucket(num_shards)
    )
    groups = repartition_across_tasks(sharded, "dimensions", "shard").groupBy(
        "dimensions", "shard"
    )
    return materialize(groups.applyInArrow(build_shard, _INDEX))


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    exclude_self: bool = True,
    queries_per_block: int = 16_384,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return query_id, rank, vec_id and score for the top ``k`` inner products found per query.

    Each true neighbour is found with probability at least ``recall``, regardless of the data; 1
    makes the search exact. Scores use the original vectors in double precision, and ties go to the
    smaller ID. A query is compared only with rows of the same dimension, and ``exclude_self`` skips
    the row with the same key. Invalid and duplicate queries are handled as in ``build_index``.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    make_search = partial(
        _make_shard_search,
        min_candidates=max(k, _FIRST_CANDIDATES),
        exclude_self=exclude_self,
    )
    valid_queries = _filter_valid_vectors(queries, key, vector).withColumn(
        "floor", F.lit(None).cast("double")
    )
    if num_shards > 1:
        # Any k scores give a valid lower bound, so a shard needs little more than its share of k.
        k_per_shard = min(k, 2 + 2 * k // num_shards)
        first_pass = _search_shards(
            index,
            valid_queries,
            num_shards,
            num_blocks,
            make_search(k_per_shard, recall=0),
        )
        lower_bounds = first_pass.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        valid_queries = valid_queries.drop("floor").join(
            materialize(lower_bounds), "id", "left"
        )
    num_blocks = max(num_blocks, math.ceil(parallelism / num_shards))
    return _search_shards(
        index, valid_queries, num_shards, num_blocks, make_search(k, recall)
    ).filter(F.col("rank") <= k)


def _make_shard_search(
    k: int, recall: float, *, min_candidates: int, exclude_self: bool
) -> Callable:
    """Create the cogroup function that searches one shard for one block of queries."""

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = [np.empty(0, np.int64)]
        neighbour_ids = [np.empty(0, np.int64)]
        scores = [np.empty(0)]
        if len(shard) and len(block):
            forest = LSHForest(shard.to_pylist()[0])
            vectors = _to_matrix(block)
            find_nearest = partial(
                forest.nearest, k=k, recall=recall, min_candidates=min_candidates
            )
            keys = block["id"].to_numpy()
            floors = block["floor"].fill_null(-math.inf).to_numpy()
            for query_id, query, hashes, floor in zip(
                keys, vectors, forest.hashes(vectors), floors
            ):
                excluded = (forest.ids == query_id) & exclude_self
                ids, products = find_nearest(query, hashes, excluded, floor=floor)
                query_ids.append(np.full(len(ids), query_id))
                neighbour_ids.append(ids)
                scores.append(products)
        columns = {"query_id": query_ids, "vec_id": neighbour_ids, "score": scores}
        return pa.table(
            {name: np.concatenate(parts) for name, parts in columns.items()}
        )

    return search_shard


def _search_shards(
    index: DataFrame,
    queries: DataFrame,
    num_shards: int,
    num_blocks: int,
    search_fn: Callable,
) -> DataFrame:
    """Apply ``search_fn`` to every (shard, query block) pair and rank the results per query."""
    group_keys = ("dimensions", "shard", "block")
    forests = index.withColumn("block", _explode_buckets(num_blocks))
    shard_queries = queries.withColumn("block", _hash_bucket(num_blocks)).withColumn(
        "shard", _explode_buckets(num_shards)
    )
    cogrouped = (
        repartition_across_tasks(forests, *group_keys)
        .groupBy(*group_keys)
        .cogroup(
            repartition_across_tasks(shard_queries, *group_keys).groupBy(*group_keys)
        )
    )
    results = cogrouped.applyInArrow(
        search_fn, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    # NaN sorts above infinity, and a null component makes the whole predicate null.
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return (
        rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
        .filter(
            F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
        )
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_buckets - 1)))


def _to_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(rows), -1)


def _hash_vectors(vectors: np.ndarray, trees: int) -> np.ndarray:
    """Return the random hyperplane hashes of ``vectors``, with shape (trees, vectors)."""
    rng = np.random.RandomState(0)
    vectors = vectors.astype(np.float32)
    hashes = np.empty((trees, len(vectors)), np.uint32)
    for tree in range(trees):
        planes = rng.standard_normal((vectors.shape[1], _BITS)).astype(np.float32)
        hashes[tree] = np.packbits(vectors @ planes > 0).view(">u4")
    return hashes


def _best(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` rows and scores, highest first. Row index (ID order) breaks ties."""
    if len(rows) > k:
        mask = ~(scores < np.partition(scores, -k)[-k])
        rows, scores = rows[mask], scores[mask]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]
