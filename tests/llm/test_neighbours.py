"""Test LSH forest nearest-neighbour search against brute force."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest

from quotemill.llm import neighbours
from quotemill.llm.neighbours import LSHForest, build_index, nearest_neighbours
from quotemill.llm.queries import embedding_neighbours
from tests.helpers import rows
from tests.llm import brute_force, corpus


def table(spark, records):
    return spark.createDataFrame(
        list(records), "vec_id bigint, embedding array<double>"
    )


def clusters():
    """Generate 100 tight clusters of 30 unit vectors each, ordered by cluster."""
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(100, 32)), 30, 0) + rng.normal(
        0, 0.1, (3000, 32)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def build_forest(spark, points, element_type="double"):
    df = table(spark, enumerate(points.tolist()))
    df = df.withColumn("embedding", df.embedding.cast(f"array<{element_type}>"))
    return LSHForest(build_index(df).first().asDict())


def compute_recall(result_df, vectors, k):
    actual = set(rows(result_df, "query_id", "vec_id"))
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert len(actual) == k * len(query_ids)
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id, _ in brute_force.nearest(vectors, query_id, k)
    }
    return len(actual & expected) / len(expected)


def test_recall_on_sample_data(spark, data_root):
    embeddings = corpus.read_sample_table(
        str(data_root / "sf0.1"), "embeddings"
    ).to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    assert (
        compute_recall(
            embedding_neighbours(spark, str(data_root / "sf0.1")), vectors, 20
        )
        >= 0.95
    )


@pytest.mark.parametrize("target", [0.9, 1])
def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(spark, target):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 12)) * rng.lognormal(0, 0.4, (3000, 1))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = table(spark, vectors.items())
    index_df = build_index(df, rows_per_shard=1000)
    queries_df = df.filter("vec_id % 20 = 0")
    result_df = nearest_neighbours(
        index_df, queries_df, 10, recall=target, queries_per_block=40
    )
    assert index_df.count() == 3
    assert compute_recall(result_df, vectors, 10) >= target


def test_query_within_cluster_scans_few_rows(spark):
    points = clusters()
    forest = LSHForest(
        build_index(table(spark, enumerate(points.tolist()))).first().asDict()
    )
    seen = np.zeros(len(points), bool)
    ids, _ = forest.nearest(points[0], forest.hashes(points[:1])[0], seen, 10, 0.95)
    assert max(ids) < 30 and seen.sum() <= 60


@pytest.mark.parametrize("size", [1, 256, 3000])
def test_bottom_up_traversal_visits_each_leaf_once_at_its_prefix_depth(spark, size):
    points = clusters()[:size]
    points[::3] = points[0]
    forest = build_forest(spark, points)
    for hashes, min_candidates in product(
        forest.hashes(np.stack([points[0], -points[-1]])), [0, 64]
    ):
        differing_bits = forest.strings ^ hashes.repeat(size)
        *steps, (root_depth, all_leaves) = forest._ascent(hashes, min_candidates)
        visited = []
        for depth, leaves in steps:
            visited.append(leaves)
            matching = forest.leaves[differing_bits < 1 << 32 - depth]
            assert np.array_equal(np.sort(np.concatenate(visited)), np.sort(matching))
        assert [depth for depth, _ in steps] == list(range(len(steps), 0, -1))
        assert root_depth == 0 and all_leaves.tolist() == list(range(size))


def test_only_a_small_fraction_of_candidates_is_scored_exactly(spark, monkeypatch):
    points = np.random.default_rng(1).normal(size=(3000, 64))
    forest = build_forest(spark, points, "float")
    seen = np.zeros(len(points), bool)
    original_best, ranked = neighbours._best, set()

    def record_and_rank(candidates, scores, k):
        ranked.update(candidates.tolist())
        return original_best(candidates, scores, k)

    monkeypatch.setattr(neighbours, "_best", record_and_rank)
    forest.nearest(points[0], forest.hashes(points[:1])[0], seen, 10, 0.95)
    assert len(ranked) < seen.sum() / 10


@pytest.mark.parametrize("element", ["float", "double"])
@pytest.mark.parametrize("size", [1e-25, 1, 1e25])
def test_ranking_is_exact_for_differences_below_float32_precision(spark, element, size):
    rng = np.random.default_rng(1)
    points = size * (rng.normal(size=64) + rng.normal(0, 1e-7, (500, 64)))
    points = points.astype(np.float32).astype(np.float64).repeat(2, axis=0)
    forest = build_forest(spark, points, element)
    queries = size * rng.normal(size=(20, 64))
    for query, hashes in zip(queries, forest.hashes(queries)):
        exact_scores = np.einsum("rd,d->r", points, query)
        seen = np.zeros(len(points), bool)
        expected = np.argsort(-exact_scores, kind="stable")[:9]
        ids, scores = forest.nearest(
            query, hashes, seen, 9, 1, floor=exact_scores[expected[-1]]
        )
        assert np.array_equal(ids, expected) and np.array_equal(
            scores, exact_scores[expected]
        )


def test_minimum_score_prunes_shard_without_neighbours(spark):
    points = clusters()
    forest = LSHForest(
        build_index(table(spark, enumerate(points[30:].tolist()))).first().asDict()
    )
    hashes = forest.hashes(points[:1])[0]
    min_score = np.sort(points[1:30] @ points[0])[-10]
    seen_unpruned, seen_pruned = np.zeros((2, len(forest.ids)), bool)
    forest.nearest(points[0], hashes, seen_unpruned, 10, 0.95)
    ids, _ = forest.nearest(points[0], hashes, seen_pruned, 10, 0.95, floor=min_score)
    assert len(ids) == 0 and seen_pruned.sum() <= 10 and seen_unpruned.sum() >= 500


@pytest.mark.parametrize("k", [10, 100])
def test_recall_for_clusters_spanning_many_shards(spark, k):
    vectors = dict(enumerate(clusters().tolist()))
    df = table(spark, vectors.items())
    index_df = build_index(df, rows_per_shard=250)
    assert (
        compute_recall(
            nearest_neighbours(index_df, df.filter("vec_id % 20 = 0"), k), vectors, k
        )
        >= 0.95
    )


def test_returns_all_neighbours_across_shards_when_k_exceeds_row_count(spark):
    df = table(spark, [(n, [float(n), 1.0]) for n in range(-2, 3)])
    result_df = nearest_neighbours(
        build_index(df, rows_per_shard=1), df.filter("vec_id = 1"), 20
    )
    assert rows(result_df, "rank", "vec_id", "score") == [
        (1, 2, 3),
        (2, 0, 1),
        (3, -1, 0),
        (4, -2, -1),
    ]


def test_null_empty_and_duplicate_rows_do_not_affect_sharded_search(spark):
    vectors = dict(enumerate(clusters()[::50].tolist()))
    edge_cases = [(None, vectors[0]), (100, None), (120, []), *vectors.items()]
    df = table(spark, [*vectors.items(), *edge_cases])
    index_df = build_index(df, rows_per_shard=50)
    queries_df = df.filter("vec_id % 20 = 0")
    assert (
        compute_recall(
            nearest_neighbours(index_df, queries_df, 5, recall=1), vectors, 5
        )
        == 1
    )


def test_handles_invalid_vectors_ties_and_duplicate_keys(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (3, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
        (5, [9.0]),
    ]
    bad_key_rows = [(1, [1.0, 0.0]), (4, [-3.0, 0.0]), (None, [7.0, 7.0])]
    df = table(spark, [*enumerate(invalid_vectors, 10), *valid_rows, *bad_key_rows])
    df = corpus.with_extra_columns(df, "id", "vector", "shard", "score")
    index_df = build_index(df)
    result_df = nearest_neighbours(index_df, df.filter("vec_id = 1 OR vec_id >= 5"), 20)
    assert rows(result_df) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    assert rows(nearest_neighbours(index_df, df.limit(0), 3)) == []
    assert rows(nearest_neighbours(build_index(df.limit(0)), df, 3)) == []
