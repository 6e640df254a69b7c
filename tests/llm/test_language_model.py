"""Test the maximum-entropy model's exact counts, normalization and held-out likelihood gain."""

from __future__ import annotations

import math
import time
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import language_model
from quotemill.llm.arrays import lengths_to_offsets
from quotemill.llm.language_model import score_texts, train_language_model
from quotemill.llm.maxent import MaxEnt, _ScatterAdder, _scale_hashes
from quotemill.llm.queries import text_likelihoods
from quotemill.llm.queries_sql import UNIGRAM_SCORES
from quotemill.llm.word_tree import WIDTH, WordTree
from quotemill.sources.scratch import SHUFFLE_CLEANUP_CONFIG_KEY
from tests.helpers import assert_same_table, rows
from tests.llm import brute_force, corpus

PAIRS = 1_500


@pytest.fixture(scope="module")
def model(spark):
    """Train on trigrams where the first word determines the third and the second is random."""
    rng = Random(1)
    trigrams = [
        f"open{n % 5} f{rng.randrange(200)} close{n % 5}" for n in range(20_000)
    ]
    rng.shuffle(trigrams)
    texts = (" ".join(trigrams[start::200]) for start in range(200))
    return train_language_model(corpus.documents(spark, texts).repartition(3))


@pytest.fixture(scope="module", params=[0, 1 << 19])
def paired_model(spark, request):
    """Train on synthetic word pairs sharing a suffix, with a joined or broadcast vocabulary."""
    pairs = [f"a{n}ing b{n}ing" for n in range(PAIRS)] * 40
    Random(1).shuffle(pairs)
    texts = (" ".join(pairs[start::200]) for start in range(200))
    return train_language_model(
        corpus.documents(spark, texts), max_frequent=request.param
    )


@pytest.mark.parametrize("max_frequent", [0, 40, 1 << 19])
def test_counts_are_exact_for_any_frequent_token_limit(spark, max_frequent):
    training_texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(corpus.prose(n % 20) for n in range(30)),
    ]
    texts = [*training_texts[:12], "X İSTANBUL unseen", corpus.make_long_text()]
    model = train_language_model(
        corpus.documents(spark, training_texts), max_frequent=max_frequent
    )
    scored = rows(score_texts(corpus.documents(spark, texts), model))
    assert len(model.lexicon.hashes) <= max_frequent
    expected = brute_force.unigram_scores(training_texts, texts)
    assert [row[1:4] for row in scored] == [
        pytest.approx(scores, rel=1e-12) for scores in expected
    ]
    assert all(-math.inf < row[-1] < 0 for row in scored)


def assert_probabilities_sum_to_one(model):
    size = model.context.tree.size
    for context in ([], [3], [7, 0, 1, 30]):
        sequences = np.array([[*context, word_id] for word_id in range(size)])
        offsets = np.arange(size + 1) * sequences.shape[1]
        log_probs = model.context.log_probabilities(sequences.ravel(), offsets)
        assert np.exp(log_probs[offsets[1:] - 1]).sum() == pytest.approx(1, abs=1e-5)


def test_next_word_probabilities_sum_to_one(model):
    assert_probabilities_sum_to_one(model)


def test_each_token_has_a_unique_word_id(paired_model):
    word_ids, counts = np.array(rows(paired_model.vocabulary, "word", "count")).T
    tree = paired_model.context.tree
    assert len(set(word_ids)) == paired_model.distinct_tokens == 2 * PAIRS + 1
    assert tree.counts[tree.runs(word_ids)].tolist() == counts.tolist()
    assert_probabilities_sum_to_one(paired_model)


def test_learns_bigrams_among_many_words_with_same_suffix(spark, paired_model):
    texts = [
        f"a{n}ing b{(n + shift) % PAIRS}ing" for shift in (0, 1) for n in range(PAIRS)
    ]
    scored = rows(score_texts(corpus.documents(spark, texts), paired_model))
    matched, mismatched = np.array([row[-1] for row in scored]).reshape(2, PAIRS)
    assert np.mean(matched > mismatched + 1) > 0.95


def test_skip_gram_feature_predicts_across_unknown_word(spark, model):
    texts = ["open1 unseen close1", "open1 unseen close2"]
    matched, mismatched = (
        score_texts(corpus.documents(spark, texts), model).sort("doc_id").collect()
    )
    assert matched.base_score == pytest.approx(mismatched.base_score)
    assert matched.score > mismatched.score + 1


def test_handles_duplicates_column_collisions_and_empty_input(spark, model):
    df = corpus.make_documents_df(
        spark, [(None, "open1 f1"), (7, "open1 f1"), (7, "open1 f1")]
    )
    df = corpus.with_extra_columns(df, "score", "row", "token", "key")
    scored = rows(score_texts(df, model))
    assert [row[0] for row in scored] == [None, 7, 7]
    assert len({row[1:] for row in scored}) == 1
    assert rows(score_texts(df.limit(0), model)) == []
    untrained_scores_df = score_texts(df, train_language_model(df.limit(0)))
    assert (
        rows(untrained_scores_df, "n_tokens", "n_known", "base_score")
        == [(3, 0, 0)] * 3
    )


def test_training_cleans_up_shuffle_files(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(name) for name in disk_manager.localDirsString()]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    train_language_model(corpus.documents(spark, map(corpus.prose, range(30))))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY, None) is None


def test_weights_are_cache_line_aligned_before_and_after_serialization(model):
    untrained = MaxEnt.unigram(model.context.tree, model.context.templates, 17)
    rebuild, args = untrained.__reduce__()
    assert [
        maxent.weights.ctypes.data % 128 for maxent in (untrained, rebuild(*args))
    ] == [0, 0]


def test_scatter_add_accumulates_duplicate_indices():
    rng = np.random.default_rng(1)
    row_indices = rng.integers(40, size=(3, 100))
    step_sizes = rng.random((3, 100), np.float32)
    gradient = rng.random((100, WIDTH), np.float32)
    weights = np.ones((50, WIDTH), np.float32)
    expected = np.ones((50, WIDTH))
    _ScatterAdder(weights).add(row_indices, step_sizes, gradient)
    np.add.at(expected, row_indices, step_sizes[:, :, None] * gradient)
    assert weights == pytest.approx(expected, rel=1e-5)


def make_small_model(size, num_words):
    """Build a small model with ``size`` words under one symbol, plus ``num_words`` random ids."""
    tree = WordTree(
        lengths_to_offsets([1, 1, size]), np.arange(3), np.array([size, size, 1])
    )
    word_ids = np.random.default_rng(1).integers(tree.size, size=num_words)
    word_ids[::3] = 0
    return (
        MaxEnt.unigram(tree, language_model.TEMPLATES, 9),
        word_ids,
        np.array([0, 5, num_words]),
    )


def compute_reference_softmax(weights, row_indices, biases):
    """Compute the softmax over all ``WIDTH`` branches in double precision."""
    padding = WIDTH - biases.shape[1]
    biases = np.pad(biases, ((0, 0), (0, padding)), constant_values=math.log(1e-20))
    exp_logits = np.exp(
        (biases + weights[row_indices].sum(axis=0, dtype=np.float64)).clip(-60, 60)
    )
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@pytest.mark.parametrize(
    "size, width", [(256, 8), (257, 16), (512, 16), (513, 32), (1025, 8)]
)
def test_last_tree_level_uses_minimum_width(size, width):
    tree = make_small_model(size, 10)[0].tree
    word_ids = np.arange(tree.size)
    *upper_levels, last_level = tree.levels(word_ids, tree.symbols[tree.runs(word_ids)])
    assert {level.biases.shape[1] for level in upper_levels} == {WIDTH}
    assert last_level.branches.max() < last_level.biases.shape[1] == width


@pytest.mark.parametrize("size", [256, 512, 513])
def test_training_matches_reference_gradient_descent(size):
    maxent, word_ids, offsets = make_small_model(size, 5_000)
    weights, (hits, expected_hits) = np.zeros((1 << 11, WIDTH)), np.zeros(
        (2, 1 << 11), np.int64
    )
    order = np.random.RandomState(0).permutation(len(word_ids))
    for _, row_indices, biases, targets in maxent._choices(word_ids, offsets, order):
        gradient = compute_reference_softmax(weights, row_indices, biases)
        gradient[np.divmod(targets, biases.shape[1])] -= 1
        np.add.at(expected_hits, row_indices, 1)
        np.add.at(
            weights,
            row_indices,
            -0.6 / np.sqrt(expected_hits[row_indices, None] + 30) * gradient,
        )
    maxent.learn(word_ids, offsets, hits)
    assert np.array_equal(hits, expected_hits)
    assert np.allclose(maxent.weights, weights, rtol=1e-4, atol=1e-4)


@pytest.mark.parametrize("spread", [0.5, 3, 50])
def test_scores_match_reference_softmax_at_any_weight_scale(spread):
    maxent, word_ids, offsets = make_small_model(1_024, 5_000)
    maxent.weights[:] = np.random.default_rng(2).normal(0, spread, maxent.weights.shape)
    expected = np.zeros(len(word_ids))
    for positions, row_indices, biases, targets in maxent._choices(
        word_ids, offsets, np.arange(len(word_ids))
    ):
        probs = compute_reference_softmax(maxent.weights, row_indices, biases).take(
            targets
        )
        expected[positions] += np.log(probs.clip(1e-38))
    assert maxent.log_probabilities(word_ids, offsets) == pytest.approx(
        expected, rel=1e-5, abs=1e-4
    )


def test_each_training_round_looks_up_only_its_own_rare_tokens(spark, monkeypatch):
    original_lookup = language_model._with_rare_words
    row_counts = []

    def count_and_look_up(encoded, vocabulary):
        row_counts.append(encoded.count())
        return original_lookup(encoded, vocabulary)

    monkeypatch.setattr(language_model, "_with_rare_words", count_and_look_up)
    train_language_model(
        corpus.documents(spark, map(corpus.prose, range(30))), max_frequent=0
    )
    assert max(row_counts) < sum(row_counts) == 30


@pytest.mark.parametrize("limit", [1, 2, 3 << 15, 4 << 17])
def test_hash_scaling_matches_multiply_shift_for_any_row_count(limit):
    hashes = np.random.default_rng(1).integers(1 << 64, size=100, dtype=np.uint64)
    expected = [(hash_value >> 32) * limit >> 32 for hash_value in hashes.tolist()]
    assert _scale_hashes(hashes, limit).tolist() == expected


def test_run_lookup_handles_millions_of_words():
    lengths = np.tile([1, 1, 62], 40_000)
    runs = np.arange(len(lengths))
    tree = WordTree(lengths_to_offsets(lengths), np.zeros_like(runs), runs[::-1])
    assert np.array_equal(tree.runs(np.arange(tree.size)), runs.repeat(lengths))


def test_sample_data_scores_match_duckdb_and_beat_unigram_baseline(spark, sample_dir):
    scores = text_likelihoods(spark, sample_dir).toArrow()
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in scores["doc_id"].to_pylist()
    ]
    assert scores["held_out"].to_pylist() == held_out
    expected = corpus.run_sql(
        UNIGRAM_SCORES,
        documents=corpus.read_sample_table(sample_dir, "documents"),
        folds=pa.table({"doc_id": scores["doc_id"], "held_out": held_out}),
    )
    assert_same_table(scores.select(expected.column_names), expected)
    totals = scores.filter(held_out).to_pandas().sum()
    assert (totals["score"] - totals["base_score"]) / totals["n_tokens"] > 0.1
