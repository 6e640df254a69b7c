"""Test sketches, connected components and near-duplicate detection against all-pairs results."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from quotemill.llm import hyperminhash
from quotemill.llm.components import connected_components
from quotemill.llm.near_duplicates import (
    BlockSize,
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from quotemill.llm.queries import near_duplicate_components
from quotemill.llm.queries_sql import SHINGLE_COMPONENTS
from quotemill.sources.scratch import ScratchSpace
from tests.helpers import assert_same_table, frame, rows
from tests.llm import brute_force, corpus


def make_sketch_pairs(num_pairs, num_shared, num_unique):
    """Sketch pairs of sets, each with ``num_shared`` common and ``num_unique`` exclusive hashes."""
    hashes = np.random.default_rng(1).integers(
        0, 2**64, (num_pairs, num_shared + 2 * num_unique), np.uint64
    )
    size = num_shared + num_unique
    sides = (hashes[:, :size], hashes[:, -size:])
    return [
        hyperminhash.sketch(side.ravel(), size * np.arange(num_pairs + 1))
        for side in sides
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_register_stores_leading_zeros_and_mantissa_of_minimum_hash():
    hashes = np.array(
        [5 << 56 | 0b0001_1000000001_1 << 37, 5 << 56 | 1 << 51], np.uint64
    )
    (registers,) = hyperminhash.sketch(hashes, np.array([0, 2]))
    assert divmod(int(registers[5]), 1024) == (4, 0b1000000001)
    assert np.count_nonzero(registers) == 1


@pytest.mark.parametrize(
    ("shared", "private", "error"), [(0, 2000, 6e-5), (40, 5, 3e-3)]
)
def test_corrected_jaccard_estimate_is_unbiased(shared, private, error):
    size = shared + private
    estimates = [
        hyperminhash.estimate_jaccard(left, size, right[None], np.array([size]))[0]
        for left, right in zip(*make_sketch_pairs(1500, shared, private))
    ]
    assert np.mean(estimates) == pytest.approx(
        shared / (shared + 2 * private), abs=error
    )


@pytest.mark.parametrize("scale", [1, 5, 100])
def test_lsh_bands_have_high_recall_and_few_false_positives_at_any_set_size(scale):
    def compute_candidate_rate(num_shared, num_unique):
        rows_per_band = hyperminhash.choose_rows_per_band(0.8, 1e-4)
        sides = make_sketch_pairs(1000, scale * num_shared, scale * num_unique)
        left_keys, right_keys = (
            hyperminhash.band_keys(side, rows_per_band) for side in sides
        )
        return (left_keys == right_keys).any(axis=1).mean()

    assert compute_candidate_rate(8, 1) >= 0.999
    assert compute_candidate_rate(2, 4) <= 0.02


def test_connected_components_on_long_paths_and_large_star_graph(spark):
    nodes = Random(1).sample(range(600), 600)
    edges = [*pairwise(nodes[:200]), *pairwise(sorted(nodes[200:300]))]
    edges += [(nodes[300], leaf) for leaf in nodes[301:]]
    edges_df = frame(spark, "root long, node long", map(sorted, edges)).select(
        "node", "root"
    )
    expected = brute_force.find_connected_components(nodes, edges)
    with ScratchSpace(spark) as scratch:
        actual = rows(connected_components(edges_df, scratch, "test"))
    assert actual == sorted(pair for pair in expected.items() if pair[0] != pair[1])


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("block_size", [BlockSize(), BlockSize(documents=6)])
def test_edited_and_templated_texts_match_brute_force_at_any_block_size(
    spark, block_size
):
    rng, edit_chain = Random(2), [corpus.prose(2, 10)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    variants = [
        apply_random_edits(corpus.prose(1, 10), rng.randint(1, 3), rng)
        for _ in range(120)
    ]
    templated = [f"{corpus.prose(3, 8)} {corpus.prose(100 + n, 2)}" for n in range(40)]
    texts = [
        *edit_chain,
        *variants,
        *templated,
        *[variants[0].upper()] * 100,
        *corpus.EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    df = corpus.documents(spark, texts)
    actual = rows(
        near_duplicate_classes(df, SimilarityConfig(3, 0.85), block_size=block_size)
    )
    roots = brute_force.find_near_duplicate_components(
        dict(enumerate(texts)), 3, "0.85"
    )
    shingle_counts = [len(brute_force.shingles(text, 3)) for text in texts]
    assert actual == [
        (n, shingle_counts[n], roots[n], roots[n] == n) for n in range(len(texts))
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 2))

    long_text = corpus.make_long_text()
    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 100),
        make_text("b", 84),
        "Hi you",
        "hi\tYOU",
    ]
    texts += [
        long_text,
        f"{long_text} and more",
        f"{long_text} {corpus.prose(1, 8_000)}",
    ]
    result_df = near_duplicate_classes(
        corpus.documents(spark, texts), SimilarityConfig(3, 0.85)
    )
    assert rows(result_df, "doc_id", "component_id") == list(
        enumerate([0, 0, 2, 3, 4, 4, 6, 6, 8])
    )


def test_deduplication_handles_null_keys_duplicate_keys_and_column_collisions(spark):
    text_a, text_b, text_c = (corpus.prose(seed) for seed in range(3))
    expected = [(None, text_c), (1, None), (1, None), (2, ""), (3, text_a), (3, text_b)]
    duplicates = [(3, text_a), (4, f"{text_a} more"), (None, text_b), (None, text_c)]
    df = corpus.with_extra_columns(
        corpus.make_documents_df(spark, expected + duplicates),
        "identity",
        "node",
        "row",
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert rows(deduped_df, "doc_id", "text") == rows(
        corpus.make_documents_df(spark, expected)
    )
    null_key_df = near_duplicate_classes(df).filter("doc_id IS NULL")
    assert rows(null_key_df, "component_id", "kept") == [
        (None, True),
        (None, True),
        (3, False),
    ]
    assert rows(drop_near_duplicates(df.limit(0))) == []


def test_components_match_duckdb_on_sample_data(spark, sample_dir):
    documents = corpus.read_sample_table(sample_dir, "documents")
    expected = corpus.run_sql(SHINGLE_COMPONENTS, documents=documents)
    assert_same_table(near_duplicate_components(spark, sample_dir).toArrow(), expected)
