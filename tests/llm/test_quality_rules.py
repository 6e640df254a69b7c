"""Text counts, the conditional random field and the verdicts. The junk is made up for the tests."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from quotemill.llm.arrays import lengths_to_offsets, softmax
from quotemill.llm.crf import LinearChainCRF, fit_crf
from quotemill.llm.quality_rules import (
    DEFAULT_LINE_MODEL,
    apply_quality_rules,
    drop_low_quality,
    fit_line_model,
)
from quotemill.llm.queries import quality_rule_results
from quotemill.llm.queries_sql import TEXT_COUNTS
from tests.helpers import assert_same_table, frame, rows
from tests.llm import brute_force, corpus

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MODEL = LinearChainCRF(np.array([1.0, -2.0]), np.array([[0.5, -1.0], [0.2, 0.8]]))


def all_labellings(features):
    """Return all possible label sequences for a chain and their probabilities under ``MODEL``."""
    paths = np.array(list(product((0, 1), repeat=len(features))))
    transition_scores = MODEL.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    return paths, softmax(paths @ features @ MODEL.weights + transition_scores)


def test_viterbi_matches_brute_force_on_variable_length_chains():
    offsets = lengths_to_offsets([3, 0, 1, 9, 7, 0, 9, 2])
    features = np.random.default_rng(1).normal(0, 0.6, (offsets[-1], 2))
    distributions = (
        all_labellings(chain)
        for chain in np.split(features, offsets[1:-1])
        if len(chain)
    )
    expected = np.concatenate([paths[probs.argmax()] for paths, probs in distributions])
    assert MODEL.decode(features, offsets).tolist() == expected.tolist()


def test_viterbi_propagates_final_label_back_through_long_chains():
    crf = LinearChainCRF(np.ones(1), np.array([[0, -1.0], [-1.0, 0]]))
    offsets = lengths_to_offsets([300_001, 5, 200_000])
    features = np.zeros((offsets[-1], 1))
    features[offsets[1:] - 1, 0] = [0.5, 0, -0.5]
    assert np.array_equal(
        crf.decode(features, offsets), np.repeat([1, 0, 0], np.diff(offsets))
    )


def test_fit_crf_recovers_true_parameters():
    rng = np.random.default_rng(2)
    features = rng.normal(0, 1, (3000, 5, 2))
    labels = [
        rng.choice(paths, p=probs) for paths, probs in map(all_labellings, features)
    ]
    initial_model = LinearChainCRF(np.zeros(2), np.zeros((2, 2)))
    fitted = fit_crf(features.swapaxes(0, 1), np.transpose(labels), initial_model)
    assert fitted.weights == pytest.approx(MODEL.weights, abs=0.1)
    assert np.ptp(fitted.transitions - MODEL.transitions) < 0.25


def test_counts_match_brute_force_on_edge_case_and_long_texts(spark):
    ngram = "a b c d e f g h"
    repetition_cases = [
        f"{ngram} x\n{ngram}",
        ngram,
        "a " * 8,
        "a " * 9,
        "a\na \na\n \n \n<b>|&\na",
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *repetition_cases,
        corpus.make_long_text() + "\n" + corpus.prose(0, 3),
    ]
    actual = rows(
        apply_quality_rules(corpus.documents(spark, texts)), "doc_id", *COUNT_COLUMNS
    )
    assert actual == [
        (n, *brute_force.text_counts(text)) for n, text in enumerate(texts)
    ]


def test_thresholds_are_inclusive(spark):
    def make_text(n_distinct, n_repeated=0):
        words = [f"w{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(n_distinct)]
        return " ".join(words + words[:n_repeated]) + " end."

    docs_df = corpus.documents(
        spark, [make_text(18), make_text(19), make_text(50, 9), make_text(49, 9), None]
    )
    results = rows(apply_quality_rules(docs_df), "doc_id", "base_failed", "kept")
    assert results == [(n, n not in (1, 2), n in (1, 2)) for n in range(5)]


def test_filters_by_content_ratio_and_labels_ambiguous_lines_from_context(spark):
    boilerplate = [
        "Home | Shop | Cart | Help",
        "SALE!! BUY NOW!!",
        "News | Jobs | Press | Map",
    ]
    texts = [
        "\n".join(
            [
                boilerplate[0],
                corpus.prose(1),
                "Notes",
                corpus.prose(2),
                "All rights reserved.",
            ]
        ),
        "\n".join([boilerplate[0], "Notes", *boilerplate[1:], corpus.prose(3, 1)]),
    ]
    results_df = apply_quality_rules(corpus.documents(spark, texts))
    results = rows(results_df, "doc_id", "base_failed", "n_boilerplate_lines", "kept")
    assert results == [(0, False, 2, True), (1, False, 4, False)]


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    valid_doc = (None, corpus.prose(1))
    docs_df = corpus.with_extra_columns(
        corpus.make_documents_df(spark, [valid_doc, valid_doc, (1, "")]),
        "kept",
        "n_words",
    )
    assert rows(apply_quality_rules(docs_df), "kept") == [(False,), (True,), (True,)]
    assert (
        rows(drop_low_quality(docs_df)) == [(*valid_doc, "extra", "extra", "extra")] * 2
    )
    assert rows(apply_quality_rules(docs_df.limit(0))) == []
    labels_df = frame(spark, "doc_id bigint, quality int", [(1, 0), (2, None)])
    assert fit_line_model(docs_df, labels_df) is DEFAULT_LINE_MODEL


def test_counts_match_reference_sql_on_sample_data(spark, sample_dir):
    results = quality_rule_results(spark, sample_dir).toArrow()
    expected = corpus.run_sql(
        TEXT_COUNTS, documents=corpus.read_sample_table(sample_dir, "documents")
    )
    assert_same_table(results.select(expected.column_names), expected)


def test_fitted_model_classifies_unseen_documents(spark, sample_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    results_df = apply_quality_rules(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    )
    assert set(rows(results_df.filter("NOT base_failed"), "quality", "kept")) == {
        (0, False),
        (1, True),
    }
