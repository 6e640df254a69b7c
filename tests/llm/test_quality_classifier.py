"""The subword classifier. Its junk is made up for the tests."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from quotemill.llm.arrays import softmax
from quotemill.llm.quality_classifier import fit_classifier, score_quality
from quotemill.llm.queries import quality_scores
from tests.helpers import frame, get_physical_plan, rows
from tests.llm import corpus

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_low_quality_text(seed):
    words = corpus.prose(seed).split()
    return (
        " >> ".join(words)
        if seed % 4
        else " ".join(f"{word} " * 5 for word in words[:16])
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [corpus.prose(n) if n % 2 else make_low_quality_text(n) for n in range(60)]
    labels = [(n, n % 2) for n in range(60)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (99, 1),
    ]
    return fit_classifier(
        corpus.documents(spark, [*texts, None]), frame(spark, LABELS_SCHEMA, labels)
    )


def test_classifies_unseen_texts(spark, model):
    texts = [
        corpus.prose(n) if n % 2 else make_low_quality_text(n) for n in range(100, 140)
    ]
    scored_df = score_quality(corpus.documents(spark, texts), model)
    assert rows(scored_df, "doc_id", "predicted") == [(n, n % 2) for n in range(40)]


def test_score_matches_softmax_of_mean_embeddings(spark, model):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        make_low_quality_text(1)[:30],
        corpus.make_long_text(),
    ]
    expected = [
        softmax(weights @ model.vectors[buckets] @ model.output + model.bias)[1]
        for buckets, weights in model.subwords.by_text(
            pa.array([text or "" for text in texts])
        )
    ]
    scores = rows(
        score_quality(corpus.documents(spark, texts), model), "doc_id", "score"
    )
    assert [score for _, score in scores] == pytest.approx(expected, abs=1e-4)


def test_long_text_is_not_truncated(spark, model):
    text = corpus.prose(1, 2_000) + make_low_quality_text(1) * 2_000
    assert rows(score_quality(corpus.documents(spark, [text]), model), "predicted") == [
        (0,)
    ]


def test_handles_duplicate_rows_and_column_name_collisions(spark, model):
    docs_df = corpus.with_extra_columns(
        corpus.make_documents_df(spark, [(None, "ma ri")] * 2), "SCORE", "label"
    )
    scored_df = score_quality(docs_df, model)
    assert scored_df.columns == [
        "doc_id",
        "text",
        "label",
        "odd.`name",
        "score",
        "predicted",
    ]
    first, second = rows(scored_df)
    assert first == second
    assert (
        get_physical_plan(scored_df.filter("score > 0.5")).count("ArrowEvalPython") == 1
    )


def test_empty_training_set_produces_neutral_scores(spark):
    empty_df = corpus.documents(spark, [])
    model = fit_classifier(empty_df, frame(spark, LABELS_SCHEMA, []))
    assert rows(score_quality(empty_df, model)) == []
    assert rows(score_quality(corpus.documents(spark, ["a"]), model)) == [
        (0, "a", 0.5, 1)
    ]


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = quality_scores(spark, sample_dir).toArrow().sort_by("doc_id")
    expected_held_out = [
        zlib.crc32(str(doc_id).encode()) % 3 == 1
        for doc_id in scores["doc_id"].to_pylist()
    ]
    assert scores["held_out"].to_pylist() == expected_held_out
    labelled = scores.join(
        corpus.read_sample_table(sample_dir, "labels"), "doc_id", join_type="inner"
    )
    held_out = labelled.filter(labelled["held_out"])
    assert (
        np.mean(held_out["predicted"].to_numpy() == held_out["quality"].to_numpy())
        >= 0.97
    )

    true_labels = labelled["quality"]
    flipped = pc.if_else(
        labelled["held_out"], pc.subtract(1, true_labels), true_labels
    ).cast(true_labels.type)
    labels = pa.table({"doc_id": labelled["doc_id"], "quality": flipped})
    pq.write_table(labels, tmp_path / "labels.parquet")
    pq.write_table(
        corpus.read_sample_table(sample_dir, "documents"),
        tmp_path / "documents.parquet",
    )
    assert quality_scores(spark, str(tmp_path)).toArrow().sort_by("doc_id") == scores
