"""Test nearest-centroid language identification and rejection on synthetic and held-out data."""

from __future__ import annotations

import zlib

import pytest

from quotemill.llm.language_id import (
    drop_rejected_languages,
    fit_languages,
    identify_languages,
)
from quotemill.llm.queries import document_languages
from tests.helpers import frame, rows
from tests.llm import corpus

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# One language is written in two scripts, so it needs multiple centroids.
LANGUAGE_LABELS = {"north": "no", "south": "so", "east": "so"}


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (n, corpus.prose(n, 8, lang), LANGUAGE_LABELS[lang])
        for n, lang in enumerate([*LANGUAGE_LABELS] * 30)
    ]
    edge_cases = [
        (None, "ελληνικά", None),
        (100, None, "no"),
        (101, "123", "digits"),
        records[0],
    ]
    training_df = corpus.with_extra_columns(
        frame(spark, LABELLED_SCHEMA, records + edge_cases), "label", "draw"
    )
    return fit_languages(training_df)


def predict_languages(spark, model, texts):
    predictions_df = identify_languages(corpus.documents(spark, texts), model)
    return [
        row[1:]
        for row in rows(predictions_df, "doc_id", "lang_pred", "rejected", "score")
    ]


def test_identifies_language_in_each_script(spark, model):
    assert [profile.language for profile in model.profiles] == ["no", "so"]
    predictions = predict_languages(
        spark, model, [corpus.prose(999, 8, lang) for lang in LANGUAGE_LABELS]
    )
    assert predictions == [
        (label, False, pytest.approx(0.9, abs=0.1))
        for label in LANGUAGE_LABELS.values()
    ]


def test_accepts_short_and_long_texts_and_rejects_unknown_languages(spark, model):
    unknown_language_texts = [
        "καλημέρα κόσμε, τι κάνεις σήμερα",
        "但是我们今天没有时间",
        "why buzz by the gutsy jury",
    ]
    predictions = predict_languages(
        spark, model, ["Marico", corpus.make_long_text(), *unknown_language_texts]
    )
    assert [prediction[:2] for prediction in predictions[:2]] == [("so", False)] * 2
    assert all(
        label in LANGUAGE_LABELS.values() and rejected
        for label, rejected, _ in predictions[2:]
    )


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*corpus.EDGE_CASE_TEXTS, "12 + 3²", "😀\u0301"]
    for text, prediction in zip(texts, predict_languages(spark, model, texts)):
        assert (prediction == ("und", True, 0)) == (
            not any(map(str.isalpha, text or ""))
        )


def test_handles_duplicates_column_collisions_and_empty_input(spark, model):
    accepted_row = (None, corpus.prose(1), None)
    df = corpus.with_extra_columns(
        frame(spark, LABELLED_SCHEMA, [accepted_row, accepted_row, (1, "?", None)]),
        "score",
    )
    assert rows(identify_languages(df, model), "lang_pred") == [
        ("so",),
        ("so",),
        ("und",),
    ]
    assert rows(identify_languages(df.limit(0), model)) == []
    for fitted_model in (model, fit_languages(df), fit_languages(df.limit(0))):
        assert (
            rows(drop_rejected_languages(df, fitted_model))
            == [(*accepted_row, "extra", "extra")] * 2
        )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = corpus.read_sample_table(sample_dir, "documents").select(
        ["doc_id", "lang"]
    )
    predictions = (
        document_languages(spark, sample_dir)
        .toArrow()
        .join(labels, "doc_id")
        .to_pandas()
    )
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions["doc_id"]
    ]
    assert predictions["held_out"].tolist() == held_out
    assert (predictions["lang"] == predictions["lang_pred"])[held_out].mean() >= 0.99
    assert predictions["score"].between(0, 1).all()
    assert predictions["rejected"].mean() <= 0.005
