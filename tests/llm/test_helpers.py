"""Test the tokenization, hashing, slicing and sampling helpers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.arrays import to_list_array, slice_by_size
from quotemill.llm.sampling import MAX_LABELS, sample_labelled_texts
from quotemill.llm.strings import to_padded_code_points, words
from tests.helpers import rows
from tests.llm import brute_force

TEXTS = st.lists(st.text("ab\x00é😀 \n\x0b\x1c", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_respect_text_boundaries_and_hash_by_content(texts):
    tokens = words(pa.array(["skipped", *texts])[1:])
    strings = tokens.strings()
    assert to_list_array(strings, tokens.offsets).to_pylist() == list(
        map(brute_force.words, texts)
    )
    pairs = set(zip(strings.to_pylist(), tokens.hashes()))
    assert len(pairs) == len(set(strings.to_pylist())) == len(set(tokens.hashes()))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_converts_texts_to_space_padded_code_points(texts):
    code_points = to_list_array(*to_padded_code_points(pa.array(texts, pa.string())))
    assert code_points.to_pylist() == [list(map(ord, f" {text} ")) for text in texts]


def test_oversized_row_gets_its_own_slice():
    slices = list(slice_by_size(np.array([4, 6, 1, 99, 0, 3]), 10))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 4), slice(4, 6)]


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 1000, 7, id) AS doc_id",
        "lpad(id, 10, '0') AS text",
        "int(id > 2994) AS kind",
    )

    def collect_sample(source_df, **options):
        return rows(
            sample_labelled_texts(source_df, source_df, label="kind", **options),
            "label",
            "text",
        )

    sampled_rows = collect_sample(df, max_rows=50, max_bytes=9999)
    assert len(sampled_rows) == 50
    assert (
        collect_sample(df.repartition(7), max_rows=50, max_bytes=9999) == sampled_rows
    )
    stratified_rows = collect_sample(df, max_rows=50, max_bytes=205, per_label=True)
    assert [label for label, _ in stratified_rows] == [0] * 20 + [1] * 5


def test_sampling_rejects_too_many_labels(spark):
    df = spark.range(MAX_LABELS + 1).selectExpr(
        "id AS doc_id", "'a' AS text", "id AS kind"
    )
    with pytest.raises(ValueError, match="more than"):
        sample_labelled_texts(
            df, df, label="kind", max_rows=1, max_bytes=1, per_label=True
        )
