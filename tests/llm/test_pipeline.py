"""Integration tests for the corpus pipeline. The credential and low-quality text are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quotemill.llm.queries import WORD_TOKENIZER
from quotemill.llm.tables import SCHEMAS, read_table, get_tokenizer_path
from quotemill.sources.scratch import materialize
from tests.helpers import make_arrow_table, frame, rows
from tests.llm import corpus

CLEAN_TEXTS = {n: corpus.prose(n) for n in range(20)}
TEXT_WITH_SECRET = f"{corpus.prose(20)} token = made-up-value"
REDACTED_TEXT = f"{corpus.prose(20)} token = [REDACTED]"


def write_tables(output_dir, documents, labels):
    for name, records in (("documents", documents), ("labels", labels)):
        pq.write_table(
            make_arrow_table(SCHEMAS[name], records), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture
def data_dir(tmp_path):
    dirty_texts = {
        20: TEXT_WITH_SECRET,
        21: f"{CLEAN_TEXTS[3]} Ma.",
        23: corpus.prose(23).replace(" ", " | "),
        24: "",
    }
    documents = [
        (doc_id, text, "so", "web", len(text))
        for doc_id, text in (CLEAN_TEXTS | dirty_texts).items()
    ]
    other_language_doc = (22, corpus.prose(22, language="east"), None, None, None)
    return write_tables(
        tmp_path, [*documents, other_language_doc], [(0, 1, 0), (1, 1, 0), (23, 0, 0)]
    )


def test_each_stage_filters_only_its_target_documents(spark, data_dir):
    docs_df = corpus.with_extra_columns(
        read_table(spark, data_dir, "documents"), "kept", "score", "ids"
    )
    input_dtypes = docs_df.dtypes
    for (_, stage), remaining in zip(corpus_pipeline.STAGES, (23, 22, 21, 21)):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        assert rows(docs_df, "doc_id") == list(zip(range(remaining)))
    assert rows(docs_df, "doc_id", "text", "n_chars", "kept") == [
        (doc_id, text, len(text), "extra")
        for doc_id, text in (CLEAN_TEXTS | {20: REDACTED_TEXT}).items()
    ]


def test_pipeline_packs_tokens_of_retained_documents(spark, data_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    assert rows(corpus_pipeline.run(spark, data_dir), "doc_id", "ids") == [
        (doc_id, [*tokenizer.encode(text).ids, 1])
        for doc_id, text in (CLEAN_TEXTS | {20: REDACTED_TEXT}).items()
    ]


@pytest.mark.parametrize(
    ("stage", "remaining"), list(zip(corpus_pipeline.STAGES, (3, 3, 4, 5, 6)))
)
def test_stage_handles_nulls_duplicates_and_long_texts(
    spark, data_dir, stage, remaining
):
    duplicate_doc = (1, CLEAN_TEXTS[1], "so", None, None)
    long_doc = (2, corpus.prose(99, 200), None, "web", 1)
    records = [
        (None,) * 5,
        (3, "", "so", "web", 0),
        duplicate_doc,
        duplicate_doc,
        long_doc,
    ]
    docs_df = corpus.with_extra_columns(
        frame(spark, SCHEMAS["documents"], records), "length", "label"
    )
    assert stage[1](spark, docs_df, data_dir).count() == remaining


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(tmp_path, [], []))) == []
