"""Test conversation formatting and parsing. All turns are synthetic test data."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from quotemill.llm.chat import (
    ChatTemplate,
    format_conversations,
    format_conversations_ordered,
    parse_turns,
)
from quotemill.llm.digests import transcript_digests
from quotemill.llm.queries import chat_round_trip
from quotemill.llm.tables import SCHEMAS
from tests.helpers import frame, get_physical_plan, rows
from tests.llm import corpus


def turns(spark, records):
    return frame(spark, SCHEMAS["conversations"], records)


def compute_expected_digests(conv_id, messages):
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for role, text in messages if role == "assistant")
    hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    return conv_id, len(messages), hashes[0], len(loss_text), hashes[1]


def test_turns_are_delimited_and_loss_spans_cover_only_assistant_text(spark):
    df = turns(spark, [(1, 1, "assistant", "sí</s>"), (1, 0, "user", "😀?")])
    (formatted,) = format_conversations(df).collect()
    assert (
        formatted.text
        == r"<|turn|>user<|text|>😀?<|end|><|turn|>assistant<|text|>sí<\/s><|end|>"
    )
    assert [formatted.text[start:end] for start, end in formatted.loss_spans] == [
        r"sí<\/s>"
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>")]
)
def test_control_tokens_in_text_and_role_are_escaped(spark, template):
    rng = Random(1)
    fragments = [*template.controls, "\\", "<", "|", "end|>", "\n", "é", "<\\/s>"]
    messages = [
        tuple("".join(rng.choices(fragments, k=size)) for size in (n % 3, 6))
        for n in range(200)
    ]
    df = turns(spark, [(1, n, *turn) for n, turn in enumerate(messages)])
    formatted_df = format_conversations(df, template)
    text, parsed = formatted_df.select(
        "text", parse_turns(F.col("text"), template)
    ).first()
    assert list(map(tuple, parsed)) == messages
    assert sum(map(text.count, template.controls)) == 3 * len(messages)


def test_round_trip_handles_nulls_ties_duplicates_and_long_texts(spark):
    texts = [*corpus.EDGE_CASE_TEXTS, corpus.make_long_text()]
    edge_cases = [
        (None, "user", "c"),
        (0, "user", "b"),
        *[(0, "user", "a")] * 2,
        (-1, None, ""),
    ]
    records = [(1, n, "assistant", text) for n, text in enumerate(texts)]
    df = turns(spark, records + [(None, *turn) for turn in edge_cases])
    digests_df = chat_round_trip(
        corpus.with_extra_columns(df, "block", "part", "key", "turns")
    )
    assert rows(digests_df.drop("formatted_chars")) == [
        compute_expected_digests(
            None, [("", ""), *(("user", text) for text in "aabc")]
        ),
        compute_expected_digests(1, [("assistant", text or "") for text in texts]),
    ]
    assert rows(chat_round_trip(df.limit(0))) == []


@pytest.mark.usefixtures("as_if_huge")
def test_large_conversation_is_split_into_bounded_parts_and_round_trips(spark):
    messages = [
        ("assistant" if n % 2 or n >= 500 else "user", f"{n:04d}") for n in range(600)
    ]
    records = [(1, min(n, 500), *turn) for n, turn in enumerate(messages)]
    df = turns(spark, [*records, (2, 0, "user", "hi")]).repartition(3)

    parts_df = format_conversations(df, turns_per_part=16).filter("conv_id = 1")
    assert max(rows(parts_df.select(F.size(parse_turns(F.col("text")))))) == (16,)
    digests_df = transcript_digests(
        format_conversations_ordered(df, turns_per_part=16), ChatTemplate()
    )
    expected = [
        compute_expected_digests(1, messages),
        compute_expected_digests(2, [("user", "hi")]),
    ]
    assert rows(digests_df.drop("formatted_chars")) == expected


def test_formatting_uses_one_shuffle(spark, sample_dir):
    df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    assert get_physical_plan(format_conversations(df)).count("Exchange") == 1
