"""Apply a chat template to conversations, producing training text and a loss mask.

Formatting is vectorised over each batch of turns. Offsets are computed from the segment lengths,
then markers, roles and contents are scattered into one preallocated Arrow buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    slice_by_size,
)
from quotemill.llm.columns import (
    SLICE_BYTES,
    map_batches,
    to_struct_array,
    text_or_empty,
    expand_struct,
)
from quotemill.llm.strings import from_bytes, to_bytes
from quotemill.operators.partitioning import join_dimension

PART_ORDER = ("conv_id", "block", "part")
_FORMATTED_SCHEMA = "text string, loss_spans array<struct<start: long, end: long>>"
_ESCAPE = "\\"
_CONTENT_SEGMENT = 3


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, content, ``turn_end``.

    Roles and contents are escaped by doubling backslashes and inserting one after the first
    character of each marker or ``reserved`` string. This prevents turn injection. To unescape,
    replace each backslash and the character after it with that character.
    """

    turn_start: str = "<|turn|>"
    role_end: str = "<|text|>"
    turn_end: str = "<|end|>"
    # Control strings from common chat formats, which a tokenizer may treat as special tokens.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or _ESCAPE in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} cannot be escaped, or could overlap another marker"
                )
            if sum(other.startswith(control) for other in self.controls) > 1:
                raise ValueError(f"{control!r} begins another control string")

    @property
    def controls(self) -> tuple[str, ...]:
        """The markers and reserved strings, none of which can appear in escaped text."""
        markers = (self.turn_start, self.role_end, self.turn_end)
        return (
            *markers,
            *(control for control in self.reserved if control not in markers),
        )

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape backslashes and control strings in ``texts``."""
        texts = pc.replace_substring(texts, _ESCAPE, 2 * _ESCAPE)
        for prefix in sorted({control[0] for control in self.controls}):
            suffixes = "|".join(
                re.escape(c[1:]) for c in self.controls if c.startswith(prefix)
            )
            texts = pc.replace_substring_regex(
                texts, f"({re.escape(prefix)})({suffixes})", r"\1\\\2"
            )
        return texts


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 256,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows into conversation ``text`` and ``loss_spans``.

    Spans are end-exclusive code point ranges covering the contents of the trained roles.

    A conversation with turn numbers below ``turns_per_part`` produces one row. Longer ones are
    split across tasks by ``block`` of turn numbers, and a block with duplicate numbers gets one
    ``part`` per ``turns_per_part`` rows. Concatenate by block and part to get the full text.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null conv_id form one conversation. Other
    columns are ignored, text length is unlimited, and empty input produces empty output.
    """
    turn_window = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    parts_df = (
        turns_df.select(
            "conv_id",
            "turn",
            _block(turns_per_part).alias("block"),
            text_or_empty("role").alias("role"),
            text_or_empty("text").alias("text"),
        )
        .withColumn("position", F.row_number().over(turn_window) - 1)
        .groupBy(
            "conv_id",
            "block",
            F.floor(F.col("position") / turns_per_part).alias("part"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias(
                "turns"
            )
        )
    )

    def format_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.binary_length(batch.flatten().field("text")).to_numpy()
            offsets = lengths_to_offsets(batch.value_lengths().to_numpy())
            for row_slice in slice_by_size(row_sums(sizes, offsets), SLICE_BYTES):
                yield _format_parts(batch[row_slice], template)

    return expand_struct(
        parts_df, map_batches(format_batches, _FORMATTED_SCHEMA, "turns")
    ).drop("turns")


def format_conversations_ordered(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 256,
) -> DataFrame:
    """Run ``format_conversations``, keeping each conversation's rows in order in one partition.

    Intended for consumers that stream whole conversations. Only multi-block conversations are
    shuffled again, and only after they have been formatted in parallel.
    """
    keyed_df = turns_df.select(
        "conv_id", "turn", "role", "text", F.xxhash64("conv_id").alias("key")
    )
    multi_block_keys_df = keyed_df.filter(_block(turns_per_part) != 0).select(
        "key", F.lit(True).alias("spread")
    )
    flagged_df = join_dimension(keyed_df, multi_block_keys_df.distinct(), ["key"])
    single_block_df, multi_block_df = (
        format_conversations(
            flagged_df.filter(condition), template, turns_per_part=turns_per_part
        )
        for condition in (F.isnull("spread"), F.isnotnull("spread"))
    )
    return single_block_df.unionByName(
        multi_block_df.repartition("conv_id")
    ).sortWithinPartitions(*PART_ORDER)


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted ``text`` into an array of unescaped (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        body = F.substring_index(turn, template.turn_start, -1)
        role, content = (
            F.substring_index(body, template.role_end, side) for side in (1, -1)
        )
        return F.struct(_unescape(role).alias("role"), _unescape(content).alias("text"))

    return F.transform(
        F.array_remove(F.split(text, re.escape(template.turn_end)), ""), parse_turn
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the text covered by ``loss_spans``."""
    substrings = F.transform(
        loss_spans, lambda span: text.substr(span.start + 1, span.end - span.start)
    )
    return _unescape(F.array_join(substrings, ""))


def _block(turns_per_part: int) -> Column:
    return F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(2**63 - 1))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _format_parts(parts: pa.ListArray, template: ChatTemplate) -> pa.Array:
    """Build the formatted text and loss spans for each list of turns."""
    turns = parts.flatten()
    part_offsets = lengths_to_offsets(parts.value_lengths().to_numpy())
    segments = [
        pa.repeat(template.turn_start, len(turns)),
        template.escape(turns.field("role")),
        pa.repeat(template.role_end, len(turns)),
        template.escape(turns.field("text")),
        pa.repeat(template.turn_end, len(turns)),
    ]
    stride = len(segments)

    byte_lengths = np.column_stack([pc.binary_length(segment) for segment in segments])
    byte_offsets = lengths_to_offsets(byte_lengths.ravel())
    buffer = pa.allocate_buffer(byte_offsets[-1])
    target = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        target[concat_ranges(byte_offsets[i:-1:stride], byte_lengths[:, i])] = to_bytes(
            segment
        )[0]

    char_lengths = np.column_stack([pc.utf8_length(segment) for segment in segments])
    char_offsets = lengths_to_offsets(char_lengths.ravel())
    roles = pa.array(template.trained_roles, pa.string())
    trained_turns = np.flatnonzero(pc.is_in(turns.field("role"), roles))
    part_starts = char_offsets[
        part_offsets[offsets_to_row_indices(part_offsets)[trained_turns]] * stride
    ]
    starts = char_offsets[trained_turns * stride + _CONTENT_SEGMENT] - part_starts
    spans = to_struct_array(
        start=starts, end=starts + char_lengths[trained_turns, _CONTENT_SEGMENT]
    )
    return to_struct_array(
        text=from_bytes(buffer, byte_offsets[part_offsets * stride]),
        loss_spans=to_list_array(spans, np.searchsorted(trained_turns, part_offsets)),
    )
