"""Checksums of token ids and transcripts, for comparing runs without storing their outputs."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm import chat
from quotemill.llm.arrays import lengths_to_offsets

_TRANSCRIPT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_BATCH_ROWS = 4_096


def ids_sha256(ids_col: str) -> Column:
    """Compute the hex SHA-256 of token ids packed as little-endian unsigned 32-bit integers."""

    def hash_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(data).hexdigest() for data in _packed(id_lists)],
            pa.string(),
        )

    return F.arrow_udf(hash_batch, "string")(ids_col)


def ids_crc32(ids_col: str) -> Column:
    """Compute the CRC-32 of token ids packed as little-endian unsigned 32-bit integers."""

    def hash_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(map(zlib.crc32, _packed(id_lists)), pa.int64())

    return F.arrow_udf(hash_batch, "long")(ids_col)


def transcript_digests(parts_df: DataFrame, template: chat.ChatTemplate) -> DataFrame:
    """Compute counts and digests per conversation from ``chat.format_conversations_ordered`` output.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the text covered by the loss mask. Both are updated incrementally, one part at a time.
    """
    turns = chat.parse_turns(F.col("text"), template)
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_df = parts_df.withColumn("turns", turns).select(
        F.col("conv_id").cast("long"),
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("transcript"),
        chat.extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.length("text").alias("characters"),
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = (
            _digest_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(summaries, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=_TRANSCRIPT_SCHEMA)

    return parsed_df.mapInArrow(hash_batches, from_arrow_schema(_TRANSCRIPT_SCHEMA))


def _packed(id_lists: pa.ListArray) -> Iterator[bytes]:
    ids = id_lists.flatten().to_numpy().astype("<i4", copy=False)
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return (ids[start:end].tobytes() for start, end in pairwise(offsets))


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    transcript_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        transcript_hash.update(part["transcript"].encode())
        loss_hash.update(part["loss"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss"])
        formatted_chars += part["characters"]
    return (
        conv_id,
        n_turns,
        transcript_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
