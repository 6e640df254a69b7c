"""Byte-level BPE encoding and decoding, each in a single pass with no shuffle.

Each task encodes with a ``Transducer``, and decodes by streaming bytes through a ``Utf8Stream``.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import to_list_array, lengths_to_offsets
from quotemill.llm.columns import (
    map_batches,
    to_struct_array,
    text_or_empty,
    iter_text_slices,
    expand_struct,
)
from quotemill.llm.memo import EncodingCache
from quotemill.llm.strings import from_bytes, to_bytes
from quotemill.llm.transducer import Transducer
from quotemill.llm.utf8 import Utf8Stream

# Standard byte-level pre-tokenization: contractions, words, numbers, symbols and whitespace.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_CHUNK_TOKENS = 1 << 18
# This byte is never valid in UTF-8, so ids mapped to it decode to U+FFFD.
_UNKNOWN = b"\xff"


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which are also the token ids, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = PRETOKENIZE_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_file(cls, path: str, pattern: str = PRETOKENIZE_PATTERN) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )


class StreamDecoder:
    """Incremental token decoder that buffers characters split across tokens until complete."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens = {rank: token for token, rank in vocabulary.ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank, _UNKNOWN) for rank in range(max(tokens) + 2)]
        )
        self._stream = Utf8Stream()

    def feed(self, ids: Sequence[int], final: bool = False) -> str:
        """Decode ``ids`` and return the completed characters. ``final`` marks the end of a text."""
        ends = np.full(int(final), len(ids))
        return self._advance(np.array(ids, np.int64), ends)[0].tobytes().decode()

    def texts(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids, processing all lists as a single chunked stream."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ends = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())[1:]
        chunks, offsets, bytes_written = [], [[0]], 0
        for start in range(0, len(ids) + 1, _CHUNK_TOKENS):
            stop = start + _CHUNK_TOKENS
            data, byte_ends = self._advance(
                ids[start:stop], ends[(start <= ends) & (ends < stop)] - start
            )
            chunks.append(data)
            offsets.append(bytes_written + byte_ends)
            bytes_written += len(data)
        return from_bytes(np.concatenate(chunks), np.concatenate(offsets))

    def _advance(
        self, ids: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        unknown_id = len(self._tokens) - 1
        lookup_ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, offsets = to_bytes(self._tokens.take(lookup_ids))
        return self._stream.feed(data, offsets[ends])


def encode(df: DataFrame, vocabulary: Vocabulary, *, text: str = "text") -> DataFrame:
    """Tokenize each text without truncation and add the token ids as an ``ids`` column.

    Special tokens are not recognised. Null and empty texts give an empty array, and duplicate rows
    get identical ids. An existing ``ids`` column is overwritten. Empty input produces empty output.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pretokenize = partial(
            regex.compile(vocabulary.pattern).findall, concurrent=False
        )
        transducer = Transducer(vocabulary.ranks)
        encode_piece = EncodingCache(
            lambda piece: transducer.encode(piece.encode())
        ).__getitem__
        for texts in iter_text_slices(batches):
            encoded = [
                b"".join(map(encode_piece, pretokenize(doc)))
                for doc in texts.to_pylist()
            ]
            data, offsets = to_bytes(pa.array(encoded, pa.binary()))
            yield to_struct_array(ids=to_list_array(data.view("<i4"), offsets // 4))

    return expand_struct(
        df, map_batches(encode_batches, "ids array<int>", text_or_empty(text))
    )


def decode(df: DataFrame, vocabulary: Vocabulary, *, ids: str = "ids") -> DataFrame:
    """Decode the ``ids`` column and add the text as a ``decoded`` column.

    A null array decodes to an empty string. Null or unknown ids and invalid UTF-8 become U+FFFD.
    An existing ``decoded`` column is overwritten. Empty input produces empty output.
    """
    return df.withColumn("decoded", decoded_text(vocabulary, ids))


def decoded_text(vocabulary: Vocabulary, ids: str = "ids") -> Column:
    """Return ``decode`` as a Column, which shares a Python worker with UDFs in the same ``select``."""
    decoder = StreamDecoder(vocabulary)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decoder.texts(id_lists)

    return F.arrow_udf(decode_batch, "string")(ids)
