"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quotemill.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from quotemill.llm.columns import (
    map_batches,
    to_struct_array,
    text_or_empty,
    iter_text_slices,
    explode_structs,
)
from quotemill.llm.strings import to_bytes, words

_CHUNKS_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: array<int>>>"
_REMEMBERED_BYTES, _ENTRY_BYTES = 128 << 20, 120
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int,
    end_id: int,
    by_word: bool = False,
    text: str = "text",
) -> DataFrame:
    """Return one row per chunk, with its index (``piece``), ``start``, ``length`` and ``ids``.

    Each text is tokenized in full and followed by ``end_id``; a null or empty text yields only
    ``end_id``. Documents longer than ``capacity`` are split into full chunks and a remainder.
    Duplicate rows each produce their own chunks. Existing output columns are overwritten, and empty
    input returns no rows.

    Set ``by_word`` if the tokenizer splits on and discards whitespace, and splits between letters
    and punctuation. The token IDs are then unchanged, and each task encodes a frequent word once.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = _CachedTokenizer(tokenizer_json)
        for texts in iter_text_slices(batches):
            ids, offsets = (
                tokenizer.by_word(texts) if by_word else tokenizer.whole(texts)
            )
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield _split_into_chunks(
                ids_with_eos, offsets + np.arange(len(offsets)), capacity
            )

    return explode_structs(
        documents, map_batches(tokenize_batches, _CHUNKS_SCHEMA, text_or_empty(text))
    )


class _CachedTokenizer:
    """A tokenizer that returns int32 token IDs and keeps a size-bounded word cache."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._marks = "".join(
            set(string.punctuation).difference(*added_tokens)
        ).encode()
        self._spellings = self._letter_spellings(added_tokens)
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text in full and return the flattened token IDs and per-text offsets."""
        data, offsets = to_bytes(
            pa.array(map(self._ids, texts.to_pylist()), pa.binary())
        )
        return data.view(np.int32), offsets // 4

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``whole``, but tokenize word by word and encode only uncached words."""
        if self._known_bytes > _REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        text_words = words(texts, self._marks)
        dict_encoded = text_words.strings().dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache_misses = [word for word in unique_words if word not in self._known]
        self._known.update(zip(cache_misses, map(self._word_ids, cache_misses)))
        self._known_bytes += _ENTRY_BYTES * len(cache_misses) + 4 * sum(
            map(len, cache_misses)
        )
        encoded_words = pa.array(
            [self._known[word] for word in unique_words], pa.binary()
        )
        data, offsets = to_bytes(encoded_words.take(dict_encoded.indices))
        return data.view(np.int32), offsets[text_words.offsets] // 4

    def _word_ids(self, word: str) -> bytes:
        """Encode one word. Latin-only words call the model directly, which is twice as fast."""
        if not self._spellings or word.strip(_LATIN_LETTERS):
            return self._ids(word)
        tokens = self._model.tokenize(word.translate(self._spellings))
        return array("i", [token.id for token in tokens]).tobytes()

    def _letter_spellings(self, added_tokens: list[str]) -> dict[int, str]:
        """Map Latin letters to their normalized forms, or return ``{}`` if context could matter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(map(str.isalpha, added_tokens))
        ):
            return {}

        def preprocess(text: str) -> list[str]:
            return [
                token
                for token, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        char_map = {
            ord(letter): "".join(preprocess(letter)) for letter in _LATIN_LETTERS
        }
        probe_text = _LATIN_LETTERS + _LATIN_LETTERS[::-1]
        return (
            char_map
            if preprocess(probe_text) == [probe_text.translate(char_map)]
            else {}
        )

    def _ids(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array("i", encoding.ids).tobytes()


def _split_into_chunks(ids: np.ndarray, offsets: np.ndarray, capacity: int) -> pa.Array:
    chunk_counts = -(-np.diff(offsets) // capacity)
    chunk_indices = concat_ranges(0, chunk_counts)
    chunk_offsets = np.append(
        np.repeat(offsets[:-1], chunk_counts) + capacity * chunk_indices, len(ids)
    )
    chunks = to_struct_array(
        piece=chunk_indices.astype(np.int32),
        start=capacity * chunk_indices,
        length=np.diff(chunk_offsets),
        ids=to_list_array(ids, chunk_offsets),
    )
    return to_list_array(chunks, lengths_to_offsets(chunk_counts))
