"""Byte, word and character operations on Arrow string arrays, without per-value Python objects."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.arrays import mix64, lengths_to_offsets, concat_ranges, row_sums

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class ByteSpans(NamedTuple):
    """Byte ranges within ``data``. The spans of text ``i`` start at index ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            block = blocks[starts] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            return mix64(mix64(block) + remaining.view(np.uint64))

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_hashes = hash_blocks(
            self.starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets
        )
        hashes[long_spans] += row_sums(
            tail_hashes, lengths_to_offsets(tail_counts), np.uint64
        )
        return hashes

    def strings(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the selected spans as an Arrow string array."""
        starts = self.starts[selection]
        offsets_with_gaps = np.append(
            np.column_stack([starts, self.ends[selection]]), len(self.data)
        )
        return from_bytes(self.data, offsets_with_gaps).take(2 * np.arange(len(starts)))


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array that has no nulls."""
    binary = strings.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array over UTF-8 ``data`` without copying it."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def words(texts: pa.Array, punctuation: bytes = b"") -> ByteSpans:
    """Split texts into word spans on ASCII whitespace (space, tab, LF, VT, FF and CR).

    Words are also split where an ASCII letter is followed by a byte in ``punctuation``.
    """
    data, text_offsets = to_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    if punctuation:
        before_punct = np.flatnonzero(
            np.isin(np.arange(256), list(punctuation)).take(data[1:])
        )
        lowercased = data[before_punct] | 0x20
        continues_word[
            before_punct[(lowercased >= ord("a")) & (lowercased <= ord("z"))] + 1
        ] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return ByteSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def to_padded_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the texts, each padded with a space on both sides."""
    data, _ = to_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(texts).to_numpy()
    pad_positions = np.repeat(lengths_to_offsets(lengths), 2)[1:-1]
    return np.insert(code_points, pad_positions, ord(" ")), lengths_to_offsets(
        lengths + 2
    )
