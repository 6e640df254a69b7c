"""Decoding of nested encoding layers in text: escape sequences, base64 and compression."""

from __future__ import annotations

import base64
import bz2
import hashlib
import html
import lzma
import re
import unicodedata
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np

# Single-character escape patterns, keyed by encoding. They are also compatible with Arrow's RE2.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_HEX = "[0-9A-Fa-f]"
ESCAPES = {
    "url": f"%[C-Fc-f]{_HEX}(?:%[89ABab]{_HEX}){{1,3}}|%[0-7]{_HEX}",
    "unicode": (
        rf"[\\%]u{_HEX}{{4}}|\\U000{_HEX}{{5}}|\\u\{{{_HEX}{{1,5}}\}}|\\x{_HEX}{{2}}|\\[\\/\"'nrt]"
        f"|[\uff01-\uff5e{_INVISIBLE}]"
    ),
    "html": f"&(?:#[0-9]{{1,7}}|#[Xx]{_HEX}{{1,6}}|amp|apos|colon|equals|quot);",
}
BASE64_RUN = "[A-Za-z0-9+/_-]{16,}"
# Matches sequences that never occur in an ordinary lowercase, uppercase or capitalised word.
UNLIKE_A_WORD = "[a-z][A-Z]|[A-Z][A-Z][a-z]|[0-9+/_]"
# A secret may be only partly escaped, so include this many words on each side of an escape.
CONTEXT_WORDS = 8

_ESCAPE = re.compile(
    "|".join(f"(?P<{name}>{pattern})" for name, pattern in ESCAPES.items())
)
# Email and key files wrap base64 at 60 or more characters per line.
_BASE64 = re.compile(rf"(?:[A-Za-z0-9+/]{{60,}}\r?\n)+[A-Za-z0-9+/]*=*|{BASE64_RUN}=*")
_UNLIKE_A_WORD = re.compile(UNLIKE_A_WORD)
_READABLE = re.compile("[^\x00-\x08\ufffd]{8,}")
_CONTROLS = {"n": "\n", "r": "\r", "t": "\t"}
_STANDARD_ALPHABET = str.maketrans("-_", "+/", "\r\n=")

# Supported compression formats: (name, magic bytes, decompressor factory).
_COMPRESSIONS = (
    ("gzip", (b"\x1f\x8b",), lambda: zlib.decompressobj(31)),
    ("zlib", (b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"), zlib.decompressobj),
    ("bzip2", (b"BZh",), bz2.BZ2Decompressor),
    ("xz", (b"\xfd7zXZ\x00",), lambda: lzma.LZMADecompressor(memlimit=1 << 27)),
)
_ALL_LEADS = tuple(
    magic for _, magic_bytes, _ in _COMPRESSIONS for magic in magic_bytes
)


class Layer(NamedTuple):
    """Text or raw bytes obtained by decoding the encodings in ``path``.

    Item ``i`` of ``content`` maps to code points ``starts[i]`` to ``ends[i]`` of the original
    document.
    """

    content: str | bytes
    starts: np.ndarray
    ends: np.ndarray
    path: tuple[str, ...]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of this layer back to its span in the original document."""
        return int(self.starts[start]), int(self.ends[end - 1])

    def identity(self) -> tuple:
        """Return a deduplication key based on content and source span, ignoring ``path``."""
        is_text = isinstance(self.content, str)
        data = self.content.encode(errors="replace") if is_text else self.content
        return is_text, hashlib.sha256(data).digest(), self.origin(0, len(self.content))

    def inner(
        self, content: str | bytes, span: tuple[int, int], *encodings: str
    ) -> Layer:
        """Create a child layer in which every item of ``content`` maps to this layer's ``span``."""
        starts, ends = (
            np.broadcast_to(np.int32(offset), len(content))
            for offset in self.origin(*span)
        )
        return Layer(content, starts, ends, (*self.path, *encodings))


def root_layer(text: str) -> Layer:
    """Return the layer for the original, undecoded document."""
    positions = np.arange(len(text) + 1, dtype=np.int32)
    return Layer(text, positions[:-1], positions[1:], ())


def unwrap(layer: Layer, max_size: int) -> Iterator[Layer]:
    """Yield the direct child layers of ``layer``. Decompression stops after ``max_size`` bytes."""
    if isinstance(layer.content, bytes):
        yield from _decompress(layer, max_size)
        yield layer.inner(
            _extract_readable_text(layer.content), (0, len(layer.content))
        )
    else:
        yield from map(_unescape, _extract_escape_contexts(layer))
        yield from _decode_base64(layer)


def _extract_escape_contexts(layer: Layer) -> Iterator[Layer]:
    """Yield the spans within ``CONTEXT_WORDS`` of an escape; unescaping would not change the rest.

    Only spaces delimit words here, which keeps the lines of wrapped base64 together.
    """
    escape_starts = [match.start() for match in _ESCAPE.finditer(layer.content)]
    if not escape_starts:
        return
    is_space = np.frombuffer(layer.content.encode("ascii", "replace"), np.uint8) == ord(
        " "
    )
    word_bounds = np.concatenate(
        [[0], np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1, [len(is_space)]]
    )
    word_indices = np.searchsorted(word_bounds, escape_starts, "right") - 1
    for group in np.split(
        word_indices, np.flatnonzero(np.diff(word_indices) > 2 * CONTEXT_WORDS) + 1
    ):
        word_range = [group[0] - CONTEXT_WORDS, group[-1] + CONTEXT_WORDS + 1]
        window = slice(*word_bounds.take(word_range, mode="clip"))
        yield Layer(
            layer.content[window], layer.starts[window], layer.ends[window], layer.path
        )


def _unescape(layer: Layer) -> Layer:
    """Return a layer with every escape sequence decoded."""
    widths = np.ones(len(layer.content), np.int8)
    ends = layer.ends.copy()
    encodings = set()

    def replace_escape(match: re.Match) -> str:
        decoded = _decode_escape(match.lastgroup, match[0])
        start, end = match.span()
        widths[start:end] = 0
        widths[start], ends[start] = len(decoded), ends[end - 1]
        encodings.add(match.lastgroup)
        return decoded

    text = _ESCAPE.sub(replace_escape, layer.content)
    path = (*layer.path, "+".join(sorted(encodings)))
    return Layer(text, np.repeat(layer.starts, widths), np.repeat(ends, widths), path)


def _decode_escape(encoding: str, escape: str) -> str:
    if encoding == "url":
        return unquote(escape)
    if encoding == "html":
        return html.unescape(escape)
    if len(escape) == 1:
        return "" if escape in _INVISIBLE else unicodedata.normalize("NFKC", escape)
    if len(escape) == 2:
        return _CONTROLS.get(escape[1], escape[1])
    return chr(int(escape[2:].strip("{}"), 16))


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    for match in _BASE64.finditer(layer.content):
        if not _UNLIKE_A_WORD.search(match[0]):
            continue
        encoded = match[0].translate(_STANDARD_ALPHABET)
        # A path or name may directly precede the payload, so try all four alignments.
        for offset in range(4):
            payload = encoded[
                offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)
            ]
            data = base64.b64decode(payload + "=" * (-len(payload) % 4))
            # Most matches are just long names or paths that decode to garbage.
            if data.startswith(_ALL_LEADS) or _extract_readable_text(data):
                yield layer.inner(data, match.span(), "base64")


def _decompress(layer: Layer, max_size: int) -> Iterator[Layer]:
    full_span = (0, len(layer.content))
    for name, magic_bytes, make_decompressor in _COMPRESSIONS:
        if not layer.content.startswith(magic_bytes):
            continue
        decompressor = make_decompressor()
        try:
            data = decompressor.decompress(layer.content, max_size)
        except (OSError, lzma.LZMAError, zlib.error):
            # The magic bytes matched by chance. The caller still reads the content as text.
            continue
        yield layer.inner(data, full_span, name)
        yield layer.inner(decompressor.unused_data, full_span)


def _extract_readable_text(data: bytes) -> str:
    """Extract readable text from ``data``, assuming UTF-16 if over a third of its bytes are NUL."""
    if 3 * data.count(0) > len(data):
        data = re.sub(b"\x00{2,}", b"\n", data).replace(b"\x00", b"")
    return "\n".join(_READABLE.findall(data.decode(errors="replace")))
