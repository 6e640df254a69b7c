"""A bounded cache from words to their token ids."""

from __future__ import annotations

from collections.abc import Callable

_MAX_ENTRIES = 1 << 19
_MAX_LENGTH = 48


class EncodingCache(dict):
    """``cache[word]`` returns ``encode(word)``. Caches only short words, and clears when full."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        token_ids = self._encode(word)
        if len(self) >= _MAX_ENTRIES:
            self.clear()
        if len(word) <= _MAX_LENGTH:
            self[word] = token_ids
        return token_ids
