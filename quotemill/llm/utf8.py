"""Incremental UTF-8 validation for byte streams split into chunks at arbitrary offsets."""

from __future__ import annotations

import numpy as np

from quotemill.llm.arrays import lengths_to_offsets, concat_ranges

# Decoder states, named for the number of continuation bytes expected or for the lead byte that
# restricts the range of the next byte.
_READY, _ONE, _TWO, _THREE, _E0, _ED, _F0, _F4 = range(8)

# Well-formed UTF-8 byte ranges from the Unicode standard, as (min byte, max byte, next state).
_LEAD_BYTES = (
    (0xC2, 0xDF, _ONE),
    (0xE0, 0xE0, _E0),
    (0xE1, 0xEC, _TWO),
    (0xED, 0xED, _ED),
    (0xEE, 0xEF, _TWO),
    (0xF0, 0xF0, _F0),
    (0xF1, 0xF3, _THREE),
    (0xF4, 0xF4, _F4),
)
_CONTINUATIONS = {
    _ONE: (0x80, 0xBF, _READY),
    _TWO: (0x80, 0xBF, _ONE),
    _THREE: (0x80, 0xBF, _TWO),
    _E0: (0xA0, 0xBF, _ONE),
    _ED: (0x80, 0x9F, _ONE),
    _F0: (0x90, 0xBF, _TWO),
    _F4: (0x80, 0x8F, _TWO),
}
_REPLACEMENT = np.frombuffer("\N{REPLACEMENT CHARACTER}".encode(), np.uint8)


def _build_transition_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the next-state and valid-continuation lookup tables, indexed by state and byte."""
    next_states = np.full((8, 256), _READY, np.uint8)
    is_continuation = np.zeros((8, 256), bool)
    for min_byte, max_byte, next_state in _LEAD_BYTES:
        next_states[:, min_byte : max_byte + 1] = next_state
    for state, (min_byte, max_byte, next_state) in _CONTINUATIONS.items():
        next_states[state, min_byte : max_byte + 1] = next_state
        is_continuation[state, min_byte : max_byte + 1] = True
    return next_states, is_continuation


_FOLLOWING, _CONTINUES = _build_transition_tables()


class Utf8Stream:
    """Streaming UTF-8 validator that buffers an incomplete character until the next chunk.

    Each malformed sequence is replaced with one U+FFFD, as the Unicode standard recommends.
    """

    def __init__(self) -> None:
        self._held = np.empty(0, np.uint8)

    def feed(
        self, chunk: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume ``chunk`` and return valid UTF-8 bytes with the adjusted text end offsets.

        ``ends`` holds the offsets in ``chunk`` at which texts end.
        """
        data = np.concatenate([self._held, chunk])
        ends = ends + len(self._held)
        self._held = data[:0]
        # ASCII always leads to the ready state, so only non-ASCII bytes need a transition.
        positions = np.flatnonzero(data >= 0x80)
        if not len(positions):
            return data, ends
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[ends] = True
        values = data[positions]
        is_adjacent = (np.diff(positions) == 1) & ~is_boundary[positions[1:]]
        # A state depends on at most three preceding bytes, so three vectorized passes are enough.
        states = np.full(len(positions), _READY, np.uint8)
        for _ in range(3):
            states[1:] = np.where(is_adjacent, _FOLLOWING[states, values][:-1], _READY)

        first_indices = np.flatnonzero(~_CONTINUES[states, values])
        lengths = np.diff(first_indices, append=len(positions))
        last_indices = first_indices + lengths - 1
        is_incomplete = _FOLLOWING[states[last_indices], values[last_indices]] != _READY
        is_malformed = is_incomplete | (lengths == 1)
        if is_incomplete[-1] and positions[-1] == len(data) - 1 and not is_boundary[-1]:
            data, self._held = np.split(data, [positions[first_indices[-1]]])
            is_malformed[-1] = False
        return _replace(
            data, ends, positions[first_indices[is_malformed]], lengths[is_malformed]
        )


def _replace(
    data: np.ndarray,
    ends: np.ndarray,
    malformed_starts: np.ndarray,
    malformed_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    if not len(malformed_starts):
        return data, ends
    repeats = np.ones(len(data), np.int8)
    repeats[concat_ranges(malformed_starts, malformed_lengths)] = 0
    repeats[malformed_starts] = len(_REPLACEMENT)
    repaired = np.repeat(data, repeats)
    new_offsets = lengths_to_offsets(repeats)
    repaired[new_offsets[malformed_starts, None] + np.arange(len(_REPLACEMENT))] = (
        _REPLACEMENT
    )
    return repaired, new_offsets[ends]
