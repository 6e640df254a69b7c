"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, re-encoded in
isolation, yields the same two tokens (Berglund et al., "Constructing a BPE Tokenization DFA"). This
defines a nondeterministic transducer that traverses the vocabulary's prefixes and may emit any
token compatible with the previous one. Each deterministic state tracks all active runs of that
transducer and emits the tokens in their common prefix.
"""

from __future__ import annotations

import struct
from collections.abc import Mapping

# The last emitted token (empty if no longer needed), then the token ending at each pending byte.
Runs = tuple[bytes, ...]

_INITIAL: Runs = (b"",)
_END_OF_INPUT = 256
_ALPHABET = 257


class Transducer:
    """Encodes bytes into token ids, packed as little-endian unsigned 32-bit integers.

    ``ranks`` maps each token to its id, which is also its merge priority. States are built lazily,
    and the cache is cleared at ``max_transitions``, which bounds memory without affecting results.
    A state covers only the bytes whose tokenization a later merge could still change.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = 1 << 19
    ) -> None:
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._outputs = {
            token: struct.pack("<I", rank) for token, rank in ranks.items()
        }
        self._tokens = {token: token for token in ranks}
        self._prefixes = {token[:size] for token in ranks for size in range(len(token))}
        self._states: list[Runs] = []
        self._numbers: dict[Runs, int] = {}
        self._transitions: dict[int, tuple[int, bytes]] = {}
        self._neighbours: dict[tuple[bytes, bytes], bool] = {}
        self._number(_INITIAL)

    def encode(self, piece: bytes) -> bytes:
        """Return the packed token ids for ``piece``.

        A piece found in the vocabulary is encoded as that token, even if merges cannot produce it.
        """
        if piece in self._outputs:
            return self._outputs[piece]
        state = 0
        ids = bytearray()
        get_transition = self._transitions.get
        for symbol in piece:
            state, emitted = get_transition(state + symbol) or self._determinise(
                state, symbol
            )
            ids += emitted
        _, emitted = get_transition(state + _END_OF_INPUT) or self._determinise(
            state, _END_OF_INPUT
        )
        return bytes(ids + emitted)

    @property
    def lookahead(self) -> int:
        """The maximum number of bytes read but not yet emitted in any cached state."""
        return max(map(len, self._states)) - 1

    def _determinise(self, state: int, symbol: int) -> tuple[int, bytes]:
        runs = self._states[state // _ALPHABET]
        if len(self._transitions) >= self._max_transitions:
            for cache in (
                self._states,
                self._numbers,
                self._transitions,
                self._neighbours,
            ):
                cache.clear()
            self._number(_INITIAL)
            state = self._number(runs)
        if symbol == _END_OF_INPUT:
            transition = 0, self._emit(runs, len(runs) - 1)
        else:
            pending = bytes([*[token[-1] for token in runs[1:]], symbol])
            runs = (*runs, self._last_token(runs, pending))
            min_start = 0
            while pending[min_start:] not in self._prefixes:
                min_start += 1
            boundary = _last_common_boundary(runs, min_start)
            # Keep the last emitted token only while an active run can start right after it.
            next_runs = (
                runs[boundary:]
                if boundary == min_start
                else _INITIAL + runs[boundary + 1 :]
            )
            transition = self._number(next_runs), self._emit(runs, boundary)
        self._transitions[state + symbol] = transition
        return transition

    def _number(self, runs: Runs) -> int:
        """Get or assign a state id, spaced so that ``state_id + symbol`` is a unique transition key."""
        state_id = self._numbers.setdefault(runs, _ALPHABET * len(self._states))
        if len(self._numbers) > len(self._states):
            self._states.append(runs)
        return state_id

    def _last_token(self, runs: Runs, pending: bytes) -> bytes:
        """Return the unique suffix token of ``pending`` that is compatible with its predecessor."""
        for start in range(len(pending) - 1):
            if token := self._tokens.get(pending[start:]):
                pair = runs[start], token
                if (is_compatible := self._neighbours.get(pair)) is None:
                    is_compatible = self._neighbours[pair] = self._stay_apart(*pair)
                if is_compatible:
                    return token
        return pending[-1:]

    def _emit(self, runs: Runs, position: int) -> bytes:
        ids = b""
        while position:
            ids = self._outputs[runs[position]] + ids
            position -= len(runs[position])
        return ids

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Return whether the BPE encoding of ``left + right`` ends with the token ``right``.

        Merges are applied lowest rank first, with ties going to the leftmost pair.
        """
        data = left + right
        get_rank = self._ranks.get
        no_merge = float("inf")
        boundaries = list(range(len(data) + 1))
        ranks = [get_rank(data[i : i + 2], no_merge) for i in range(len(data) - 1)]
        while (min_rank := min(ranks, default=no_merge)) < no_merge:
            i = ranks.index(min_rank)
            if boundaries.pop(i + 1) == len(left):
                return False
            del ranks[i]
            for j in range(max(i - 1, 0), min(i + 1, len(ranks))):
                ranks[j] = get_rank(data[boundaries[j] : boundaries[j + 2]], no_merge)
        return boundaries[-2] == len(left)


def _last_common_boundary(runs: Runs, min_start: int) -> int:
    """Return the last token boundary shared by runs whose next token starts at or after ``min_start``."""
    # Each set bit marks a run's boundary. Move the highest back one token until only one remains.
    boundaries = (1 << len(runs)) - (1 << min_start)
    while boundaries != 1 << (latest := boundaries.bit_length() - 1):
        boundaries = (boundaries ^ (1 << latest)) | (1 << (latest - len(runs[latest])))
    return latest
