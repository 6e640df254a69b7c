"""A hierarchy of word classes with one leaf per vocabulary word.

The first two levels select one of ``SYMBOLS`` word groups. Each symbol has as many further levels
as are needed to identify its words. Word IDs are ordered by symbol and then by descending count,
so each node covers a contiguous ID range and the run-length encoded counts define the whole tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from quotemill.llm.arrays import lengths_to_offsets

WIDTH = 32
WIDTHS = (WIDTH // 4, WIDTH // 2, WIDTH)
SYMBOLS = WIDTH * WIDTH
SYMBOL_LEVELS = 2

_WIDTH_BITS = WIDTH.bit_length() - 1
_GUESSES = 1 << 20


class Level(NamedTuple):
    """Branch decisions at one level: the words at indices ``at`` take ``branches`` at ``nodes``.

    ``nodes`` indexes ``firsts`` (each node's first word ID) and ``biases`` (its branches' log
    probabilities). ``biases`` uses the smallest of ``WIDTHS`` that fits every non-empty branch.
    """

    at: np.ndarray
    nodes: np.ndarray
    branches: np.ndarray
    firsts: np.ndarray
    biases: np.ndarray


@dataclass(frozen=True)
class WordTree:
    """A run-length encoded vocabulary: each run has a start offset, a symbol and a count."""

    starts: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray

    @property
    def size(self) -> int:
        """The number of words."""
        return int(self.starts[-1])

    def runs(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the run index of each word.

        Frequent words start their own runs, so a lookup table resolves them without binary search.
        """
        lookup = np.zeros(_GUESSES, np.min_scalar_type(len(self.counts)))
        lookup[self.starts[:-1] & (_GUESSES - 1)] = np.arange(len(self.counts))
        run_indices = lookup.take(word_ids & (_GUESSES - 1)).astype(np.int64)
        misses = np.flatnonzero(self.starts.take(run_indices) != word_ids)
        run_indices[misses] = (
            np.searchsorted(self.starts, word_ids.take(misses), "right") - 1
        )
        return run_indices

    def levels(self, word_ids: np.ndarray, symbols: np.ndarray) -> Iterator[Level]:
        """Yield each level on the paths to ``word_ids``, using add-one smoothing for the counts."""
        bounds = self.starts[np.searchsorted(self.symbols, np.arange(SYMBOLS + 1))]
        starts = self.starts.astype(np.float64)
        cumulative_mass = lengths_to_offsets(
            np.diff(self.starts) * (self.counts + 1)
        ).astype(np.float64)
        steps = np.arange(WIDTH + 1)

        def describe_nodes(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            masses = np.diff(np.interp(edges, starts, cumulative_mass)).astype(
                np.float32
            )
            masses /= masses.sum(axis=1)[:, None].clip(1)
            return edges[:, 0], np.log(masses.clip(1e-20, 1, out=masses), out=masses)

        indices = np.arange(len(word_ids))
        classes = symbols >> _WIDTH_BITS
        members = symbols & (WIDTH - 1)
        yield Level(
            indices,
            np.zeros_like(indices),
            classes,
            *describe_nodes(bounds[None, ::WIDTH]),
        )
        yield Level(
            indices,
            classes,
            members,
            *describe_nodes(bounds[WIDTH * steps[:-1, None] + steps]),
        )

        # ``paths`` encodes the remaining branch decisions, with the next one in the lowest bits.
        paths, sizes, span = word_ids - bounds.take(symbols), np.diff(bounds), 1
        while len(active := np.flatnonzero((sizes > span).take(symbols))):
            indices = indices.take(active)
            symbols = symbols.take(active)
            paths = paths.take(active)
            branches = paths & (WIDTH - 1)
            paths = paths >> _WIDTH_BITS
            node_offsets = lengths_to_offsets(-(-sizes // (span * WIDTH)))
            node_ids, nodes = _unique_with_inverse(
                node_offsets.take(symbols) + paths, node_offsets[-1]
            )
            node_symbols = np.searchsorted(node_offsets, node_ids, "right") - 1
            node_starts = bounds[node_symbols] + (
                node_ids - node_offsets[node_symbols]
            ) * (span * WIDTH)
            width = next(
                (fanout for fanout in WIDTHS if sizes.max() <= span * fanout), WIDTH
            )
            edges = np.minimum(
                node_starts[:, None] + span * steps[: width + 1],
                bounds[node_symbols + 1, None],
            )
            yield Level(indices, nodes, branches, *describe_nodes(edges))
            span *= WIDTH


def _unique_with_inverse(
    values: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unique values and inverse indices without a sort. Values must be below ``limit``."""
    is_present = np.zeros(limit, bool)
    value_to_index = np.empty(limit, np.int64)
    is_present[values] = True
    unique_values = np.flatnonzero(is_present)
    value_to_index[unique_values] = np.arange(len(unique_values))
    return unique_values, value_to_index.take(values)
