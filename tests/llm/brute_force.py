"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations

import numpy as np

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SECRET_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").translate(_ASCII_LOWERCASE_MAP))


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    covered = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def plain_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return the kind, start offset and end offset of each plaintext secret."""
    findings = [
        (kind, *match.span())
        for kind, pattern, min_length in _SECRET_RULES
        for match in re.finditer(pattern, text or "")
        if len(match.groups()[-1]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def unigram_scores(
    training_texts: Iterable[str | None], texts: Iterable[str | None]
) -> list[tuple[int, int, float]]:
    """Return each text's token count, known token count and add-one smoothed log10 probability."""
    counts = Counter(
        token for text in training_texts for token in [*lower_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    freqs_per_text = (
        [counts[token] for token in [*lower_words(text), None]] for text in texts
    )
    return [
        (
            len(freqs),
            np.count_nonzero(freqs),
            math.fsum(math.log10((c + 1) / total) for c in freqs),
        )
        for freqs in freqs_per_text
    ]


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    tokens = lower_words(text)
    starts = range(max(len(tokens) - size + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + size]) for start in starts}


def find_near_duplicate_components(
    texts: Mapping[int, str | None], size: int, threshold: str
) -> dict[int, int]:
    """Map each id to the minimum id in its component, using all-pairs Jaccard similarity."""
    sets = {key: shingles(text, size) for key, text in texts.items()}
    cutoff = Fraction(threshold)
    edges = []
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= cutoff * (len(sets[a]) + len(sets[b]) - overlap):
            edges.append((a, b))
    return find_connected_components(texts, edges)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def nearest(
    vectors: Mapping[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    """Return the ids and inner products of the top ``k`` neighbours, excluding the query."""
    ids = [vec_id for vec_id in vectors if vec_id != query_id]
    scores = (
        np.array([vectors[vec_id] for vec_id in ids], float) * vectors[query_id]
    ).sum(axis=1)
    return sorted(zip(ids, scores.tolist()), key=lambda pair: (-pair[1], pair[0]))[:k]
