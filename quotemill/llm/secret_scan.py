"""Detect and redact credentials, including those inside arbitrarily nested encodings.

Each text is searched breadth-first: a layer is scanned and the layers decoded from it are queued,
until no new layers remain. A vectorised pre-filter on each batch skips texts that cannot contain a
secret or encoded content. No shuffle is needed.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm import layers
from quotemill.llm.columns import map_texts, to_struct_array, expand_struct


class Rule(NamedTuple):
    """A rule reporting ``pattern`` matches whose ``secret_group`` is at least ``min_length`` long.

    The pattern must be valid in both Python's ``re`` and RE2. Character classes and case folding
    are ASCII-only. A match containing an escape sequence may extend up to ``layers.CONTEXT_WORDS``
    words on either side of it.
    """

    kind: str
    pattern: str
    min_length: int
    secret_group: int = 0


class Finding(NamedTuple):
    """The spans of a match and its secret, as end-exclusive code point offsets in the document.

    ``encodings`` lists the encodings that were decoded, outermost first, e.g. ``url/base64/gzip``.
    """

    kind: str
    start: int
    end: int
    secret_start: int
    secret_end: int
    encodings: str


# Password and token assignments, cloud access key ids, and long hexadecimal keys.
RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        secret_group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}", min_length=20),
    Rule("hex", "[0-9a-f]{24,}", min_length=24),
)
OPAQUE_KIND = "opaque"
MAX_EXPANSION = 8 << 20

# Ordinary nested encodings produce a few copies of a text, so exempt these from the expansion limit.
_FREE_COPIES = 32
_FINDING_TYPE = pa.struct(
    zip(Finding._fields, [pa.string(), *[pa.int64()] * 4, pa.string()])
)
_RESULT_SCHEMA = (
    "secrets array<struct<kind: string, start: long, end: long, secret_start: long, "
    "secret_end: long, encodings: string>>"
)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    max_expansion: int = MAX_EXPANSION,
    text: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with the findings of ``scan`` for each full text.

    Null and empty texts have no findings. Rows are scanned independently, including duplicates.
    An existing ``secrets`` column is overwritten. Empty input gives empty output.
    """

    def find_in_batch(texts: pa.Array) -> pa.Array:
        findings_by_row = dict(_scan_batch(texts, rules, max_expansion))
        rows = [findings_by_row.get(row, []) for row in range(len(texts))]
        return to_struct_array(secrets=pa.array(rows, pa.list_(_FINDING_TYPE)))

    return expand_struct(documents, map_texts(find_in_batch, _RESULT_SCHEMA, text))


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    mask: str = "[REDACTED]",
    max_expansion: int = MAX_EXPANSION,
    text: str = "text",
    length: str = "n_chars",
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in ``documents`` with ``mask``.

    For a base64-encoded secret, the entire base64 string is redacted. If the ``length`` column
    exists, the character count is recomputed for redacted texts. All other values are unchanged,
    including null texts.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(texts)
        for row, findings in _scan_batch(texts, rules, max_expansion):
            redacted_texts[row] = _mask_secrets(texts[row].as_py(), findings, mask)
        return pa.array(redacted_texts, pa.string())

    redacted_col = map_texts(redact_batch, "string", text)
    updates = {text: F.coalesce(redacted_col, text)}
    if length in documents.columns:
        updates[length] = F.coalesce(F.length(redacted_col), length)
    return documents.withColumns(updates)


def scan(
    text: str, rules: Sequence[Rule] = RULES, max_expansion: int = MAX_EXPANSION
) -> list[Finding]:
    """Return each rule's leftmost non-overlapping matches in every layer, sorted by start and rule.

    A span matched again in a deeper layer is reported only once. Nesting depth is unlimited, but
    decoded size is capped to guard against decompression bombs. A span whose layers expand beyond
    the ``max_expansion`` budget cannot be verified as safe, so it is reported with kind ``opaque``.
    """
    findings: dict[tuple, Finding] = {}
    queue = deque([layers.root_layer(text)])
    seen = set()
    budget = max_expansion + _FREE_COPIES * len(text)
    while queue:
        layer = queue.popleft()
        for rule_index, finding in _find_matches(layer, rules):
            findings.setdefault((finding.start, rule_index, finding.end), finding)
        for child in layers.unwrap(layer, budget + 1):
            if not child.content or (identity := child.identity()) in seen:
                continue
            seen.add(identity)
            if len(child.content) <= budget:
                budget -= len(child.content)
                queue.append(child)
            else:
                # Halving bounds the work across many decompression bombs and leaves budget for other spans.
                budget //= 2
                start, end = child.origin(0, len(child.content))
                opaque_finding = Finding(
                    OPAQUE_KIND, start, end, start, end, "/".join(child.path)
                )
                findings.setdefault((start, len(rules), end), opaque_finding)
    return [findings[key] for key in sorted(findings)]


def _find_matches(
    layer: layers.Layer, rules: Sequence[Rule]
) -> Iterator[tuple[int, Finding]]:
    if isinstance(layer.content, bytes):
        return
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(rule.pattern, layer.content, re.ASCII):
            if len(match[rule.secret_group]) >= rule.min_length:
                match_span = layer.origin(*match.span())
                secret_span = layer.origin(*match.span(rule.secret_group))
                yield rule_index, Finding(
                    rule.kind, *match_span, *secret_span, "/".join(layer.path)
                )


def _scan_batch(
    texts: pa.Array, rules: Sequence[Rule], max_expansion: int
) -> Iterator[tuple[int, list[Finding]]]:
    """Yield the row index and findings for each text with at least one finding."""

    def matches_any(*patterns: str) -> np.ndarray:
        combined_pattern = "|".join(f"(?:{pattern})" for pattern in patterns)
        return np.asarray(pc.match_substring_regex(texts, combined_pattern))

    is_candidate = matches_any(
        *(rule.pattern for rule in rules), *layers.ESCAPES.values()
    )
    is_candidate |= matches_any(layers.BASE64_RUN) & matches_any(layers.UNLIKE_A_WORD)
    for row in np.flatnonzero(is_candidate).tolist():
        if findings := scan(texts[row].as_py(), rules, max_expansion):
            yield row, findings


def _mask_secrets(text: str, findings: Sequence[Finding], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (finding.secret_start, finding.secret_end) for finding in findings
    ):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
