"""Rule-based quality filter that keeps documents consisting mostly of content lines.

Heuristic rules produce features for each line, and a conditional random field (CRF) jointly labels
a document's lines as content or boilerplate, so short, ambiguous lines are labelled from context.
Feature extraction and decoding run in a single pass without a shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    mix64,
    offsets_to_row_indices,
    row_sums,
    window_hashes,
    window_starts,
)
from quotemill.llm.columns import (
    map_texts,
    to_struct_array,
    iter_text_slices,
    expand_struct,
)
from quotemill.llm.crf import LinearChainCRF, fit_crf
from quotemill.llm.sampling import sample_labelled_texts
from quotemill.llm.strings import ByteSpans, to_bytes, words

# Default weights of the line features, which range from 0 to 1. Positive weights favour boilerplate.
RULE_WEIGHTS = {
    "any_line": -2.5,
    "symbols": 6.0,
    "exclamations": 3.0,
    "capitals": 4.0,
    "non_letters": 2.0,
    "doubled_words": 6.0,
    "repeated_words": 2.0,
    "repeated_line": 3.0,
    "brevity": 1.0,
    "no_sentence_end": 1.0,
    "notice": 5.0,
}
DEFAULT_LINE_MODEL = LinearChainCRF(
    np.array(list(RULE_WEIGHTS.values())), np.array([[0, -1.0], [-1.0, 0]])
)

# Legal and site notice phrases, matched only in lines of at most _NOTICE_WORDS words.
_NOTICE_PATTERN = (
    "all rights reserved|licensed under|released under|privacy policy|cookie policy|uses? cookies"
    "|terms of (use|service)|enable javascript"
)
_NOTICE_WORDS = 30
_REPEAT_WINDOW = 8
_RUN_LINES, _CHAIN_LINES = 4, 16

# Byte classes. Every non-ASCII character counts as one lowercase letter.
_BYTE_CLASSES = {
    "other": b"",
    "uncounted": string.whitespace.encode() + bytes(range(0x80, 0xC0)),
    "small": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "capital": string.ascii_uppercase.encode(),
    "symbol": b"#*$%&|<>",
    "exclamation": b"!",
}
_BYTE_TO_CLASS = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)]
).argmax(axis=1)

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, n_boilerplate_lines long"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


class LineFeatures:
    """Counts and rule features for each non-blank line in a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        data, text_offsets = to_bytes(texts)
        word_spans = words(texts)
        line_offsets = np.union1d(text_offsets, np.flatnonzero(data == ord("\n")) + 1)
        first_words = np.searchsorted(word_spans.starts, line_offsets)
        non_blank = np.flatnonzero(np.diff(first_words))
        starts = line_offsets[non_blank]
        ends = line_offsets[non_blank + 1]
        word_offsets = np.append(first_words[non_blank], len(word_spans.starts))

        self.offsets = np.searchsorted(starts, text_offsets)
        lines = ByteSpans(
            data, starts, ends - (data[ends - 1] == ord("\n")), self.offsets
        )
        class_counts = {
            name: counts[non_blank]
            for name, counts in _count_byte_classes(data, line_offsets).items()
        }
        hashes = word_spans.hashes()
        repeats_previous = hashes == np.roll(hashes, 1)
        repeats_previous[word_offsets[:-1]] = False

        self.words = np.diff(word_offsets)
        self.characters = ends - starts - class_counts["uncounted"]
        self.symbols = class_counts["symbol"]
        self.repeated_words = row_sums(
            _in_repeated_window(hashes, word_spans.offsets), word_offsets
        )
        self.repeated = _flag_duplicate_hashes(lines.hashes(), self.offsets)
        self.notice = self.words <= _NOTICE_WORDS
        short_lines = np.flatnonzero(self.notice)
        self.notice[short_lines] = pc.match_substring_regex(
            lines.strings(short_lines), f"(?i){_NOTICE_PATTERN}"
        )

        letter_counts = class_counts["small"] + class_counts["capital"]
        last_bytes = data[word_spans.ends[word_offsets[1:] - 1] - 1]
        rule_values = {
            "any_line": np.ones(len(non_blank)),
            "symbols": self.symbols / self.words,
            "exclamations": class_counts["exclamation"] / self.words,
            "capitals": class_counts["capital"] / np.maximum(letter_counts, 1),
            "non_letters": 1 - letter_counts / self.characters,
            "doubled_words": row_sums(repeats_previous, word_offsets) / self.words,
            "repeated_words": self.repeated_words / self.words,
            "repeated_line": self.repeated,
            "brevity": 1 / self.words,
            "no_sentence_end": (last_bytes < 0x80)
            & ~np.isin(last_bytes, list(b".?!\"')")),
            "notice": self.notice,
        }
        self.features = np.column_stack(
            [rule_values[name] for name in RULE_WEIGHTS]
        ).clip(max=1)

    def total(self, line_values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return row_sums(line_values, self.offsets)


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = 2_000,
    max_bytes: int = 16 << 20,
    key: str = "doc_id",
    text: str = "text",
) -> LinearChainCRF:
    """Fit the line CRF on up to ``max_examples`` texts totalling at most ``max_bytes``.

    All lines of a document labelled 0 are treated as boilerplate. Lines of a document labelled 1
    are treated as content, except notices and duplicate lines. These weak labels rarely change
    within a document, so training sequences are built from short, shuffled segments of lines.
    Returns ``DEFAULT_LINE_MODEL`` if there are no training examples.
    """
    sample_df = sample_labelled_texts(
        documents,
        labels.filter(F.col(label).isin(0, 1)),
        label=label,
        max_rows=max_examples,
        max_bytes=max_bytes,
        key=key,
        text=text,
    )
    examples = sample_df.toArrow().sort_by("position")
    batches = [
        LineFeatures(texts) for texts in iter_text_slices(examples["text"].chunks)
    ]
    if not any(len(lines.words) for lines in batches):
        return DEFAULT_LINE_MODEL
    line_counts = np.concatenate([np.diff(lines.offsets) for lines in batches])
    features = np.concatenate([lines.features for lines in batches])
    is_boilerplate = np.concatenate(
        [lines.notice | lines.repeated for lines in batches]
    )
    is_boilerplate |= np.repeat(examples["label"].to_numpy() == 0, line_counts)

    segment_ids = np.arange(len(features), dtype=np.uint64) // _RUN_LINES
    shuffled_indices = np.argsort(mix64(segment_ids), kind="stable")
    sequences = np.resize(
        shuffled_indices, (-(-len(shuffled_indices) // _CHAIN_LINES), _CHAIN_LINES)
    ).T
    return fit_crf(
        features[sequences], is_boilerplate[sequences].astype(int), DEFAULT_LINE_MODEL
    )


def apply_quality_rules(
    documents: DataFrame,
    model: LinearChainCRF = DEFAULT_LINE_MODEL,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    text: str = "text",
) -> DataFrame:
    """Add quality metrics computed over each full text, and a ``kept`` flag, to ``documents``.

    - ``n_words`` and ``word_chars``: words split on ASCII whitespace, and their total code points.
    - ``n_symbols``: occurrences of the characters ``# * $ % & | < >``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word 8-gram that occurs more than once.
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated words.
    - ``content_share``: the fraction of ``word_chars`` outside the ``n_boilerplate_lines``.
    - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_share``.

    Null and empty texts get zero metrics and fail. Rows are evaluated independently, including
    duplicates. Existing columns with these names are overwritten. Empty input gives empty output.
    """
    return expand_struct(documents, _quality_result_column(model, thresholds, text))


def drop_low_quality(
    documents: DataFrame,
    model: LinearChainCRF = DEFAULT_LINE_MODEL,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``apply_quality_rules`` marks as ``kept``, with columns unchanged."""
    return documents.filter(_quality_result_column(model, thresholds, text)["kept"])


def _quality_result_column(
    model: LinearChainCRF, thresholds: QualityThresholds, text: str
) -> Column:
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        lines = LineFeatures(texts)
        is_boilerplate = model.decode(lines.features, lines.offsets)
        n_words = lines.total(lines.words)
        word_chars = lines.total(lines.characters)
        n_repeat_words = lines.total(lines.repeated_words)
        content_share = lines.total(
            lines.characters * (1 - is_boilerplate)
        ) / np.maximum(word_chars, 1)
        base_failed = n_words < thresholds.min_words
        base_failed |= 100 * n_repeat_words > thresholds.max_repeat_percent * n_words
        return to_struct_array(
            n_words=n_words,
            word_chars=word_chars,
            n_symbols=lines.total(lines.symbols),
            n_dup_lines=lines.total(lines.repeated),
            n_repeat_words=n_repeat_words,
            base_failed=base_failed,
            kept=~base_failed & (content_share >= thresholds.min_content_share),
            content_share=content_share,
            n_boilerplate_lines=lines.total(is_boilerplate),
        )

    return map_texts(evaluate_batch, _RESULT_SCHEMA, text)


def _count_byte_classes(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Count the bytes of each class between consecutive ``offsets``."""
    n_classes = len(_BYTE_CLASSES)
    bin_indices = offsets_to_row_indices(offsets) * n_classes + _BYTE_TO_CLASS.take(
        data
    )
    counts = np.bincount(bin_indices, minlength=(len(offsets) - 1) * n_classes)
    return dict(zip(_BYTE_CLASSES, counts.reshape(-1, n_classes).T))


def _flag_duplicate_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred earlier in the same text."""
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[
        np.unique(
            hashes + mix64(offsets_to_row_indices(offsets, np.uint64)),
            return_index=True,
        )[1]
    ] = False
    return is_duplicate


def _in_repeated_window(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that is repeated within the same text."""
    ngram_hashes, ngram_offsets = window_hashes(hashes, offsets, _REPEAT_WINDOW)
    keys = mix64(ngram_hashes) + offsets_to_row_indices(ngram_offsets, np.uint64)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(window_starts(offsets, _REPEAT_WINDOW)[0])[
        counts[inverse] > 1
    ]
    is_covered = np.zeros(len(hashes), bool)
    for i in range(_REPEAT_WINDOW):
        is_covered[starts + i] = True
    return is_covered
