"""A text classifier based on learned subword embeddings.

Each hashed word or character n-gram has an embedding. A text is represented by the average of its
embeddings, which a softmax layer maps to class probabilities (Joulin et al., "Bag of Tricks for
Efficient Text Classification"). Training uses a bounded sample; scoring is one pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import mix64, row_sums, softmax, window_hashes, window_starts
from quotemill.llm.columns import (
    map_texts,
    to_struct_array,
    iter_text_slices,
    expand_struct,
)
from quotemill.llm.sampling import sample_labelled_texts
from quotemill.llm.strings import to_padded_code_points, words

# Small samples are trained for extra epochs to reach roughly this many SGD updates.
_MIN_STEPS = 4_000


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes words, word bigrams and character n-grams into ``2 ** bits`` buckets.

    Each n-gram type has equal weight in a text's average, so character n-grams do not dominate.
    """

    character_orders: tuple[int, ...] = (3, 4)
    bits: int = 18

    def by_kind(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the flattened bucket indices and per-text offsets for each n-gram type."""
        text_words = words(texts)
        word_hashes = text_words.hashes()
        bigram_starts, bigram_offsets = window_starts(text_words.offsets, 2)
        # Hash the difference so all repeated-word bigrams, even unseen ones, share an embedding.
        bigram_hashes = mix64(np.roll(word_hashes, -1) - word_hashes)[bigram_starts]
        code_points, char_offsets = to_padded_code_points(texts)
        feature_groups = [
            (word_hashes, text_words.offsets),
            (bigram_hashes, bigram_offsets),
        ]
        feature_groups += [
            window_hashes(code_points, char_offsets, order)
            for order in self.character_orders
        ]
        return [
            ((hashes >> 8 * hashes.itemsize - self.bits).astype(np.intp), offsets)
            for hashes, offsets in feature_groups
        ]

    def by_text(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct buckets and their weights in its average embedding."""
        feature_groups, features = self.by_kind(texts), []
        for row in range(len(texts)):
            row_buckets = [
                buckets[offsets[row] : offsets[row + 1]]
                for buckets, offsets in feature_groups
            ]
            sizes = np.array([len(buckets) for buckets in row_buckets])
            buckets, inverse = np.unique(
                np.concatenate(row_buckets), return_inverse=True
            )
            weights = np.bincount(
                inverse, 1 / np.repeat(sizes * len(feature_groups), sizes)
            )
            features.append((buckets.astype(np.int32), weights.astype(np.float32)))
        return features


@dataclass(frozen=True)
class SubwordClassifier:
    """Model parameters: one embedding per hash bucket and a softmax layer over ``classes``."""

    subwords: SubwordHasher
    classes: tuple[int, ...]
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    classes: Sequence[int] = (0, 1),
    subwords: SubwordHasher = SubwordHasher(),
    dimensions: int = 8,
    epochs: int = 3,
    learning_rate: float = 0.2,
    max_examples: int = 4_000,
    max_bytes: int = 32 << 20,
    key: str = "doc_id",
    text: str = "text",
) -> SubwordClassifier:
    """Train a classifier for ``label`` on a sample capped at ``max_examples`` and ``max_bytes``.

    Labels that are null or not in ``classes`` are ignored, and a document with two different labels
    counts as an example of both. With no training examples, all classes are equally likely.
    """
    sample = sample_labelled_texts(
        documents,
        labels.filter(F.col(label).isin(*classes)),
        label=label,
        max_rows=max_examples,
        max_bytes=max_bytes,
        key=key,
        text=text,
    )
    examples = sample.toArrow().sort_by("position")
    batches = iter_text_slices(examples["text"].chunks)
    features = [row for texts in batches for row in subwords.by_text(texts)]
    targets = [classes.index(value) for value in examples["label"].to_pylist()]

    rng = np.random.RandomState(0)
    model = SubwordClassifier(
        subwords,
        tuple(classes),
        vectors=np.zeros((1 << subwords.bits, dimensions), np.float32),
        output=rng.normal(0, dimensions**-0.5, (dimensions, len(classes))).astype(
            np.float32
        ),
        bias=np.zeros(len(classes), np.float32),
    )
    effective_epochs = max(epochs, _MIN_STEPS // max(len(targets), 1))
    order = np.concatenate(
        [rng.permutation(len(targets)) for _ in range(effective_epochs)]
    )
    for step, row in enumerate(order):
        _sgd_step(
            model, *features[row], targets[row], learning_rate * (1 - step / len(order))
        )
    return model


def score_quality(
    documents: DataFrame,
    model: SubwordClassifier,
    *,
    positive: int = 1,
    text: str = "text",
) -> DataFrame:
    """Add ``score``, the probability of class ``positive``, and ``predicted`` to ``documents``.

    ``predicted`` is 1 if the score is at least 0.5, else 0. Each row is scored independently on its
    full text, so identical texts get identical scores. A null or empty text has a zero embedding,
    so its score depends only on the bias. Existing output columns are overwritten, and empty input
    returns no rows.
    """
    subwords = model.subwords
    bias = model.bias
    positive_index = model.classes.index(positive)
    # The output layer is linear, so it can be applied to the embeddings before averaging.
    projected = np.ascontiguousarray((model.vectors @ model.output).T)

    def score_batch(texts: pa.Array) -> pa.Array:
        feature_groups = subwords.by_kind(texts)
        logits = np.zeros((len(bias), len(texts)))
        for buckets, offsets in feature_groups:
            totals = [
                row_sums(weights.take(buckets), offsets, np.float64)
                for weights in projected
            ]
            logits += totals / (len(feature_groups) * np.maximum(np.diff(offsets), 1))
        scores = softmax(logits.T + bias)[:, positive_index]
        return to_struct_array(score=scores, predicted=(scores >= 0.5).astype(np.int32))

    return expand_struct(
        documents, map_texts(score_batch, "score double, predicted int", text)
    )


def _sgd_step(
    model: SubwordClassifier,
    buckets: np.ndarray,
    weights: np.ndarray,
    target: int,
    learning_rate: float,
) -> None:
    """Apply one in-place SGD update for the cross-entropy loss of a single text."""
    embeddings = model.vectors.take(buckets, axis=0)
    text_embedding = weights @ embeddings
    error = softmax(text_embedding @ model.output + model.bias)
    error[target] -= 1
    error *= learning_rate
    if len(buckets):
        # Scale the update so the text embedding moves equally far regardless of feature count.
        step_sizes = weights / (weights @ weights)
        model.vectors[buckets] = embeddings - np.outer(step_sizes, model.output @ error)
    model.output[:] -= np.outer(text_embedding, error)
    model.bias[:] -= error
