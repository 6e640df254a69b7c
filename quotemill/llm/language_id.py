"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of letter n-grams. Spherical k-means fits
a few centroids per language to cover its scripts and styles, and texts far from every centroid are
rejected. Document frequencies come from all labelled texts, the centroids from a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    window_hashes,
)
from quotemill.llm.columns import (
    limit_arrow_batch_size,
    map_texts,
    to_struct_array,
    text_or_empty,
    iter_text_slices,
    expand_struct,
)
from quotemill.llm.sampling import sample_labelled_texts
from quotemill.llm.strings import to_padded_code_points
from quotemill.operators.partitioning import repartition_across_tasks

UNDETERMINED = "und"
DEFAULT_TOLERANCE = 0.4

_HASH_BITS = 16
_NUM_BUCKETS = 1 << _HASH_BITS
_KMEANS_ITERATIONS = 8
_PROFILE_SCHEMA = "language string, centroids binary, usual_cosine double, noise double"


class SparseVectors(NamedTuple):
    """CSR-style rows of ``weights`` indexed by ``buckets``, with n-gram totals in ``sizes``."""

    buckets: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the dot product of each centroid with each row, shaped (centroids, rows)."""
        products = (
            centroid.take(self.buckets) * self.weights for centroid in centroids
        )
        return np.array(
            [row_sums(values, self.offsets, np.float32) for values in products]
        )


@dataclass(frozen=True)
class LanguageProfile:
    """A language's centroids and the cosine similarity expected for texts in that language.

    Long texts score around ``usual_cosine``. A text of ``n`` n-grams is only a sample of the
    language, so its expected similarity is capped at ``sqrt(n / (n + noise))``.
    """

    language: str
    centroids: np.ndarray
    usual_cosine: float
    noise: float


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: n-gram ``orders``, per-bucket IDF (``rarity``) and language ``profiles``."""

    orders: tuple[int, ...]
    rarity: np.ndarray
    profiles: tuple[LanguageProfile, ...]


def fit_languages(
    documents: DataFrame,
    *,
    orders: tuple[int, ...] = (2, 3),
    centroids: int = 4,
    max_examples: int = 600,
    max_bytes: int = 4 << 20,
    key: str = "doc_id",
    label: str = "lang",
    text: str = "text",
) -> LanguageIdentifier:
    """Fit a profile for each language in the ``label`` column, ignoring rows with a null label.

    Each language's ``centroids`` are fitted in a separate task, on at most ``max_examples`` texts
    and ``max_bytes`` in total. A language is skipped if none of its examples contains a letter.
    """
    labelled_df = documents.filter(F.col(label).isNotNull())
    idf = _compute_idf(labelled_df.select(text_or_empty(text)), orders)

    def fit_profile(group_key: tuple, examples: pa.Table) -> pa.Table:
        texts = examples.sort_by("position")["text"].combine_chunks()
        vectors = _apply_tf_idf(_count_ngrams(texts, orders), idf)
        centers, cosines, sizes = _spherical_k_means(vectors, centroids)
        profile = {
            "language": str(group_key[0].as_py()),
            "centroids": centers.tobytes(),
            "usual_cosine": float(np.median(cosines)) if len(centers) else 0.0,
            "noise": (
                float(np.median(sizes * (cosines**-2 - 1))) if len(centers) else 0.0
            ),
        }
        return pa.Table.from_pylist([profile])

    sample_df = sample_labelled_texts(
        labelled_df,
        labelled_df,
        label=label,
        max_rows=max_examples,
        max_bytes=max_bytes,
        per_label=True,
        key=key,
        text=text,
    )
    profile_rows = (
        repartition_across_tasks(sample_df, "label")
        .groupBy("label")
        .applyInArrow(fit_profile, _PROFILE_SCHEMA)
        .collect()
    )
    profiles = (
        LanguageProfile(
            language,
            np.frombuffer(centroid_bytes, np.float32).reshape(-1, _NUM_BUCKETS),
            *cosine_stats,
        )
        for language, centroid_bytes, *cosine_stats in sorted(profile_rows)
        if centroid_bytes
    )
    return LanguageIdentifier(orders, idf, tuple(profiles))


def identify_languages(
    documents: DataFrame,
    model: LanguageIdentifier,
    *,
    tolerance: float = DEFAULT_TOLERANCE,
    text: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` columns to ``documents``.

    A text is rejected if its score is below ``tolerance`` times the expected score for its language
    and length. It is still assigned the nearest language, with ties broken by name. Texts that are
    null or have no letters are labelled ``und``, score 0 and are rejected. A model with no
    languages labels every text ``und`` but rejects only those that are null or have no letters.

    Texts are not truncated, and duplicate rows get the same result. Existing columns with the
    output names are overwritten, and empty input produces empty output.
    """
    return expand_struct(documents, _prediction_column(model, tolerance, text))


def drop_rejected_languages(
    documents: DataFrame,
    model: LanguageIdentifier,
    *,
    tolerance: float = DEFAULT_TOLERANCE,
    text: str = "text",
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, leaving the columns unchanged."""
    return documents.filter(~_prediction_column(model, tolerance, text)["rejected"])


def _prediction_column(
    model: LanguageIdentifier, tolerance: float, text: str
) -> Column:
    languages = pa.array(
        [UNDETERMINED, *(profile.language for profile in model.profiles)]
    )

    def predict(texts: pa.Array) -> pa.Array:
        vectors = _apply_tf_idf(_count_ngrams(texts, model.orders), model.rarity)
        has_letters = vectors.sizes > 0
        sizes = np.maximum(vectors.sizes, 1)
        best_ids = np.zeros(len(texts), int)
        best_scores = np.full(len(texts), -1.0)
        rejected = ~has_letters
        for language_id, profile in enumerate(model.profiles, 1):
            cosines = vectors.cosines(profile.centroids).max(axis=0)
            expected = np.minimum(
                profile.usual_cosine, np.sqrt(sizes / (sizes + profile.noise))
            )
            is_closer = has_letters & (cosines > best_scores)
            best_ids[is_closer], best_scores[is_closer] = (
                language_id,
                cosines[is_closer],
            )
            rejected[is_closer] = (cosines < tolerance * expected)[is_closer]
        return to_struct_array(
            lang_pred=languages.take(best_ids),
            score=best_scores.clip(0, 1),
            rejected=rejected,
        )

    return map_texts(predict, "lang_pred string, score double, rejected boolean", text)


def _count_ngrams(texts: pa.Array, orders: tuple[int, ...]) -> SparseVectors:
    """Count hashed n-grams per text, after lowercasing and collapsing non-letters to one space."""
    code_points, offsets = to_padded_code_points(pc.utf8_lower(texts))
    is_letter = np.char.isalpha(code_points.view("U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = np.logical_or.reduceat(is_letter, offsets[:-1])
    code_points = np.where(is_letter, code_points, ord(" "))[keep_mask]
    offsets = lengths_to_offsets(row_sums(keep_mask, offsets))

    key_type = np.uint32 if len(texts) <= 1 << 32 - _HASH_BITS else np.uint64
    keys, sizes = [], 0
    for order in orders:
        hashes, ngram_offsets = window_hashes(code_points, offsets, order)
        keys.append(
            offsets_to_row_indices(ngram_offsets, key_type) << _HASH_BITS
            | hashes >> 32 - _HASH_BITS
        )
        sizes = sizes + np.diff(ngram_offsets)
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row_offsets = np.searchsorted(
        unique_keys >> _HASH_BITS, np.arange(len(texts) + 1, dtype=key_type)
    )
    return SparseVectors(
        (unique_keys % _NUM_BUCKETS).astype(np.intp), counts, row_offsets, sizes
    )


def _apply_tf_idf(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    """Return L2-normalized TF-IDF vectors, using sublinear term frequency."""
    weights = (1 + np.log(counts.weights.astype(np.float32))) * idf.take(counts.buckets)
    norms = np.sqrt(row_sums(weights**2, counts.offsets, np.float32))
    return counts._replace(weights=weights / np.repeat(norms, np.diff(counts.offsets)))


def _compute_idf(texts_df: DataFrame, orders: tuple[int, ...]) -> np.ndarray:
    """Compute the smoothed IDF of each bucket. An extra bucket tracks the total document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_BUCKETS + 1, np.int64)
        for text_slice in iter_text_slices(batch.column(0) for batch in batches):
            doc_freqs[:-1] += np.bincount(
                _count_ngrams(text_slice, orders).buckets, minlength=_NUM_BUCKETS
            )
            doc_freqs[-1] += len(text_slice)
        nonzero_buckets = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "holders": doc_freqs[nonzero_buckets]}
        )

    limit_arrow_batch_size(texts_df.sparkSession)
    partial_counts_df = texts_df.mapInArrow(
        count_doc_freqs, "bucket long, holders long"
    )
    totals = (
        partial_counts_df.groupBy("bucket")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_BUCKETS + 1)
    doc_freqs[totals["bucket"].to_numpy()] = totals["holders"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _spherical_k_means(
    vectors: SparseVectors, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return up to ``k`` unit centroids, and each non-empty row's best cosine and n-gram count."""
    has_letters = vectors.sizes > 0
    row_indices = offsets_to_row_indices(vectors.offsets)
    if not has_letters.any():
        return np.empty((0, _NUM_BUCKETS), np.float32), np.empty(0), np.empty(0)
    assignments = np.arange(len(has_letters)) % k
    for _ in range(_KMEANS_ITERATIONS):
        flat_indices = assignments[row_indices] * _NUM_BUCKETS + vectors.buckets
        sums = np.bincount(flat_indices, vectors.weights, k * _NUM_BUCKETS).reshape(
            k, _NUM_BUCKETS
        )
        sums = sums[sums.any(axis=1)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        cosines = vectors.cosines(centroids)
        assignments = cosines.argmax(axis=0)
    return (
        centroids,
        cosines.max(axis=0)[has_letters].clip(max=1),
        vectors.sizes[has_letters],
    )
