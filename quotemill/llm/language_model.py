"""Scoring texts by a maximum-entropy language model that is trained on the corpus.

A text's tokens are its words with A-Z in lower case, and then an end token. Every token seen in
training is a word of the model (see ``maxent``), as context and as target. The commonest tokens are
symbols of their own, and the others are classed into symbols by their endings. Each ending has one
more word, which stands for the unseen tokens.

The vocabulary has no limit and stays a table. Its frequent part, of bounded size, travels with the
tasks, and only occurrences of the remaining tokens are joined with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import to_list_array, mix64, lengths_to_offsets, row_sums
from quotemill.llm.columns import (
    SLICE_BYTES,
    map_batches,
    map_texts,
    to_struct_array,
    text_or_empty,
    iter_text_slices,
    expand_struct,
)
from quotemill.llm.maxent import MaxEnt, train_round
from quotemill.llm.strings import ByteSpans, to_bytes, words
from quotemill.llm.word_tree import SYMBOLS, WordTree
from quotemill.sources.scratch import ScratchSpace, materialize, short_lived_shuffles

# A bigram, a trigram and two skip features, each given as distances from the predicted token.
TEMPLATES = ((1,), (1, 2), (2,), (3,))

_ENDINGS = SYMBOLS // 2
_ENDING_BYTES = 2
_LEAST_BITS = 15
_COUNTED_BYTES = 4 << 20
_ENCODED = "words binary, rare array<struct<at: long, token: string>>"
_TALLY = "n_tokens long, n_known long, log_counts double, score double"


@dataclass(frozen=True)
class Lexicon:
    """Maps frequent-token ``hashes`` to word ids, with an ``unknown`` id per suffix bucket."""

    hashes: pd.Index
    words: np.ndarray
    unknown: np.ndarray

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed word ids. Rare tokens get unknown ids and are also listed."""
        tokens = _tokens(texts)
        lexicon_indices = self.hashes.get_indexer(tokens.hashes().view(np.int64))
        word_ids = self.unknown[_suffix_buckets(tokens)]
        is_frequent = lexicon_indices >= 0
        word_ids[is_frequent] = self.words[lexicon_indices[is_frequent]]
        offset_buffers = pa.array(
            word_ids.itemsize * tokens.offsets, pa.int32()
        ).buffers()
        packed_ids = pa.Array.from_buffers(
            pa.binary(), len(texts), [*offset_buffers, pa.py_buffer(word_ids)]
        )

        rare_indices = np.flatnonzero(~is_frequent)
        offsets = np.searchsorted(rare_indices, tokens.offsets)
        positions = rare_indices - np.repeat(tokens.offsets[:-1], np.diff(offsets))
        rare_tokens = to_list_array(
            to_struct_array(at=positions, token=tokens.strings(rare_indices)), offsets
        )
        return to_struct_array(words=packed_ids, rare=rare_tokens)


@dataclass(frozen=True)
class LanguageModel:
    """The ``vocabulary`` table (token, count, word), its totals, and the state shipped to tasks."""

    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    context: MaxEnt


def train_language_model(
    documents: DataFrame,
    *,
    templates: tuple[tuple[int, ...], ...] = TEMPLATES,
    bits: int | None = None,
    rounds: int = 2,
    max_frequent: int = 1 << 19,
    text: str = "text",
) -> LanguageModel:
    """Build the vocabulary and train a language model on every token in ``documents``.

    Each text is used in one of the ``rounds`` of gradient updates. Each template has ``2 ** bits``
    weight rows; by default this grows with the square root of the token count.
    ``max_frequent`` limits the lexicon shipped to the tasks, not the vocabulary.
    Null texts are treated as empty and yield only the end token. Rows are not deduplicated. With
    empty input, all tokens are unknown and all suffix buckets are equally likely.
    """
    spark = documents.sparkSession
    texts_df = documents.select(text_or_empty(text).alias("text"))
    with ScratchSpace(spark) as scratch, short_lived_shuffles(spark):
        vocabulary, tree = _assign_word_ids(
            scratch.keep("counts", _count_tokens(texts_df))
        )
        lexicon = _build_lexicon(vocabulary, tree, max_frequent)
        num_tokens = int(np.diff(tree.starts) @ tree.counts)
        if bits is None:
            bits = max(_LEAST_BITS, (8 * math.isqrt(num_tokens)).bit_length())

        keyed_df = texts_df.withColumn(
            "key", F.pmod(F.xxhash64("text"), F.lit(max(rounds, 1)))
        )
        encoded = scratch.keep("texts", _encode(keyed_df, lexicon))
        maxent = MaxEnt.unigram(tree, templates, bits)
        update_counts = np.zeros(len(maxent.weights), np.int64)
        for round_index in range(rounds):
            round_df = encoded.where(F.col("key") == round_index)
            train_df = _with_rare_words(round_df, vocabulary).select("text")
            maxent, update_counts = train_round(
                maxent,
                update_counts,
                train_df,
                partial(_decode_word_ids, size=tree.size),
            )
    model_vocabulary = vocabulary.select("token", "count", "word")
    return LanguageModel(
        model_vocabulary, num_tokens, tree.size - _ENDINGS, lexicon, maxent
    )


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score the full text of each row in ``documents``, returning ``key`` and these columns.

    - ``n_tokens``, ``n_known``: the token count, and how many of the tokens were seen in training.
    - ``base_score``: the log10 probability under an add-one smoothed unigram baseline.
    - ``score``: the log10 probability under the maximum-entropy model.

    A null or empty text is scored as just the end token. Rows are scored independently, so keys may
    be null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    maxent, tree = model.context, model.context.tree

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for word_ids, offsets in _decode_word_ids(batches, tree.size):
            counts = tree.counts[tree.runs(word_ids)]
            log_probs = maxent.log_probabilities(word_ids, offsets)
            yield to_struct_array(
                n_tokens=np.diff(offsets),
                n_known=row_sums(counts > 0, offsets),
                log_counts=row_sums(np.log10(counts + 1), offsets, np.float64),
                score=row_sums(log_probs, offsets, np.float64) / math.log(10),
            )

    texts_df = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    encoded = _with_rare_words(
        materialize(_encode(texts_df, model.lexicon)), model.vocabulary
    )
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    return expand_struct(encoded, map_batches(score_batches, _TALLY, "text")).select(
        F.col("key").alias(key),
        "n_tokens",
        "n_known",
        (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
        "score",
    )


def _encode(texts_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode texts and add row ids. The ids are nondeterministic, so materialize before joining."""
    encoded = expand_struct(texts_df, map_texts(lexicon.encode, _ENCODED, "text")).drop(
        "text"
    )
    return encoded.withColumn("row", F.monotonically_increasing_id())


def _with_rare_words(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``key`` and a ``text`` struct of packed word ids and ids looked up for rare tokens."""
    rare_ids_df = (
        encoded.select("row", F.inline("rare"))
        .join(vocabulary, "token")
        .groupBy("row")
        .agg(F.collect_list(F.struct("at", "word")).alias("found"))
    )
    joined_df = encoded.join(rare_ids_df, "row", "left")
    return joined_df.select("key", F.struct("words", "found").alias("text"))


def _decode_word_ids(
    batches: Iterable[pa.Array], size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word ids and offsets for each slice of texts, given a vocabulary of ``size`` words."""
    for texts in batches:
        slice_start = 0
        for text_slice in iter_text_slices([texts.field("words")], SLICE_BYTES // 2):
            data, byte_offsets = to_bytes(text_slice)
            packed_ids = data.view(np.min_scalar_type(size))
            word_ids = packed_ids.astype(np.int64)
            offsets = byte_offsets // packed_ids.itemsize
            rare_matches = texts.field("found").slice(slice_start, len(text_slice))
            positions, rare_ids = (
                field.to_numpy() for field in rare_matches.flatten().flatten()
            )
            match_counts = rare_matches.value_lengths().fill_null(0).to_numpy()
            word_ids[np.repeat(offsets[:-1], match_counts) + positions] = rare_ids
            slice_start += len(text_slice)
            yield word_ids, offsets


def _tokens(texts: pa.Array) -> ByteSpans:
    """Split each text into ASCII-lowercased words and append an empty string as the end token."""
    data, starts, ends, offsets = words(pc.ascii_lower(texts))
    text_ends = to_bytes(texts)[1][1:]
    starts, ends = (
        np.insert(bounds, offsets[1:], text_ends) for bounds in (starts, ends)
    )
    return ByteSpans(data, starts, ends, offsets + np.arange(len(offsets)))


def _suffix_buckets(tokens: ByteSpans) -> np.ndarray:
    """Hash the trailing bytes of each token into a suffix bucket."""
    padded = np.append(tokens.data, np.uint8(0))
    suffixes = np.zeros(len(tokens.ends), np.uint64)
    for distance in range(1, _ENDING_BYTES + 1):
        positions = tokens.ends - distance
        suffixes = (
            suffixes << 8 | padded[np.where(positions < tokens.starts, -1, positions)]
        )
    return (mix64(suffixes) % _ENDINGS).astype(np.int32)


def _count_tokens(texts_df: DataFrame) -> DataFrame:
    """Compute each token's count, hash and suffix bucket, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_slice in iter_text_slices(
            (batch.column(0) for batch in batches), _COUNTED_BYTES
        ):
            token_counts = pc.value_counts(_tokens(text_slice).strings())
            yield pa.record_batch(token_counts.flatten(), ["token", "count"])

    def hash_tokens(strings: pa.Array) -> pa.Array:
        data, offsets = to_bytes(strings)
        tokens = ByteSpans(data, offsets[:-1], offsets[1:], np.arange(len(offsets)))
        return to_struct_array(
            hash=tokens.hashes().view(np.int64), ending=_suffix_buckets(tokens)
        )

    partial_counts_df = texts_df.mapInArrow(count_partition, "token string, count long")
    counts_df = partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    return expand_struct(
        counts_df, map_texts(hash_tokens, "hash long, ending int", "token")
    )


def _assign_word_ids(counts_df: DataFrame) -> tuple[DataFrame, WordTree]:
    """Assign each token an id in the ``word`` column, and return the vocabulary and its word tree.

    Symbols are numbered by descending probability mass, so the classes act as frequency bins.
    """
    spark = counts_df.sparkSession

    def broadcast_lookup(**columns: np.ndarray) -> DataFrame:
        return F.broadcast(spark.createDataFrame(pa.table(columns)))

    ranked_df = counts_df.select("count", "hash").orderBy(F.desc("count"), "hash")
    top_hashes = ranked_df.limit(SYMBOLS - _ENDINGS).toArrow()["hash"].to_numpy()
    unknown_df = spark.range(_ENDINGS, numPartitions=1).selectExpr(
        "id AS group", "0L AS count"
    )
    grouped_df = (
        counts_df.join(
            broadcast_lookup(
                hash=top_hashes, own=_ENDINGS + np.arange(len(top_hashes))
            ),
            "hash",
            "left",
        )
        .select("token", "count", "hash", F.coalesce("own", "ending").alias("group"))
        .unionByName(unknown_df, allowMissingColumns=True)
    )
    count_histogram = (
        grouped_df.groupBy("group", "count").agg(F.count("*").alias("types")).toArrow()
    )
    groups, run_counts, run_lengths = (
        column.to_numpy() for column in count_histogram.columns
    )
    masses = np.bincount(groups, run_lengths * (run_counts + 1), SYMBOLS)
    symbols = np.argsort(np.argsort(-masses, kind="stable"))
    run_order = np.lexsort((-run_counts, symbols[groups]))
    tree = WordTree(
        lengths_to_offsets(run_lengths[run_order]),
        symbols[groups[run_order]],
        run_counts[run_order],
    )

    # Ids are consecutive only within a range partition, so shift each partition to close the gaps.
    sorted_df = materialize(
        grouped_df.join(
            broadcast_lookup(group=np.arange(SYMBOLS), symbol=symbols), "group"
        )
        .orderBy("symbol", F.desc("count"), "hash")
        .select("token", "count", "hash")
        .withColumns(
            {"part": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("part")
        .agg(F.min("id"), F.count("*"))
        .toArrow()
        .sort_by("part")
    )
    partition_ids, first_ids, sizes = (
        column.to_numpy() for column in partition_stats.columns
    )
    shifted_df = sorted_df.join(
        broadcast_lookup(
            part=partition_ids, shift=lengths_to_offsets(sizes)[:-1] - first_ids
        ),
        "part",
    )
    word_id = (F.col("id") + F.col("shift")).alias("word")
    return (
        shifted_df.where(F.col("count") > 0).select("token", "count", "hash", word_id),
        tree,
    )


def _build_lexicon(vocabulary: DataFrame, tree: WordTree, max_frequent: int) -> Lexicon:
    """Build a lexicon with the lowest count cutoff that keeps at most ``max_frequent`` tokens."""
    cumulative_sizes = (
        pd.Series(np.diff(tree.starts)).groupby(tree.counts).sum()[::-1].cumsum()
    )
    min_count = min(
        cumulative_sizes.index[cumulative_sizes <= max_frequent], default=math.inf
    )
    frequent_tokens = (
        vocabulary.where(F.col("count") >= min_count).select("hash", "word").toArrow()
    )
    hashes, word_ids = (column.to_numpy() for column in frequent_tokens.columns)
    unknown_ids = tree.starts[:-1][tree.counts == 0]
    id_dtype = np.min_scalar_type(tree.size)
    return Lexicon(
        pd.Index(hashes), word_ids.astype(id_dtype), unknown_ids.astype(id_dtype)
    )
