"""A hashed maximum-entropy model for next-word prediction, with a class-factored softmax.

Each prediction evaluates one small softmax per level of a ``WordTree`` (Goodman, "Classes for Fast
Maximum Entropy Training"). Each (context feature, node) pair hashes to a row of weights for the
node's branches. Features are built from whole words. The levels that predict the symbol also use
the same templates over symbols, which generalize to rare or unseen contexts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.llm.arrays import mix64, offsets_to_row_indices
from quotemill.llm.word_tree import SYMBOL_LEVELS, WIDTH, WIDTHS, WordTree

_BATCH_SIZE = 2_048
_LEARNING_RATE = 0.6
# Pseudo-count added to each row's update count to keep its first steps small.
_INITIAL_HITS = 30
_BLOCK_ROWS = 128
_BLOCKS_PER_BATCH = 128
_UPDATE_SCHEMA = "block int, hits binary, changes binary"
_ROW_BYTES = 4 * WIDTH


@dataclass(frozen=True)
class MaxEnt:
    """Model weights for the feature ``templates``, each a tuple of distances to context words.

    The biases are the log priors of the branches, so zero weights give the unigram model.
    """

    templates: tuple[tuple[int, ...], ...]
    tree: WordTree
    weights: np.ndarray

    @classmethod
    def unigram(
        cls, tree: WordTree, templates: tuple[tuple[int, ...], ...], bits: int
    ) -> MaxEnt:
        """Create an untrained model with ``2 ** bits`` weight rows per template."""
        return cls(templates, tree, _aligned_zeros(len(templates) << bits))

    def __reduce__(self) -> tuple:
        """Pickle the weights as compressed float16 to shrink the payload shipped to tasks."""
        packed = pa.compress(self.weights.astype(np.float16), "zstd", asbytes=True)
        return _unpack_model, (self.templates, self.tree, packed, self.weights.size)

    def log_probabilities(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each word's natural log probability given the preceding words in its sequence."""
        log_probs = np.zeros(len(word_ids))
        buffer = _aligned_zeros(_BATCH_SIZE)
        for positions, feature_rows, biases, targets in self._choices(
            word_ids, offsets, np.arange(len(word_ids))
        ):
            gather_buffer = _buffer_view(buffer, *biases.shape)
            odds = _compute_odds(
                biases,
                (
                    _gather_rows(self.weights, rows, gather_buffer)
                    for rows in feature_rows
                ),
            )
            log_probs[positions] += np.log(
                (odds.take(targets) / np.einsum("ij->i", odds)).clip(1e-38, 1)
            )
        return log_probs

    def learn(
        self, word_ids: np.ndarray, offsets: np.ndarray, update_counts: np.ndarray
    ) -> None:
        """Run one pass of mini-batch SGD, modifying the weights and ``update_counts`` in place.

        As in AdaGrad, each row's step size decays with the square root of its update count.
        """
        order = np.random.RandomState(0).permutation(len(word_ids))
        adder = _ScatterAdder(self.weights)
        buffer = _aligned_zeros(2 * len(self.templates) * _BATCH_SIZE)
        for _, feature_rows, biases, targets in self._choices(word_ids, offsets, order):
            # After unpickling, NumPy's fast path needs increments with the array's own dtype object.
            np.add.at(
                update_counts,
                feature_rows.ravel(),
                np.ones(feature_rows.size, update_counts.dtype),
            )
            sqrt_counts = np.sqrt(
                update_counts.take(feature_rows, mode="clip") + _INITIAL_HITS
            )
            steps = np.divide(-_LEARNING_RATE, sqrt_counts, out=sqrt_counts).astype(
                np.float32
            )
            current_weights = _gather_rows(
                self.weights,
                feature_rows,
                _buffer_view(buffer, len(feature_rows), *biases.shape),
            )
            gradient = _compute_odds(biases, current_weights)
            gradient /= np.einsum("ij->i", gradient)[:, None]
            gradient.reshape(-1)[targets] -= 1
            adder.add(feature_rows, steps, gradient, current_weights)

    def _features(
        self,
        word_ids: np.ndarray,
        symbols: np.ndarray,
        offsets: np.ndarray,
        order: np.ndarray,
    ) -> np.ndarray:
        """Hash each template's context words, then its symbols, for every position in ``order``."""
        max_distance = max(max(distances, default=0) for distances in self.templates)
        pad_indices = offsets[:-1].repeat(max_distance)
        positions = order + max_distance * offsets_to_row_indices(offsets).take(order)
        features = np.empty((2 * len(self.templates), len(word_ids)), np.uint64)
        feature_index = 0
        for values in (word_ids, symbols):
            padded = np.insert(
                values.astype(np.int64, copy=False), pad_indices, -1
            ).view(np.uint64)
            for distances in self.templates:
                feature = mix64(np.array([feature_index + 1], np.uint64))
                for distance in distances:
                    feature = mix64(
                        feature + padded[max_distance - distance :].take(positions)
                    )
                features[feature_index] = feature
                feature_index += 1
        return features

    def _choices(
        self, word_ids: np.ndarray, offsets: np.ndarray, order: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (positions in ``order``, weight row indices, biases, flat target indices) batches.

        The biases buffer is reused, so each batch overwrites the previous batch's biases.
        """
        symbols = self.tree.symbols.take(self.tree.runs(word_ids))
        features = self._features(word_ids, symbols, offsets, order)
        buffer = _aligned_zeros(_BATCH_SIZE)
        for depth, level in enumerate(
            self.tree.levels(word_ids.take(order), symbols.take(order))
        ):
            if depth == SYMBOL_LEVELS:
                features = features[: len(self.templates)]
            salts = mix64(mix64(level.firsts.astype(np.uint64) + 1) + depth) | 1
            width = level.biases.shape[1]
            for start in range(0, len(level.at), _BATCH_SIZE):
                batch = slice(start, start + _BATCH_SIZE)
                positions = level.at[batch]
                nodes = level.nodes[batch]
                batch_features = (
                    features[:, batch]
                    if depth < SYMBOL_LEVELS
                    else features.take(positions, axis=1)
                )
                feature_rows = _scale_hashes(
                    batch_features * salts.take(nodes), len(self.weights)
                )
                biases = _buffer_view(buffer, len(positions), width)
                level.biases.take(nodes, axis=0, out=biases, mode="clip")
                yield positions, feature_rows, biases, np.arange(
                    0, biases.size, width
                ) + level.branches[batch]


class _ScatterAdder:
    """Scatter-adds into rows of ``table``, using preallocated buffers that stay in CPU cache."""

    def __init__(self, table: np.ndarray) -> None:
        self._table = table
        self._marks = np.full(len(table), -1, np.int16)
        self._room = _aligned_zeros(_BATCH_SIZE)
        self._columns = {
            width: np.tile(np.arange(width // 2), _BATCH_SIZE) for width in WIDTHS
        }

    def add(
        self,
        feature_rows: np.ndarray,
        steps: np.ndarray,
        gradient: np.ndarray,
        current_weights: np.ndarray | None = None,
    ) -> None:
        """Add ``steps`` times ``gradient`` to each feature's rows, which may contain duplicates.

        Sums are accumulated in a copy of the rows. If the caller passes ``current_weights``, that
        array serves as the copy and is overwritten. Only rows changed by an earlier feature are
        re-read. NumPy accumulates duplicate indices quickly only on 1-D arrays, and faster still
        when two floats are viewed as one complex value.
        """
        batch_size, width = gradient.shape
        if current_weights is None:
            current_weights = self._table[feature_rows, :width]
        deltas = _buffer_view(self._room, batch_size, width)
        row_dtype = np.dtype((np.void, width * deltas.itemsize))
        table = self._table.view(row_dtype)
        delta_pairs = deltas.view(np.complex64)
        features = zip(
            _first_chunk_indices(feature_rows, width),
            steps[:, :, None],
            current_weights,
            self._overlaps(feature_rows),
        )
        for rows, step, sums, (stale, duplicates, last_positions) in features:
            sum_rows = sums.view(row_dtype)
            sum_pairs = sums.view(np.complex64).reshape(-1)
            sum_rows.put(stale, table.take(rows.take(stale)))
            sums += np.multiply(gradient, step, out=deltas)
            flat_indices = np.multiply(
                last_positions, width // 2, dtype=np.int64
            ).repeat(width // 2)
            flat_indices += self._columns[width][: len(flat_indices)]
            np.add.at(
                sum_pairs, flat_indices, delta_pairs.take(duplicates, axis=0).ravel()
            )
            table.put(rows, sum_rows, mode="clip")

    def _overlaps(
        self, feature_rows: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return per-feature positions of stale rows, duplicates and each duplicate's last use.

        A row is stale if an earlier feature also uses it. A duplicate is any occurrence of a row
        other than its last one within the feature.
        """
        last_seen, overlaps = self._marks, []
        positions = np.arange(feature_rows.shape[1], dtype=last_seen.dtype)
        for rows in feature_rows:
            (stale,) = (last_seen.take(rows, mode="clip") >= 0).nonzero()
            last_seen[rows] = positions
            last_positions = last_seen.take(rows, mode="clip")
            (duplicates,) = (last_positions != positions).nonzero()
            overlaps.append((stale, duplicates, last_positions.take(duplicates)))
        last_seen[feature_rows.ravel()] = -1
        return overlaps


def train_round(
    model: MaxEnt,
    update_counts: np.ndarray,
    texts_df: DataFrame,
    to_word_ids: Callable[
        [Iterable[pa.Array]], Iterator[tuple[np.ndarray, np.ndarray]]
    ],
) -> tuple[MaxEnt, np.ndarray]:
    """Run one round of parameter mixing and return the new model and per-row update counts.

    Each core runs gradient descent on its own partitions, starting from the same weights. The
    deltas are shuffled in row blocks and averaged, weighted by how often each task updated the row.
    Only this average, which is the size of the model, is collected to the driver.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = replace(model, weights=_aligned_copy(model.weights))
        local_counts = update_counts.copy()
        for word_ids, offsets in to_word_ids(batch.column(0) for batch in batches):
            local_model.learn(word_ids, offsets, local_counts)
        deltas = np.subtract(
            local_model.weights, model.weights, out=local_model.weights
        )
        yield from _to_blocks(local_counts - update_counts, deltas)

    num_rows = len(model.weights)

    def average_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _to_blocks(*_average_updates(batches, num_rows))

    # Each task emits nearly a full weight table regardless of input size, so use one task per core.
    texts_df = texts_df.coalesce(texts_df.sparkSession.sparkContext.defaultParallelism)
    updates_df = (
        texts_df.mapInArrow(train_partition, _UPDATE_SCHEMA)
        .repartition("block")
        .mapInArrow(average_partition, _UPDATE_SCHEMA)
    )
    round_counts, mean_deltas = _average_updates(
        updates_df.toArrow().to_batches(), num_rows
    )
    return (
        replace(model, weights=model.weights + mean_deltas),
        update_counts + round_counts,
    )


def _unpack_model(templates: tuple, tree: WordTree, packed: bytes, size: int) -> MaxEnt:
    weights = np.frombuffer(
        pa.decompress(packed, 2 * size, "zstd", asbytes=True), np.float16
    )
    return MaxEnt(templates, tree, _aligned_copy(weights.reshape(-1, WIDTH)))


def _aligned_zeros(num_rows: int) -> np.ndarray:
    """Allocate zeroed, cache-line-aligned rows. NumPy's default costs an extra line per row."""
    buffer = np.zeros((num_rows + 1) * WIDTH, np.float32)
    start = -buffer.ctypes.data % _ROW_BYTES // buffer.itemsize
    return buffer[start : start + num_rows * WIDTH].reshape(num_rows, WIDTH)


def _buffer_view(buffer: np.ndarray, *shape: int) -> np.ndarray:
    """Return a contiguous view of the start of ``buffer`` with the given ``shape``."""
    return buffer.reshape(-1)[: math.prod(shape)].reshape(shape)


def _scale_hashes(hashes: np.ndarray, limit: int) -> np.ndarray:
    """Map ``hashes`` to the range ``[0, limit)`` in place, using their high bits."""
    if limit.bit_count() == 1:
        hashes >>= 65 - limit.bit_length()
    else:
        hashes >>= 32
        hashes *= limit
        hashes >>= 32
    return hashes.view(np.int64)


def _first_chunk_indices(rows: np.ndarray, width: int) -> np.ndarray:
    """Return the index of each row's first chunk when the table is split into ``width`` chunks."""
    return rows if width == WIDTH else rows * (WIDTH // width)


def _gather_rows(table: np.ndarray, rows: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Gather ``rows`` of ``table`` into ``out``, keeping as many leading columns as ``out`` has."""
    width = out.shape[-1]
    return table.reshape(-1, width).take(
        _first_chunk_indices(rows, width), axis=0, out=out, mode="clip"
    )


def _compute_odds(biases: np.ndarray, weights: Iterable[np.ndarray]) -> np.ndarray:
    """Compute unnormalized probabilities from per-feature ``weights``, overwriting ``biases``."""
    for feature_weights in weights:
        biases += feature_weights
    return np.exp(biases.clip(-60, 60), out=biases)


def _aligned_copy(weights: np.ndarray) -> np.ndarray:
    copy = _aligned_zeros(len(weights))
    copy[:] = weights
    return copy


def _to_blocks(
    update_counts: np.ndarray, deltas: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Serialize the row blocks that received updates, storing their deltas as float16."""
    updated_blocks = np.unique(np.flatnonzero(update_counts) // _BLOCK_ROWS).astype(
        np.int32
    )
    for start in range(0, len(updated_blocks), _BLOCKS_PER_BATCH):
        blocks = updated_blocks[start : start + _BLOCKS_PER_BATCH]
        spans = [
            slice(_BLOCK_ROWS * block, _BLOCK_ROWS * (block + 1)) for block in blocks
        ]
        yield pa.record_batch(
            {
                "block": blocks,
                "hits": [update_counts[span].tobytes() for span in spans],
                "changes": [
                    deltas[span].astype(np.float16).tobytes() for span in spans
                ],
            }
        )


def _average_updates(
    batches: Iterator[pa.RecordBatch], num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's update count and weighted mean delta. A running mean keeps memory fixed."""
    update_counts = np.zeros(num_rows, np.int64)
    mean_deltas = np.zeros((num_rows, WIDTH), np.float32)
    for batch in batches:
        for update in batch.to_pylist():
            span = slice(
                _BLOCK_ROWS * update["block"], _BLOCK_ROWS * (update["block"] + 1)
            )
            block_counts = np.frombuffer(update["hits"], np.int64)
            deltas = np.frombuffer(update["changes"], np.float16).reshape(-1, WIDTH)
            update_counts[span] += block_counts
            mean_deltas[span] += (deltas - mean_deltas[span]) * (
                block_counts / update_counts[span].clip(min=1)
            )[:, None]
    return update_counts, mean_deltas
