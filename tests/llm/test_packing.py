"""Tests for document chunking and sequence packing."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotemill.llm.packing import assemble_sequences, solve_subset_sum, pack, bin_pack
from quotemill.llm.pieces import tokenize_and_chunk
from quotemill.llm.queries import WORD_TOKENIZER, packed_chunks
from quotemill.llm.tables import get_tokenizer_path
from tests.helpers import frame, rows
from tests.llm import corpus


def count_sequences(placements, capacity):
    """Count the sequences in (sequence, offset, length) rows, asserting no gaps or overflow."""
    token_counts = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == token_counts[sequence]
        token_counts[sequence] += length
    assert max(token_counts.values()) <= capacity
    return len(token_counts)


def expected_pieces(tokenizer_name, texts, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk_ids = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk_ids), chunk_ids


@pytest.mark.parametrize("seed", range(30))
def test_subset_sum_matches_brute_force(seed):
    rng = Random(seed)
    lengths = rng.choices(rng.sample(range(2, 40), 4), k=11)
    capacity = rng.randrange(120)
    chosen = solve_subset_sum(sorted(set(lengths)), Counter(lengths), capacity)
    sums = {sum(subset) for size in range(12) for subset in combinations(lengths, size)}
    assert sum(chosen) == max(total for total in sums if total <= capacity)
    assert Counter(chosen) <= Counter(lengths)


def test_bin_pack_finds_optimum_missed_by_best_fit_decreasing():
    lengths = np.array([5, 4, 4, 3, 2, 2])
    assert count_sequences(zip(*bin_pack(lengths, 10), lengths), 10) == 2


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    boundary_texts = [
        "a " * 63,
        "a " * 64,
        "It's \u0301x 12<|endoftext|>y",
        corpus.prose(1, 300),
    ]
    texts = [*corpus.EDGE_CASE_TEXTS, *boundary_texts, "a \x01 b\x01"]
    rng, fragments = Random(1), [
        *"aZs7é' \n.,!=<|#\u0338\u0301",
        "'ll",
        "<|endoftext|>",
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    settings = {"capacity": 64, "end_id": 1, "by_word": name == WORD_TOKENIZER}
    chunks_df = tokenize_and_chunk(
        corpus.documents(spark, texts), get_tokenizer_path(name), **settings
    )
    assert rows(chunks_df.drop("text")) == list(
        expected_pieces(name, enumerate(texts), 64)
    )


def test_pack_wastes_at_most_one_sequence_per_shard_with_skewed_lengths(spark):
    chunks_df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 37, pmod(hash(id), 200) + 1) AS length"
    )
    placements = rows(
        pack(chunks_df, 512, pieces_per_shard=1500), "sequence_id", "offset", "length"
    )
    assert sorted(row[2:] for row in placements) == rows(chunks_df)
    assert (
        count_sequences(placements, 512) <= sum(row[2] for row in placements) / 512 + 4
    )


@pytest.mark.parametrize(("length", "per_shard"), [(64, 100), (37, 300)])
def test_pack_combines_leftover_chunks_across_shards(spark, length, per_shard):
    chunks_df = spark.range(1040).selectExpr(f"{length} AS length")
    placements = rows(
        pack(chunks_df, 512, pieces_per_shard=per_shard),
        "sequence_id",
        "offset",
        "length",
    )
    assert len(placements) == 1040
    assert count_sequences(placements, 512) == 1040 // (512 // length)


def test_packing_handles_duplicate_rows_and_column_name_collisions(spark):
    docs_df = corpus.make_documents_df(
        spark, [(None, "a"), (7, "a"), (7, "a"), (8, None)]
    )
    docs_df = corpus.with_extra_columns(
        docs_df, "length", "offset", "row", "size", "piece"
    )
    chunks_df = tokenize_and_chunk(
        docs_df, get_tokenizer_path(WORD_TOKENIZER), capacity=4, end_id=1
    )
    packed_df = pack(chunks_df, 4)
    assert rows(packed_df, "doc_id", "row") == [
        (doc_id, "extra") for doc_id in (None, 7, 7, 8)
    ]
    sequences = rows(assemble_sequences(packed_df), "ids", "offsets")
    assert sequences == [([320, 1, 1], [0, 2]), ([320, 1, 320, 1], [0, 2])]
    assert rows(pack(chunks_df.limit(0), 4)) == []


def test_pack_treats_null_length_as_zero_and_rejects_out_of_range_lengths(spark):
    packed_df = pack(frame(spark, "length int", [(None,), (0,)]), 4)
    assert rows(packed_df) == [(None, 0, 0), (0, 0, 0)]
    with pytest.raises(ValueError, match="2 pieces"):
        pack(frame(spark, "length int", [(5,), (-1,), (4,)]), 4)


def test_packed_chunks_match_reference_on_sample_data(spark, sample_dir):
    chunks = expected_pieces(
        WORD_TOKENIZER, corpus.read_sample_texts(sample_dir).items(), 4096
    )
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in chunks
    ]
    packed = rows(packed_chunks(spark, sample_dir))
    assert [row[:5] for row in packed] == expected
    min_sequences = math.ceil(sum(row[3] for row in packed) / 4096)
    assert (
        count_sequences([(*row[5:], row[3]) for row in packed], 4096) == min_sequences
    )
