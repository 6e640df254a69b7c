"""Test the BPE transducer against tiktoken and the UTF-8 state machine against Python's decoder."""

from __future__ import annotations

import codecs
from hashlib import sha256
from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.byte_bpe import StreamDecoder, Vocabulary, decode, encode
from quotemill.llm.queries import BYTE_VOCABULARY, byte_bpe_round_trip
from quotemill.llm.tables import get_tokenizer_path
from quotemill.llm.transducer import Transducer
from quotemill.llm.utf8 import Utf8Stream
from tests.helpers import rows
from tests.llm import corpus

# Boundary values of every byte range that UTF-8 distinguishes.
EDGE_BYTES = bytes.fromhex(
    "417f 808f 909f a0bf c0c1 c2df e0 e1ec ed eeef f0 f1f3 f4 f5ff"
)
CHUNKS = st.lists(
    st.lists(st.sampled_from(EDGE_BYTES), max_size=6).map(bytes), max_size=6
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(get_tokenizer_path(BYTE_VOCABULARY))


def make_tiktoken_encoder(vocabulary):
    options = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("test", special_tokens={}, **options).encode_ordinary


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize("seed", range(30))
def test_transducer_matches_tiktoken_with_random_ranks_and_state_eviction(seed):
    rng = Random(seed)
    merged_tokens = (bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(90))
    tokens = dict.fromkeys([*(bytes([byte]) for byte in range(256)), *merged_tokens])
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    transducer = Transducer(vocabulary.ranks, 1 + 20 * seed)
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    for _ in range(100):
        word = "".join(rng.choices("aabc", k=rng.randint(1, 30)))
        assert unpack_token_ids(transducer.encode(word.encode())) == tiktoken_encode(
            word
        )


def test_lookahead_does_not_grow_with_input_length(vocabulary):
    def measure_lookahead(repeats):
        transducer = Transducer(vocabulary.ranks)
        for pattern in (b"a", b"-", b"=", b"ab", b"0", b"theth"):
            transducer.encode(pattern * repeats)
        return transducer.lookahead

    assert (
        measure_lookahead(50_000)
        == measure_lookahead(500)
        <= 2 * max(map(len, vocabulary.ranks))
    )


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    vocabulary = Vocabulary.from_file(get_tokenizer_path(name))
    rng = Random(1)
    fragments = [*"aZ9'sé漢😀-= \n\t\xa0\x1c\x85\u2028²", "'ll", "  ", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [*corpus.EDGE_CASE_TEXTS, corpus.make_long_text()]
    decoded_df = decode(encode(corpus.documents(spark, texts), vocabulary), vocabulary)
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    assert rows(decoded_df, "doc_id", "ids", "decoded") == [
        (n, tiktoken_encode(text or ""), text or "") for n, text in enumerate(texts)
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(CHUNKS)
def test_stream_decoding_is_independent_of_chunk_boundaries(chunks):
    stream, decoded = Utf8Stream(), ""
    for chunk, ends in [*((chunk, []) for chunk in chunks), (b"", [0])]:
        data, _ = stream.feed(np.frombuffer(chunk, np.uint8), np.array(ends, int))
        decoded += data.tobytes().decode()
    assert decoded == codecs.decode(b"".join(chunks), errors="replace")


@settings(deadline=None, database=None, max_examples=500)
@given(CHUNKS)
def test_characters_do_not_cross_text_boundaries(texts):
    ends = np.cumsum(list(map(len, texts)), dtype=int)
    data, ends = Utf8Stream().feed(np.frombuffer(b"".join(texts), np.uint8), ends)
    decoded = [segment.tobytes().decode() for segment in np.split(data, ends)[:-1]]
    assert decoded == [text.decode(errors="replace") for text in texts]


def test_stream_decoder_buffers_character_until_last_token(vocabulary):
    decoder = StreamDecoder(vocabulary)
    ids = [vocabulary.ranks[bytes([byte])] for byte in "😀".encode()]
    assert [decoder.feed([token]) for token in ids] == ["", "", "", "😀"]
    assert decoder.feed(ids[:2], final=True) == "\ufffd"


def test_handles_invalid_ids_duplicates_column_collisions_and_empty_input(
    spark, vocabulary
):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -1, 10**6],)], "ids array<int>"
    )
    assert rows(decode(ids_df, vocabulary), "decoded") == [
        ("",),
        ("",),
        ("a" + "\ufffd" * 3,),
    ]
    df = corpus.with_extra_columns(
        corpus.make_documents_df(spark, [(None, "a")] * 2), "ids", "decoded"
    )
    round_trip_df = decode(encode(df, vocabulary), vocabulary)
    assert rows(round_trip_df, "ids", "decoded") == [([64], "a")] * 2
    assert rows(decode(encode(df.limit(0), vocabulary), vocabulary)) == []


def test_round_trip_matches_tiktoken_on_sample_data(spark, sample_dir, vocabulary):
    expected = []
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    for doc_id, text in corpus.read_sample_texts(sample_dir).items():
        ids = np.array(tiktoken_encode(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert rows(byte_bpe_round_trip(spark, sample_dir)) == expected
