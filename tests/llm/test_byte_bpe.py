"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import pickle
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staylens.llm import batches, byte_bpe, queries
from staylens.llm.rank_bpe import RankBpe
from staylens.llm.vocabularies import read_ranks, get_tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_records,
    get_physical_plan,
    with_clashing_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "  \n\n\t\r'satle1.!\x00\x1c\x7f\x85\xa0\u2003\u3000\u200b\ufeffé日😀"


def build_tiktoken_encoding(filename: str) -> tiktoken.Encoding:
    ranks = read_ranks(get_tokenizer_path(filename))
    return tiktoken.Encoding(
        filename, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected():
    return build_tiktoken_encoding(queries.BYTE_BPE_FILE).encode_ordinary


@pytest.fixture(scope="module")
def by_rank():
    return pickle.loads(
        pickle.dumps(RankBpe.from_rank_file(get_tokenizer_path(queries.BYTE_BPE_FILE)))
    )


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.text(EDGE_CASE_CHARS, max_size=14) | st.text(max_size=14), max_size=12
    )
)
def test_batch_encoding_matches_tiktoken_and_round_trips(expected, texts):
    ids = queries.byte_vocabulary().encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected(text) for text in texts]
    assert queries.byte_vocabulary().decode(ids).to_pylist() == [
        text.encode() for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.text(EDGE_CASE_CHARS, max_size=14) | st.text(max_size=14), max_size=12
    )
)
def test_rank_bpe_matches_tiktoken(expected, by_rank, texts):
    ids = by_rank.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected(text) for text in texts]


def test_rank_bpe_handles_very_long_words_and_whitespace_runs(by_rank):
    texts = pa.array(
        ["one " + "ab" * 20_000 + " two", "one" + " " * 1_100_000 + "two", "three"]
    )
    assert by_rank.encode(texts) == queries.byte_vocabulary().encode(texts)


def test_multilingual_rank_file_matches_tiktoken():
    filename = "byte_bpe_multi_50k.tiktoken"
    texts = ["Привет, мир!  Grüße\n\n你好 it's 2024"]
    ids = byte_bpe.ByteBpe.from_rank_file(get_tokenizer_path(filename)).encode(
        pa.array(texts)
    )
    assert ids.to_pylist() == [
        build_tiktoken_encoding(filename).encode_ordinary(texts[0])
    ]


def test_offsets_of_split_characters_match_tokenizers_library(spark):
    texts = ["naïve  日本語 😀!\n", "", "plain words"]
    reference_tokenizer = Tokenizer.from_file(
        str(get_tokenizer_path("byte_bpe_50k.json"))
    )
    reference_tokenizer.post_processor = None
    result = byte_bpe.encode(
        make_documents_df(spark, list(enumerate(texts))), queries.byte_vocabulary()
    )
    for row in result.collect():
        expected_offsets = reference_tokenizer.encode(texts[row.doc_id]).offsets
        assert list(zip(row.token_starts, row.token_ends)) == expected_offsets


def test_edge_case_rows_round_trip_without_shuffle(spark, expected):
    docs = with_clashing_columns(
        make_documents_df(spark, make_edge_case_records()), "token_ids", "kept_0", "a.b"
    )
    encoded = byte_bpe.encode(docs, queries.byte_vocabulary(), keep=docs.columns)
    decoded = byte_bpe.decode(encoded, queries.byte_vocabulary(), keep=encoded.columns)
    assert "Exchange" not in get_physical_plan(decoded)
    assert [
        (row.doc_id, row.token_ids, row.decoded_text) for row in decoded.collect()
    ] == [
        (doc_id, expected(text or ""), text or "")
        for doc_id, text in make_edge_case_records()
    ]
    assert byte_bpe.encode(docs.limit(0), queries.byte_vocabulary()).collect() == []


def test_decode_preserves_bytes_of_truncated_character(spark, expected):
    ids = expected("a😀")
    rows = [(1, ids[:-1]), (2, None), (3, [None, -1, 50256, *ids])]
    tokens = spark.createDataFrame(rows, "doc_id bigint, token_ids array<int>")
    truncated, missing, padded = byte_bpe.decode(
        tokens, queries.byte_vocabulary()
    ).collect()
    assert truncated.decoded_text == "a\ufffd" and "a😀".encode().startswith(
        truncated.decoded_bytes
    )
    assert (missing.decoded_text, padded.decoded_text) == ("", "a😀")


def test_query_digests_match_tiktoken(spark, sample_dir, expected):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    result = queries.byte_bpe_round_trip(spark, sample_dir).collect()
    assert len(result) == len(texts)
    for row in result:
        text = texts[row.doc_id]
        ids = expected(text)
        assert (row.n_tokens, row.chars_covered) == (len(ids), len(text))
        assert row.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256(text.encode()).hexdigest()


def test_full_word_cache_evicts_rare_words_and_returns_correct_results():
    cache_misses = []

    def to_uppercase(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array([word.upper() for word in words.to_pylist()], pa.binary())

    cache = batches.WordCache(to_uppercase, budget=1000)
    for size in [*range(40), 2000]:
        assert cache(pa.array([b"b", b"a" * size, b"b"])).to_pylist() == [
            b"B",
            b"A" * size,
            b"B",
        ]
    assert len(cache) < 20 and cache_misses.count(b"b") == 1
