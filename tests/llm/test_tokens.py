"""Tests for chunked BPE encoding: parity with tiktoken and encode/decode round trips."""

import random
from collections import Counter

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from hotleg.llm.bpe import SPLIT_PATTERN, PieceEncoder, Vocabulary, build_merge_table
from hotleg.llm.jobs import load_multilingual_vocabulary
from hotleg.llm.tokens import decode, encode, merge_chunks
from tests.llm.corpus import make_documents_df, make_edge_case_documents

SPLITTER = regex.compile(SPLIT_PATTERN)


@pytest.fixture(scope="module")
def vocabulary():
    return load_multilingual_vocabulary()


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("sizes", [(), (37, 5)])
def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, sizes):
    rows = make_edge_case_documents() + [
        (1, "we'll've it's ''ll <|endoftext|> x\x1c\x1f \x85 y  \n\n 12½³ " * 9),
        (2, " " * 300 + "a" + "\n" * 300),
        (3, "".join(map(chr, range(0x250)))),
    ]
    tiktoken_encode = make_tiktoken_encoder(vocabulary.ranks)
    actual = decode(
        encode(make_documents_df(spark, rows), vocabulary, *sizes), vocabulary
    ).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), bytes(row.decoded)) for row in actual
    ) == Counter(
        (doc_id, tuple(tiktoken_encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


@settings(max_examples=500, deadline=None)
@given(
    st.text("al'sre \n1.", min_size=1, max_size=60),
    st.integers(1, 12),
    st.integers(0, 6),
)
def test_merged_chunks_match_single_pass_split(text, chunk_size, overlap):
    chunk_texts = {
        start: text[start : start + chunk_size + overlap]
        for start in range(0, len(text), chunk_size)
    }
    chunks = {
        start: (chunk, list(map(len, SPLITTER.findall(chunk))))
        for start, chunk in chunk_texts.items()
    }
    assert merge_chunks(chunks, SPLITTER) == SPLITTER.findall(text)


def test_merges_follow_rank_order_when_token_ranks_before_its_subtokens():
    rng = random.Random(0)
    multibyte_tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(120)
    )
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in multibyte_tokens
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    pieces = ["".join(rng.choices("abc", k=rng.randint(1, 120))) for _ in range(400)]
    token_ids, _ = PieceEncoder(ranks, build_merge_table(ranks)).encode([pieces])
    tiktoken_encode = make_tiktoken_encoder(ranks)
    assert token_ids.tolist() == [
        token_id for piece in pieces for token_id in tiktoken_encode(piece)
    ]


def test_decode_concatenates_raw_bytes_and_rejects_unknown_ids(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    tokens_df = spark.createDataFrame(
        [([lead_byte_id, None], 1), (None, 2)], "ids array<int>, decoded int"
    )
    assert [bytes(row.decoded) for row in decode(tokens_df, vocabulary).collect()] == [
        b"\xc3",
        b"",
    ]
    with pytest.raises(PythonException):
        decode(
            spark.createDataFrame([([10**6],)], "ids array<int>"), vocabulary
        ).collect()


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).count()
        == 0
    )
