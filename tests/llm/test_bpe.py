"""Test BPE encoding against the pretokenizer regex and tiktoken, and check that decoding is lossless."""

import hashlib
import random
import struct
from itertools import accumulate

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    data_dir,
    create_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
    create_text_df,
)
from touchline.llm import bpe, queries
from touchline.llm.pretokenize import Pretokenizer

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "''  \n\t\xa0\x85\x1f streevmlldS1²!.é中𝒜́"


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return queries.read_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), max_size=4))
def test_pretokenizer_matches_regex(texts):
    pieces, offsets = Pretokenizer().split(pa.array(texts, pa.string()))
    actual = [piece.decode() for piece in pieces.to_pylist()]
    assert [actual[start:end] for start, end in zip(offsets, offsets[1:])] == [
        regex.findall(PRETOKENIZE_PATTERN, text) for text in texts
    ]


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, library):
    rng = random.Random(0)
    unicode_text = "a".join(
        chr(code_point)
        for code_point in range(0x32400)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        unicode_text,
        generate_text(200_000, 0),
        generate_text(3000, 1).replace(" ", ""),
        "<|endoftext|>",
    ]
    texts += [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in (EDGE_CASE_CHARS, "ab", "-=", " ")
        for n in range(120)
    ]
    encoded_df = bpe.encode(create_documents_df(spark, texts), vocabulary).withColumn(
        "back", bpe.decode_tokens("token_ids", vocabulary)
    )
    for text, (ids, end_offsets, decoded) in zip(
        texts,
        collect_by_doc_id(encoded_df, "token_ids", "token_ends", "back"),
        strict=True,
    ):
        assert ids == library.encode_ordinary(text or "")
        assert end_offsets == list(
            accumulate(map(len, library.decode_tokens_bytes(ids)))
        )
        assert decoded == (text or "").encode()


def test_preserves_duplicate_rows_and_overwrites_conflicting_columns(spark, vocabulary):
    docs = add_conflicting_columns(
        create_text_df(spark, [(1, "é"), (1, "é"), (None, None)]), "decoded", "n_tokens"
    )
    assert collect_by_doc_id(
        bpe.round_trip(docs, vocabulary), "n_tokens", "decoded"
    ) == [(1, "é".encode())] * 2 + [(0, b"")]
    assert bpe.round_trip(create_documents_df(spark, []), vocabulary).isEmpty()


def test_null_ids_decode_to_empty_bytes(spark, vocabulary):
    df = spark.createDataFrame(
        [(0, None), (1, [64, None, 65]), (2, [])], "doc_id bigint, ids array<int>"
    )
    assert collect_by_doc_id(
        df.withColumn("text", bpe.decode_tokens("ids", vocabulary)), "text"
    ) == [b"", b"ab", b""]


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary([b"a"])


def test_token_round_trip_on_sample_data(spark, library):
    expected = []
    for text in table("documents")["text"]:
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(payload).hexdigest()
            for payload in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((len(ids), *digests))
    assert (
        collect_by_doc_id(
            queries.token_round_trip(spark, data_dir()),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
