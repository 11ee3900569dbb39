"""Tests for the array helpers and shared Spark transformations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, unhex

from tests.llm.support import create_documents_df, create_text_df, words_of
from tests.support.compare import get_final_plan, collect_sorted_tuples
from touchline.llm import corpus
from touchline.llm.arrays import RollingHash, struct_array
from touchline.llm.words import TokenizedTexts


def spelled(tokenized: TokenizedTexts) -> list[str]:
    return [
        "".join(map(chr, tokenized.points[start:end])).lower()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]


@settings(deadline=None)
@given(st.lists(st.text("abAB1éÉ𝒜 _.\n", max_size=12), max_size=6))
def test_tokens_match_regex_and_hash_by_lowercased_text(texts):
    tokenized = TokenizedTexts(pa.array(["left out", *texts])[1:])
    tokens = spelled(tokenized)
    assert [
        tokens[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ] == [words_of(text) for text in texts]
    assert (
        len(set(zip(tokens, tokenized.hashes)))
        == len(set(tokens))
        == len(set(tokenized.hashes))
    )
    assert [TokenizedTexts(pa.array([token])).hashes[0] for token in tokens] == list(
        tokenized.hashes
    )


@pytest.mark.parametrize("length", [5, 2**20 - 1, 2**20, 2**20 + 1, 2**21 + 2])
def test_slice_hash_is_independent_of_array_length(length):
    values = np.random.default_rng(length).integers(0, 256, length, np.uint8)
    starts = np.array([0, length // 3, length - 3])
    expected_hashes = [
        RollingHash(values[start : start + 3]).of(slice(0, 1), slice(3, 4))[0]
        for start in starts
    ]
    assert list(RollingHash(values).of(starts, starts + 3)) == expected_hashes
    assert len(set(expected_hashes)) == len(starts)


def test_tokenizer_keeps_combining_marks_and_splits_ideographs():
    assert spelled(TokenizedTexts(pa.array(["éa ab中文c"]))) == [
        "éa",
        "ab",
        "中",
        "文",
        "c",
    ]


def test_text_udf_is_evaluated_once_and_handles_invalid_utf8(spark):
    invalid_utf8_df = spark.range(1).select(
        concat(col("id").cast("string"), unhex(lit("FF61")).cast("string"))
    )
    token_count_col = corpus.apply_text_udf(
        lambda texts: struct_array(n=TokenizedTexts(texts).bounds[1:]),
        "n bigint",
        "text",
    )
    result_df = corpus.expand_struct(
        invalid_utf8_df.toDF("text"), token_count_col
    ).where("n = 2")
    assert result_df.count() == 1
    assert get_final_plan(result_df.select("n")).count("ArrowEvalPython") == 1


def test_deduplicates_rows_by_id(spark):
    df = create_text_df(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    assert collect_sorted_tuples(corpus.deduplicate_by_id(df, "doc_id", "text")) == [
        (1, "b"),
        (2, None),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = create_documents_df(spark, map(str, range(500)))
    sampled_rows = collect_sorted_tuples(corpus.sample(df, 50, "text"))
    assert 30 <= len(sampled_rows) <= 50
    assert sampled_rows == collect_sorted_tuples(
        corpus.sample(df.repartition(7), 50, "text")
    )


def test_sample_over_limit_downsamples_groups_proportionally(spark):
    df = spark.range(50_100).selectExpr(
        "string(id) AS text", "id < 100 AS rare", "if(id < 100, 1, 0.006) AS share"
    )
    sampled_rows = corpus.sample(df, 200, "text", df["share"]).collect()
    assert len(sampled_rows) == 200
    assert 35 <= sum(row.rare for row in sampled_rows) <= 65
