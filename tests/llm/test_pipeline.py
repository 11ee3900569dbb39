"""Test the pipeline on a synthetic corpus with a case for each stage. The access token in the corpus is fake."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    replace_words,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples
from touchline.runtime import written

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_text(30, "item")
CLEAN_ROWS = [
    (doc_id, generate_text(80, doc_id, lang), lang, "web", None)
    for doc_id, lang in enumerate(["aa", "bb"] * 20)
]
EDGE_CASE_ROWS = [
    (100, None, None, None, None),
    (101, "12 + 34", "aa", "web", 7),
    (102, replace_words(CLEAN_ROWS[0][1], 80, 0), "aa", "web", 0),
    (103, f"{generate_text(40, 'leak')} {BENCHMARK_ITEM}", "aa", None, 0),
    (104, f"{generate_text(30, 'secret')} token=abc123xyz", None, "web", 0),
    (105, generate_text(100_000, "long"), "aa", "web", 0),
    (None, generate_text(30, "no id"), "aa", "web", 0),
    CLEAN_ROWS[1],
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(CLEAN_ROWS + EDGE_CASE_ROWS, DOCUMENT_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_documents_df(
        spark, [BENCHMARK_ITEM, generate_text(30, "other item"), None], "item_id"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_stages_produce_expected_rows_and_preserve_schema(spark, data_dir):
    docs = add_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        "score",
        "class_id",
        "decoded",
        "secrets",
    )
    dropped_ids = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output_df = written(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_tuples(
                    docs.select("doc_id").exceptAll(output_df.select("doc_id"))
                )
            ]
        )
        docs = output_df
    assert dropped_ids == [[100, 101], [None, 1, 102], [103], []]
    ((text, n_chars),) = collect_sorted_tuples(
        docs.where("doc_id = 104"), "text", "n_chars"
    )
    assert (text, n_chars) == (
        f"{generate_text(30, 'secret')} token=[SECRET]",
        len(text),
    )
    assert collect_sorted_tuples(docs.where("doc_id < 100"), "doc_id", "text") == [
        row[:2] for row in CLEAN_ROWS
    ]
    assert set(
        collect_sorted_tuples(
            corpus_pipeline.tokenize(spark, docs, data_dir), "lossless"
        )
    ) == {(True,)}


def test_pipeline_end_to_end(spark, data_dir):
    tokens_df = corpus_pipeline.run(spark, data_dir).where(
        "lossless AND length(packed_ids) = 4 * n_tokens"
    )
    assert [doc_id for (doc_id,) in collect_sorted_tuples(tokens_df, "doc_id")] == [
        *range(len(CLEAN_ROWS)),
        104,
        105,
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_empty_input_and_null_values(spark, data_dir, name, stage):
    assert stage(spark, spark.createDataFrame([], DOCUMENT_SCHEMA), data_dir).isEmpty()
    nulls_df = spark.createDataFrame([(1, None, None, None, None)] * 2, DOCUMENT_SCHEMA)
    assert stage(spark, nulls_df, data_dir).toArrow().num_rows == {
        "language_id": 0,
        "near_duplicates": 1,
    }.get(name, 2)
