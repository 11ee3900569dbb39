"""Test leak detection on synthetic benchmark items against a dense SVD and exhaustive search."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    data_dir,
    create_documents_df,
    replace_words,
    generate_text,
    table,
    add_conflicting_columns,
    create_text_df,
    words_of,
)
from tests.support.compare import collect_sorted_tuples
from touchline.llm import decontamination, latent, queries
from touchline.llm.decontamination import SearchConfig
from touchline.llm.words import TokenizedTexts

BENCHMARK_ITEMS = [generate_text(15 + i % 70, ("item", i)) for i in range(150)]


def lcs_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_word == right_word
                else max(prev_row[j + 1], row[-1])
            )
    return row[-1]


def around(passage: str, seed: int) -> str:
    return f"{generate_text(seed % 90, seed)} {passage} {generate_text(50, -seed)}"


@given(*[st.lists(st.integers(0, 3), max_size=12)] * 2)
def test_common_subsequences(region, terms):
    actual = decontamination.common_subsequences(
        np.array([region]), np.array(terms), np.ones(len(terms))
    )
    assert actual[0].tolist() == [
        lcs_length(terms, region[:end]) for end in range(len(region) + 1)
    ]


@given(
    st.lists(
        st.lists(st.integers(-1, 3), min_size=23, max_size=23), min_size=1, max_size=5
    ),
    st.lists(st.integers(0, 3), min_size=1, max_size=30),
)
def test_prefilters_have_no_false_negatives(rows, terms):
    regions = np.array(rows)
    term_ids = np.array(terms)
    assert decontamination.lcs_lengths(regions, term_ids).tolist() == [
        lcs_length(terms, row) for row in rows
    ]
    contains_answer = decontamination.common_run_lengths(regions, term_ids[:3]).max(
        axis=1
    ) == len(terms[:3])
    assert (
        decontamination._contains_phrase(regions, term_ids[:3]).tolist()
        == contains_answer.tolist()
    )
    max_run_lengths = decontamination.common_run_lengths(regions, term_ids).max(axis=1)
    for length in (1, 2, 4):
        overlap, may_contain_run = decontamination._compute_word_overlap(
            regions, term_ids, np.ones(len(terms)), length
        )
        assert overlap.tolist() == [sum(term in row for term in terms) for row in rows]
        assert may_contain_run[max_run_lengths >= length].all()


def test_scores_only_candidates_that_pass_lcs_prefilter(spark, monkeypatch):
    words = [f"word{i}" for i in range(30)]
    batch_sizes = []
    original_fn = decontamination.common_subsequences
    benchmark_df = create_documents_df(spark, [" ".join(words)], "item_id").select(
        "item_id", "text", lit("").alias("answer")
    )
    texts = [*[" ".join(words[::-1])] * 50, " ".join(words)]
    index = decontamination._build_index(
        create_documents_df(spark, texts), benchmark_df, SearchConfig()
    )

    def spy_common_subsequences(regions, terms, weights):
        batch_sizes.append(len(regions))
        return original_fn(regions, terms, weights)

    monkeypatch.setattr(decontamination, "common_subsequences", spy_common_subsequences)
    (leaks,) = index.leaks(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    assert leaks["doc_id"].to_pylist() == [50]
    assert max(batch_sizes) == 1


@pytest.mark.parametrize(
    "texts",
    [
        [""],
        ["unknown"],
        [
            *BENCHMARK_ITEMS[:30],
            f"{BENCHMARK_ITEMS[0]} " * 2000,
            "",
            generate_text(900, 1),
        ],
    ],
)
def test_passage_products_and_frequencies_match_dense_counts(texts):
    vocabulary = pd.Index(
        np.unique(TokenizedTexts(pa.array(BENCHMARK_ITEMS[:20])).hashes)
    )
    counts = []
    for text in texts:
        terms = vocabulary.get_indexer(TokenizedTexts(pa.array([text])).hashes)
        for start in range(0, max(len(terms) - latent.STRIDE, 1), latent.STRIDE):
            counts.append(
                np.bincount(
                    terms[start : start + 2 * latent.STRIDE] + 1,
                    minlength=len(vocabulary) + 1,
                )[1:]
            )
    counts = np.array(counts)
    passages = latent.Passages(pa.array(texts), vocabulary)
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((len(vocabulary), 3))
    weights = rng.random(len(counts))
    assert (
        passages.frequencies(len(vocabulary)).tolist()
        == (counts > 0).sum(axis=0).tolist()
    )
    assert passages.times(matrix) == pytest.approx(counts @ matrix)
    assert passages.gram_times(matrix, weights) == pytest.approx(
        counts.T @ (weights[:, None] * (counts @ matrix))
    )


def test_fit_sends_texts_to_python_workers_once(spark, monkeypatch):
    docs = create_documents_df(spark, BENCHMARK_ITEMS[:9])
    input_columns = []
    benchmark_df = create_documents_df(spark, BENCHMARK_ITEMS[:3], "item_id").select(
        "item_id", "text", lit("").alias("answer")
    )
    original_fn = type(docs).mapInArrow
    monkeypatch.setattr(
        type(docs),
        "mapInArrow",
        lambda df, *args: input_columns.extend(df.columns) or original_fn(df, *args),
    )
    decontamination._build_index(docs, benchmark_df, SearchConfig())
    assert input_columns.count("text") == 1


def test_randomised_svd_approximates_exact_svd(spark):
    texts = [
        " ".join([generate_text(12, i % 6)] * 6) + " " + generate_text(9, -i)
        for i in range(40)
    ]
    vocabulary = pd.Index(np.unique(TokenizedTexts(pa.array(texts)).hashes))
    docs = create_documents_df(spark, texts)
    space = latent.fit_space(
        vocabulary, docs, docs.withColumn("weight", lit(1.0)), rank=6
    )
    counts = latent.Passages(pa.array(texts), vocabulary).times(np.eye(len(vocabulary)))
    assert space.idf == pytest.approx(
        np.log((len(counts) + 2) / ((counts > 0).sum(axis=0) + 1))
    )
    singular_values = np.linalg.svd(counts * space.idf, compute_uv=False)[:6]
    assert np.linalg.norm(counts @ space.projection, axis=0) == pytest.approx(
        singular_values, rel=0.05
    )


@pytest.mark.parametrize(
    "texts",
    [
        [""],
        ["unknown"],
        [
            *BENCHMARK_ITEMS[:9],
            f"{BENCHMARK_ITEMS[0]} " * 700,
            "",
            generate_text(900, 1),
        ],
    ],
)
def test_transposed_product_matches_dense_product(texts):
    vocabulary = pd.Index(
        np.unique(TokenizedTexts(pa.array(BENCHMARK_ITEMS[:20])).hashes)
    )
    passages = latent.Passages(pa.array(texts), vocabulary)
    matrix = np.random.default_rng(0).standard_normal((len(passages.text), 3))
    expected = passages.times(np.eye(len(vocabulary))).T @ matrix
    assert passages.transposed_times(matrix, len(vocabulary)) == pytest.approx(expected)


def test_basis_is_fitted_on_all_passages_of_all_documents(spark):
    items = [" ".join(f"item{i}word{j}" for j in range(15)) for i in range(3)]
    texts = [f"{'filler ' * 3000}{f'item0word{j} ' * (50 + 20 * j)}" for j in range(6)]
    texts += [f"filler {i}" for i in range(5000)]
    benchmark_df = create_documents_df(spark, items, "item_id").select(
        "item_id", "text", lit("").alias("answer")
    )
    space = decontamination._build_index(
        create_documents_df(spark, texts), benchmark_df, SearchConfig(rank=9)
    )._space

    passages = latent.Passages(pa.array(items + texts), space.vocabulary)
    weights = np.where(
        passages.text < len(items), 1, len("".join(items)) / len("".join(texts))
    )
    counts = passages.times(np.eye(len(space.vocabulary))) * np.sqrt(weights)[:, None]
    singular_values = np.linalg.svd(counts * space.idf, compute_uv=False)[:9]
    assert np.linalg.norm(counts @ space.projection, axis=0) == pytest.approx(
        singular_values, rel=0.03
    )


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(block_chars=20_000)],
    ids=["one block", "three blocks"],
)
def test_recall_of_copies_and_paraphrases_against_exhaustive_alignment(spark, search):
    copies = [around(item.upper(), i) for i, item in enumerate(BENCHMARK_ITEMS)]
    paraphrases = [
        around(replace_words(item, 4, i), i) for i, item in enumerate(BENCHMARK_ITEMS)
    ]
    shuffled = [
        around(" ".join(sorted(item.split())), i)
        for i, item in enumerate(BENCHMARK_ITEMS[20:60])
    ]
    texts = [
        *copies,
        *paraphrases,
        *shuffled,
        *(generate_text(300, i) for i in range(200)),
    ]
    leaks_df = decontamination.find_leaks(
        create_documents_df(spark, texts),
        create_documents_df(spark, BENCHMARK_ITEMS, "item_id"),
        search=search,
    )
    matches = {
        (row.doc_id, row.item_id): texts[row.doc_id][row.start : row.end]
        for row in leaks_df.collect()
    }

    assert all(matches[i, i] == item.upper() for i, item in enumerate(BENCHMARK_ITEMS))
    assert all(
        doc_id % len(BENCHMARK_ITEMS) == item_id and doc_id < 2 * len(BENCHMARK_ITEMS)
        for doc_id, item_id in matches
    )
    overlaps = [
        lcs_length(item.split(), text.split()) / len(item.split())
        for item, text in zip(BENCHMARK_ITEMS, paraphrases)
    ]
    assert len(matches) - len(copies) >= 0.95 * sum(
        overlap >= search.min_overlap for overlap in overlaps
    )


def test_recall_with_thousands_of_short_items(spark):
    items = [generate_text(8 + i % 12, ("short", i)) for i in range(4000)]
    passages = [*items, *(replace_words(item, 4, i) for i, item in enumerate(items))]
    docs = create_documents_df(
        spark, [around(passage, i) for i, passage in enumerate(passages)]
    )
    matches = set(
        collect_sorted_tuples(
            decontamination.find_leaks(
                docs, create_documents_df(spark, items, "item_id")
            ),
            "doc_id",
            "item_id",
        )
    )
    assert sum((i, i) not in matches for i in range(len(items))) == 0

    # A leak requires eight matching words. With one word in four replaced, only items of ten or more words qualify.
    detectable_ids = [i for i, item in enumerate(items) if len(item.split()) >= 10]
    assert sum((len(items) + i, i) in matches for i in detectable_ids) >= 0.99 * len(
        detectable_ids
    )


def test_matching_answer_lowers_overlap_threshold(spark):
    words = [f"question{i}" for i in range(30)]
    paraphrase = " ".join(word if i % 2 else "other" for i, word in enumerate(words))
    items = [
        (" ".join(words), "Forty two"),
        *((item, None) for item in BENCHMARK_ITEMS[:20]),
    ]
    benchmark_df = spark.createDataFrame(
        items, "question string, reply string"
    ).withColumn("name", lit("quiz"))
    docs = create_documents_df(
        spark,
        [
            around(f"{paraphrase}: forty-two", 1),
            around(paraphrase, 2),
            f"{generate_text(50_000, 3)} forty two",
        ],
    )
    leaks_df = decontamination.find_leaks(
        docs, benchmark_df, item_id="name", item_text="question", answer="reply"
    )
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id", "answer_found") == [
        (0, "quiz", True)
    ]


def test_detects_excerpts_of_very_long_item(spark):
    long_item = generate_text(20_000, "story")
    word_ranges = (0, None), (5000, 5150), (-80, None), (700, 720), (700, 712)
    excerpts = [" ".join(long_item.split()[start:end]) for start, end in word_ranges]
    docs = create_documents_df(spark, [around(excerpt, 7) for excerpt in excerpts])
    leaks_df = decontamination.find_leaks(
        docs, create_documents_df(spark, [long_item], "item_id")
    )
    assert collect_sorted_tuples(leaks_df, "doc_id") == [(0,), (1,), (2,), (3,)]


def test_detects_verbatim_run_regardless_of_overlap_ratio(spark):
    items = [
        generate_text(1000, "story"),
        *(item for item in BENCHMARK_ITEMS if len(item.split()) >= 16),
    ]
    word_ranges = [(i, 0, len(item.split()) // 2) for i, item in enumerate(items)]
    word_ranges += [
        (0, start, start + length)
        for start in range(100, 164)
        for length in (13, 50, 80)
    ]
    excerpts = [" ".join(items[i].split()[start:end]) for i, start, end in word_ranges]
    texts = [
        f"{'before ' * (i % 50)}{excerpt}{' after' * (i % 37)}"
        for i, excerpt in enumerate(excerpts)
    ]
    leaks_df = decontamination.find_leaks(
        create_documents_df(spark, texts), create_documents_df(spark, items, "item_id")
    )
    matches = {
        (row.doc_id, row.item_id): texts[row.doc_id][row.start : row.end]
        for row in leaks_df.collect()
    }
    assert len(matches) == len(word_ranges)
    assert set(matches) == {
        (doc_id, word_range[0]) for doc_id, word_range in enumerate(word_ranges)
    }
    assert all(
        span == excerpts[doc_id] if item_id else span in excerpts[doc_id]
        for (doc_id, item_id), span in matches.items()
    )


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    long_text = f"{generate_text(200_000, 0)} {BENCHMARK_ITEMS[0]} {generate_text(99, 1)} {BENCHMARK_ITEMS[0]}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, BENCHMARK_ITEMS[1]),
        (21, BENCHMARK_ITEMS[1]),
        (22, "too short"),
        (22, "too short"),
    ]
    docs = add_conflicting_columns(
        create_text_df(spark, [*rows, (None, BENCHMARK_ITEMS[2])]),
        "item_id",
        "weight",
        "overlap",
    )
    items = [
        (0, BENCHMARK_ITEMS[0]),
        (0, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[1]),
        (2, BENCHMARK_ITEMS[2]),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    benchmark_df = add_conflicting_columns(
        create_text_df(spark, items, "item_id"), "doc_id", "answer"
    )
    leaks = collect_sorted_tuples(
        decontamination.find_leaks(docs, benchmark_df), "doc_id", "item_id", "start"
    )
    assert leaks == [
        (None, 2, 0),
        (20, 0, long_text.index(BENCHMARK_ITEMS[0])),
        (21, None, 0),
        (21, None, 0),
    ]
    clean_rows = collect_sorted_tuples(
        decontamination.drop_leaks(docs, benchmark_df), "doc_id", "overlap"
    )
    assert clean_rows == [
        (doc_id, "extra") for doc_id in (*range(len(EDGE_CASE_TEXTS)), 22, 22)
    ]


@pytest.mark.parametrize(
    ("texts", "items"),
    [
        ([], BENCHMARK_ITEMS[:2]),
        (BENCHMARK_ITEMS[:2], []),
        (BENCHMARK_ITEMS[:2], ["?!"]),
    ],
)
def test_empty_tables(spark, texts, items):
    assert decontamination.find_leaks(
        create_documents_df(spark, texts), create_documents_df(spark, items, "item_id")
    ).isEmpty()


def test_benchmark_leaks_on_sample_data(spark):
    raw_texts = (table(name, "sf0.01")["text"] for name in ("documents", "benchmark"))
    texts, items = (
        [" ".join(words_of(text)) for text in column] for column in raw_texts
    )
    halves = [
        half
        for item in items
        for half in (item[: len(item) // 2], item[len(item) // 2 :])
    ]
    actual = collect_by_doc_id(
        queries.benchmark_leaks(spark, data_dir("sf0.01")), "contaminated"
    )
    assert actual == [any(half in text for half in halves) for text in texts]
