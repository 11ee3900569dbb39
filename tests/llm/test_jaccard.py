"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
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
from touchline.llm import jaccard, queries
from touchline.llm.lsh_forest import LshForest, ShingleSets


def joined(texts: list[str], threshold: float = 0.8) -> list[tuple[int, int]]:
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in map(words_of, texts)
    ]
    class_ids, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        if (
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b])
            >= threshold
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return list(zip(class_ids, link_counts))


def found(docs, forest=LshForest()) -> list[tuple[int, int]]:
    return collect_by_doc_id(
        jaccard.jaccard_join(docs, forest=forest), "class_id", "n_links"
    )


def test_handles_large_clusters_transitive_links_and_threshold_ties(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 16)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[5 * step : 5 * step + 100]) for step in range(40)]
    texts += [" ".join(words[300:end]) for end in (314, 312, 311)]
    texts += [
        replace_words(generate_text(200, "near"), 40 + 2 * i, i) for i in range(90)
    ]
    texts += [texts[50].upper().replace(" ", ", ")] * 30 + [
        generate_text(60, i) for i in range(20)
    ]
    assert found(create_documents_df(spark, texts)) == joined(texts)


def test_lower_threshold_reduces_min_prefix_length(spark):
    forest = LshForest(threshold=0.55)
    texts = [replace_words(generate_text(150, i % 5), 30, i) for i in range(30)]
    assert forest.shortest < LshForest().shortest
    assert found(create_documents_df(spark, texts), forest) == joined(texts, 0.55)


def test_prefix_shortening_stops_at_target_recall(monkeypatch):
    prefix_lengths = []
    original_fn = LshForest._estimated_recall
    monkeypatch.setattr(
        LshForest,
        "_estimated_recall",
        lambda *args: prefix_lengths.append(args[-1]) or original_fn(*args),
    )
    for num_docs, expected in ((40, [8]), (2, [8, 7, 6])):
        prefix_lengths.clear()
        shingle_sets = ShingleSets(
            pa.array(
                [replace_words(generate_text(500, 0), 500, i) for i in range(num_docs)]
            ),
            5,
        )
        left_indices, _ = LshForest().links(
            shingle_sets, ~np.tri(num_docs, dtype=bool), np.full(num_docs, -1)
        )
        assert (len(left_indices), prefix_lengths) == (
            num_docs * (num_docs - 1) // 2,
            expected,
        )


def test_branch_collision_rate_matches_theoretical_probability():
    word_lists = [[f"w{pair_id}x{i}" for i in range(104)] for pair_id in range(300)]
    texts = [" ".join(words[:length]) for words in word_lists for length in (104, 84)]
    branches = LshForest().branches(ShingleSets(pa.array(texts), 5))
    assert (branches[::2] == branches[1::2]).mean() == pytest.approx(
        0.8 ** LshForest().shortest, abs=0.02
    )


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    long_text = generate_text(200_000, 0)
    texts = [
        None,
        "",
        "?!",
        "?!",
        "...",
        "one",
        "One!",
        "one two",
        long_text,
        replace_words(long_text, 100, 0),
    ]
    docs = add_conflicting_columns(
        create_text_df(spark, [*enumerate(texts), (7, "one two"), (None, "one")]),
        "class_id",
        "bytes",
    )
    assert found(docs) == [
        (0, 1),
        (0, 1),
        (2, 1),
        (2, 1),
        (4, 0),
        (5, 1),
        (5, 1),
        (7, 0),
        (8, 1),
        (8, 1),
    ]
    deduplicated_rows = collect_sorted_tuples(
        jaccard.drop_near_duplicates(docs), "doc_id", "class_id"
    )
    assert deduplicated_rows == [(doc_id, "extra") for doc_id in (0, 2, 4, 5, 7, 8)]


def test_empty_corpus(spark):
    assert found(create_documents_df(spark, [])) == []


def test_near_duplicate_classes_on_sample_data(spark):
    documents = table("documents")
    expected = [
        (documents["doc_id"][root_index], n_links)
        for root_index, n_links in joined(documents["text"])
    ]
    assert (
        collect_by_doc_id(
            queries.near_duplicate_classes(spark, data_dir()), "class_id", "n_links"
        )
        == expected
    )
