"""Test top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from tests.llm.support import data_dir, add_conflicting_columns
from tests.support.compare import assert_matches_sql, collect_sorted_tuples
from touchline.llm import kd_tree, neighbours, queries


def brute_force_top_k(
    query_vectors: dict[int, list], candidate_vectors: dict[int, list], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in sorted(query_vectors.items()):
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in candidate_vectors.items()
            if vec_id != query_id
        }
        scores = {
            vec_id: max(min(score, kd_tree.HIGHEST), kd_tree.LOWEST)
            for vec_id, score in scores.items()
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def create_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, vector array<bigint>")


def test_bounding_boxes_and_lower_bound_prune_most_dot_products_in_low_dimensions():
    rng = np.random.default_rng(0)
    points = rng.integers(-999, 999, (20_000, 3))
    query_vectors = rng.integers(-999, 999, (600, 3))
    scores = -np.sort(-(query_vectors @ points.T))[:, :5]
    self_indices = np.full(600, -1)
    unbounded_search = kd_tree.TopKSearch(
        points, query_vectors, self_indices, np.full(600, kd_tree.LOWEST), 5
    )
    bounded_search = kd_tree.TopKSearch(
        points, query_vectors, self_indices, scores[:, -1], 5
    )
    assert (unbounded_search.scores == scores).all() and (
        bounded_search.found == unbounded_search.found
    ).all()
    assert (
        bounded_search.scored
        < unbounded_search.scored
        < 0.1 * len(points) * len(query_vectors)
    )


@pytest.mark.parametrize("task_values", [400, 1 << 21])
def test_handles_ties_and_skew_regardless_of_shard_count(spark, task_values):
    random_vectors = np.random.default_rng(1).integers(-2, 3, (600, 4)).tolist()
    candidate_vectors = {
        i - 300: [1, 1, 0, 2] if i % 3 == 0 else vector
        for i, vector in enumerate(random_vectors)
    }
    query_vectors = {
        vec_id: vector
        for vec_id, vector in candidate_vectors.items()
        if vec_id % 4 == 0
    }
    result_df = neighbours.top_k(
        create_vectors_df(spark, query_vectors.items()),
        create_vectors_df(spark, candidate_vectors.items()),
        7,
        task_values=task_values,
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        query_vectors, candidate_vectors, 7
    )


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    valid_vectors = {
        0: [1, 2],
        1: [],
        2: [3],
        3: [2**62, 1, 5],
        4: [-(2**62), 7],
        5: [2**30 + 1, 2**30 + 3],
    }
    edge_case_rows = [
        (0, [1, 2]),
        (0, [0, 9]),
        (0, None),
        (None, [9]),
        (6, None),
        (7, [1, None]),
    ]
    df = add_conflicting_columns(
        create_vectors_df(spark, [*valid_vectors.items(), *edge_case_rows]),
        "score",
        "shard",
        "query_id",
    )
    assert collect_sorted_tuples(neighbours.top_k(df, df, 9)) == brute_force_top_k(
        valid_vectors, valid_vectors, 9
    )


def test_empty_tables_and_single_vector_return_no_neighbours(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(0, [1])])
    assert all(
        neighbours.top_k(*inputs, 5).isEmpty()
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_values(spark):
    embeddings = [
        [-0.001, 0.5, 0.999],
        [math.nan],
        [1.0, -math.inf],
        [None],
        None,
        [],
        [3e38],
    ]
    df = spark.createDataFrame(
        [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    actual = [row[0] for row in df.select(neighbours.quantise("embedding")).collect()]
    assert actual == [[-1, 128, 255], None, None, None, None, [], [kd_tree.HIGHEST]]


def test_nearest_vectors_on_sample_data(spark):
    assert_matches_sql(
        queries.nearest_vectors(spark, data_dir("sf0.01")),
        data_dir("sf0.01"),
        "nearest_vectors",
    )
