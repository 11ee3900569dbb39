"""Tests for the operators that handle data skew by spreading hot keys and large groups across tasks."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support.brute_force import group_rows
from tests.support.compare import get_final_plan, collect_sorted_tuples
from touchline import settings
from touchline.operators import keys, ordering
from touchline.operators.components import connected_components


def ids(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "id string")


def test_anti_and_semi_joins_keep_duplicates_and_are_null_safe(spark):
    df = ids(spark, "a", "b", "b", "", None)
    existing_df = ids(spark, "a", "a", None)
    assert collect_sorted_tuples(keys.unseen(df, existing_df)) == [
        ("",),
        ("b",),
        ("b",),
    ]
    assert collect_sorted_tuples(keys.semi_join(df, existing_df)) == [(None,), ("a",)]


def test_lookup_against_aggregate_uses_skew_join_for_hot_key(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key", "id"
    )
    joined_df = keys.look_up(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined_df)
    assert joined_df.count() == 100_000


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    first_rows_df = keys.first_per_key(
        spark.range(1000).selectExpr("id % 2 AS key", "id"), ["key"], ["id"]
    )
    assert "row_number(), 1, Partial" in get_final_plan(first_rows_df)
    assert collect_sorted_tuples(first_rows_df) == [(0, 0), (1, 1)]


@pytest.mark.parametrize(
    ("words", "most_kept"), [(1_000_000, 1010), (100, 5000), (1, 20_000)]
)
def test_bloom_prefilter_has_no_false_negatives(spark, configure, words, most_kept):
    configure(settings.KEY_FILTER_WORDS_CONF, words)
    candidate_ids = {
        row[0]
        for row in collect_sorted_tuples(
            keys.bloom_prefilter(
                spark.range(20_000), spark.range(0, 20_000, 20), ["id"]
            )
        )
    }
    assert candidate_ids >= set(range(0, 20_000, 20))
    assert len(candidate_ids) <= most_kept


@pytest.fixture(params=[10, 1000], ids=["split", "whole"])
def series(request, spark, configure):
    """Return (group, position, value) rows as a DataFrame and as per-group lists, with one hot key and one null key."""
    configure(settings.MAX_GROUP_ROWS_CONF, request.param)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", None, f"g{i % 9}"]), i, rng.randrange(-3, 6))
        for i in range(300)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "group string, at long, value long"
    )
    return df, group_rows(rows, lambda row: row[0]).values()


def test_running_totals(series):
    df, groups = series
    expected = [
        (row[1], total)
        for rows in groups
        for row, total in zip(rows, accumulate(row[2] for row in rows))
    ]
    totals_df = ordering.with_running_totals(
        df, ["group"], ["at"], {"total": col("value")}
    )
    assert collect_sorted_tuples(totals_df, "at", "total") == sorted(expected)


def test_row_number_without_partition_keys(series):
    assert collect_sorted_tuples(
        ordering.with_row_number(series[0], [], ["at"]), "at", "pos"
    ) == [(i, i) for i in range(300)]


def test_bounded_window_spans_partition_boundaries(series):
    df, groups = series
    expected = [
        (
            row[1],
            sum(neighbour[2] for neighbour in rows[max(index - 12, 0) : index + 3]),
        )
        for rows in groups
        for index, row in enumerate(rows)
    ]
    result_df = ordering.with_bounded_window_columns(
        df,
        ["group"],
        ["at"],
        lambda window: {"near": F.sum("value").over(window.rowsBetween(-12, 2))},
        reach=12,
    )
    assert collect_sorted_tuples(result_df, "at", "near") == sorted(expected)


def test_tied_rows_have_same_rank(series):
    df, groups = series
    expected = [
        (row[1], 1 + sum(other[2] > row[2] for other in rows))
        for rows in groups
        for row in rows
    ]
    assert collect_sorted_tuples(
        ordering.with_rank(df, ["group"], ["value"]), "at", "place"
    ) == sorted(expected)


def test_connected_components_of_long_chain_and_star_graphs(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    chain = [(f"chain{i}", f"chain{i + 1}") for i in range(1500)]
    star = [("star", f"star{i}") for i in range(700)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star, ("", "pair"), ("alone", "alone")], "a string, b string"
    )
    components = group_rows(
        collect_sorted_tuples(connected_components(edges_df)), lambda row: row[1]
    )
    node_sets = {frozenset(node for node, _ in rows) for rows in components.values()}
    assert node_sets == {
        frozenset(sum(edges, ())) for edges in (chain, star, [("", "pair")])
    }
