"""Exact top-k inner product search, using one KD-tree per shard of the candidate vectors.

Each query first searches a single shard. Its kth best score there is passed to all other shards as a lower bound,
which prunes bounding boxes early and keeps rows that cannot reach the top k out of the shuffle. Each task processes
one shard and one block of queries. Both are bounded in size and hash-partitioned by id, so duplicate vectors do not
cause skew.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from touchline.llm import corpus, kd_tree
from touchline.runtime import written

SCORES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def quantise(vector_column: str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null or not finite."""
    doubles = col(vector_column).cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    task_values: int = 1 << 21,
) -> DataFrame:
    """Return up to ``k`` best candidates per query: ``query_id``, 1-based ``rank``, the candidate id and ``score``.

    Both inputs must have integer ids and integer vectors. The score is the exact inner product, clamped to the bigint
    range, and ties are broken by the lower id. A query never matches its own id. Shorter vectors are zero-padded.

    Rows with a null id, vector or component are dropped, and rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored. Each shard and each query block holds about ``task_values`` vector components.
    """
    queries, candidates = (
        _get_valid_vectors(df, id_column, vector_column) for df in (queries, candidates)
    )
    num_values = coalesce(F.sum(size("vector") + 1), lit(1))
    query_tasks, candidate_tasks = (
        df.agg(num_values).first()[0] / task_values for df in (queries, candidates)
    )
    num_shards = max(
        math.ceil(candidate_tasks), queries.sparkSession.sparkContext.defaultParallelism
    )
    primary_shard = pmod(xxhash64("id"), lit(num_shards))
    candidates = candidates.withColumn("shard", primary_shard)

    primary_queries = queries.withColumns(
        {"shard": primary_shard, "floor": lit(kd_tree.LOWEST)}
    )
    primary_hits = written(
        _search_shards(
            primary_queries, candidates, math.ceil(query_tasks / num_shards), k
        )
    )
    lower_bounds = primary_hits.groupBy(col("query_id").alias("id")).agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    fanout_queries = (
        queries.join(lower_bounds, "id", "left")
        .withColumn("floor", coalesce("floor", lit(kd_tree.LOWEST)))
        .withColumn(
            "shard", explode(sequence(lit(0), lit(num_shards - 1).cast("bigint")))
        )
        .where(col("shard") != primary_shard)
    )
    all_hits = primary_hits.unionByName(
        _search_shards(fanout_queries, candidates, math.ceil(query_tasks), k)
    )
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy(desc("score"), "id"))
        .alias("rank")
    )
    return all_hits.select("query_id", rank, col("id").alias(id_column), "score").where(
        col("rank") <= k
    )


def _get_valid_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    df = df.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).cast("array<bigint>").alias("vector"),
    )
    return corpus.deduplicate_by_id(
        df.where(forall("vector", isnotnull)), "id", "vector"
    )


def _search_shards(
    queries: DataFrame, candidates: DataFrame, num_blocks: int, k: int
) -> DataFrame:
    """Search each query's ``shard`` for the top ``k`` candidates that score at least its ``floor``."""
    query_df = queries.withColumn(
        "block", pmod(xxhash64(lit("block"), "id"), lit(num_blocks))
    )
    candidate_df = candidates.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1).cast("bigint")))
    )
    # Both sides may derive from the same table, so rename the query columns to avoid ambiguous references.
    query_df = query_df.toDF(*(f"query_{name}" for name in query_df.columns))
    cogrouped = query_df.groupBy("query_shard", "query_block").cogroup(
        candidate_df.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        partial(_search_cell, k), "query_id bigint, id bigint, score bigint"
    )


def _search_cell(k: int, queries: pa.Table, shard: pa.Table) -> pa.Table:
    if not queries.num_rows or not shard.num_rows:
        return SCORES_SCHEMA.empty_table()
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    query_ids = queries["query_id"].to_numpy()
    vectors = _to_matrix(
        pa.concat_arrays([*shard["vector"].chunks, *queries["query_vector"].chunks])
    )
    self_indices = pd.Index(ids).get_indexer(query_ids)
    lower_bounds = queries["query_floor"].to_numpy()
    search = kd_tree.TopKSearch(
        vectors[: len(ids)], vectors[len(ids) :], self_indices, lower_bounds, k
    )
    is_hit = search.found < len(ids)
    columns = (
        query_ids[np.nonzero(is_hit)[0]],
        ids[search.found[is_hit]],
        search.scores[is_hit].astype(np.int64),
    )
    return pa.table(list(columns), schema=SCORES_SCHEMA)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten()
    return matrix
