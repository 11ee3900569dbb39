"""Apply vectorised pandas functions to many small, independent groups in hash buckets."""

import math
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from touchline import settings
from touchline.operators.keys import semi_join, unseen
from touchline.runtime import materialize_and_count


def solve_small_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    solver: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the ``solve_in_buckets`` result for groups that fit in a task, and the rows of any oversized groups."""
    df, row_count = materialize_and_count(df)
    max_group_rows = settings.get_max_group_rows(df.sparkSession)
    oversized_rows = None
    if row_count > max_group_rows:
        oversized_groups, oversized_count = materialize_and_count(
            df.groupBy(*group_cols).count().where(col("count") > max_group_rows)
        )
        if oversized_count:
            df, oversized_rows = unseen(df, oversized_groups, group_cols), semi_join(
                df, oversized_groups, group_cols
            )
    return solve_in_buckets(df, row_count, group_cols, solver, schema), oversized_rows


def solve_in_buckets(
    df: DataFrame,
    row_count: int,
    group_cols: Sequence[str],
    solver: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``solver`` to hash buckets of complete groups. The caller must bound the size of each group.

    One call per group would be dominated by Python overhead. The number of buckets scales with
    ``row_count``, so bucket size stays bounded.
    """
    spark = df.sparkSession
    num_buckets = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(2 * row_count / settings.get_max_group_rows(spark)),
    )
    bucketed = df.withColumn("bucket", pmod(xxhash64(*group_cols), lit(num_buckets)))
    return bucketed.groupBy("bucket").applyInPandas(solver, schema)
