"""Skew-tolerant window functions over ordered groups.

A standard window processes each group in a single task. These functions check group sizes first,
and if one exceeds ``settings.get_max_group_rows`` they split the groups across multiple tasks. The
result is the same either way.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    rank,
    sequence,
    spark_partition_id,
    struct,
)

from touchline import settings
from touchline.operators.keys import look_up
from touchline.runtime import materialize, materialize_and_count


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum per group for each of ``sum_exprs``, which must not be null."""
    df, has_large_group = _materialize_and_check_skew(df, group_cols)
    if has_large_group:
        return _range_partitioned_totals(df, group_cols, order_cols, sum_exprs)
    window = _cumulative_window(group_cols, order_cols)
    return df.withColumns(
        {name: F.sum(expr).over(window) for name, expr in sum_exprs.items()}
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    name: str = "pos",
) -> DataFrame:
    """Add a zero-based row number per group, or a global one if ``group_cols`` is empty."""
    return with_running_totals(df, group_cols, order_cols, {name: lit(1)}).withColumn(
        name, col(name) - 1
    )


def with_bounded_window_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    reach: int = 1,
) -> DataFrame:
    """Add window columns that read at most ``reach`` preceding or following rows within a group."""
    df, has_large_group = _materialize_and_check_skew(df, group_cols)
    if not has_large_group:
        return df.withColumns(
            build_columns(Window.partitionBy(*group_cols).orderBy(*order_cols))
        )

    def chunk_id(offset: int) -> Column:
        return floor(
            (col("_position") + offset) / settings.get_max_group_rows(df.sparkSession)
        )

    # Replicate rows near a chunk boundary into the adjacent chunk so its windows can read them.
    return (
        _range_partitioned_totals(df, group_cols, order_cols, {"_position": lit(1)})
        .withColumn("_stretch", explode(sequence(chunk_id(-reach), chunk_id(reach))))
        .withColumns(
            build_columns(
                Window.partitionBy(*group_cols, "_stretch").orderBy("_position")
            )
        )
        .where(col("_stretch") == chunk_id(0))
        .drop("_position", "_stretch")
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    rank_cols: Sequence[str],
    name: str = "place",
) -> DataFrame:
    """Rank each group's rows by descending ``rank_cols``, which must not be null. Ties leave gaps."""
    df, has_large_group = _materialize_and_check_skew(df, group_cols)
    if not has_large_group:
        window = Window.partitionBy(*group_cols).orderBy(*map(desc, rank_cols))
        return df.withColumn(name, rank().over(window).cast("bigint"))
    tie_counts = df.groupBy(*group_cols, *rank_cols).agg(count("*").alias("_level"))
    tie_counts = tie_counts.withColumn(
        "_demerits", struct(*(-col(col_name) for col_name in rank_cols))
    )
    tie_counts = with_running_totals(
        tie_counts, group_cols, ["_demerits"], {"_reached": col("_level")}
    )
    ranks = tie_counts.select(
        *group_cols, *rank_cols, (col("_reached") - col("_level") + 1).alias(name)
    )
    return look_up(df, ranks, [*group_cols, *rank_cols])


def _materialize_and_check_skew(
    df: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return ``df`` materialized, and whether any group is too large for one task (always true if ungrouped)."""
    df, row_count = materialize_and_count(df)
    limit = settings.get_max_group_rows(df.sparkSession)
    max_size_df = (
        df.groupBy(*group_cols).agg(count("*").alias("_rows")).agg(F.max("_rows"))
    )
    return df, not group_cols or (row_count > limit and max_size_df.first()[0] > limit)


def _cumulative_window(
    group_cols: Sequence[str], order_cols: Sequence[str], last: int = 0
) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, last)
    )


def _range_partitioned_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Compute running totals per range partition, then add the group's totals from preceding partitions."""
    # Range boundaries are sampled, so materialize to keep the partitions stable across both reads.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumns(
            {
                "_range": spark_partition_id(),
                "_group": struct(lit(0).alias("_all"), *group_cols),
            }
        )
    )
    preceding_window = _cumulative_window(["_group"], ["_range"], last=-1)
    offsets = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
        .select(
            "_group",
            "_range",
            *(
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in sum_exprs
            ),
        )
        .dropna()
    )
    partition_window = _cumulative_window(["_group", "_range"], order_cols)
    totals = {
        name: F.sum(expr).over(partition_window) + coalesce(f"_carried_{name}", lit(0))
        for name, expr in sum_exprs.items()
    }
    # Only a partition's first group can start in an earlier one, so ``offsets`` has at most one row per partition.
    return (
        partitioned_df.join(broadcast(offsets), ["_group", "_range"], "left")
        .withColumns(totals)
        .drop(*offsets.columns)
    )
