"""Pairwise covariances and correlations of report statistics, using the rows where both values are finite.

With built-in aggregates, 49 columns would need over a thousand separate calls per row. Instead, each task
computes partial moments with a few matrix products and emits one row per pair, which Spark then merges.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, when

from touchline.operators.vectors import to_matrix
from touchline.schemas import NUMERIC_COLUMNS

PAIR_KEY = ["stat_a", "stat_b"]
PARTIAL_MOMENTS_SCHEMA = (
    "stat_a string, stat_b string, rows bigint, products double, "
    "mean_a double, squares_a double, low_a double, high_a double, "
    "mean_b double, squares_b double, low_b double, high_b double"
)


def compute_pairwise_moments(
    vectors_df: DataFrame, rescale: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> DataFrame:
    """Return ``rows``, ``mean_a``, ``covariance`` and ``correlation`` for each pair with ``stat_a <= stat_b``.

    ``rescale`` is applied to each batch of values first. The correlation is null if either statistic is
    constant over the pair's rows.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _compute_partial_moments(
            rescale(to_matrix(batch["figures"])) for batch in batches
        )

    # An all-null row does not affect the moments, but ensures that every pair appears in the output.
    null_vector_expr = f"array_repeat(double(NULL), {len(NUMERIC_COLUMNS)})"
    values_df = vectors_df.select("figures").union(
        vectors_df.sparkSession.range(0, 1, 1, 1).selectExpr(null_vector_expr)
    )
    partial_moments_df = values_df.mapInArrow(
        aggregate_partition, PARTIAL_MOMENTS_SCHEMA
    )

    pair_window = Window.partitionBy(*PAIR_KEY)
    count = col("rows")

    def global_mean(side: str) -> Column:
        return try_divide(
            F.sum(count * col(f"mean_{side}")).over(pair_window),
            F.sum(count).over(pair_window),
        )

    # Re-centre each task's sums from its local mean to the global mean (Chan, Golub and LeVeque, 1979).
    with_offsets_df = partial_moments_df.withColumns(
        {f"off_{side}": col(f"mean_{side}") - global_mean(side) for side in "ab"}
    )
    products = F.sum(col("products") + count * col("off_a") * col("off_b"))
    norm_a, norm_b = (
        sqrt(F.sum(col(f"squares_{side}") + count * col(f"off_{side}") ** 2))
        for side in "ab"
    )
    has_variance = (F.min("low_a") < F.max("high_a")) & (
        F.min("low_b") < F.max("high_b")
    )
    return with_offsets_df.groupBy(*PAIR_KEY).agg(
        F.sum(count).alias("rows"),
        try_divide(F.sum(count * col("mean_a")), F.sum(count)).alias("mean_a"),
        try_divide(products, F.sum(count)).alias("covariance"),
        when(has_variance, try_divide(products, norm_a * norm_b)).alias("correlation"),
    )


def _compute_partial_moments(batches: Iterator[np.ndarray]) -> pa.RecordBatch:
    """Compute one partition's moments. Matrix entry [i, j] covers column i over rows where column j is also present."""
    num_columns = len(NUMERIC_COLUMNS)
    count, sums, squares, products = np.zeros((4, num_columns, num_columns))
    mins = np.full((num_columns, num_columns), np.inf)
    maxs = np.full((num_columns, num_columns), -np.inf)
    shift = np.full(num_columns, np.nan)
    for values in batches:
        is_present = ~np.isnan(values)
        # Shift each column by a typical value to avoid the precision loss of summing raw values.
        for column in np.flatnonzero(np.isnan(shift) & is_present.any(axis=0)):
            shift[column] = np.nanmedian(values[:, column])
        shifted = np.where(is_present, values - shift, 0)
        weights = is_present.astype(float)
        count += weights.T @ weights
        sums += shifted.T @ weights
        squares += (shifted**2).T @ weights
        products += shifted.T @ shifted
        is_complete = is_present.all(axis=1)
        subsets = [
            (slice(None), is_complete),
            *(([j], is_present[:, j] & ~is_complete) for j in range(num_columns)),
        ]
        for paired_cols, row_mask in subsets:
            mins[:, paired_cols] = np.fmin(
                mins[:, paired_cols],
                np.fmin.reduce(values[row_mask], initial=np.inf)[:, None],
            )
            maxs[:, paired_cols] = np.fmax(
                maxs[:, paired_cols],
                np.fmax.reduce(values[row_mask], initial=-np.inf)[:, None],
            )

    offset = sums / np.maximum(count, 1)
    means = np.nan_to_num(shift)[:, None] + offset
    matrices = {
        "mean": means,
        "squares": squares - sums * offset,
        "low": mins,
        "high": maxs,
    }
    names = np.array(NUMERIC_COLUMNS)
    a, b = np.nonzero(names[:, None] <= names)
    return pa.record_batch(
        {
            "stat_a": names[a],
            "stat_b": names[b],
            "rows": count[a, b].astype(np.int64),
            "products": (products - sums * offset.T)[a, b],
            **{f"{name}_a": matrix[a, b] for name, matrix in matrices.items()},
            **{f"{name}_b": matrix[b, a] for name, matrix in matrices.items()},
        }
    )
