"""Pack the numeric columns of stored reports into one array, for jobs that process them uniformly.

One expression over an exploded array generates far less code than the same expression for 49 columns.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, lit, posexplode

from touchline.functions.values import fingerprint, finite_or_null
from touchline.schemas import GAME_REPORTS_SCHEMA, NUMERIC_COLUMNS


def build_report_vectors(game_reports: DataFrame) -> DataFrame:
    """Return each distinct report's ids, with its ``NUMERIC_COLUMNS`` as the array ``figures``."""
    stats_array = expr(
        f"array({', '.join(f'double({name})' for name in NUMERIC_COLUMNS)})"
    )
    hashed_df = game_reports.select(
        "id",
        "game_id",
        "team_id",
        stats_array.alias("figures"),
        fingerprint(GAME_REPORTS_SCHEMA.names).alias("mark"),
    )
    return hashed_df.dropDuplicates(["mark", "id"]).drop("mark")


def values(vectors: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``figures`` into ``column_no`` and ``value``, replacing non-finite values with null."""
    exploded_df = vectors.select(
        *keep_cols, posexplode("figures").alias("column_no", "value")
    )
    return exploded_df.withColumn("value", finite_or_null("value"))


def column_name() -> Column:
    """Return the column name for a ``column_no``."""
    return get(lit(list(NUMERIC_COLUMNS)), "column_no")


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert an Arrow batch of ``figures`` to a NumPy matrix within a task, with NaN for non-finite values."""
    matrix = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, len(NUMERIC_COLUMNS))
    )
    return np.where(np.isfinite(matrix), matrix, np.nan)
