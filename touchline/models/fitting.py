"""Helpers for fitting MLlib models and evaluating them on held-out data."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, stddev_pop

from touchline.runtime import materialize
from touchline.schemas import NUMERIC_COLUMNS

log = logging.getLogger(__name__)

# Floating-point sums depend on task completion order, so results are rounded to make reruns reproducible.
ROUNDING_DECIMALS = 7


def compute_column_stats(values: DataFrame) -> np.ndarray:
    """Return the count, mean and standard deviation of each column in ``vectors.values`` output, as three arrays."""
    stats = np.zeros((3, len(NUMERIC_COLUMNS)))
    summaries = (
        values.dropna()
        .groupBy("column_no")
        .agg(count("*"), avg("value"), stddev_pop("value"))
    )
    for column_idx, *summary in summaries.collect():
        stats[:, column_idx] = summary
    return stats.round(ROUNDING_DECIMALS)


def fit_and_predict(estimator: Estimator, df: DataFrame, is_train: Column) -> DataFrame:
    """Fit on the training rows, then return all rows with the ``features`` array replaced by a ``prediction``."""
    df = materialize(df.withColumn("features", array_to_vector("features")))
    predictions = estimator.fit(df.where(is_train)).transform(df)
    return predictions.withColumn(
        "prediction", F.round("prediction", ROUNDING_DECIMALS)
    ).drop("features")


@dataclass(frozen=True)
class Predictions:
    """A model's output ``rows``, with mean model and baseline losses over the ``held_out`` rows (None if empty)."""

    rows: DataFrame
    held_out: int
    loss: float | None
    baseline_loss: float | None


def evaluate(
    name: str,
    df: DataFrame,
    loss: Column,
    baseline_loss: Column,
    columns: Sequence[str],
) -> Predictions:
    """Compute and log both mean losses, and select ``columns``. The losses must be null for rows not held out."""
    held_out_count, mean_loss, mean_baseline_loss = df.agg(
        count(loss), avg(loss), avg(baseline_loss)
    ).first()
    log.info(
        "%s on %d held-out rows: %s, against %s for the baseline",
        name,
        held_out_count,
        mean_loss,
        mean_baseline_loss,
    )
    return Predictions(
        df.select(*columns), held_out_count, mean_loss, mean_baseline_loss
    )
