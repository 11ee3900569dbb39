"""Imputation of missing expected goals (xg) from a report's count stats."""

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    substring,
    transform,
    when,
)

from touchline.functions.values import finite_or_null
from touchline.models.fitting import (
    Predictions,
    evaluate,
    fit_and_predict,
    compute_column_stats,
)
from touchline.operators import vectors
from touchline.operators.keys import look_up
from touchline.runtime import materialize
from touchline.schemas import COUNT_COLUMNS, NUMERIC_COLUMNS

# Games whose id ends in one of these are held out, including both teams' reports.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")
# Counts more than this many standard deviations from their mean are treated as data errors and clipped.
MAX_DEVIATIONS = 6
# Minimum clipping bound, so that rare events such as penalties can always be this far from their mean.
MIN_CLIP_BOUND = 2.0

XG_INDEX = NUMERIC_COLUMNS.index("xg")
COUNT_INDICES = [NUMERIC_COLUMNS.index(name) for name in COUNT_COLUMNS]


def estimate_xg(
    game_reports: DataFrame, max_deviations: float = MAX_DEVIATIONS
) -> Predictions:
    """Return an xg ``estimate`` and a ``role`` (train, test or missing) per report, skipping ids with conflicting rows.

    The model is a ridge regression on the counts. The baseline is the training mean, which is also the
    fallback estimate when there are no training reports or their xg is constant.
    """
    distinct_reports = materialize(vectors.build_report_vectors(game_reports))
    conflicting_ids = materialize(
        distinct_reports.groupBy("id").count().where("count > 1")
    )
    role = (
        when(finite_or_null("xg").isNull(), "missing")
        .when(substring("game_id", -1, 1).isin(*HOLDOUT_ID_SUFFIXES), "test")
        .otherwise("train")
    )
    reports = look_up(
        distinct_reports, conflicting_ids, ["id"], "left_anti"
    ).withColumn("xg", col("figures")[XG_INDEX])
    reports = reports.withColumn("role", role)
    is_train = col("role") == "train"
    _, means, stddevs = compute_column_stats(vectors.values(reports.where(is_train)))
    mean_xg = float(means[XG_INDEX])
    if stddevs[XG_INDEX] == 0:
        predictions = reports.withColumn("prediction", lit(mean_xg))
    else:
        bounds = np.maximum(max_deviations * stddevs, MIN_CLIP_BOUND)
        features = reports.select(
            "id", "role", "xg", _center_and_clip_counts(means, bounds).alias("features")
        )
        predictions = fit_and_predict(
            LinearRegression(labelCol="xg", solver="normal", regParam=1e-3),
            features,
            is_train,
        )
    predictions = predictions.withColumn("estimate", greatest("prediction", lit(0.0)))
    losses = (
        when(col("role") == "test", (col("xg") - pred) ** 2)
        for pred in (col("estimate"), mean_xg)
    )
    return evaluate(
        "Squared error of xg", predictions, *losses, ["id", "role", "xg", "estimate"]
    )


def _center_and_clip_counts(means: np.ndarray, bounds: np.ndarray) -> Column:
    """Center each count on its mean and clip it to ``[-bound, bound]``. Missing counts become 0."""

    def center_and_clip(idx: Column) -> Column:
        mean, bound = (lit(values.tolist())[idx] for values in (means, bounds))
        return least(
            greatest(coalesce(col("figures")[idx] - mean, lit(0.0)), -bound), bound
        )

    return transform(lit(COUNT_INDICES), center_and_clip)
