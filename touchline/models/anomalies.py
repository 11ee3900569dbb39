"""Anomaly detection that ranks stored reports by how likely they are to contain extraction errors.

A multivariate Gaussian models the joint distribution of a report's stats. Each stat is compared with
its conditional mean given the others, so an error is detected even if the value is plausible on its
own, while a one-sided game whose stats are all consistently extreme is not flagged.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from touchline.analytics.correlation import compute_pairwise_moments
from touchline.models.fitting import ROUNDING_DECIMALS
from touchline.operators import vectors
from touchline.operators.keys import first_per_key, last_per_key, look_up
from touchline.operators.ordering import with_row_number
from touchline.quality.reconciliation import find_rule_violations
from touchline.runtime import run_concurrently, materialize
from touchline.schemas import NUMERIC_COLUMNS, SEASON_KEY

# Stats are transformed to 2 x sqrt(value), which gives counts roughly unit variance. Possession is scaled to percent.
UNIT_SCALES = np.array([100 if name == "possession" else 1 for name in NUMERIC_COLUMNS])
# Variance added to every stat, so that rare events such as red cards do not score as anomalies.
NOISE_FLOOR = 0.5
# Values more than this many standard deviations from their mean are excluded from the fit.
OUTLIER_DEVIATIONS = 4
# Score penalty per rule violation, in standard deviations. Game-level rules are excluded, because a wrong
# possession sum may come from the opponent's report.
RULE_WEIGHT = 5.0
GAME_LEVEL_RULES = ("possession_sum",)

REPORT_ID_COLUMNS = ["id", "game_id", "team_id"]
ANOMALY_SCHEMA = "id string, game_id string, team_id string, surprise double, stat string, value double, expected double"


def rank_report_anomalies(
    games: DataFrame, game_reports: DataFrame, max_deviations: int = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Return one row per report id, with ``rank`` 1 for the most anomalous.

    ``stat`` names the most anomalous stat, with its observed ``value`` and ``expected`` value. ``score``
    is its absolute z-score, plus ``RULE_WEIGHT`` for each violation counted in ``rules_broken``.
    """
    reports = materialize(vectors.build_report_vectors(game_reports))
    report_violations = find_rule_violations(game_reports).where(
        ~col("rule").isin(*GAME_LEVEL_RULES)
    )
    model, violation_counts = run_concurrently(
        games.sparkSession,
        lambda: _fit_robust_gaussian(reports, max_deviations),
        lambda: materialize(
            report_violations.groupBy("id").agg(count("*").alias("rules_broken"))
        ),
    )
    anomalies = reports.mapInArrow(partial(_score_anomalies, *model), ANOMALY_SCHEMA)
    seasons = first_per_key(
        games.selectExpr("id AS game_id", *SEASON_KEY), ["game_id"], SEASON_KEY
    )
    scored = (
        last_per_key(anomalies, ["id"], ["surprise", "stat", "value"])
        .join(violation_counts, "id", "left")
        .fillna(0, "rules_broken")
        .transform(look_up, seasons, ["game_id"])
        .withColumn("score", col("surprise") + RULE_WEIGHT * col("rules_broken"))
    )
    ranked = with_row_number(
        scored.withColumn("soundness", -col("score")), [], ["soundness", "id"]
    )
    return ranked.selectExpr(
        "pos + 1 AS rank",
        *REPORT_ID_COLUMNS,
        *SEASON_KEY,
        "score",
        "rules_broken",
        "stat",
        "value",
        "expected"
    )


def _stabilise_variance(figures: np.ndarray) -> np.ndarray:
    return np.sign(figures) * 2 * np.sqrt(np.abs(figures) * UNIT_SCALES)


def _unpack_moments(moments: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the means and covariance matrix from ``compute_pairwise_moments`` output (one row per column pair)."""
    num_columns = len(NUMERIC_COLUMNS)
    means = np.zeros(num_columns)
    covariances = np.zeros((num_columns, num_columns))
    for row in moments.where("rows > 0").collect():
        a = NUMERIC_COLUMNS.index(row["stat_a"])
        b = NUMERIC_COLUMNS.index(row["stat_b"])
        covariances[a, b] = covariances[b, a] = row["covariance"]
        if a == b:
            means[a] = row["mean_a"]
    return means.round(ROUNDING_DECIMALS), covariances.round(ROUNDING_DECIMALS)


def _fit_robust_gaussian(
    reports: DataFrame, max_deviations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate means and covariances of the variance-stabilised stats, excluding outliers found in a first pass."""
    initial_means, initial_covariances = _unpack_moments(
        compute_pairwise_moments(reports, _stabilise_variance)
    )
    thresholds = max_deviations * np.sqrt(initial_covariances.diagonal() + NOISE_FLOOR)

    def mask_outliers(figures: np.ndarray) -> np.ndarray:
        values = _stabilise_variance(figures)
        return np.where(np.abs(values - initial_means) <= thresholds, values, np.nan)

    means, covariances = _unpack_moments(
        compute_pairwise_moments(reports, mask_outliers)
    )
    # Pairwise covariances use different rows, so the matrix may not be positive semidefinite: clip its eigenvalues.
    eigenvalues, eigenvectors = np.linalg.eigh(covariances)
    return (
        means,
        (eigenvectors * (eigenvalues.clip(min=0) + NOISE_FLOOR)) @ eigenvectors.T,
    )


def _score_anomalies(
    means: np.ndarray, covariances: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find each report's most anomalous stat. Reports with the same missing stats share one matrix inversion."""
    for batch in batches:
        figures = vectors.to_matrix(batch["figures"])
        values = _stabilise_variance(figures)
        residuals = np.zeros(values.shape)
        z_scores = np.full(values.shape, -1.0)
        observed_bitmasks = pd.Series(
            np.isfinite(values) @ (1 << np.arange(len(means)))
        )
        for rows in observed_bitmasks.groupby(observed_bitmasks).indices.values():
            observed = np.isfinite(values[rows[0]])
            cells = np.ix_(rows, observed)
            precision = np.linalg.inv(covariances[np.ix_(observed, observed)])
            residuals[cells] = (
                (values[cells] - means[observed]) @ precision / precision.diagonal()
            )
            z_scores[cells] = np.abs(residuals[cells]) * np.sqrt(precision.diagonal())
        top_columns = z_scores.argmax(axis=1)
        top_cells = np.arange(len(batch)), top_columns
        expected = (
            (values[top_cells] - residuals[top_cells]).clip(min=0) / 2
        ) ** 2 / UNIT_SCALES[top_columns]
        anomaly_columns = {
            "surprise": z_scores[top_cells].round(6),
            "stat": np.take(NUMERIC_COLUMNS, top_columns),
            "value": figures[top_cells],
            "expected": expected.round(6),
        }
        yield pa.record_batch(
            {name: batch[name] for name in REPORT_ID_COLUMNS} | anomaly_columns
        )
