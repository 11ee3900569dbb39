"""Model queries over a data directory or a store. Holdout errors are logged."""

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics.queries import read_played_games
from touchline.models import anomalies, forecasts, imputation, styles
from touchline.sources.tables import read_table, read_tables


def match_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home win, draw and away win probabilities for every game after the training period."""
    return forecasts.forecast_results(
        read_played_games(spark, data_dir, forecasts.FEATURE_STATS)
    ).rows


def goals_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each side's goals for every game after the training period."""
    return forecasts.forecast_goals(
        read_played_games(spark, data_dir, forecasts.FEATURE_STATS)
    ).rows


def impute_missing_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate xg from each report's count stats and return it with the actual xg, where available."""
    return imputation.estimate_xg(read_table(spark, data_dir, "game_reports")).rows


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each team-season to one of four playing style clusters."""
    return styles.cluster_profiles(
        styles.style_profiles(read_played_games(spark, data_dir, styles.STYLE_FEATURES))
    )


def similar_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each team-season, find the five seasons of other teams that are most similar in style."""
    return styles.find_nearest_neighbours(
        styles.style_profiles(read_played_games(spark, data_dir, styles.STYLE_FEATURES))
    )


def report_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored reports by likelihood of an extraction error, with each report's most anomalous stat."""
    return anomalies.rank_report_anomalies(
        *read_tables(spark, data_dir, "games", "game_reports")
    )
