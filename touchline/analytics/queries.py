"""Analytics queries over a data directory or store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import (
    correlation,
    elo,
    form,
    outlook,
    results,
    seasons,
    strengths,
)
from touchline.operators import schedules
from touchline.operators.queries import read_schedule_captures
from touchline.operators.vectors import build_report_vectors
from touchline.runtime import materialize
from touchline.sources.tables import read_table, read_tables


def read_played_games(
    spark: SparkSession, data_dir: str, figures: Sequence[str] = ()
) -> DataFrame:
    """Read the games and reports in ``data_dir`` and apply ``results.build_played_games``."""
    return results.build_played_games(
        *read_tables(spark, data_dir, "games", "game_reports"), figures
    )


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per played game, with its teams, goals, xg and result."""
    return results.build_named_results(
        read_played_games(spark, data_dir, ["xg"]), read_table(spark, data_dir, "teams")
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record of every pair of teams that have played each other."""
    return results.compute_head_to_head(read_played_games(spark, data_dir))


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league table for every competition and season."""
    return seasons.compute_final_standings(
        read_played_games(spark, data_dir), read_table(spark, data_dir, "teams")
    )


def standings_by_gameweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings after each gameweek for every competition and season."""
    return seasons.compute_weekly_standings(read_played_games(spark, data_dir))


def team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's attacking, passing and goalkeeping stats per season: home, away and overall."""
    return seasons.compute_team_summaries(
        read_played_games(spark, data_dir, seasons.SUMMARY_STATS)
    )


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home advantage metrics per season, per competition and overall."""
    return seasons.compute_home_advantage(read_played_games(spark, data_dir))


def expected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's actual points and xg-based expected points per season."""
    return seasons.compare_points_to_xg(read_played_games(spark, data_dir, ["xg"]))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's form before every game, based on its previous five games."""
    return form.compute_recent_form(read_played_games(spark, data_dir, ["xg"]))


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest and current winning, unbeaten and losing streaks."""
    return form.compute_streaks(read_played_games(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Elo rating over its full history, across competitions."""
    return elo.compute_ratings(read_played_games(spark, data_dir))


def team_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of teams linked by games, within which ratings are comparable."""
    return elo.find_team_components(read_table(spark, data_dir, "game_reports"))


def attack_defence_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's opponent-adjusted attack and defence strengths per season."""
    return strengths.fit_strengths(read_played_games(spark, data_dir))


def _read_current_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    checked_df = schedules.check_with_fixtures(read_schedule_captures(spark, data_dir))
    return materialize(schedules.get_latest_clean_captures(checked_df))


def price_upcoming_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unplayed fixtures in the latest schedules, with result and goal probabilities."""
    return outlook.add_outcome_probabilities(
        schedules.get_upcoming_fixtures(_read_current_schedules(spark, data_dir)),
        read_played_games(spark, data_dir),
    )


def season_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's expected points and probabilities of finishing first or last in unfinished seasons."""
    schedules_df = _read_current_schedules(spark, data_dir)
    remaining_df = materialize(
        outlook.add_outcome_probabilities(
            schedules.get_upcoming_fixtures(schedules_df),
            read_played_games(spark, data_dir),
        )
    )
    return outlook.compute_season_outlooks(
        remaining_df, schedules.calendar(schedules_df)
    )


def stat_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of every pair of numeric report columns, ignoring duplicate reports."""
    moments_df = correlation.compute_pairwise_moments(
        build_report_vectors(read_table(spark, data_dir, "game_reports"))
    )
    return moments_df.where("stat_a < stat_b").selectExpr(
        "stat_a", "stat_b", "rows AS reports", "correlation"
    )
