"""Standings and summaries per competition and season, computed from ``results.build_played_games``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    grouping,
    lit,
    try_divide,
    when,
)

from touchline.analytics import results
from touchline.analytics.results import DRAW_POINTS, SIDES, WIN_POINTS
from touchline.functions.poisson import outcome_probabilities
from touchline.functions.values import finite_or_null
from touchline.operators.keys import look_up
from touchline.operators.ordering import with_rank
from touchline.runtime import materialize
from touchline.schemas import SEASON_KEY, TEAM_SEASON_KEY

RANKING_COLUMNS = ["points", "goal_difference", "goals_for"]
RATIOS = {
    "pass_accuracy": ("passes_completed", "passes"),
    "shot_accuracy": ("shots_on_target", "shots"),
    "save_rate": ("gk_saves", "shots_on_target_against"),
}
SUMMARY_STATS = (
    "xg",
    "possession",
    *(stat for pair in RATIOS.values() for stat in pair),
)
MAX_PLAUSIBLE_XG = 20


def compute_final_standings(played_df: DataFrame, teams_df: DataFrame) -> DataFrame:
    """Compute each team's record and rank. Teams tied on points, goal difference and goals scored share a rank."""
    records_df = (
        results.explode_team_games(played_df)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*results.league_table_aggregates())
        .withColumn("goal_difference", col("goals_for") - col("goals_against"))
    )
    standings_df = with_rank(records_df, SEASON_KEY, RANKING_COLUMNS).drop(
        "goal_difference"
    )
    stat_columns = standings_df.drop(*TEAM_SEASON_KEY).columns
    named_df = look_up(standings_df, results.get_team_names(teams_df), ["team_id"])
    return named_df.select(*TEAM_SEASON_KEY, "team_name", *stat_columns)


def compute_weekly_standings(played_df: DataFrame) -> DataFrame:
    """Compute standings for all teams after each gameweek. Postponed games count in their original gameweek."""
    metrics = {
        "played": lit(1),
        "points": results.points(),
        "goals_for": col("goals_for"),
        "goal_difference": col("goals_for") - col("goals_against"),
    }
    team_week_key = [*TEAM_SEASON_KEY, "gameweek"]
    weekly_df = materialize(
        results.explode_team_games(played_df)
        .groupBy(*team_week_key)
        .agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
    )
    gameweeks_df = weekly_df.select(*SEASON_KEY, "gameweek").distinct()
    spine_df = (
        weekly_df.select(*TEAM_SEASON_KEY).distinct().join(gameweeks_df, SEASON_KEY)
    )
    cumulative_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy("gameweek")
    # The range frame includes all rows of the current gameweek, so each spine row picks up that week's totals.
    standings_df = (
        spine_df.withColumn("is_line", lit(True))
        .unionByName(weekly_df, allowMissingColumns=True)
        .withColumns(
            {
                name: coalesce(F.sum(name).over(cumulative_window), lit(0))
                for name in metrics
            }
        )
        .where("is_line")
        .select(*SEASON_KEY, "gameweek", "team_id", *metrics)
    )
    return with_rank(standings_df, [*SEASON_KEY, "gameweek"], RANKING_COLUMNS)


def compute_team_summaries(played_df: DataFrame) -> DataFrame:
    """Compute means and ratios of ``SUMMARY_STATS`` per team and season, for home, away and ``all`` games."""

    def ratio_of_sums(numerator: Column, denominator: Column) -> Column:
        both_present = numerator.isNotNull() & denominator.isNotNull()
        return try_divide(
            F.sum(when(both_present, numerator)), F.sum(when(both_present, denominator))
        )

    return (
        results.explode_team_games(played_df)
        .withColumn("location", explode(array("location", lit("all"))))
        .groupBy(*TEAM_SEASON_KEY, "location")
        .agg(
            count("*").alias("games"),
            avg("own.goals").alias("avg_goals"),
            avg(finite_or_null("own.xg")).alias("avg_xg"),
            avg(finite_or_null("other.xg")).alias("avg_xg_against"),
            avg("own.shots").alias("avg_shots"),
            avg(finite_or_null("own.possession")).alias("avg_possession"),
            *(
                ratio_of_sums(col(f"own.{numerator}"), col(f"own.{denominator}")).alias(
                    name
                )
                for name, (numerator, denominator) in RATIOS.items()
            ),
        )
    )


def compute_home_advantage(played_df: DataFrame) -> DataFrame:
    """Compute result shares and mean goals per competition and season, rolled up per competition and overall."""
    share_result_codes = {
        "home_win_share": "H",
        "draw_share": "D",
        "away_win_share": "A",
    }
    measures = {
        "games": count("*"),
        **{
            name: count_if(results.result() == code) / count("*")
            for name, code in share_result_codes.items()
        },
        **{f"avg_{side}_goals": avg(f"{side}.goals") for side, _ in SIDES},
    }
    grain = when(grouping("competition_id") == 1, "all").when(
        grouping("season") == 1, "competition"
    )
    return (
        played_df.rollup(*SEASON_KEY)
        .agg(
            grain.otherwise("season").alias("grain"),
            *(value.alias(name) for name, value in measures.items()),
        )
        .fillna({"competition_id": -1, "season": "all"})
        .select("grain", *SEASON_KEY, *measures)
    )


def compare_points_to_xg(played_df: DataFrame) -> DataFrame:
    """Compute each team's actual and xg-based expected points, using games where both sides' xg is plausible."""
    home_xg = col("home.xg")
    away_xg = col("away.xg")
    valid_df = played_df.where(
        home_xg.between(0, MAX_PLAUSIBLE_XG) & away_xg.between(0, MAX_PLAUSIBLE_XG)
    )
    sides_with_expected_points = {
        side: col(side).withField(
            "worth",
            expr(f"{WIN_POINTS} * chances.{side} + {DRAW_POINTS} * chances.draw"),
        )
        for side, _ in SIDES
    }
    team_games_df = results.explode_team_games(
        valid_df.withColumn(
            "chances", outcome_probabilities(home_xg, away_xg)
        ).withColumns(sides_with_expected_points)
    )
    return team_games_df.groupBy(*TEAM_SEASON_KEY).agg(
        count("*").alias("games"),
        F.sum(results.points()).alias("points"),
        F.sum("own.worth").alias("expected_points"),
    )
