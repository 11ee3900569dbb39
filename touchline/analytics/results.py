"""Validated game results, with one row per game or per team and game.

The store does not enforce unique keys. After dropping exact duplicates, a game counts as *played* only
if it has exactly one row in ``games``, one home report and one away report, from different teams.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from touchline import schemas
from touchline.functions.values import fingerprint
from touchline.operators.keys import look_up
from touchline.schemas import SEASON_KEY

WIN_POINTS, DRAW_POINTS = 3, 1
SIDES = (("home", "away"), ("away", "home"))


def build_played_games(
    games_df: DataFrame, reports_df: DataFrame, stat_columns: Sequence[str] = ()
) -> DataFrame:
    """Return played games with ``home`` and ``away`` structs of team_id, goals and ``stat_columns``.

    Reports are compared by a 64-bit hash of all their columns, so only the requested stats are shuffled,
    and only once. Two different reports for the same side have a hash collision probability of 1 in 2^64.
    """
    side_aggs = []
    for side, _ in SIDES:
        side_filter = f"FILTER (WHERE location = '{side}')"
        side_aggs += [
            f"first(side) {side_filter} AS {side}",
            f"min(mark) {side_filter} = max(mark) {side_filter} AS one_{side}",
        ]
    paired_reports_df = (
        reports_df.select(
            col("game_id").alias("id"),
            "location",
            struct("team_id", "goals", *stat_columns).alias("side"),
            fingerprint(schemas.GAME_REPORTS_SCHEMA.names).alias("mark"),
        )
        .groupBy("id")
        .agg(
            bool_and(col("location").isin("home", "away")).alias("no_others"),
            *map(expr, side_aggs),
        )
        .where("one_home AND one_away AND no_others AND home.team_id != away.team_id")
    )
    fixture = struct(*schemas.GAMES_SCHEMA.names[1:])
    unique_games_df = (
        games_df.groupBy("id")
        .agg(F.min(fixture).alias("fixture"), F.max(fixture).alias("other"))
        .where("fixture = other")
    )
    return unique_games_df.join(paired_reports_df, "id").select(
        "id", "fixture.*", "home", "away"
    )


def explode_team_games(played_df: DataFrame) -> DataFrame:
    """Explode each game into one row per team. ``own`` and ``other`` hold the team's and the opponent's stats."""
    side_structs = (
        struct(
            lit(side).alias("location"),
            col(side).alias("own"),
            col(opponent).alias("other"),
        )
        for side, opponent in SIDES
    )
    team_games_df = played_df.select(
        col("id").alias("game_id"),
        *SEASON_KEY,
        "date",
        "gameweek",
        inline(array(*side_structs)),
    )
    return team_games_df.withColumns(
        {
            "team_id": col("own.team_id"),
            "goals_for": col("own.goals"),
            "goals_against": col("other.goals"),
        }
    )


def points() -> Column:
    """Return the points a team earns in a game, based on ``goals_for`` and ``goals_against``."""
    scored = col("goals_for")
    conceded = col("goals_against")
    return (
        when(scored > conceded, WIN_POINTS)
        .when(scored == conceded, DRAW_POINTS)
        .otherwise(0)
    )


def league_table_aggregates() -> list[Column]:
    """Return the aggregate expressions for a league table row."""
    return [
        count("*").alias("played"),
        count_if(expr("goals_for > goals_against")).alias("won"),
        count_if(expr("goals_for = goals_against")).alias("drawn"),
        count_if(expr("goals_for < goals_against")).alias("lost"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
        F.sum(points()).alias("points"),
    ]


def result() -> Column:
    """Return the result code of a played game: H (home win), D (draw) or A (away win)."""
    home_goals = col("home.goals")
    away_goals = col("away.goals")
    return (
        when(home_goals > away_goals, "H")
        .when(home_goals == away_goals, "D")
        .otherwise("A")
    )


def get_team_names(
    teams_df: DataFrame, id_column: str = "team_id", name_column: str = "team_name"
) -> DataFrame:
    """Return one name per team id, keeping the lexicographically smallest."""
    return teams_df.groupBy(col("id").alias(id_column)).agg(
        F.min("name").alias(name_column)
    )


def build_named_results(played_df: DataFrame, teams_df: DataFrame) -> DataFrame:
    """Flatten the output of ``build_played_games`` and add both team names and the result. Requires xg."""
    stat_columns = {
        f"{side}_{name}": col(f"{side}.{name}")
        for name in ("goals", "xg")
        for side, _ in SIDES
    }
    df = played_df.withColumns({**stat_columns, "result": result()})
    for side, _ in SIDES:
        names_df = get_team_names(teams_df, f"{side}_id", f"{side}_team")
        df = look_up(
            df.withColumn(f"{side}_id", col(f"{side}.team_id")),
            names_df,
            [f"{side}_id"],
        )
    return df.select(
        *schemas.GAMES_SCHEMA.names,
        "home_id",
        "home_team",
        "away_id",
        "away_team",
        *stat_columns,
        "result",
    )


def compute_head_to_head(played_df: DataFrame) -> DataFrame:
    """Compute the record and latest game of each pair of opponents. ``team_a`` is the team with the smaller id."""
    team_a_games_df = explode_team_games(played_df).where("own.team_id < other.team_id")
    winner = expr(
        "CASE WHEN own.goals != other.goals THEN IF(own.goals > other.goals, own, other).team_id END"
    )
    return (
        team_a_games_df.groupBy(
            col("team_id").alias("team_a"), col("other.team_id").alias("team_b")
        )
        .agg(
            *league_table_aggregates(),
            F.max(struct("date", "game_id", winner.alias("winner"))).alias("last"),
        )
        .selectExpr(
            "team_a",
            "team_b",
            "played AS games",
            "won AS wins_a",
            "drawn AS draws",
            "lost AS wins_b",
            "goals_for AS goals_a",
            "goals_against AS goals_b",
            "last.game_id AS last_game_id",
            "last.date AS last_date",
            "last.winner AS last_winner",
        )
    )
