"""Recent form and streaks from each team's games in chronological order, across competitions and seasons."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    expr,
    inline,
    lag,
    lit,
    max_by,
    struct,
)

from touchline.analytics import results
from touchline.functions.values import finite_or_null
from touchline.operators.ordering import (
    with_running_totals,
    with_bounded_window_columns,
)

FORM_WINDOW_GAMES = 5
TEAM = ["team_id"]
PLAYING_ORDER = ["date", "game_id"]
STREAK_CONDITIONS = {
    "winning": "goals_for > goals_against",
    "unbeaten": "goals_for >= goals_against",
    "losing": "goals_for < goals_against",
}


def compute_recent_form(
    played_df: DataFrame, num_games: int = FORM_WINDOW_GAMES
) -> DataFrame:
    """Compute each team's record over the previous ``num_games``, excluding the current game. Requires xg."""
    team_games_df = results.explode_team_games(played_df).select(
        "game_id",
        "team_id",
        "date",
        "location",
        struct(
            results.points().alias("points"),
            "goals_for",
            "goals_against",
            finite_or_null("own.xg").alias("xg"),
            finite_or_null("other.xg").alias("xg_against"),
        ).alias("game"),
    )

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(-num_games, -1)
        return {
            "prior_games": count("*").over(trailing_window),
            **{
                name: coalesce(F.sum(f"game.{name}").over(trailing_window), lit(0))
                for name in ("points", "goals_for", "goals_against")
            },
            **{
                f"avg_{name}": avg(f"game.{name}").over(trailing_window)
                for name in ("xg", "xg_against")
            },
            "rest_days": datediff("date", lag("date").over(window)).cast("bigint"),
        }

    return with_bounded_window_columns(
        team_games_df, TEAM, PLAYING_ORDER, build_form_columns, reach=num_games
    ).drop("game")


def compute_streaks(played_df: DataFrame) -> DataFrame:
    """Compute each team's longest and current streak for each kind in ``STREAK_CONDITIONS``.

    Uses gaps and islands: games share a streak when the running count of streak-breaking games is equal.
    Ties for the longest streak go to the earliest.
    """
    team_games_df = results.explode_team_games(played_df).select(
        *TEAM, *PLAYING_ORDER, "goals_for", "goals_against"
    )
    break_flags = {
        kind: (~expr(condition)).cast("int")
        for kind, condition in STREAK_CONDITIONS.items()
    }
    streak_structs = (
        expr(
            f"struct('{kind}' AS kind, {kind} AS run, IF({condition}, date, NULL) AS day)"
        )
        for kind, condition in STREAK_CONDITIONS.items()
    )
    streaks_df = (
        with_running_totals(team_games_df, TEAM, PLAYING_ORDER, break_flags)
        .select("team_id", inline(array(*streak_structs)))
        .groupBy("team_id", "kind", "run")
        .agg(
            count("day").alias("length"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    sort_key = struct("length", -col("run"))
    return streaks_df.groupBy("team_id", "kind").agg(
        F.max("length").alias("longest"),
        max_by("first_date", sort_key).alias("first_date"),
        max_by("last_date", sort_key).alias("last_date"),
        max_by("length", "run").alias("ongoing"),
    )
