"""Elo ratings over each team's full history, and the pools (connected components) within which they are comparable.

A rating depends on all earlier games in its pool, so pools are replayed in parallel, each in date order.
A pool too large for one task is split into date periods (``stretch``), each with about as many games as the
cluster can process at once. Within such a short period the pool breaks into smaller components, which are again
replayed in parallel. A component that is still too large is processed in sequential steps (``step``), and a single
date that is too large is sharded (``share``), since games on the same date are independent.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    date_from_unix_date,
    dense_rank,
    floor,
    greatest,
    lit,
    pmod,
)

from touchline import settings
from touchline.operators.buckets import solve_in_buckets, solve_small_groups
from touchline.operators.components import connected_components
from touchline.operators.keys import look_up
from touchline.operators.ordering import with_running_totals
from touchline.runtime import materialize, written

INITIAL_RATING = 1500.0
K_FACTOR = 20
RATING_SCALE = 400

RATING_CHANGES_SCHEMA = (
    "team_id string, games bigint, last_day int, change double, peak double"
)


def find_team_components(game_reports: DataFrame) -> DataFrame:
    """Return each reported team with the minimum team id and size of its connected component in the game graph."""
    game_teams_df = materialize(game_reports.select("game_id", "team_id").distinct())
    anchors_df = game_teams_df.groupBy("game_id").agg(F.min("team_id").alias("anchor"))
    components_df = connected_components(
        look_up(game_teams_df, anchors_df, ["game_id"]).select("team_id", "anchor")
    )
    members_df = (
        game_teams_df.select("team_id")
        .distinct()
        .join(components_df.withColumnRenamed("node", "team_id"), "team_id", "left")
        .withColumn("component", coalesce("component", "team_id"))
    )
    pools_df = members_df.groupBy("component").agg(
        F.min("team_id").alias("pool_id"), count("*").alias("pool_size")
    )
    return look_up(members_df, pools_df, ["component"]).drop("component")


def compute_ratings(played: DataFrame) -> DataFrame:
    """Compute each team's final and peak rating. All games on a date use the ratings from before that date."""
    games_df = materialize(
        played.selectExpr(
            "xxhash64(id) AS lot",
            "unix_date(date) AS day",
            "home.team_id AS home_id",
            "away.team_id AS away_id",
            "CASE WHEN home.goals > away.goals THEN 1D WHEN home.goals = away.goals THEN 0.5D ELSE 0D END AS outcome",
        )
    )
    team_pools_df = connected_components(games_df.select("home_id", "away_id")).toDF(
        "home_id", "pool"
    )
    totals_df, large_pools_df = solve_small_groups(
        look_up(games_df, team_pools_df, ["home_id"]),
        ["pool"],
        _replay_games,
        RATING_CHANGES_SCHEMA,
    )
    if large_pools_df is not None:
        totals_df = totals_df.unionByName(_replay_in_steps(large_pools_df))
    return totals_df.select(
        "team_id",
        "games",
        date_from_unix_date("last_day").alias("last_date"),
        (INITIAL_RATING + col("change")).alias("rating"),
        (INITIAL_RATING + greatest("peak", "change")).alias("peak_rating"),
    )


def _replay_in_steps(pool_games_df: DataFrame) -> DataFrame:
    games_df = _assign_steps(_split_into_periods(pool_games_df))
    last_step, max_step_rows = (
        games_df.groupBy("step").count().agg(F.max("step"), F.max("count")).first()
    )
    totals_df = games_df.sparkSession.createDataFrame([], RATING_CHANGES_SCHEMA).limit(
        0
    )
    for step in range(1, last_step + 1):
        step_df = games_df.where(col("step") == step)
        for side in ("home", "away"):
            prior_changes_df = totals_df.selectExpr(
                f"team_id AS {side}_id", f"change AS {side}_change"
            )
            step_df = look_up(step_df, prior_changes_df, [f"{side}_id"]).fillna(
                0.0, f"{side}_change"
            )
        totals_df = written(
            totals_df.unionByName(
                solve_in_buckets(
                    step_df,
                    max_step_rows,
                    ["pool", "share"],
                    _replay_games,
                    RATING_CHANGES_SCHEMA,
                )
            )
            .groupBy("team_id")
            .agg(
                F.sum("games").alias("games"),
                F.max("last_day").alias("last_day"),
                F.sum("change").alias("change"),
                F.max("peak").alias("peak"),
            )
        )
    return totals_df


def _split_into_periods(pool_games_df: DataFrame) -> DataFrame:
    """Assign each game a period (``stretch``) and recompute ``pool`` as its connected component within that period."""
    spark = pool_games_df.sparkSession
    period_size = (
        settings.get_max_group_rows(spark) * spark.sparkContext.defaultParallelism
    )
    prior_game_count = F.sum("count").over(
        Window.partitionBy("pool").orderBy("day")
    ) - col("count")
    days_df = (
        pool_games_df.groupBy("pool", "day")
        .count()
        .select("pool", "day", floor(prior_game_count / period_size).alias("stretch"))
    )
    node_cols = {
        side: concat_ws(" ", "stretch", f"{side}_id") for side in ("home", "away")
    }
    games_df = written(
        look_up(pool_games_df, days_df, ["pool", "day"]).drop("pool")
    ).withColumns(node_cols)
    return written(
        look_up(
            games_df,
            connected_components(games_df.select(*node_cols)).toDF("home", "pool"),
            ["home"],
        )
    )


def _assign_steps(pool_games_df: DataFrame) -> DataFrame:
    """Assign each game a ``step`` and shard (``share``), partitioned by step so each step reads only its own rows."""
    max_rows = settings.get_max_group_rows(pool_games_df.sparkSession)
    pool_window = Window.partitionBy("pool")
    days_df = (
        pool_games_df.groupBy("stretch", "pool", "day")
        .count()
        .withColumn(
            "part",
            floor(
                (F.sum("count").over(pool_window.orderBy("day")) - col("count"))
                / max_rows
            ),
        )
        .withColumn("shares", ceil(col("count") / max_rows))
        .withColumn("nth", dense_rank().over(pool_window.orderBy("part", "shares")))
    )
    steps_df = with_running_totals(
        days_df.select("stretch", "nth").distinct(),
        [],
        ["stretch", "nth"],
        {"step": lit(1)},
    )
    days_df = look_up(days_df, steps_df, ["stretch", "nth"]).drop("stretch")
    assigned_df = look_up(pool_games_df, days_df, ["pool", "day"]).select(
        "pool",
        pmod("lot", "shares").alias("share"),
        "day",
        "home_id",
        "away_id",
        "outcome",
        "step",
    )
    return written(assigned_df.hint("rebalance", "step"), "step")


def _replay_games(games: pd.DataFrame) -> pd.DataFrame:
    """Apply Elo updates by date. Ratings are offsets from ``INITIAL_RATING``; ``peak`` is the highest pre-game one."""
    games = games.sort_values(["day", "home_id", "away_id", "outcome"])
    team_indices, team_ids = pd.factorize(
        pd.concat([games["home_id"], games["away_id"]])
    )
    home, away = team_indices.reshape(2, -1)
    start_rating = np.zeros(len(team_ids))
    start_rating[home], start_rating[away] = games.get("home_change", 0), games.get(
        "away_change", 0
    )
    rating = start_rating.copy()
    peak = start_rating.copy()
    last_day = np.zeros(len(team_ids), np.int32)
    outcome = games["outcome"].to_numpy()
    days, day_starts = np.unique(games["day"], return_index=True)
    for day, day_slice in zip(days, map(slice, day_starts, [*day_starts[1:], None])):
        active_teams = np.concatenate([home[day_slice], away[day_slice]])
        peak[active_teams], last_day[active_teams] = (
            np.maximum(peak[active_teams], rating[active_teams]),
            day,
        )
        expected = 1 / (
            1
            + 10 ** ((rating[away[day_slice]] - rating[home[day_slice]]) / RATING_SCALE)
        )
        delta = K_FACTOR * (outcome[day_slice] - expected)
        np.add.at(rating, active_teams, np.concatenate([delta, -delta]))
    columns = {
        "games": np.bincount(team_indices),
        "last_day": last_day,
        "change": rating - start_rating,
        "peak": peak,
    }
    return pd.DataFrame({"team_id": team_ids, **columns})
