"""Opponent-adjusted attack and defence strengths per team and season (based on Maher, 1982).

A team's expected goals are its *base* rate (the season's mean home or away goals) times its attack,
times the opponent's defence. The strengths solve these equations for all teams simultaneously:

    attack  = (PRIOR_WEIGHT + goals scored)   / (PRIOR_WEIGHT + sum of own base x opponent's defence)
    defence = (PRIOR_WEIGHT + goals conceded) / (PRIOR_WEIGHT + sum of opponent's base x opponent's attack)

A strength of 1 is average, and a lower defence is better. The two are updated alternately until convergence.
At the solution, the attacks and defences of connected teams have equal sums. Rescaling to enforce this after
each iteration removes the one direction in which plain alternating updates converge slowly.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, struct, to_json

from touchline.analytics import results
from touchline.operators.buckets import solve_small_groups
from touchline.operators.components import connected_components
from touchline.operators.keys import look_up
from touchline.runtime import materialize, written
from touchline.schemas import SEASON_KEY, TEAM_SEASON_KEY

PRIOR_WEIGHT = 5.0
TOLERANCE = 1e-11

SUBPROBLEM_KEY = [*SEASON_KEY, "part"]
STRENGTHS_SCHEMA = "competition_id bigint, season string, team_id string, games bigint, attack double, defence double"


def fit_strengths(played_df: DataFrame) -> DataFrame:
    """Fit strengths per competition, season and team, excluding games with negative goals.

    Each season is solved in a single task where possible. Larger seasons are split into connected
    components of teams, and components that are still too large are solved with distributed joins.
    """
    matchups_df = _aggregate_matchups(played_df).withColumn("part", lit(""))
    solved_df, oversized_df = solve_small_groups(
        matchups_df, SUBPROBLEM_KEY, _solve_in_task, STRENGTHS_SCHEMA
    )
    if oversized_df is not None:
        solved_components_df, oversized_df = solve_small_groups(
            _split_into_components(oversized_df),
            SUBPROBLEM_KEY,
            _solve_in_task,
            STRENGTHS_SCHEMA,
        )
        solved_df = solved_df.unionByName(solved_components_df)
    return (
        solved_df
        if oversized_df is None
        else solved_df.unionByName(_solve_distributed(oversized_df))
    )


def _aggregate_matchups(played_df: DataFrame) -> DataFrame:
    """Sum games, goals and both sides' base rates per season, team, opponent and location."""
    matchups_df = materialize(
        results.explode_team_games(
            played_df.where("home.goals >= 0 AND away.goals >= 0")
        )
        .groupBy(
            *TEAM_SEASON_KEY, col("other.team_id").alias("opponent_id"), "location"
        )
        .agg(
            count("*").alias("games"),
            F.sum("goals_for").alias("scored"),
            F.sum("goals_against").alias("conceded"),
        )
    )
    base_rates_df = matchups_df.groupBy(*SEASON_KEY, "location").agg(
        (F.sum("scored") / F.sum("games")).alias("own_base"),
        (F.sum("conceded") / F.sum("games")).alias("other_base"),
    )
    return look_up(matchups_df, base_rates_df, [*SEASON_KEY, "location"]).withColumns(
        {name: col(name) * col("games") for name in ("own_base", "other_base")}
    )


def _split_into_components(pairings: DataFrame) -> DataFrame:
    def build_node_id(team_column: str) -> Column:
        return to_json(struct(*SEASON_KEY, col(team_column).alias("team")))

    components_df = connected_components(
        pairings.select(build_node_id("team_id"), build_node_id("opponent_id"))
    ).toDF("node", "part")
    return look_up(
        pairings.drop("part").withColumn("node", build_node_id("team_id")),
        components_df,
        ["node"],
    ).drop("node")


def _solve_in_task(pairings: pd.DataFrame) -> pd.DataFrame:
    team_totals = pairings.groupby([*SUBPROBLEM_KEY, "team_id"])[
        ["games", "scored", "conceded"]
    ].sum()
    team_idx, opponent_idx = (
        team_totals.index.get_indexer(
            pd.MultiIndex.from_frame(pairings[[*SUBPROBLEM_KEY, id_column]])
        )
        for id_column in ("team_id", "opponent_id")
    )
    subproblem_idx = team_totals.groupby(level=SUBPROBLEM_KEY).ngroup().to_numpy()
    scored, conceded = team_totals[["scored", "conceded"]].to_numpy(float).T
    own_base, opponent_base = pairings[["own_base", "other_base"]].to_numpy().T
    defence = np.ones(len(team_totals))
    max_change = np.inf
    while max_change > TOLERANCE:
        attack = (PRIOR_WEIGHT + scored) / (
            PRIOR_WEIGHT + np.bincount(team_idx, own_base * defence[opponent_idx])
        )
        new_defence = (PRIOR_WEIGHT + conceded) / (
            PRIOR_WEIGHT + np.bincount(team_idx, opponent_base * attack[opponent_idx])
        )
        scale = np.sqrt(
            np.bincount(subproblem_idx, new_defence)
            / np.bincount(subproblem_idx, attack)
        )[subproblem_idx]
        max_change = np.abs(new_defence / scale / defence - 1).max()
        attack = attack * scale
        defence = new_defence / scale
    return team_totals.assign(attack=attack, defence=defence).reset_index()[
        [*TEAM_SEASON_KEY, "games", "attack", "defence"]
    ]


def _solve_distributed(pairings: DataFrame) -> DataFrame:
    pairings, team_key = materialize(pairings), [*SUBPROBLEM_KEY, "team_id"]

    def update_strength(
        output_column: str,
        goals_column: str,
        base_column: str,
        strengths_df: DataFrame,
        strength_column: str,
    ) -> DataFrame:
        opponents_df = strengths_df.select(
            *SUBPROBLEM_KEY, col("team_id").alias("opponent_id"), strength_column
        )
        new_strength = (PRIOR_WEIGHT + F.sum(goals_column)) / (
            PRIOR_WEIGHT + F.sum(col(base_column) * col(strength_column))
        )
        return (
            look_up(pairings, opponents_df, [*SUBPROBLEM_KEY, "opponent_id"])
            .groupBy(*team_key)
            .agg(new_strength.alias(output_column))
        )

    state_df = pairings.groupBy(*team_key).agg(
        F.sum("games").alias("games"), lit(1.0).alias("defence")
    )
    max_change = np.inf
    while max_change > TOLERANCE:
        attack_df = update_strength("attack", "scored", "own_base", state_df, "defence")
        defence_df = update_strength(
            "updated", "conceded", "other_base", attack_df, "attack"
        )
        previous_df = state_df.selectExpr(*team_key, "games", "defence AS previous")
        updated_df = written(
            defence_df.join(attack_df, team_key).join(previous_df, team_key)
        )
        scales_df = updated_df.groupBy(*SUBPROBLEM_KEY).agg(
            sqrt(F.sum("updated") / F.sum("attack")).alias("balance")
        )
        rescale_exprs = ["attack * balance AS attack", "updated / balance AS defence"]
        state_df = materialize(
            look_up(updated_df, scales_df, SUBPROBLEM_KEY).selectExpr(
                *team_key, "games", *rescale_exprs, "previous"
            )
        )
        max_change = state_df.agg(
            F.max(F.abs(col("defence") / col("previous") - 1))
        ).first()[0]
    return state_df.drop("part", "previous")
