"""Outcome probabilities for upcoming fixtures and Monte Carlo forecasts of final standings."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    expm1,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_extract,
    struct,
    when,
)

from touchline.analytics import strengths
from touchline.analytics.results import DRAW_POINTS, SIDES, WIN_POINTS
from touchline.functions.poisson import outcome_probabilities
from touchline.operators import calendars
from touchline.operators.keys import first_per_key, look_up, semi_join
from touchline.runtime import materialize
from touchline.schemas import SEASON_KEY

SCORE_PATTERN = r"\A([0-9]{1,2})–([0-9]{1,2})\z"
# This many simulations keep the standard error of an estimated probability to at most 0.0035.
NUM_SIMULATIONS = 20_000
SAMPLES_PER_BATCH = 1 << 20
# Seasons that need more samples are split into blocks of roughly this size, which can run in separate tasks.
SAMPLES_PER_BLOCK = 1 << 22
FINISH_COUNTS_SCHEMA = (
    "competition_id bigint, season string, team_id string, firsts double, lasts double"
)


def add_outcome_probabilities(
    fixtures_df: DataFrame, played_df: DataFrame
) -> DataFrame:
    """Add each side's mean goals and the probabilities of each result, over 2.5 goals and both teams scoring.

    A side's goals are Poisson distributed with mean base rate x attack x opponent's defence, as in ``strengths``.
    Unknown teams default to average strength, and unknown seasons to the base rates across all games. The result
    is empty if there are no played games. Strengths are fitted only for the seasons in ``fixtures_df``.
    """
    fixtures_df = materialize(fixtures_df)
    played_df = materialize(played_df.where("home.goals >= 0 AND away.goals >= 0"))
    base_rate_aggs = [avg(f"{side}.goals").alias(f"{side}_base") for side, _ in SIDES]
    global_base_rates = played_df.agg(*base_rate_aggs).first()
    strengths_df = materialize(
        strengths.fit_strengths(semi_join(played_df, fixtures_df, SEASON_KEY))
    )
    df = look_up(
        fixtures_df, played_df.groupBy(SEASON_KEY).agg(*base_rate_aggs), SEASON_KEY
    )
    for side, _ in SIDES:
        side_strengths_df = strengths_df.selectExpr(
            *SEASON_KEY, f"team_id AS {side}_id", f"struct(attack, defence) AS {side}"
        )
        df = look_up(df, side_strengths_df, [*SEASON_KEY, f"{side}_id"])
    for side, opponent in SIDES:
        base_rate = coalesce(f"{side}_base", lit(global_base_rates[f"{side}_base"]))
        df = df.withColumn(
            f"{side}_mean",
            base_rate * expr(f"nvl({side}.attack, 1) * nvl({opponent}.defence, 1)"),
        )
    home_mean = col("home_mean")
    away_mean = col("away_mean")
    total_mean = home_mean + away_mean
    df = df.where(home_mean.isNotNull()).withColumn(
        "chances", outcome_probabilities(home_mean, away_mean)
    )
    return df.select(
        *fixtures_df.columns,
        home_mean,
        away_mean,
        *(
            col(f"chances.{result}").alias(f"p_{result}")
            for result in ("home", "draw", "away")
        ),
        greatest(
            1 - exp(-total_mean) * (1 + total_mean + total_mean**2 / 2), lit(0.0)
        ).alias("p_over"),
        (expm1(-home_mean) * expm1(-away_mean)).alias("p_both"),
    )


def compute_season_outlooks(
    remaining_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Compute current points, expected points and finishing probabilities per team in each unfinished season.

    ``remaining_df`` is the output of ``add_outcome_probabilities``. ``p_first`` and ``p_last`` are Monte Carlo
    estimates of the probability of finishing with the most and the fewest points, split evenly among tied teams.
    Simulations run in blocks seeded by season and block index, so a large season is spread across tasks and the
    samples do not depend on partitioning.
    """
    home_goals, away_goals = (
        regexp_extract("score", SCORE_PATTERN, group).cast("int") for group in (1, 2)
    )
    scored_df = calendar_df.where(
        calendars.is_loadable() & col("score").rlike(SCORE_PATTERN)
    )
    scored_df = first_per_key(scored_df, [*SEASON_KEY, "id"], ["pos", "page_id"])
    results_df = semi_join(scored_df, remaining_df, SEASON_KEY).withColumns(
        {
            "p_home": (home_goals > away_goals).cast("double"),
            "p_draw": (home_goals == away_goals).cast("double"),
        }
    )
    columns = [*SEASON_KEY, "home_id", "away_id", "p_home", "p_draw"]
    games = results_df.selectExpr(*columns, "true AS over").unionByName(
        remaining_df.selectExpr(*columns, "false AS over")
    )
    games = materialize(games)
    team_key = [*SEASON_KEY, "team_id"]
    probability_aggs = (
        (F.sum(f"{place}s") / NUM_SIMULATIONS).alias(f"p_{place}")
        for place in ("first", "last")
    )
    return _points(games).join(
        _simulate_seasons(games).groupBy(team_key).agg(*probability_aggs), team_key
    )


def _points(games: DataFrame) -> DataFrame:
    """Aggregate each team's played and remaining games, current points and expected final points."""

    def build_side_struct(side: str, p_win_expr: str) -> Column:
        expected_points = WIN_POINTS * expr(p_win_expr) + DRAW_POINTS * col("p_draw")
        return struct(
            col(f"{side}_id").alias("team_id"), expected_points.alias("worth")
        )

    side_structs = array(
        build_side_struct("home", "p_home"),
        build_side_struct("away", "1 - p_home - p_draw"),
    )
    return (
        games.select(*SEASON_KEY, "over", inline(side_structs))
        .groupBy(*SEASON_KEY, "team_id")
        .agg(
            count_if("over").alias("played"),
            count_if(~col("over")).alias("remaining"),
            F.sum(when(col("over"), col("worth")).otherwise(0))
            .cast("bigint")
            .alias("points"),
            F.sum("worth").alias("expected_points"),
        )
    )


def _simulate_seasons(games: DataFrame) -> DataFrame:
    """Simulate each season in blocks and return each team's first- and last-place counts per block."""
    required_blocks = ceil(count_if(~col("over")) * NUM_SIMULATIONS / SAMPLES_PER_BLOCK)
    block_counts_df = games.groupBy(SEASON_KEY).agg(
        least(required_blocks, lit(NUM_SIMULATIONS)).alias("blocks")
    )
    replicated_df = look_up(games, block_counts_df, SEASON_KEY).withColumn(
        "block", explode(expr("sequence(0, blocks - 1)"))
    )
    # Set the partition count explicitly: blocks are small in bytes, so Spark would coalesce them into one task.
    block_key = [*SEASON_KEY, "block", "blocks"]
    num_partitions = 2 * games.sparkSession.sparkContext.defaultParallelism
    return (
        replicated_df.repartition(num_partitions, *block_key)
        .groupBy(block_key)
        .applyInPandas(_simulate_block, FINISH_COUNTS_SCHEMA)
    )


def _simulate_block(
    key: tuple[int, str, int, int], games: pd.DataFrame
) -> pd.DataFrame:
    competition_id, season, block_idx, num_blocks = key
    games = games.sort_values(["home_id", "away_id", "over"])
    team_idx, team_ids = pd.factorize(
        pd.concat([games["home_id"], games["away_id"]]), sort=True
    )
    p_home, p_draw, is_played = (
        games[name].to_numpy() for name in ("p_home", "p_draw", "over")
    )
    expected_points = WIN_POINTS * np.append(
        p_home, 1 - p_home - p_draw
    ) + DRAW_POINTS * np.tile(p_draw, 2)
    current_points = np.bincount(
        team_idx, np.tile(is_played, 2) * expected_points
    ).astype(np.int64)
    rng = np.random.default_rng(
        [zlib.crc32(f"{competition_id} {season}".encode()), block_idx]
    )
    num_simulations = len(range(block_idx, NUM_SIMULATIONS, num_blocks))
    first_counts, last_counts = _count_first_and_last_places(
        current_points,
        team_idx[np.tile(~is_played, 2)],
        p_home[~is_played],
        p_draw[~is_played],
        num_simulations,
        rng,
    )
    return pd.DataFrame(
        {
            **dict(zip(SEASON_KEY, key)),
            "team_id": team_ids,
            "firsts": first_counts,
            "lasts": last_counts,
        }
    )


def _count_first_and_last_places(
    current_points: np.ndarray,
    team_idx: np.ndarray,
    p_home: np.ndarray,
    p_draw: np.ndarray,
    num_simulations: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Count each team's simulated first and last places. ``team_idx`` lists all home teams, then all away teams."""
    sort_order = np.argsort(team_idx, kind="stable")
    active_teams, team_offsets = np.unique(team_idx[sort_order], return_index=True)
    finish_counts = np.zeros((2, len(current_points)))
    batch_size = SAMPLES_PER_BATCH // max(len(team_idx), len(current_points)) + 1
    for batch_start in range(0, num_simulations, batch_size):
        samples = rng.random(
            (min(batch_size, num_simulations - batch_start), len(p_home))
        )
        home_wins = samples < p_home
        away_wins = samples >= p_home + p_draw
        game_points = WIN_POINTS * np.hstack(
            [home_wins, away_wins]
        ) + DRAW_POINTS * np.tile(~home_wins & ~away_wins, 2)
        final_points = np.tile(current_points, (len(samples), 1))
        final_points[:, active_teams] += np.add.reduceat(
            game_points[:, sort_order], team_offsets, axis=1
        )
        for counts, reduce_fn in zip(finish_counts, (np.max, np.min)):
            is_extreme = final_points == reduce_fn(final_points, axis=1, keepdims=True)
            counts += (is_extreme / is_extreme.sum(axis=1, keepdims=True)).sum(axis=0)
    return finish_counts
