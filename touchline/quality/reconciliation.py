"""Consistency checks on stats within a report, between opposing teams and across sources."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    map_entries,
    size,
    struct,
    transform,
    when,
)

from touchline.functions.faults import collect_failed_checks
from touchline.functions.values import parse_score, to_decimal
from touchline.operators import calendars, matches
from touchline.operators.keys import look_up

# Maps each stat to the parent stat that includes it, and which it therefore cannot exceed.
PARENT_STATS = {
    "shots_on_target": "shots",
    "passes_completed": "passes",
    "pens_scored": "pens_att",
    "tackles_won": "tackles",
    "take_ons_won": "take_ons",
    "npxg": "xg",
}
POSSESSION_TOLERANCE = 1e-6
FOOTER_TOLERANCE = 0.001


def find_score_mismatches(
    calendar_rows: DataFrame, game_reports: DataFrame
) -> DataFrame:
    """Return stored results whose latest calendar score is different or cannot be parsed."""
    home_goals, away_goals = parse_score(col("score"))
    is_home = col("location") == "home"
    latest_scores = calendars.get_latest_listings(calendar_rows).select(
        col("id").alias("game_id"), "score"
    )
    fault = when(isnull("score_for"), "unreadable").when(
        expr("goals != score_for OR goals_against != score_against"), "mismatch"
    )
    results = game_reports.select(
        "game_id", "team_id", "location", "goals", "goals_against"
    )
    return (
        look_up(results, latest_scores, ["game_id"], "inner")
        .withColumn("score_for", when(is_home, home_goals).otherwise(away_goals))
        .withColumn("score_against", when(is_home, away_goals).otherwise(home_goals))
        .withColumn("fault", fault)
        .where(isnotnull("fault"))
        .distinct()
    )


def _nan_to_null(value: Column) -> Column:
    """Replace NaN with null for comparisons, since Spark treats NaN as greater than any number."""
    return when(~isnan(value), value)


def _get_opponent_ranges(game_reports: DataFrame, stats: list[str]) -> DataFrame:
    """For each game and location, return the min and max of each stat across the game's other locations.

    A row that is consistent with both bounds is consistent with all of those rows, which avoids a pairwise join.
    """
    bound_funcs = {"min": (F.min, least), "max": (F.max, greatest)}
    by_location = game_reports.groupBy("game_id", "location").agg(
        *(
            agg_func(_nan_to_null(col(stat))).alias(f"{bound}_{stat}")
            for stat in stats
            for bound, (agg_func, _) in bound_funcs.items()
        )
    )
    preceding, following = (
        Window.partitionBy("game_id")
        .orderBy(direction("location"))
        .rowsBetween(Window.unboundedPreceding, -1)
        for direction in (asc, desc)
    )
    return by_location.withColumns(
        {
            f"{bound}_{stat}": combine_func(
                *(
                    agg_func(f"{bound}_{stat}").over(window)
                    for window in (preceding, following)
                )
            )
            for stat in stats
            for bound, (agg_func, combine_func) in bound_funcs.items()
        }
    )


def find_rule_violations(game_reports: DataFrame) -> DataFrame:
    """Return one row per report id and rule violated by any of its rows. Null and NaN never count as violations."""
    possession = _nan_to_null(col("possession"))
    goals_against = col("goals_against")

    def is_possession_sum_invalid(opponent_column: str) -> Column:
        return (
            F.abs(_nan_to_null(possession + col(opponent_column)) - 1)
            > POSSESSION_TOLERANCE
        )

    violations = collect_failed_checks(
        **{
            stat: _nan_to_null(col(stat)) > _nan_to_null(col(parent))
            for stat, parent in PARENT_STATS.items()
        },
        possession_range=~possession.between(0, 1),
        goals_mirror=(goals_against != col("min_goals"))
        | (goals_against != col("max_goals")),
        possession_sum=is_possession_sum_invalid("min_possession")
        | is_possession_sum_invalid("max_possession"),
    )
    with_opponents = game_reports.join(
        _get_opponent_ranges(game_reports, ["goals", "possession"]),
        ["game_id", "location"],
    )
    return with_opponents.select("id", explode(violations).alias("rule")).distinct()


def find_footer_mismatches(captures: DataFrame) -> DataFrame:
    """Return footer totals that differ from the sum of the table's player rows. The comparison needs no shuffle."""

    def pair_with_player_sum(footer_entry: Column) -> Column:
        player_values = transform(
            "lines", lambda row: row["texts"][footer_entry["key"]]
        )
        tally = aggregate(
            array_compact(player_values),
            expr("struct(0D AS player_sum, 0L AS players)"),
            add_cell,
        )
        return struct(
            footer_entry["key"].alias("stat"),
            to_decimal(footer_entry["value"]).alias("amount"),
            tally.alias("tally"),
        )

    def add_cell(acc: Column, text: Column) -> Column:
        player_sum = acc["player_sum"] + coalesce(to_decimal(text), lit(0.0))
        return struct(
            player_sum.alias("player_sum"), (acc["players"] + 1).alias("players")
        )

    totals = when(
        size("lines") > 0, transform(map_entries("footers"), pair_with_player_sum)
    )
    return (
        matches.extract_stats_tables(captures, "lines")
        .select("page_id", "game_id", "team_id", "section", inline(totals))
        .select("*", "tally.*")
        .drop("tally")
        .where(
            (col("players") > 0)
            & (F.abs(col("amount") - col("player_sum")) > FOOTER_TOLERANCE)
        )
    )
