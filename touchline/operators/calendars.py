"""Validate calendar rows and identify those that are not yet in the store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, isnull

from touchline import schemas
from touchline.operators import teams as team_steps
from touchline.operators.batches import batch_count
from touchline.operators.keys import (
    first_per_key,
    last_per_key,
    bloom_prefilter,
    semi_join,
    unseen,
)
from touchline.runtime import run_concurrently, materialize, materialize_and_count

ID_COLUMNS = ("id", "home_id", "away_id")
FIXTURE_COLUMNS = ("gameweek", "date", "home_team", "score", "away_team", *ID_COLUMNS)

# An id with more stored rows than this is treated as skewed and joined through the run's competitions instead.
MAX_SCOPES_PER_ID = 8


def _validation_rules() -> list[tuple[str, str, str]]:
    """Return the column, fault code and SQL failure condition of each rule."""
    return [
        *((name, "null_value", f"{name} IS NULL") for name in FIXTURE_COLUMNS),
        *((name, "empty_id", f"{name} = ''") for name in ID_COLUMNS),
        ("away_id", "same_team", "home_id = away_id AND home_id != ''"),
    ]


def is_loadable() -> Column:
    """Return whether a calendar row has all required values, non-empty ids and two different teams."""
    return ~expr(
        " OR ".join(f"({condition})" for _, _, condition in _validation_rules())
    )


def find_row_errors(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per invalid calendar row, identified by ``key_cols``, and invalid column."""
    stack_args = ", ".join(
        f"'{column}', '{fault}', {condition}"
        for column, fault, condition in _validation_rules()
    )
    rule_results = expr(f"stack({len(_validation_rules())}, {stack_args})").alias(
        "column_name", "fault", "applies"
    )
    return (
        rows.where(~is_loadable())
        .select(*key_cols, rule_results)
        .where("applies")
        .drop("applies")
        .distinct()
    )


def deduplicate_deliveries(staged: DataFrame) -> DataFrame:
    """Drop redelivered rows, which are exact duplicates, from the staged feed."""
    return staged.distinct()


def get_first_listings(
    rows: DataFrame, order_cols: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return each game's first loadable row, which is the version that loads store."""
    return first_per_key(rows.where(is_loadable()), ["id"], order_cols)


def get_latest_listings(staged: DataFrame) -> DataFrame:
    """Return each game's latest loadable row, which reflects the site's corrections."""
    return last_per_key(staged.where(is_loadable()), ["id"], ["row_id"])


def find_new_rows_per_run(staged: DataFrame, games: DataFrame) -> DataFrame:
    """Return the staged rows whose id is not stored under any combination of their run's competitions and seasons.

    Most rows match a stored game on id, competition and season. The rest are checked without building the
    cross product of a run's competitions and seasons: most ids are joined directly to their few stored
    rows, while skewed ids are joined through the competitions of the runs that list them.
    """
    join_key = ["id", *schemas.SEASON_KEY]
    rows = staged.select("row_id", "run_id", *schemas.CALENDAR.names)
    candidates, run_scopes = run_concurrently(
        staged.sparkSession,
        lambda: materialize(deduplicate_deliveries(unseen(rows, games, join_key))),
        lambda: materialize(staged.select("run_id", *schemas.SEASON_KEY).distinct()),
    )
    candidate_ids = candidates.select("run_id", "id")
    stored_keys = materialize(
        bloom_prefilter(games.select(*join_key), candidates, ["id"])
    )
    skewed_ids, skewed_count = materialize_and_count(
        stored_keys.groupBy("id").count().where(col("count") > MAX_SCOPES_PER_ID)
    )
    if skewed_count:
        probe_keys = semi_join(candidate_ids.distinct(), skewed_ids).join(
            run_scopes.drop("season").distinct(), "run_id"
        )
        skewed_matches = probe_keys.join(
            stored_keys.distinct(), ["id", "competition_id"]
        )
        matched = candidate_ids.join(unseen(stored_keys, skewed_ids), "id").unionByName(
            skewed_matches
        )
    else:
        matched = candidate_ids.join(stored_keys, "id")
    in_scope = semi_join(
        semi_join(matched, run_scopes, ["run_id", "competition_id"]),
        run_scopes,
        ["run_id", "season"],
    )
    return unseen(candidates, in_scope, ["run_id", "id"])


def compute_run_counts(
    staged: DataFrame, new_rows: DataFrame, teams: DataFrame
) -> DataFrame:
    """Count each run's listed rows, and the games, new team name variants and batches in its ``new_rows``."""
    listed_counts = staged.groupBy("run_id").agg(
        count_distinct("row_id").alias("listed")
    )
    new_game_counts = new_rows.groupBy("run_id").agg(count("*").alias("new_games"))
    new_team_counts = (
        unseen(team_steps.stack_teams(new_rows, "run_id").distinct(), teams)
        .groupBy("run_id")
        .agg(
            count("*").alias("new_teams"),
            count_if(isnull("id") | isnull("name")).alias("null_teams"),
        )
    )
    return (
        listed_counts.join(new_game_counts, "run_id", "left")
        .join(new_team_counts, "run_id", "left")
        .fillna(0, ["new_games", "new_teams", "null_teams"])
        .withColumn("batches", batch_count("new_games"))
    )
