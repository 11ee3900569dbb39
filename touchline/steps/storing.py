"""Pipeline steps that load the calendar into the store. All writes go to a scratch copy."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas
from touchline.operators import batches, calendars, requests, teams
from touchline.operators.keys import bloom_prefilter, semi_join
from touchline.operators.queries import new_games, request_grid
from touchline.plans import staged, update
from touchline.plans.backfill import Backfill
from touchline.runtime import new_scratch_dir, create_summary_df
from touchline.schemas import SEASON_KEY
from touchline.sources.store import Store
from touchline.sources.tables import read_table, read_tables


def scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored games in the competitions and seasons covered by valid requests."""
    request_grid_df = request_grid(spark, data_dir)
    stored_games_df = Store(spark, data_dir).games.in_scope(
        requests.get_covering_scope(request_grid_df)
    )
    return semi_join(
        bloom_prefilter(stored_games_df, request_grid_df, SEASON_KEY),
        request_grid_df,
        SEASON_KEY,
    )


def stored_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct game IDs from ``scope_filter``."""
    return scope_filter(spark, data_dir).select("id").distinct()


def stored_team_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs of stored teams."""
    return Store(spark, data_dir).teams.read().select("id").distinct()


def new_rows_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows whose ID is not stored under any competition or season, keeping duplicates."""
    return Store(spark, data_dir).games.unseen(
        read_table(spark, data_dir, "calendar_rows")
    )


def games_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every loadable staged game onto the ``games`` table schema."""
    return calendars.get_first_listings(
        read_table(spark, data_dir, "calendar_rows")
    ).select(*schemas.GAMES_SCHEMA.names)


def batch_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch boundaries for each run's new games."""
    return batches.bounds(new_games(spark, data_dir), ["run_id"])


def home_away_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and name of the home and away team in every staged row."""
    return teams.stack_teams(read_table(spark, data_dir, "calendar_rows"), "row_id")


def distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct (ID, name) pairs from ``home_away_union``. Each spelling of a name gets its own row."""
    return home_away_union(spark, data_dir).select("id", "name").distinct()


def _build_store_with_teams(spark: SparkSession, data_dir: str) -> Store:
    store = Store.copy_of(spark, data_dir)
    staged.load_teams(store, read_table(spark, data_dir, "calendar_rows"))
    return store


def check_team_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new teams quarantined by a staged load, with the rejection reason."""
    return _build_store_with_teams(spark, data_dir).quarantine("new_teams").read()


def append_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a staged load and read back the appended teams."""
    return _build_store_with_teams(spark, data_dir).teams.appended()


def _build_store_with_games(spark: SparkSession, data_dir: str) -> Store:
    store = Store.copy_of(spark, data_dir)
    staged.load_games(
        store, *read_tables(spark, data_dir, "calendar_rows", "match_pages")
    )
    return store


def append_game_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a staged load and read back the appended game reports."""
    return _build_store_with_games(spark, data_dir).game_reports.appended()


def append_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a staged load and read back the appended games."""
    return _build_store_with_games(spark, data_dir).games.appended()


def update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the update for all requests twice and return the counts reported by each run."""
    store = Store.copy_of(spark, data_dir)
    input_dfs = read_tables(
        spark, data_dir, "load_requests", "schedule_pages", "match_pages"
    )
    counts_by_run = {run_no: update.update_all(store, *input_dfs) for run_no in (1, 2)}
    return create_summary_df(
        spark,
        (
            {"run_no": run_no, **asdict(counts)}
            for run_no, counts in counts_by_run.items()
        ),
    )


def backfill_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all captured pages and return the per-batch progress."""
    backfill = Backfill(
        Store.copy_of(spark, data_dir), new_scratch_dir(spark, "backfill")
    )
    backfill.run(
        *read_tables(spark, data_dir, "schedule_pages", "match_pages"), commits=3
    )
    return backfill.progress()
