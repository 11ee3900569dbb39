"""Wrappers that expose each job as a query over a data directory.

Each job runs against a scratch copy of the directory's store, so the original is never modified. The
result is read back from the job's output.
"""

from contextlib import suppress
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, pmod

from touchline import schemas
from touchline.operators import cells, reports, schedules
from touchline.operators.keys import semi_join
from touchline.operators.queries import (
    read_match_captures,
    read_schedule_captures,
    read_staged_attempts,
)
from touchline.operators.requests import DEFAULT_MAX_GAMEWEEK, Scope
from touchline.plans import loading, maintenance, preflight, update
from touchline.plans.backfill import Backfill
from touchline.plans.weekly import WeeklyJob
from touchline.runtime import (
    run_concurrently,
    materialize,
    new_scratch_dir,
    create_summary_df,
)
from touchline.schemas import SEASON_KEY
from touchline.sources import pages
from touchline.sources.store import Store
from touchline.sources.tables import read_table, read_tables

PAGE_TABLES = ("schedule_pages", "match_pages")
STAGED_TABLES = ("calendar_rows", "match_pages")


def season_calendar(
    spark: SparkSession,
    data_dir: str,
    competition_ids: list[int] | None = None,
    seasons: list[str] | None = None,
    max_gameweek: int = DEFAULT_MAX_GAMEWEEK,
    store: Store | None = None,
) -> DataFrame:
    """Return the completed games from all clean schedule captures. Invalid captures are quarantined in ``store``."""
    captures = schedules.captures(
        read_table(spark, data_dir, "schedule_pages"), Scope(competition_ids, seasons)
    )
    checked_captures = materialize(schedules.check(captures))
    loading.quarantine_schedules(store or Store.empty(spark), checked_captures)
    return schedules.calendar(checked_captures, max_gameweek)


def schedule_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine records explaining why schedule captures were rejected."""
    store = Store.empty(spark)
    loading.quarantine_schedules(
        store, schedules.check(read_schedule_captures(spark, data_dir))
    )
    return store.quarantine("schedule_pages").read()


def extract_game_reports(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return both reports from each staged game's first usable capture. Unusable ones are quarantined in ``store``."""
    attempts = materialize(read_staged_attempts(spark, data_dir))
    loading.quarantine_attempts(store or Store.empty(spark), attempts)
    return reports.build_team_reports(reports.get_first_usable_attempts(attempts))


def match_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine records for missing or unparseable data in the staged games' captures."""
    store = Store.empty(spark)
    loading.quarantine_attempts(store, read_staged_attempts(spark, data_dir))
    return store.quarantine("match_pages").read()


def match_cell_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine records for every invalid cell in the match captures, with its column and raw text."""
    quarantine_table = Store.empty(spark).quarantine("match_cells")
    quarantine_table.append_new(cells.bad_cells(read_match_captures(spark, data_dir)))
    return quarantine_table.read()


def incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all load requests, and return the appended reports joined with their games' calendar columns."""
    store = Store.copy_of(spark, data_dir)
    update.update_all(
        store, *read_tables(spark, data_dir, "load_requests", *PAGE_TABLES)
    )
    new_reports = store.game_reports.appended().join(
        store.games.appended().withColumnRenamed("id", "game_id"), "game_id"
    )
    return new_reports.select(
        *schemas.GAME_REPORTS_SCHEMA.names, *SEASON_KEY, "date", "gameweek"
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all load requests, and count the quarantined requests, pages, rows and games by reason."""
    store = Store.copy_of(spark, data_dir)
    update.update_all(
        store, *read_tables(spark, data_dir, "load_requests", *PAGE_TABLES)
    )
    return store.quarantine_counts()


def update_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, report whether a strict update would succeed and how many new games it would find."""
    load_requests, schedule_pages, match_pages, games = read_tables(
        spark, data_dir, "load_requests", *PAGE_TABLES, "games"
    )
    return preflight.outcomes(
        load_requests,
        preflight.get_current_schedules(load_requests, schedule_pages),
        match_pages,
        games,
    )


def pending_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schedule and match pages that still need to be fetched."""
    tables = read_tables(
        spark, data_dir, "load_requests", "schedule_pages", *STAGED_TABLES, "games"
    )
    return preflight.find_pages_to_fetch(*tables)


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new store from all captured pages, and summarize its contents by competition and season."""
    store = Store.empty(spark)
    update.load_captured(store, *read_tables(spark, data_dir, *PAGE_TABLES))
    games = store.games.read().withColumnRenamed("id", "game_id")
    teams = store.teams.read().select(col("id").alias("team_id"))
    return (
        store.game_reports.read()
        .join(games, "game_id")
        .join(teams, "team_id")
        .groupBy(*SEASON_KEY)
        .agg(
            count_distinct("game_id").alias("games"),
            count("*").alias("reports"),
            count_distinct("team_id").alias("teams"),
            F.sum("goals").alias("goals"),
            F.sum("xg").alias("xg"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def season_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all captures, stopping and resuming halfway, and return each new game's batch and status."""
    store = Store.copy_of(spark, data_dir)
    backfill_dir = new_scratch_dir(spark, "backfill")
    page_dfs = read_tables(spark, data_dir, *PAGE_TABLES)
    Backfill(store, backfill_dir).run(*page_dfs, commits=2, stop_after=1)
    resumed_backfill = Backfill(store, backfill_dir)
    resumed_backfill.run(*page_dfs, commits=2)
    return resumed_backfill.outcomes.read()


def weekly_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job, and return one row for each team, game and report it appended."""
    store = Store.copy_of(spark, data_dir)
    WeeklyJob(store, data_dir).run()
    columns_by_table = {
        "teams": ["name"],
        "games": ["date", "gameweek"],
        "game_reports": ["goals", "possession", "xg"],
    }
    appended_dfs = (
        store.tables()[name]
        .appended()
        .select(lit(name).alias("table_name"), "id", *columns)
        for name, columns in columns_by_table.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), appended_dfs
    )


def load_player_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every player's per-game stats into a new table, and return its contents."""
    store = Store.empty(spark)
    loading.load_players(store, read_table(spark, data_dir, "match_pages"))
    return store.player_reports.read()


def archive_pages(spark: SparkSession, data_dir: str, increments: int = 3) -> DataFrame:
    """Load all captures into a new archive in increments, replaying the first, and summarize the archive by URL."""

    def archive_and_summarize(kind: str, table: pages.PageTable) -> DataFrame:
        captures = read_table(spark, data_dir, f"{kind}_pages")
        for increment in (*range(increments), 0):
            table.append_new(
                captures.where(pmod("page_id", lit(increments)) == increment)
            )
        summary = semi_join(
            pages.summarize_captures(table.around(captures.select("url"))),
            captures,
            ["url"],
        )
        return summary.select(lit(kind).alias("kind"), "*")

    tables = pages.archive(spark, new_scratch_dir(spark, "archive"))
    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(archive_and_summarize, *item) for item in tables.items())
        ),
    )


def repair_missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the missing reports of stored games."""
    store = Store.copy_of(spark, data_dir)
    maintenance.repair_reports(store, *read_tables(spark, data_dir, *STAGED_TABLES))
    return store.game_reports.appended()


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store by id, and return the compaction row counts for each table."""
    return create_summary_df(
        spark,
        map(asdict, maintenance.compact(Store(spark, data_dir), Store.empty(spark))),
    )


def upsert_corrected_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged calendar's latest values into the games, and return each row with its merge action."""
    store = Store.copy_of(spark, data_dir)
    current_games = maintenance.publish_current_games(
        store, read_table(spark, data_dir, "calendar_rows")
    )
    return current_games.read().drop("changed_columns")


def upsert_revised_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each game's latest usable capture into the reports, and return the rows that came from those captures."""
    store = Store.copy_of(spark, data_dir)
    current_reports = maintenance.publish_current_reports(
        store, *read_tables(spark, data_dir, *STAGED_TABLES)
    )
    return current_reports.read().where(col("action") != "kept")


def retract_struck_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract games that the site has since flagged with a note, and count the kept and removed rows per game."""
    store = Store.copy_of(spark, data_dir)
    retained_tables = maintenance.retract_annulled_games(
        store, read_table(spark, data_dir, "schedule_pages")
    )
    status_dfs = []
    for (name, id_col), retained in zip(
        maintenance.GAME_ID_COLUMNS.items(), retained_tables
    ):
        label = name.removeprefix("game_")
        removed = store.quarantine(f"struck_{name}")
        status_dfs.append(
            retained.read().selectExpr(
                f"{id_col} AS game_id",
                "string(NULL) AS note",
                f"'{label}_kept' AS fate",
            )
        )
        status_dfs.append(
            removed.read().selectExpr(
                f"{id_col} AS game_id", "note", f"'{label}_removed' AS fate"
            )
        )
    statuses = ("games_kept", "reports_kept", "games_removed", "reports_removed")
    status_counts = (
        count_if(col("fate") == status).alias(status) for status in statuses
    )
    return (
        reduce(DataFrame.unionByName, status_dfs)
        .groupBy("game_id")
        .agg(F.max("note").alias("note"), *status_counts)
    )
