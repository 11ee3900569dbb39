"""Read-only queries over a data directory's requests, pages and staged calendar."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import (
    batches,
    calendars,
    grids,
    listings,
    matches,
    reports,
    requests,
    schedules,
    teams,
)
from touchline.runtime import materialize
from touchline.sources import html
from touchline.sources.tables import read_table, read_tables

SCHEDULE_COLUMNS = {
    "wk": "Wk",
    "date": "Date",
    "home": "Home",
    "xg": "xG",
    "score": "Score",
    "away": "Away",
    "match_report": "Match Report",
    "notes": "Notes",
}


def read_schedule_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured pages that have a schedule URL."""
    return schedules.captures(read_table(spark, data_dir, "schedule_pages"))


def read_match_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured pages that have a match URL."""
    return matches.captures(read_table(spark, data_dir, "match_pages"))


def read_staged_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate the captures of all games in the staged calendar."""
    return reports.read_attempts_for_staged(
        *read_tables(spark, data_dir, "calendar_rows", "match_pages")
    )


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competition, season or gameweek cap that makes a request invalid."""
    return requests.find_invalid_items(read_table(spark, data_dir, "load_requests"))


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand valid requests into competition and season pairs, with the URL and table id to read."""
    return requests.expand_requests(read_table(spark, data_dir, "load_requests"))


def stored_scope_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games already stored for each requested competition and season."""
    return requests.count_stored_games(
        request_grid(spark, data_dir), read_table(spark, data_dir, "games")
    )


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of every schedule table as text, by header, including those of invalid pages."""
    return grids.extract_rows_by_header(
        schedules.schedule_rows(read_schedule_captures(spark, data_dir)),
        SCHEDULE_COLUMNS,
    )


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributes, text and link of every schedule table cell, excluding spacer rows."""
    cells_df = schedules.extract_schedule_cells(read_schedule_captures(spark, data_dir))
    return grids.cells(grids.explode_body_rows(cells_df, skip=schedules.is_spacer))


def html_first_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first table of every listing page in long format, regardless of its columns."""
    return grids.positions(
        html.extract_table_rows(
            read_table(spark, data_dir, "listing_pages").select("page_id", "html")
        )
    )


def listing_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged relay hosts on every listing page, up to the per-page limit, with their endpoints."""
    pages = read_table(spark, data_dir, "listing_pages")
    return listings.with_endpoints(
        listings.extract_flagged_hosts(pages, listings.MAX_HOSTS_PER_PAGE)
    )


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each schedule's fixtures with its link ids by position, and flag misaligned pairs."""
    return schedules.pair_by_position(read_schedule_captures(spark, data_dir))


def match_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and possession from every match capture."""
    return matches.headers(read_match_captures(spark, data_dir))


def footer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the footer totals of all team tables in every match capture."""
    return matches.extract_footer_totals(
        matches.extract_stats_tables(read_match_captures(spark, data_dir))
    )


def keeper_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum goalkeeper stats per team and match capture."""
    return matches.extract_keeper_totals(read_match_captures(spark, data_dir))


def player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate games, shots, assists, passes and xG per player and team, from pages that list players."""
    return matches.aggregate_player_totals(
        matches.extract_player_rows(read_match_captures(spark, data_dir))
    )


def first_usable_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest usable capture and prior failure count for each staged game that was captured."""
    return reports.count_attempts(read_staged_attempts(spark, data_dir))


def new_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's calendar rows that are not stored under the run's competitions and seasons."""
    return calendars.find_new_rows_per_run(
        *read_tables(spark, data_dir, "calendar_rows", "games")
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each run's new games to batches of ten, in feed order."""
    return batches.assign(
        new_games(spark, data_dir).select("row_id", "run_id", "id"),
        ["run_id"],
        ["row_id"],
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each run would insert, so that a run with no new data can exit early."""
    staged, stored_teams = read_tables(spark, data_dir, "calendar_rows", "teams")
    return calendars.compute_run_counts(
        staged, materialize(new_games(spark, data_dir)), stored_teams
    )


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct team id and name in the staged calendar, and whether it is already stored."""
    return teams.get_name_variants(
        *read_tables(spark, data_dir, "calendar_rows", "teams")
    )


def team_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's names with their validity periods, which the insert-only teams table does not track."""
    return teams.build_name_history(read_table(spark, data_dir, "calendar_rows"))
