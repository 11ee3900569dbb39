"""Steps shared by all load jobs.

A game counts as loaded once it is in ``games``, so that table is written last. Every append is idempotent:
it skips rows already in its target table. A load interrupted at any point is therefore completed by the next run.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from touchline.operators import calendars, matches, players, reports, schedules, teams
from touchline.runtime import run_concurrently, materialize, materialize_and_count
from touchline.sources.store import Store

log = logging.getLogger(__name__)

PAGE_ORDER = ("page_id", "pos")

# Called after each append with the table name and the number of rows added.
AppendListener = Callable[[str, int], None]
Result = TypeVar("Result")


def log_append(table: str, rows: int) -> None:
    """Log the number of rows appended to a table. This is the default ``AppendListener``."""
    log.info("Appended %d rows to %s", rows, table)


@dataclass(frozen=True)
class LoadCounts:
    """Number of new games found by a load, and of rows appended to each table."""

    new_games: int = 0
    teams: int = 0
    game_reports: int = 0
    games: int = 0

    @property
    def waiting(self) -> int:
        """Number of new games that have no usable match page yet."""
        return self.new_games - self.games


def quarantine_schedules(store: Store, checked_captures: DataFrame) -> None:
    """Quarantine the captures that failed ``schedules.check``."""
    store.quarantine("schedule_pages").append_new(schedules.rejects(checked_captures))


def quarantine_rows(store: Store, calendar: DataFrame) -> None:
    """Quarantine the rows of ``schedules.calendar`` that cannot be loaded."""
    store.quarantine("schedule_rows").append_new(
        calendars.find_row_errors(calendar, PAGE_ORDER)
    )


def quarantine_attempts(store: Store, attempts: DataFrame) -> None:
    """Quarantine unusable match captures."""
    store.quarantine("match_pages").append_new(reports.rejects(attempts))


def unstored_games(store: Store, calendar: DataFrame) -> DataFrame:
    """Return the first loadable calendar row for each game that is not yet stored."""
    return store.games.unseen(calendars.get_first_listings(calendar, PAGE_ORDER))


def process_new_games(
    store: Store,
    checked_captures: DataFrame,
    max_gameweek: int | Column,
    handler: Callable[[DataFrame], Result],
) -> Result:
    """Pass new games to ``handler`` while quarantining invalid captures and rows. Captures are parsed only once."""
    checked_captures = materialize(checked_captures)
    calendar = schedules.calendar(checked_captures, max_gameweek)
    result, *_ = run_concurrently(
        store.spark,
        lambda: handler(unstored_games(store, calendar)),
        lambda: quarantine_schedules(store, checked_captures),
        lambda: quarantine_rows(store, calendar),
    )
    return result


def extract_teams(games: DataFrame) -> DataFrame:
    """Return the deduplicated teams in ``games``, in the schema of the teams table."""
    return teams.deduplicate_teams(teams.stack_teams(games))


def build_game_and_report_rows(attempts: DataFrame) -> dict[str, DataFrame]:
    """Return the game and report rows for games with a usable attempt, keyed by table name."""
    usable_attempts = reports.get_first_usable_attempts(attempts)
    return {
        "game_reports": reports.build_team_reports(usable_attempts),
        "games": usable_attempts.select("game.*"),
    }


def append_in_order(
    store: Store,
    rows: Mapping[str, DataFrame],
    *pre_actions: Callable[[], object],
    unseen: Collection[str] = (),
    listener: AppendListener = log_append,
) -> dict[str, int]:
    """Append the new ``rows`` to each named table, in the store's table order, and return the row counts.

    Each table's new rows are computed concurrently with ``pre_actions``, which finish before any append. Rows for
    the tables named in ``unseen`` are already known to be new, so those tables are not scanned again.
    """
    tables = {name: table for name, table in store.tables().items() if name in rows}
    prepare_tasks = (
        partial(table.prepare_unseen if name in unseen else table.prepare, rows[name])
        for name, table in tables.items()
    )
    counts = {}
    for name, append in zip(
        tables, run_concurrently(store.spark, *prepare_tasks, *pre_actions)
    ):
        counts[name] = append()
        listener(name, counts[name])
    return counts


def load_games(
    store: Store,
    new_games: DataFrame,
    match_pages: DataFrame,
    with_teams: bool = True,
    listener: AppendListener = log_append,
) -> LoadCounts:
    """Load the ``new_games`` that have a usable match page and leave the rest pending. None may be stored already."""
    new_games, num_new = materialize_and_count(new_games)
    if not num_new:
        log.info("No new games")
        return LoadCounts()
    observation = Observation()
    usable_count = count_if(reports.is_usable()).alias("usable")
    attempts = materialize(
        reports.read_attempts(new_games, match_pages).observe(observation, usable_count)
    )
    append_counts = append_in_order(
        store,
        build_game_and_report_rows(attempts)
        | ({"teams": extract_teams(new_games)} if with_teams else {}),
        lambda: quarantine_attempts(store, attempts),
        lambda: store.quarantine("waiting_games").append_new(
            reports.waiting(new_games, attempts)
        ),
        # If every new game is pending, there are no reports to deduplicate, so skip scanning the stored ones.
        unseen=["games"] if observation.get["usable"] else ["games", "game_reports"],
        listener=listener,
    )
    counts = LoadCounts(num_new, **append_counts)
    log.info(
        "%d new games: %d stored, %d waiting; %d new teams",
        num_new,
        counts.games,
        counts.waiting,
        counts.teams,
    )
    return counts


def load_players(store: Store, match_pages: DataFrame) -> int:
    """Append the player reports that are not yet stored, and return the number appended."""
    return store.player_reports.append_new(
        players.player_reports(matches.captures(match_pages))
    )


def waiting_games(store: Store) -> DataFrame:
    """Return the games skipped by earlier loads that are still not stored, each with its latest ``reason``."""
    skipped_games = store.quarantine("waiting_games").read()
    # A game only ever moves from pending to rejected, so the max reason is the latest.
    return store.games.unseen(
        skipped_games.groupBy("id").agg(F.max("reason").alias("reason"))
    )
