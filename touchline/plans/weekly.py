"""The weekly job, split into four steps that a scheduler can run and retry independently.

Steps share results through intermediate tables alongside the store, never through memory.
"""

import logging
from dataclasses import dataclass

from pyspark.sql.types import StructType

from touchline import schemas, settings
from touchline.operators import schedules
from touchline.operators.requests import Scope
from touchline.plans import loading
from touchline.runtime import run_concurrently, materialize
from touchline.schemas import INTEGER, struct
from touchline.sources.store import Store
from touchline.sources.tables import VersionedTable, read_table

log = logging.getLogger(__name__)

# The competitions, seasons and gameweeks that the weekly job keeps up to date.
WEEKLY_SCOPE = Scope(competition_ids=(9,), seasons=("2023-2024",), max_gameweek=21)

FIXTURE_SCHEMA = StructType([*struct(page_id=INTEGER, pos=INTEGER), *schemas.CALENDAR])
STEPS = ("read_fixtures", "find_new_games", "store_teams", "store_games")


@dataclass(frozen=True)
class WeeklyJob:
    """Loads ``scope`` from the pages in ``data_dir`` into ``store``."""

    store: Store
    data_dir: str
    scope: Scope = WEEKLY_SCOPE

    @property
    def fixtures(self) -> VersionedTable:
        """Output table of ``read_fixtures``."""
        return self.store.view("weekly_fixtures", FIXTURE_SCHEMA)

    @property
    def new_games(self) -> VersionedTable:
        """Output table of ``find_new_games``."""
        return self.store.view("weekly_new_games", FIXTURE_SCHEMA)

    def read_fixtures(self) -> None:
        """Write the calendar of completed games, and quarantine invalid schedule pages."""
        schedule_pages = read_table(self.store.spark, self.data_dir, "schedule_pages")
        checked_captures = materialize(
            schedules.check(schedules.captures(schedule_pages, self.scope))
        )
        run_concurrently(
            self.store.spark,
            lambda: self.fixtures.replace(
                schedules.calendar(checked_captures, self.scope.max_gameweek)
            ),
            lambda: loading.quarantine_schedules(self.store, checked_captures),
        )

    def find_new_games(self) -> None:
        """Write the fixtures that are not yet stored, and quarantine those that cannot be loaded."""
        fixtures = self.fixtures.read()
        run_concurrently(
            self.store.spark,
            lambda: self.new_games.replace(
                loading.unstored_games(self.store, fixtures)
            ),
            lambda: loading.quarantine_rows(self.store, fixtures),
        )

    def store_teams(self) -> int:
        """Append the new games' teams that are not yet stored, and return the number appended."""
        return loading.append_in_order(
            self.store, {"teams": loading.extract_teams(self.new_games.read())}
        )["teams"]

    def store_games(self, with_teams: bool = True) -> int:
        """Append the new games with their reports, and return the number of games appended.

        Teams are rechecked by default, so that no game is stored without its teams if the steps run out of order.
        """
        match_pages = read_table(self.store.spark, self.data_dir, "match_pages")
        return loading.load_games(
            self.store,
            self.store.games.unseen(self.new_games.read()),
            match_pages,
            with_teams,
        ).games

    def run(self) -> int:
        """Run all steps and return the number of games inserted."""
        self.read_fixtures()
        self.find_new_games()
        self.store_teams()
        num_inserted = self.store_games(with_teams=False)
        log.info("The weekly job inserted %d games", num_inserted)
        return num_inserted


def main() -> int:
    """Run the weekly job on the directories set in the Spark config. Takes no arguments, so schedulers can call it."""
    spark = settings.build_session()
    data_dir = spark.conf.get(settings.DATA_DIR_CONF)
    return WeeklyJob(
        Store.at(spark, spark.conf.get(settings.STORE_DIR_CONF, data_dir)), data_dir
    ).run()
