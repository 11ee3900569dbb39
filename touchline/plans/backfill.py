"""Resumable backfill that loads many seasons in numbered batches.

The schedules are read once to build a plan that assigns each new game to a batch. Each commit then reads only the
match pages for its own batches, so an interruption loses at most one commit's work.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, expr, when
from pyspark.sql.types import StructType

from touchline import schemas
from touchline.operators import batches, reports, schedules
from touchline.operators.keys import with_presence
from touchline.operators.ordering import with_row_number
from touchline.operators.requests import DEFAULT_MAX_GAMEWEEK, Scope
from touchline.plans import loading
from touchline.runtime import run_concurrently, materialize
from touchline.schemas import DECIMAL, INTEGER, SEASON_KEY, TEXT, struct
from touchline.sources.store import Store
from touchline.sources.tables import AppendOnlyTable, VersionedTable

log = logging.getLogger(__name__)

NUM_COMMITS = 10
LOADING_ORDER = [*SEASON_KEY, *loading.PAGE_ORDER]
STATUSES = ("loaded", "rejected", "pending")
PLAN_SCHEMA = StructType([*schemas.CALENDAR, *struct(batch_no=INTEGER)])
OUTCOME_SCHEMA = StructType(
    [
        *schemas.GAMES_SCHEMA,
        *struct(batch_no=INTEGER, status=TEXT),
        *struct(
            home_goals=INTEGER, away_goals=INTEGER, home_xg=DECIMAL, away_xg=DECIMAL
        ),
    ]
)


@dataclass(frozen=True)
class Progress:
    """Committed and total batch counts for a backfill."""

    committed: int
    batches: int

    @property
    def finished(self) -> bool:
        return self.committed == self.batches


@dataclass(frozen=True)
class Backfill:
    """A backfill of ``store``. ``folder`` holds its plan and progress, and must be unique to this backfill."""

    store: Store
    folder: str

    @property
    def plan(self) -> VersionedTable:
        """Table of new games and their batch numbers. Each file holds a contiguous range of batches."""
        return VersionedTable(self.store.spark, f"{self.folder}/plan", PLAN_SCHEMA)

    @property
    def outcomes(self) -> AppendOnlyTable:
        """Table of the games in committed batches, with their status and, for loaded games, goals and xg."""
        return AppendOnlyTable(
            self.store.spark, f"{self.folder}/outcomes", OUTCOME_SCHEMA
        )

    def progress(self) -> DataFrame:
        """Return one row per committed batch, with game counts by status."""
        status_counts = (
            count_if(col("status") == status).alias(status) for status in STATUSES
        )
        return self.outcomes.read().groupBy("batch_no").agg(*status_counts)

    def run(
        self,
        schedule_pages: DataFrame,
        match_pages: DataFrame,
        competition_ids: Sequence[int] | None = None,
        seasons: Sequence[str] | None = None,
        max_gameweek: int | None = None,
        commits: int = NUM_COMMITS,
        stop_after: int | None = None,
    ) -> Progress:
        """Start or resume the backfill. Without filters, all captures are loaded; seasons may use any format.

        The batches are split across at most ``commits`` commits, of which this call runs at most
        ``stop_after``.
        """
        if not self.plan.exists():
            gameweek_cap = (
                DEFAULT_MAX_GAMEWEEK if max_gameweek is None else max_gameweek
            )
            checked_captures = schedules.check(
                schedules.captures(schedule_pages, Scope(competition_ids, seasons))
            )
            self.plan.replace(
                loading.process_new_games(
                    self.store, checked_captures, gameweek_cap, _assign_batches
                )
            )
        plan = self.plan.read()
        game_progress = with_presence(
            plan.select("id", "batch_no"), self.outcomes.read().select("id"), "done"
        )
        total_batches, committed_batches = game_progress.selectExpr(
            "nvl(max(batch_no), 0)",
            "coalesce(min(batch_no - 1) FILTER (WHERE NOT done), max(batch_no), 0)",
        ).first()
        batches_per_commit = max(math.ceil(total_batches / commits), 1)
        for offset in range(committed_batches, total_batches, batches_per_commit)[
            :stop_after
        ]:
            committed_batches = min(offset + batches_per_commit, total_batches)
            self._commit(plan, match_pages, offset + 1, committed_batches)
            log.info(
                "Committed batches %d to %d of %d",
                offset + 1,
                committed_batches,
                total_batches,
            )
        return Progress(committed_batches, total_batches)

    def _commit(
        self, plan: DataFrame, match_pages: DataFrame, first_batch: int, last_batch: int
    ) -> None:
        games = plan.where(col("batch_no").between(first_batch, last_batch))
        attempts = materialize(reports.read_attempts(games, match_pages))
        rows_by_table = loading.build_game_and_report_rows(attempts)
        if first_batch == 1:
            # Resolve team names over the whole plan so that they don't depend on commit boundaries.
            rows_by_table["teams"] = loading.extract_teams(plan)
        write_quarantine = partial(loading.quarantine_attempts, self.store, attempts)
        _, record_outcomes = run_concurrently(
            self.store.spark,
            lambda: loading.append_in_order(
                self.store, rows_by_table, write_quarantine
            ),
            lambda: self.outcomes.prepare(_compute_outcomes(games, attempts)),
        )
        record_outcomes()


def _assign_batches(new_games: DataFrame) -> DataFrame:
    """Assign batch numbers. Row numbering range-partitions the data, so sorting within partitions is enough."""
    numbered_games = with_row_number(new_games, [], LOADING_ORDER, "place")
    return numbered_games.withColumn(
        "batch_no", batches.batch_number("place")
    ).sortWithinPartitions("batch_no")


def _compute_outcomes(games: DataFrame, attempts: DataFrame) -> DataFrame:
    stat_aggs = (
        expr(
            f"min_by({stat}, page_id) FILTER (WHERE usable AND location = '{side}') AS {side}_{stat}"
        )
        for stat in ("goals", "xg")
        for side in ("home", "away")
    )
    team_reports = reports.build_team_reports(
        attempts.withColumn("usable", reports.is_usable()), "page_id", "usable"
    )
    status = when(bool_or("usable"), "loaded").otherwise("rejected").alias("status")
    attempted_games = team_reports.groupBy(col("game_id").alias("id")).agg(
        status, *stat_aggs
    )
    return games.join(attempted_games, "id", "left").fillna("pending", "status")
