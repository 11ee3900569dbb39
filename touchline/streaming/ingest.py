"""Streaming ingestion of schedule and match pages, which may arrive in either order.

Each page is parsed once, on arrival. A game without a usable match page, or a match page without
its game, is buffered in a table until its counterpart arrives. Each stream must arrive in ``page_id``
order for the result to match a batch load.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from touchline.operators import calendars, matches, reports, schedules
from touchline.operators.keys import semi_join, unseen
from touchline.operators.requests import Scope
from touchline.plans import loading
from touchline.runtime import materialize
from touchline.schemas import INTEGER, TEXT, struct
from touchline.sources.store import Store
from touchline.sources.tables import AppendOnlyTable
from touchline.streaming import feeds, sinks

GAME_LINEAGE_SCHEMA = struct(id=TEXT, schedule_page_id=INTEGER, match_page_id=INTEGER)


@dataclass(frozen=True)
class PageIngest:
    """Loads ``scope`` into ``store`` from two page streams. ``folder`` holds the checkpoint and buffered rows."""

    store: Store
    folder: str
    scope: Scope = Scope()

    @property
    def sources(self) -> AppendOnlyTable:
        """Lineage table mapping each loaded game to its source captures."""
        return AppendOnlyTable(
            self.store.spark, f"{self.folder}/sources", GAME_LINEAGE_SCHEMA
        )

    def start(
        self,
        schedule_pages_df: DataFrame,
        match_pages_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the ingestion query, resuming from the checkpoint if one exists."""
        parsed_df = parse_pages(schedule_pages_df, match_pages_df, self.scope)
        return sinks.start_foreach_batch_query(
            parsed_df, self.load, f"{self.folder}/progress", trigger_interval
        )

    def load(self, batch_df: DataFrame) -> None:
        """Load one micro-batch from ``parse_pages``. Idempotent, including when retried after a partial failure."""
        store, spark = self.store, self.store.spark
        checked_schedules_df, sheets_df = feeds.split_merged_batch(
            materialize(batch_df)
        )
        calendar_df = schedules.calendar(checked_schedules_df, self.scope.max_gameweek)
        games_buffer = AppendOnlyTable(
            spark, f"{self.folder}/new_games", calendar_df.schema
        )
        sheets_buffer = AppendOnlyTable(
            spark, f"{self.folder}/early_sheets", sheets_df.schema, key=("page_id",)
        )

        batch_ids_df = (
            calendar_df.select("id").union(sheets_df.select("game_id")).distinct()
        )
        new_ids_df = materialize(store.games.unseen(batch_ids_df))
        listings_df = semi_join(
            calendar_df.unionByName(games_buffer.around(new_ids_df)), new_ids_df
        )
        pending_games_df = materialize(
            calendars.get_first_listings(listings_df, loading.PAGE_ORDER)
        )
        available_sheets_df = sheets_df.unionByName(
            sheets_buffer.around(pending_games_df.selectExpr("id AS game_id"))
        )
        attempts_df = materialize(
            reports.join_attempts(pending_games_df, available_sheets_df)
        )
        lineage_df = reports.get_first_usable_attempts(attempts_df).selectExpr(
            "game_id AS id",
            "game.page_id AS schedule_page_id",
            "page_id AS match_page_id",
        )
        unmatched_sheets_df = semi_join(
            sheets_df.withColumn("id", col("game_id")),
            unseen(new_ids_df, pending_games_df),
        )
        loading.append_in_order(
            store,
            {
                "teams": loading.extract_teams(pending_games_df),
                **loading.build_game_and_report_rows(attempts_df),
            },
            lambda: self.sources.append_new(lineage_df),
            lambda: games_buffer.append_new(pending_games_df),
            lambda: sheets_buffer.append_new(unmatched_sheets_df),
            lambda: loading.quarantine_schedules(store, checked_schedules_df),
            lambda: loading.quarantine_rows(store, calendar_df),
            # Deduplicate because on a retry, a sheet can be in both the micro-batch and the buffer.
            lambda: loading.quarantine_attempts(
                store, attempts_df.dropDuplicates(["page_id"])
            ),
            unseen=["games"],
        )


def parse_pages(
    schedule_pages_df: DataFrame, match_pages_df: DataFrame, scope: Scope = Scope()
) -> DataFrame:
    """Return one row per page with either a checked ``schedule`` or a match ``sheet``. The other column is null."""
    checked_schedules_df = schedules.check(schedules.captures(schedule_pages_df, scope))
    return feeds.merged(
        schedule=checked_schedules_df,
        sheet=reports.read_sheets(matches.captures(match_pages_df)),
    )
