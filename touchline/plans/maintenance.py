"""Maintenance jobs for the missing rows, duplicates and stale values that an append-only store accumulates."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from touchline import schemas
from touchline.functions import addresses
from touchline.operators import calendars, merging, reports, schedules
from touchline.operators.keys import look_up, bloom_prefilter, semi_join, unseen
from touchline.plans import loading
from touchline.runtime import run_concurrently, materialize, written
from touchline.schemas import TEXT, struct
from touchline.sources.store import Store
from touchline.sources.tables import VersionedTable

# Team conflicts resolve to the smallest name. Games and reports have no tiebreaker to identify the correct version.
TIEBREAK_COLUMNS = {"teams": "name"}
GAME_ID_COLUMNS = {"games": "id", "game_reports": "game_id"}


def missing_reports_table(store: Store) -> VersionedTable:
    """Return the table of stored games and sides (home or away) that had no report after the last repair."""
    return store.view("missing_reports", struct(game_id=TEXT, location=TEXT))


def repair_reports(store: Store, staged_rows: DataFrame, match_pages: DataFrame) -> int:
    """Append the missing reports of stored games, and return the number appended.

    Updates only look for new games, so they never detect these gaps. Only the pages of games with a
    missing report are read.
    """
    listings = calendars.get_first_listings(
        reports.prefilter_captured_games(staged_rows, match_pages)
    )
    report_ids = array(
        *(
            addresses.report_id(col("id"), col(team_col))
            for team_col in ("home_id", "away_id")
        )
    )
    expected_reports = listings.select(
        F.struct(*calendars.ID_COLUMNS).alias("game"), explode(report_ids).alias("id")
    )
    incomplete_games = materialize(
        semi_join(
            store.game_reports.unseen(expected_reports).select("game.*").distinct(),
            store.games.read(),
        )
    )
    attempts = materialize(reports.read_attempts(incomplete_games, match_pages))
    append_counts = loading.append_in_order(
        store,
        {
            "game_reports": reports.build_team_reports(
                reports.get_first_usable_attempts(attempts)
            )
        },
        lambda: loading.quarantine_attempts(store, attempts),
    )
    game_sides = store.games.read().selectExpr(
        "id AS game_id", "explode(array('home', 'away')) AS location"
    )
    missing_reports_table(store).replace(
        unseen(game_sides, store.game_reports.read(), game_sides.columns).distinct()
    )
    return append_counts["game_reports"]


@dataclass(frozen=True)
class Compaction:
    """Row counts from compacting one table. The last three counts sum to ``rows_before``."""

    table_name: str
    rows_before: int
    repeats_dropped: int
    rows_set_aside: int
    rows_after: int


def compact(source: Store, target: Store) -> list[Compaction]:
    """Rewrite ``source`` into the new store ``target``, deduplicated by id.

    Conflicting rows go to the target's quarantine. ``source`` is never modified, so readers can switch over
    once this returns. If interrupted, call it again.
    """
    if source.root == target.root or target.origin:
        raise ValueError("Compaction needs a new store as its target.")
    return run_concurrently(
        source.spark,
        *(partial(_compact_table, source, target, name) for name in source.tables()),
    )


def _compact_table(source: Store, target: Store, name: str) -> Compaction:
    """Compact one table. Only rows that may share an id are compared; the rest are appended straight from the scan."""
    source_df = source.tables()[name].read()
    target_table = replace(target.tables()[name], resizes_parts=False)
    quarantine_table = target.quarantine(f"conflicting_{name}")
    unique_rows, duplicate_candidates = merging.split_duplicate_candidates(source_df)
    counts_by_id = (
        merging.versions(duplicate_candidates)
        .groupBy("id")
        .agg(count("*").alias("versions"), F.sum("copies").alias("copies"))
    )
    duplicate_counts = materialize(counts_by_id.where("copies > 1"))
    # Writing the ids gives Spark accurate size statistics, so it shuffles by id only if there are many conflicts.
    conflicting_ids = written(duplicate_counts.where("versions > 1").select("id"))
    resolved_rows, conflicting_rows = merging.split_conflicts(
        duplicate_candidates, conflicting_ids, TIEBREAK_COLUMNS.get(name)
    )
    rows_before, duplicates_dropped, *_ = run_concurrently(
        source.spark,
        source_df.count,
        lambda: duplicate_counts.selectExpr("sum(copies - versions)").first()[0] or 0,
        lambda: target_table.append_new(unique_rows.unionByName(resolved_rows)),
        lambda: quarantine_table.append_new(conflicting_rows),
    )
    return Compaction(
        name,
        rows_before,
        duplicates_dropped,
        quarantine_table.read().count(),
        target_table.read().count(),
    )


def publish_current_games(store: Store, staged_rows: DataFrame) -> VersionedTable:
    """Publish the stored games, upserted with the calendar's latest dates, gameweeks and seasons.

    The result is a separate table, because a game inserted into ``games`` without its reports would never get them.
    """
    corrections = calendars.get_latest_listings(staged_rows).select(
        *schemas.GAMES_SCHEMA.names
    )
    return _publish(
        store,
        "current_games",
        merging.upsert(store.games.read().distinct(), materialize(corrections)),
    )


def publish_current_reports(
    store: Store, staged_rows: DataFrame, match_pages: DataFrame
) -> VersionedTable:
    """Publish the stored reports, upserted with the stats from each game's latest usable capture."""
    revised_reports = reports.build_team_reports(
        reports.get_latest_usable_attempts(
            reports.read_attempts_for_staged(staged_rows, match_pages)
        )
    )
    return _publish(
        store,
        "current_game_reports",
        merging.upsert(store.game_reports.read(), materialize(revised_reports)),
    )


def retract_annulled_games(
    store: Store, schedule_pages: DataFrame
) -> list[VersionedTable]:
    """Publish the games and reports, excluding games that the site has since annulled or flagged with another note.

    The results are separate tables, because a game deleted from ``games`` would be loaded again. Removed rows,
    including duplicates, are first quarantined with their note.
    """
    annulled_games = written(
        schedules.struck_games(
            schedules.check_with_fixtures(schedules.captures(schedule_pages))
        )
    )

    def retract_from_table(name: str, join_key: str) -> VersionedTable:
        df = store.tables()[name].read()
        notes = annulled_games.withColumnRenamed("id", join_key)
        store.quarantine(f"struck_{name}").append_new(
            look_up(bloom_prefilter(df, notes, [join_key]), notes, [join_key], "inner")
        )
        return _publish(store, f"standing_{name}", unseen(df, notes, [join_key]))

    return run_concurrently(
        store.spark,
        *(
            partial(retract_from_table, *name_and_key)
            for name_and_key in GAME_ID_COLUMNS.items()
        ),
    )


def _publish(store: Store, name: str, df: DataFrame) -> VersionedTable:
    view = store.view(name, df.schema)
    view.replace(df)
    return view
