"""Tests that compare each job's output in the store with a row-by-row reference implementation."""

from collections import Counter
from operator import itemgetter

import pytest

from tests.support.brute_force import (
    MATCH_URL_PREFIX,
    deduplicate_by_id,
    group_rows,
    is_loadable,
    select_fields,
)
from tests.support.compare import assert_matches_sql, assert_rows_equal
from touchline import schemas
from touchline.plans import queries as jobs
from touchline.steps import storing as steps
from touchline.streaming import queries as streaming


def test_incremental_update(spark, folder):
    appended = folder.appends(folder.new_games(folder.requested_calendar()))
    games_by_id = {game["id"]: game for game in appended["games"]}
    expected = [games_by_id[row["game_id"]] | row for row in appended["game_reports"]]
    assert_rows_equal(jobs.incremental_update(spark, folder.path), expected)


def test_second_update_finds_only_pending_games(spark, folder):
    new_games = folder.new_games(folder.requested_calendar())
    counts = {name: len(rows) for name, rows in folder.appends(new_games).items()}
    first_run = {"run_no": 1, "new_games": len(new_games), **counts}
    second_run = {
        "run_no": 2,
        "new_games": len(new_games) - counts["games"],
        **dict.fromkeys(counts, 0),
    }
    assert_rows_equal(steps.update_counts(spark, folder.path), [first_run, second_run])


def test_quarantine_summary(spark, folder):
    requested_seasons = {
        (pair["competition_id"], pair["season"])
        for pair in folder.stated("request_grid")
    }
    calendar = folder.requested_calendar()
    rejects = Counter()
    rejects.update(
        ("requests", row["argument"]) for row in folder.stated("request_rejects")
    )
    for page in folder.schedules:
        rejects.update(
            ("schedule_pages", reason)
            for reason in page.faults
            if tuple(page.season.values()) in requested_seasons
        )
    for row in calendar:
        rejects["schedule_rows", "empty_id"] += [
            row["id"],
            row["home_id"],
            row["away_id"],
        ].count("")
        rejects["schedule_rows", "same_team"] += row["home_id"] == row["away_id"] != ""
    for game in folder.new_games(calendar):
        captures = folder.captures[game["id"]]
        rejects.update(
            ("match_pages", reason)
            for match in captures
            for reason in match.faults(game).values()
        )
        rejects[
            "waiting_games", "rejected" if captures else "pending"
        ] += not folder.usable(game)
    expected = [
        {"table_name": name, "reason": reason, "rejects": count}
        for (name, reason), count in (+rejects).items()
    ]
    assert_rows_equal(jobs.quarantine_summary(spark, folder.path), expected)


def test_weekly_update(spark, folder):
    columns_by_table = {
        "teams": ["name"],
        "games": ["date", "gameweek"],
        "game_reports": ["goals", "possession", "xg"],
    }
    null_row = dict.fromkeys(sum(columns_by_table.values(), []))
    expected = [
        null_row
        | {"table_name": name}
        | select_fields(row, "id", *columns_by_table[name])
        for name, rows in folder.appends(
            folder.new_games(folder.weekly_calendar())
        ).items()
        for row in rows
    ]
    assert_rows_equal(jobs.weekly_update(spark, folder.path), expected)


def expected_backfill_plan(dataset):
    games = sorted(
        dataset.new_games(dataset.calendar()),
        key=itemgetter("competition_id", "season", "page_id", "pos"),
    )
    for index, game in enumerate(games):
        home, away = dataset.reports([game]) or ({}, {})
        status = (
            "loaded"
            if home
            else "rejected" if dataset.captures[game["id"]] else "pending"
        )
        stats = {"home_goals": home.get("goals"), "away_goals": away.get("goals")}
        stats |= {"home_xg": home.get("xg"), "away_xg": away.get("xg")}
        yield select_fields(game, *schemas.GAMES_SCHEMA.names) | {
            "batch_no": index // 10 + 1,
            "status": status,
        } | stats


def test_season_backfill(spark, folder):
    assert_rows_equal(
        jobs.season_backfill(spark, folder.path), expected_backfill_plan(folder)
    )


def test_backfill_progress(spark, folder):
    expected = [
        {
            "batch_no": batch_no,
            "loaded": 0,
            "rejected": 0,
            "pending": 0,
            **Counter(game["status"] for game in games),
        }
        for batch_no, games in group_rows(
            expected_backfill_plan(folder), itemgetter("batch_no")
        ).items()
    ]
    assert_rows_equal(steps.backfill_progress(spark, folder.path), expected)


def test_first_load(spark, folder):
    loaded_games = filter(
        folder.usable, deduplicate_by_id(folder.calendar(), "page_id", "pos")
    )
    expected = []
    for games in group_rows(
        loaded_games, itemgetter("competition_id", "season")
    ).values():
        reports, dates = folder.reports(games), [game["date"] for game in games]
        expected.append(
            select_fields(games[0], "competition_id", "season")
            | {
                "games": len(games),
                "reports": 2 * len(games),
                "teams": len({row["team_id"] for row in reports}),
            }
            | {name: sum(row[name] for row in reports) for name in ("goals", "xg")}
            | {"first_date": min(dates), "last_date": max(dates)}
        )
    assert_rows_equal(jobs.first_load(spark, folder.path), expected)


def test_update_preflight(spark, folder):
    latest_pages = {page.url: page for page in folder.schedules if not page.faults}
    grids_by_request = group_rows(
        folder.stated("request_grid"), itemgetter("request_id")
    )

    def get_outcome(grid):
        if not grid:
            return "invalid_request", None
        if any(pair["url"] not in latest_pages for pair in grid):
            return "bad_schedule", None
        rows = [
            row
            for pair in grid
            for row in latest_pages[pair["url"]].calendar(pair["max_gameweek"])
        ]
        new_rows = [row for row in rows if row["id"] not in folder.ids("games")]
        all_valid = all(is_loadable(row) and folder.usable(row) for row in new_rows)
        return ("ok" if all_valid else "bad_game") if new_rows else "nothing_new", len(
            {row["id"] for row in new_rows}
        )

    expected = [
        select_fields(request, "request_id")
        | dict(
            zip(
                ("outcome", "new_games"),
                get_outcome(grids_by_request[request["request_id"]]),
            )
        )
        for request in folder.table("load_requests")
    ]
    assert_rows_equal(jobs.update_preflight(spark, folder.path), expected)


def test_pending_fetches(spark, folder):
    valid_schedule_urls = {page.url for page in folder.schedules if not page.faults}
    new_games = [
        game for game in folder.staged_games if game["id"] not in folder.ids("games")
    ]
    pending_urls = {
        "schedule": {pair["url"] for pair in folder.stated("request_grid")}
        - valid_schedule_urls,
        "match": {
            MATCH_URL_PREFIX + game["id"]
            for game in new_games
            if not folder.usable(game)
        },
    }
    expected = []
    for kind, urls in pending_urls.items():
        captures = group_rows(folder.table(f"{kind}_pages"), itemgetter("url"))
        for url in urls:
            last_fetched_at = max(
                (page["fetched_at"] for page in captures[url]), default=None
            )
            expected.append(
                {
                    "url": url,
                    "kind": kind,
                    "failed_captures": len(captures[url]),
                    "last_fetched_at": last_fetched_at,
                }
            )
    assert_rows_equal(jobs.pending_fetches(spark, folder.path), expected)


def test_staged_appends(spark, folder):
    assert_rows_equal(
        steps.append_games(spark, folder.path), folder.staged_appends()["games"]
    )
    assert_rows_equal(
        steps.append_game_reports(spark, folder.path),
        folder.staged_appends()["game_reports"],
    )


def test_repair_missing_reports(spark, folder):
    expected = [
        row
        for row in folder.reports(folder.staged_games)
        if row["game_id"] in folder.ids("games")
        and row["id"] not in folder.ids("game_reports")
    ]
    assert_rows_equal(jobs.repair_missing_reports(spark, folder.path), expected)


def test_upsert_revised_reports(spark, folder):
    stored_by_id = group_rows(folder.table("game_reports"), itemgetter("id"))
    expected = []
    for row in folder.reports(folder.staged_games, nth=-1):
        versions = stored_by_id[row["id"]]
        changed_count = sum(
            any(old[name] != pytest.approx(row[name], abs=1e-9) for old in versions)
            for name in row
        )
        action = (
            "inserted" if not versions else "updated" if changed_count else "unchanged"
        )
        expected.append(row | {"action": action, "changed_columns": changed_count})
    assert_rows_equal(jobs.upsert_revised_reports(spark, folder.path), expected)


def expected_streamed_games(dataset, calendar):
    return [
        select_fields(game, *schemas.GAMES_SCHEMA.names)
        | {
            "schedule_page_id": game["page_id"],
            "match_page_id": dataset.usable(game)[0].page_id,
        }
        | {
            "reports_added": sum(
                row["id"] not in dataset.ids("game_reports")
                for row in dataset.reports([game])
            )
        }
        for game in filter(dataset.usable, dataset.new_games(calendar))
    ]


def test_stream_page_ingest(spark, folder):
    assert_rows_equal(
        streaming.stream_page_ingest(spark, folder.path),
        expected_streamed_games(folder, folder.calendar()),
    )


def test_stream_weekly_ingest(spark, folder):
    assert_rows_equal(
        streaming.stream_weekly_ingest(spark, folder.path),
        expected_streamed_games(folder, folder.weekly_calendar()),
    )


def test_archive_contains_each_capture_exactly_once(spark, folder):
    assert_matches_sql(
        jobs.archive_pages(spark, folder.path), folder.path, "archive_pages"
    )


def test_retraction_removes_all_rows_of_annulled_games(spark, folder):
    fixtures = [
        fixture
        for page in folder.schedules
        if not page.faults
        for fixture in reversed(page.fixtures)
    ]
    notes = {fixture["id"]: fixture["note"] for fixture in fixtures if fixture["id"]}
    stored_counts = {
        "games": Counter(row["id"] for row in folder.table("games")),
        "reports": Counter(row["game_id"] for row in folder.table("game_reports")),
    }
    expected = [
        {"game_id": game_id, "note": notes.get(game_id)}
        | {
            f"{name}_kept": 0 if notes.get(game_id) else counts[game_id]
            for name, counts in stored_counts.items()
        }
        | {
            f"{name}_removed": counts[game_id] if notes.get(game_id) else 0
            for name, counts in stored_counts.items()
        }
        for game_id in stored_counts["games"] | stored_counts["reports"]
    ]
    assert_rows_equal(jobs.retract_struck_games(spark, folder.path), expected)
