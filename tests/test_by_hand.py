"""Tests on small synthetic leagues with hand-calculated expected results."""

import datetime
import math
from functools import partial

import pytest

from tests.support.builders import (
    SEASON,
    START_TIME,
    build_report_pair,
    fixture,
    game,
    build_header_row,
    create_pages_df,
    pages,
    build_report,
    build_schedule_page,
    build_staged_row,
    write_dataset,
)
from tests.support.compare import collect_dicts, collect_sorted_tuples
from touchline import settings
from touchline.analytics import queries as analytics
from touchline.operators import listings, schedules
from touchline.operators import queries as operators
from touchline.quality import queries as quality


def date_from_offset(days: int) -> datetime.date:
    return START_TIME.date() + datetime.timedelta(days=days)


@pytest.fixture(scope="module")
def league(tmp_path_factory) -> str:
    """Write a dataset with four valid games, the second of them postponed, and two invalid games."""
    results = [
        ("1", 0, 1, "a", "b", 2, 0),
        ("2", 30, 2, "b", "c", 1, 1),
        ("3", 14, 3, "c", "a", 0, 1),
    ]
    results += [("4", 21, 4, "b", "a", 3, 0), ("two dates", 5, 1, "a", "c", 9, 0)]
    games = [
        game(game_id, day_offset, gameweek=week)
        for game_id, day_offset, week, *_ in results
    ]
    reports = [
        report
        for game_id, _, _, *rest in results
        for report in build_report_pair(game_id, *rest)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("league"),
        games=[*games, games[0], game("two dates", 6), game("one side")],
        game_reports=[*reports, reports[0], build_report("one side", "a")],
        teams=[
            {"id": "a", "name": "Zebras"},
            {"id": "a", "name": "Athletic"},
            {"id": "b", "name": "Borough"},
        ],
    )


def test_match_results(spark, league):
    columns = (
        "id",
        "date",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
        "result",
    )
    assert collect_sorted_tuples(analytics.match_results(spark, league), *columns) == [
        ("1", date_from_offset(0), "Athletic", "Borough", 2, 0, "H"),
        ("2", date_from_offset(30), "Borough", None, 1, 1, "D"),
        ("3", date_from_offset(14), None, "Athletic", 0, 1, "A"),
        ("4", date_from_offset(21), "Borough", "Athletic", 3, 0, "H"),
    ]


def test_standings_count_postponed_game_in_original_gameweek(spark, league):
    columns = (
        "gameweek",
        "team_id",
        "played",
        "points",
        "goals_for",
        "goal_difference",
        "place",
    )
    assert collect_sorted_tuples(
        analytics.standings_by_gameweek(spark, league), *columns
    ) == [
        *[(1, "a", 1, 3, 2, 2, 1), (1, "b", 1, 0, 0, -2, 3), (1, "c", 0, 0, 0, 0, 2)],
        *[(2, "a", 1, 3, 2, 2, 1), (2, "b", 2, 1, 1, -2, 3), (2, "c", 1, 1, 1, 0, 2)],
        *[(3, "a", 2, 6, 3, 3, 1), (3, "b", 2, 1, 1, -2, 3), (3, "c", 2, 1, 1, -1, 2)],
        *[(4, "a", 3, 6, 3, 0, 1), (4, "b", 3, 4, 4, 1, 2), (4, "c", 2, 1, 1, -1, 3)],
    ]
    final_standings = collect_sorted_tuples(
        analytics.league_table(spark, league),
        "place",
        "team_id",
        "won",
        "drawn",
        "lost",
        "points",
    )
    assert final_standings == [
        (1, "a", 2, 0, 1, 6),
        (2, "b", 1, 1, 1, 4),
        (3, "c", 0, 1, 1, 1),
    ]


def test_streaks_are_computed_in_date_order(spark, league):
    assert collect_sorted_tuples(analytics.team_streaks(spark, league)) == [
        ("a", "losing", 1, date_from_offset(21), date_from_offset(21), 1),
        ("a", "unbeaten", 2, date_from_offset(0), date_from_offset(14), 0),
        ("a", "winning", 2, date_from_offset(0), date_from_offset(14), 0),
        ("b", "losing", 1, date_from_offset(0), date_from_offset(0), 0),
        ("b", "unbeaten", 2, date_from_offset(21), date_from_offset(30), 2),
        ("b", "winning", 1, date_from_offset(21), date_from_offset(21), 0),
        ("c", "losing", 1, date_from_offset(14), date_from_offset(14), 0),
        ("c", "unbeaten", 1, date_from_offset(30), date_from_offset(30), 1),
        ("c", "winning", 0, None, None, 0),
    ]


def test_new_games_excludes_games_stored_within_run_scope(spark, tmp_path):
    game_ids = ["in place", "crosswise", "elsewhere", "unknown", None, ""]
    staged_rows = [
        build_staged_row(row_id, game_id) for row_id, game_id in enumerate(game_ids)
    ]
    staged_rows += [
        staged_rows[3],
        build_staged_row(6, "unknown", competition_id=11, season="2023"),
    ]
    staged_rows += [build_staged_row(7, "crosswise", run_id=2)]
    stored_games = [
        game("in place", 9),
        game("crosswise", competition_id=11),
        game("elsewhere", competition_id=12),
    ]
    new_games_df = operators.new_games(
        spark, write_dataset(tmp_path, calendar_rows=staged_rows, games=stored_games)
    )
    assert [row_id for (row_id,) in collect_sorted_tuples(new_games_df, "row_id")] == [
        2,
        3,
        4,
        5,
        6,
        7,
    ]


def test_reports_are_reconciled_against_latest_score(spark, tmp_path):
    scores = [
        ("corrected", "2–1"),
        ("corrected", "3-1"),
        ("shoot-out", "(4) 2–1 (3)"),
        ("awarded", "awarded"),
    ]
    staged_rows = [
        build_staged_row(row_id, game_id, score=score)
        for row_id, (game_id, score) in enumerate(scores)
    ]
    reports = [
        report
        for game_id, _ in scores
        for report in build_report_pair(game_id, "a1", "b1")
    ][:-1]
    result_df = quality.score_reconciliation(
        spark, write_dataset(tmp_path, calendar_rows=staged_rows, game_reports=reports)
    )
    assert collect_sorted_tuples(
        result_df, "game_id", "team_id", "score_for", "score_against", "fault"
    ) == [
        ("awarded", "a1", None, None, "unreadable"),
        ("corrected", "a1", 3, 1, "mismatch"),
        ("corrected", "b1", 1, 3, "mismatch"),
    ]


def test_fixture_prices_and_season_outlook_with_one_game_remaining(spark, tmp_path):
    upcoming = fixture("", "b1", "a1", score="", label="Head-to-Head")
    cancelled = fixture("", "a1", "d1", score="", label="", notes="Cancelled")
    draws = fixture("c2", "d1", "a1", score="0–0"), fixture(
        "c3", "d1", "b1", score="1–1"
    )
    stale_page = build_schedule_page(
        upcoming, fixture("", "d1", "b1", score="", label="")
    )
    captures = pages(
        stale_page,
        build_schedule_page(
            fixture(), fixture(score="0–9"), *draws, upcoming, upcoming, cancelled
        ),
    )
    stored_tables = {
        "games": [game("c0", season="2019")],
        "game_reports": build_report_pair("c0", "e1", "f1", 2, 1),
    }
    data_dir = write_dataset(tmp_path, schedule_pages=captures, **stored_tables)

    (price,) = collect_dicts(analytics.price_upcoming_fixtures(spark, data_dir))
    score_probs = {
        (h, a): 2**h / math.factorial(h) / math.factorial(a) / math.e**3
        for h in range(40)
        for a in range(40)
    }
    events = {
        "p_home": lambda h, a: h > a,
        "p_draw": lambda h, a: h == a,
        "p_away": lambda h, a: h < a,
    }
    events |= {"p_over": lambda h, a: h + a >= 3, "p_both": lambda h, a: h and a}
    event_probs = {
        name: sum(p for score, p in score_probs.items() if predicate(*score))
        for name, predicate in events.items()
    }
    fixture_fields = {
        "competition_id": 9,
        "season": SEASON,
        "date": date_from_offset(11),
        "home_id": "b1",
        "away_id": "a1",
    }
    assert price == fixture_fields | {"home_mean": 2, "away_mean": 1} | {
        name: pytest.approx(p) for name, p in event_probs.items()
    }

    p_home = event_probs["p_home"]
    p_draw = event_probs["p_draw"]
    p_away = event_probs["p_away"]
    outlook_df = analytics.season_outlook(spark, data_dir).drop(
        "competition_id", "season"
    )
    loose_approx = partial(pytest.approx, abs=0.02)
    assert collect_sorted_tuples(outlook_df) == [
        (
            "a1",
            2,
            1,
            4,
            pytest.approx(4 + 3 * p_away + p_draw),
            loose_approx(1 - p_home / 2),
            0,
        ),
        (
            "b1",
            2,
            1,
            1,
            pytest.approx(1 + 3 * p_home + p_draw),
            loose_approx(p_home / 2),
            loose_approx(p_away + p_draw / 2),
        ),
        ("d1", 2, 0, 2, 2, 0, loose_approx(p_home + p_draw / 2)),
    ]


def test_schedule_date_format_is_configurable(spark, configure):
    configure(settings.DATE_FORMAT_CONF, "dd/MM/yyyy")
    pages_df = create_pages_df(
        spark,
        *(
            build_schedule_page(fixture(date=date))
            for date in ("12/08/2023", "31/02/2023", "1/2/2023 x")
        ),
    )
    validated_df = schedules.check(schedules.captures(pages_df))
    assert collect_sorted_tuples(schedules.calendar(validated_df), "date") == [
        (date_from_offset(11),)
    ]
    assert collect_sorted_tuples(
        schedules.rejects(validated_df), "page_id", "fault"
    ) == [(2, "bad_value"), (3, "bad_value")]


def test_listing_flag_column_is_configurable(spark):
    rows_html = "<tr><td>a<td>1<td>elite<tr><td>b<td>2<td>open<tr><td>c<td>x<td>elite"
    listing_page = (
        "",
        f"<table><thead>{build_header_row(['IP Address', 'Port', 'Kind'])}</thead>{rows_html}",
    )
    hosts_df = listings.extract_flagged_hosts(
        create_pages_df(spark, listing_page), flag="Kind", value="elite"
    )
    assert collect_sorted_tuples(hosts_df) == [(1, 0, 0, "a", 1), (1, 1, 2, "c", None)]
