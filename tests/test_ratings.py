"""Test ratings against reference calculations that apply their definitions game by game."""

from collections import Counter, defaultdict
from operator import itemgetter
from statistics import fmean

import pytest

from tests.support.brute_force import InMemoryDataset, group_rows
from tests.support.builders import build_report_pair, game, write_dataset
from tests.support.compare import assert_rows_equal, collect_dicts
from touchline import settings
from touchline.analytics import elo, queries
from touchline.operators.buckets import solve_in_buckets


def compute_expected_ratings(folder: InMemoryDataset) -> list[dict]:
    teams = defaultdict(lambda: {"games": 0, "rating": 1500.0, "peak_rating": 1500.0})
    for date, games in sorted(
        group_rows(folder.stated("match_results"), itemgetter("date")).items()
    ):
        rating_deltas = Counter()
        for game in games:
            home = teams[game["home_id"]]
            away = teams[game["away_id"]]
            expected_score = 1 / (1 + 10 ** ((away["rating"] - home["rating"]) / 400))
            home_delta = 20 * (
                {"H": 1, "D": 0.5, "A": 0}[game["result"]] - expected_score
            )
            rating_deltas.update(
                {game["home_id"]: home_delta, game["away_id"]: -home_delta}
            )
            home["games"] += 1
            away["games"] += 1
        for team_id, delta in rating_deltas.items():
            team = teams[team_id]
            team["rating"] += delta
            team |= {
                "peak_rating": max(team["peak_rating"], team["rating"]),
                "last_date": date,
            }
    return [{"team_id": key, **team} for key, team in teams.items()]


def test_elo_ratings(spark, folder):
    assert_rows_equal(
        queries.elo_ratings(spark, folder.path), compute_expected_ratings(folder)
    )


def test_elo_processes_leagues_linked_by_cup_games_in_parallel(
    spark, tmp_path, configure, monkeypatch
):
    league_games = [
        (day, f"{n}-{day % 3}", f"{n}-{(day + 1) % 3}")
        for n in range(12)
        for day in range(22)
    ]
    cup_games = [(2 * league, f"{league}-0", f"{league + 1}-0") for league in range(11)]
    games, reports = [], []
    for i, (day, home, away) in enumerate(league_games + cup_games):
        games.append(game(str(i), day))
        reports += build_report_pair(str(i), home, away, i % 4, i % 3)
    folder = InMemoryDataset(write_dataset(tmp_path, games=games, game_reports=reports))
    group_counts = []

    def spy_solve_in_buckets(df, row_count, group_key, *args):
        group_counts.append(df.select(group_key).distinct().count())
        return solve_in_buckets(df, row_count, group_key, *args)

    configure(settings.MAX_GROUP_ROWS_CONF, 20)
    monkeypatch.setattr(elo, "solve_in_buckets", spy_solve_in_buckets)
    assert_rows_equal(
        queries.elo_ratings(spark, folder.path), compute_expected_ratings(folder)
    )
    assert max(group_counts) >= 8
    assert len(group_counts) < len(games) / 20


def test_strengths_satisfy_attack_and_defence_equations(spark, folder):
    season_key = itemgetter("competition_id", "season")
    rows = collect_dicts(queries.attack_defence_strengths(spark, folder.path))
    strengths = {(*season_key(row), row["team_id"]): row for row in rows}
    valid_games = [
        game
        for game in folder.stated("match_results")
        if min(game["home_goals"], game["away_goals"]) >= 0
    ]
    team_totals = defaultdict(Counter)
    for key, games in group_rows(valid_games, season_key).items():
        mean_goals = {
            side: fmean(game[f"{side}_goals"] for game in games)
            for side in ("home", "away")
        }
        for game in games:
            for side, opponent_side in (("home", "away"), ("away", "home")):
                opponent = strengths[*key, game[f"{opponent_side}_id"]]
                team_totals[*key, game[f"{side}_id"]].update(
                    games=1,
                    scored=game[f"{side}_goals"],
                    conceded=game[f"{opponent_side}_goals"],
                    due_for=mean_goals[side] * opponent["defence"],
                    due_against=mean_goals[opponent_side] * opponent["attack"],
                )
    assert len(rows) == len(team_totals)
    for key, total in team_totals.items():
        assert strengths[key]["games"] == total["games"]
        assert strengths[key]["attack"] == pytest.approx(
            (5 + total["scored"]) / (5 + total["due_for"]), rel=1e-9
        )
        assert strengths[key]["defence"] == pytest.approx(
            (5 + total["conceded"]) / (5 + total["due_against"]), rel=1e-9
        )


def test_forecasts_cover_all_upcoming_fixtures_and_unfinished_seasons(spark, folder):
    latest_pages = {page.url: page for page in folder.schedules if not page.faults}
    fixture_key = itemgetter("competition_id", "season", "date", "home_id", "away_id")
    unplayed = [
        row
        for page in latest_pages.values()
        for row in page.fixtures
        if not row["score"] and not row["note"]
    ]
    expected_keys = {
        fixture_key(row)
        for row in unplayed
        if all(fixture_key(row)[2:]) and row["home_id"] != row["away_id"]
    }
    predictions = collect_dicts(queries.price_upcoming_fixtures(spark, folder.path))
    assert sorted(map(fixture_key, predictions)) == sorted(expected_keys)
    assert all(
        row["p_home"] + row["p_draw"] + row["p_away"] == pytest.approx(1)
        for row in predictions
    )
    seasons = group_rows(
        collect_dicts(queries.season_outlook(spark, folder.path)),
        itemgetter("competition_id", "season"),
    )
    assert {
        season: sum(row["remaining"] for row in rows) / 2
        for season, rows in seasons.items()
    } == Counter(fixture[:2] for fixture in expected_keys)
    for rows in seasons.values():
        assert [
            sum(row[name] for row in rows) for name in ("p_first", "p_last")
        ] == pytest.approx([1, 1])
