"""Test match page queries against a reference implementation that parses the full DOM tree."""

import re
from collections import Counter
from itertools import pairwise
from operator import itemgetter

import pytest

from tests.support.brute_force import (
    parse_decimal,
    distinct,
    deduplicate_by_id,
    group_rows,
    extract_link_id,
    integer,
    parse_number,
    select_fields,
)
from tests.support.compare import assert_rows_equal
from touchline.operators import queries as operators
from touchline.plans import queries as jobs
from touchline.quality import queries as quality
from touchline.schemas import FOOTER_STATS, KEEPER_STATS, STATS
from touchline.steps import reports as steps

TOTAL_KEY = ("page_id", "game_id", "team_id", "section", "stat")
SECTION_QUERIES = {
    "summary": steps.summary_stats,
    "passing": steps.passing_stats,
    "passing_types": steps.pass_type_stats,
    "defense": steps.defense_stats,
    "possession": steps.touch_zone_stats,
    "misc": steps.misc_stats,
}


def totals(folder):
    return [total for match in folder.matches for total in match.totals()]


def iter_team_tables(folder, pattern):
    for match in folder.matches:
        for name, table in match.tables.items():
            if name_match := re.fullmatch(pattern, name):
                yield match, name_match[1], table


def get_first_td_text(row, stat):
    return next(
        (cell.text for cell in row.cells() if cell.tag == "td" and cell.stat == stat),
        None,
    )


def faults(folder):
    return [
        match.key | {"element": element, "fault": fault}
        for game, match in folder.attempts
        for element, fault in match.faults(game).items()
    ]


def test_extract_game_reports(spark, folder):
    expected = folder.reports(folder.staged_games)
    assert all(len(row) == 53 and None not in row.values() for row in expected)
    assert_rows_equal(jobs.extract_game_reports(spark, folder.path), expected)


def test_match_page_rejects(spark, folder):
    assert_rows_equal(jobs.match_page_rejects(spark, folder.path), faults(folder))


def test_first_usable_capture(spark, folder):
    expected = []
    for game in folder.staged_games:
        captures = folder.captures[game["id"]]
        usable = folder.usable(game)
        if captures:
            first = usable[0] if usable else None
            counts = {"captures": len(captures), "usable_captures": len(usable)}
            counts["failed_before"] = captures.index(first) if first else len(captures)
            capture_fields = {
                "page_id": first and first.page_id,
                "fetched_at": first and first.fetched_at,
            }
            expected.append({"game_id": game["id"], **counts, **capture_fields})
    assert_rows_equal(operators.first_usable_capture(spark, folder.path), expected)


def test_match_headers(spark, folder):
    expected = [
        match.key
        | {
            "score_count": len(match.scores),
            "possession_text": match.possession_text or None,
        }
        | dict(
            zip(
                ("home_goals", "away_goals", "home_possession", "away_possession"),
                match.goals + match.shares,
            )
        )
        for match in folder.matches
    ]
    assert_rows_equal(operators.match_headers(spark, folder.path), expected)
    expected_texts = [
        select_fields(row, "page_id", "game_id", "possession_text") for row in expected
    ]
    assert_rows_equal(steps.possession_text(spark, folder.path), expected_texts)
    possession_counts = Counter(
        (row["possession_text"], row["home_possession"]) for row in expected
    )
    expected_fractions = [
        {"possession_text": text, "home_possession": share, "captures": captures}
        for (text, share), captures in possession_counts.items()
    ]
    assert_rows_equal(steps.percent_to_fraction(spark, folder.path), expected_fractions)
    scores = [
        m.key | {"score_no": i, "score": score}
        for m in folder.matches
        for i, score in enumerate(m.scores)
    ]
    assert_rows_equal(steps.scorebox_values(spark, folder.path), scores)


def test_footer_totals(spark, folder):
    assert_rows_equal(operators.footer_totals(spark, folder.path), totals(folder))
    expected_casts = [
        {
            "cell_text": text,
            "as_integer": integer(text),
            "as_decimal": parse_decimal(text),
            "cells": cell_count,
        }
        for text, cell_count in Counter(
            total["cell_text"] for total in totals(folder)
        ).items()
    ]
    assert_rows_equal(steps.stat_casts(spark, folder.path), expected_casts)


def test_keeper_totals(spark, folder):
    stats = {stat.cell: stat for stat in KEEPER_STATS}
    expected_totals = []
    expected_cells = []
    for match, team_id, table in iter_team_tables(folder, "keeper_stats_([0-9a-f]+)"):
        key, stat_cells = match.key | {"team_id": team_id}, [
            td for td in table.find_all("td") if td.stat in stats
        ]
        expected_totals.append(
            key
            | {"keepers": len({cell.closest("tr") for cell in stat_cells})}
            | match.keeper_sums(team_id)
        )
        for cell in stat_cells:
            amount = parse_number(cell.text or "0", stats[cell.stat])
            amount = None if amount is None else float(amount)
            expected_cells.append(
                key | {"stat": cell.stat, "text": cell.text, "amount": amount}
            )
    assert_rows_equal(operators.keeper_totals(spark, folder.path), expected_totals)
    assert_rows_equal(steps.keeper_cells(spark, folder.path), expected_cells)


def test_player_totals(spark, folder):
    latest_tables = {
        (match.game_id, team): table
        for match, team, table in iter_team_tables(folder, "stats_([0-9a-f]+)_summary")
    }
    appearances = [
        (team_id, extract_link_id(link, "players"), game_id, link.text, row)
        for (game_id, team_id), table in latest_tables.items()
        for row in table.rows()
        if row.cells() and extract_link_id(link := row.cells()[0].find("a"), "players")
    ]
    expected = []
    for (team_id, player_id), player_appearances in group_rows(
        appearances, itemgetter(0, 1)
    ).items():
        _, _, game_ids, names, rows = zip(*player_appearances)
        sums = {
            name: sum(
                (
                    parse_number(get_first_td_text(row, name), STATS[name]) or 0
                    for row in rows
                ),
                parse_number("0", STATS[name]),
            )
            for name in ("shots", "assists", "passes", "xg")
        }
        player = {"team_id": team_id, "player_id": player_id, "player_name": min(names)}
        expected.append(player | {"games": len(set(game_ids))} | sums)
    assert_rows_equal(operators.player_totals(spark, folder.path), expected)


def test_footer_revisions(spark, folder):
    histories = group_rows(
        (total for total in totals(folder) if total["amount"] is not None),
        itemgetter(*TOTAL_KEY[1:]),
    )
    expected = [
        select_fields(new, *TOTAL_KEY)
        | {
            "previous_page_id": old["page_id"],
            "old_amount": old["amount"],
            "new_amount": new["amount"],
        }
        for history in histories.values()
        for old, new in pairwise(history)
        if old["amount"] != new["amount"]
    ]
    assert_rows_equal(quality.footer_revisions(spark, folder.path), expected)


def test_footer_player_reconciliation(spark, folder):
    expected = []
    for match in folder.matches:
        rows_by_table = {name: table.rows() for name, table in match.tables.items()}
        for total in match.totals():
            rows = rows_by_table[f"stats_{total['team_id']}_{total['section']}"]
            texts = [
                text
                for row in rows
                if (text := get_first_td_text(row, total["stat"])) is not None
            ]
            player_sum = sum(parse_decimal(text) or 0.0 for text in texts)
            if (
                texts
                and total["amount"] is not None
                and abs(total["amount"] - player_sum) > 0.001
            ):
                expected.append(
                    select_fields(total, *TOTAL_KEY, "amount")
                    | {"player_sum": player_sum, "players": len(texts)}
                )
    assert_rows_equal(
        quality.footer_player_reconciliation(spark, folder.path), expected
    )


def test_reports_missing_sections_and_invalid_values(spark, folder):
    rejects_by_fault = {
        fault: [
            select_fields(row, "page_id", "game_id", "element")
            for row in faults(folder)
            if row["fault"] == fault
        ]
        for fault in ("missing", "bad_value")
    }
    assert_rows_equal(
        steps.check_sections(spark, folder.path), rejects_by_fault["missing"]
    )
    invalid_cells = [cell for match in folder.matches for cell in match.bad_cells()]
    cells_per_reject = [
        [cell for cell in invalid_cells if reject.items() <= cell.items()]
        for reject in rejects_by_fault["bad_value"]
    ]
    assert all(cells_per_reject)
    assert_rows_equal(steps.check_values(spark, folder.path), sum(cells_per_reject, []))


def test_reports_every_invalid_cell(spark, folder):
    expected = [cell for match in folder.matches for cell in match.bad_cells()]
    assert_rows_equal(jobs.match_cell_rejects(spark, folder.path), expected)


def test_player_reports_use_first_complete_capture(spark, folder):
    squads = {}
    for match in folder.matches:
        for team_id in {
            name_match[1]
            for name in match.tables
            if (name_match := re.fullmatch("stats_([0-9a-f]+)_.+", name))
        }:
            if (players := match.players(team_id)) is not None:
                squads.setdefault((match.game_id, team_id), players)
    assert_rows_equal(
        jobs.load_player_reports(spark, folder.path), sum(squads.values(), [])
    )


def test_team_side_queries(spark, folder):
    sides = []
    for game, match in folder.attempts:
        for row in match.reports(game):
            section_stats = zip(
                [*FOOTER_STATS, "keepers"], match.figures(row["team_id"]).values()
            )
            sides.append(
                match.key
                | row
                | {f"has_{name}": stats is not None for name, stats in section_stats}
            )
    columns_by_query = {
        steps.team_sides: ["location"],
        steps.goals_for_against: ["goals", "goals_against"],
        steps.possession_split: ["possession"],
        steps.team_table_lookup: [f"has_{name}" for name in [*FOOTER_STATS, "keepers"]],
    }
    for query, columns in columns_by_query.items():
        assert_rows_equal(
            query(spark, folder.path),
            [
                select_fields(row, "page_id", "game_id", "team_id", *columns)
                for row in sides
            ],
        )
    assert_rows_equal(
        steps.report_key(spark, folder.path),
        distinct(select_fields(row, "id", "game_id", "team_id") for row in sides),
    )


def test_reports_by_capture(spark, folder):
    usable = [
        (game, match) for game, match in folder.attempts if not match.faults(game)
    ]
    expected = [
        {"page_id": match.page_id, **row}
        for game, match in usable
        for row in match.reports(game)
    ]
    assert_rows_equal(steps.reports_by_capture(spark, folder.path), expected)


def test_scheduled_game_reports(spark, folder):
    games = deduplicate_by_id(folder.calendar(), "page_id", "pos")
    assert_rows_equal(
        steps.scheduled_game_reports(spark, folder.path), folder.reports(games)
    )


@pytest.mark.parametrize("section", SECTION_QUERIES)
def test_section_stats(spark, folder, section):
    columns = ["id", *(stat.column for stat in FOOTER_STATS[section])]
    expected = [
        select_fields(row, *columns) for row in folder.reports(folder.staged_games)
    ]
    assert_rows_equal(SECTION_QUERIES[section](spark, folder.path), expected)
