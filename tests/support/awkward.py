"""A small synthetic dataset that covers as many edge cases as possible.

The data is skewed: one team, one game ID, one run and one competition each hold about a third of their table's rows.
"""

import datetime
import math
import random

from tests.support.builders import (
    HEADERS,
    SITE_URL,
    SPACER_ROW,
    START_TIME,
    build_report_pair,
    replace_in_page,
    fixture,
    game,
    build_header_row,
    match,
    pages,
    build_player_row,
    build_report,
    build_request,
    build_schedule_page,
    build_staged_row,
)
from touchline.schemas import DECIMAL, STATS

NAMES = ["Åskby", "Åskby", "ÅSKBY", " Åskby ", "Ｚ", "𝒜", ""]
SCORES = ["2–1", "2-1", "(4) 1–1 (3)", "awarded", " 0 – 0 ", "1000–1", "2–1\n"]


def load_requests() -> list[dict]:
    request_overrides = [
        {},
        {},
        {"max_gameweek": "1"},
        {"max_gameweek": " +200\t"},
        {"max_gameweek": "-1"},
        {"max_gameweek": "1,2"},
        {"max_gameweek": ""},
        {"competition_ids": " 9,+9,009,9"},
        {"competition_ids": "9.0,,x,٩,1234567890123456789"},
        {"competition_ids": None, "seasons": None},
        {"competition_ids": "", "seasons": ""},
        {"seasons": "2023-2024\n,2023, 2023-2024,2023/2024"},
        {"seasons": "2023-2030"},
        {"competition_ids": "11,12", "seasons": "2023-2024,2023-2024"},
        *({"competition_ids": str(competition)} for competition in range(11, 20)),
    ]
    return [
        build_request(request_id, **overrides)
        for request_id, overrides in enumerate(request_overrides)
    ]


def schedule_pages() -> list[dict]:
    initial_rows = [
        fixture("c1"),
        SPACER_ROW,
        build_header_row(),
        fixture("c2", "b1", "a1", week="2.0"),
        fixture("c3", week="22"),
    ]
    updated_rows = [
        fixture("c1", name="Hill &amp; Vale", score="3&ndash;1", date="2023-08-13"),
        fixture("c1", "a2"),
        fixture("c4", "a2", "b2", week="112"),
        fixture("c5", label="Head-to-Head"),
        fixture("c6", notes="<em>Under appeal</em>"),
        fixture("C7", week="30"),
        fixture("c8", "a1", "a1", week="30"),
        fixture("c9", "a3", "b3", week="3", name="  Ömbil\n&nbsp;Union"),
        fixture("0", week="1"),
    ]
    rowspan_rows = fixture("d1").replace("<td>2023", '<td rowspan="2">2023') + fixture(
        "d2"
    ).replace("<td>2023-08-12</td>", "")
    url, html = build_schedule_page(fixture("d3"), fixture("d4"), competition=12)
    return pages(
        (build_schedule_page()[0], None),
        build_schedule_page(*initial_rows),
        build_schedule_page(*initial_rows),
        build_schedule_page(),
        *(
            build_schedule_page(*initial_rows, fixture("ca", score=f"{goals}–0"))
            for goals in range(9)
        ),
        build_schedule_page(*updated_rows),
        build_schedule_page(
            *updated_rows,
            fixture("cb", notes="N/A"),
            fixture("cc", notes="See <a href='/'>notice</a>"),
            fixture("cd"),
        ),
        build_schedule_page(rowspan_rows, fixture("d3"), competition=11),
        (
            url,
            html[: html.index("</tbody>")]
            .replace("<td", "<TD title='a > b'")
            .replace('"left"', "left"),
        ),
        (url + "?print=1", html),
        build_schedule_page(
            fixture("e1", score=""), fixture("e2", date="2023-02-30"), competition=13
        ),
        build_schedule_page(
            fixture("e1", week="Final"), fixture("e2", notes="&nbsp;"), competition=14
        ),
        build_schedule_page(fixture("e1"), competition=15, headers=HEADERS[1:]),
        replace_in_page(
            build_schedule_page(fixture("e1"), competition=16), "<table", "<!-- <table"
        ),
        replace_in_page(
            build_schedule_page(fixture("e1"), competition=17),
            '<a href="/en/squads/a1/x">Team a1</a>',
            "Team a1",
        ),
        build_schedule_page(
            fixture("1", name="<table><tr><td>Inner</td></tr></table>"), competition=18
        ),
        build_schedule_page(
            fixture("c2", week="5"),
            fixture("00000012", "00000034", "1e5"),
            season="2023",
        ),
        build_schedule_page(fixture("c2"), competition=11, season="été 100%"),
    )


def match_pages() -> list[dict]:
    player_rows = (
        build_player_row("f1", "B. One", shots=60, xg="0.5")
        + build_player_row("f2", "Two", shots="n/a", passes=111)
        + build_player_row("", "")
    )
    url, html = match("c9", "a3", "b3")
    non_table_markup = (
        '<script>"<table id=stats_a1_misc>"</script><div id="stats_b1_misc"></div>'
    )
    return pages(
        (match()[0], None),
        match(shots="1,024"),
        match(players=player_rows),
        *(
            match(
                shots=shots, players=build_player_row("f1", "A. One", shots=shots) * 2
            )
            for shots in "7 7 8 x 8 7 9 9 3".split()
        ),
        match("c2", "b1", "a1", keepers=()),
        match(
            "c3",
            keepers=(("3", "2", "0.75"), ("1", "", None)),
            scores=("0", "0", "4", "3"),
        ),
        match("c4", "a2", "b2", possession="%101.5%"),
        (url, html[: html.index('<table id="keeper_stats_b3"')]),
        (url, ""),
        match("ca", possession="n/a", scores=("2",)),
        match(
            "ca",
            possession="",
            scores=("2", "1*"),
            xg=None,
            keepers=(("3.0", "2", "1"),),
        ),
        replace_in_page(
            match("d1"),
            '<td data-stat="xg">',
            '<td data-stat="shots">1</td><td data-stat="xg">',
        ),
        replace_in_page(match("d2"), "<body>", f"<body>{non_table_markup}"),
        match("d2"),
        match("d3"),
        match("d4"),
        match("00000012", "00000034", "1e5"),
        match("1"),
        match("2", "T_1", "b1"),
        (f"{SITE_URL}/en/matches/", "<html>Index</HTML>"),
        (f"{SITE_URL}/en/matches/C7", match()[1]),
        (match()[0] + "?print=1", match()[1]),
    )


def listing_pages() -> list[dict]:
    def build_listing_page(headers: list[str], *rows: str) -> tuple[str, str]:
        table = f"<thead>{build_header_row(['Relays'])}{build_header_row(headers)}</thead>{''.join(rows)}"
        footer = '<tfoot><tr><td colspan="3">yes</td></tr></tfoot>'
        return (
            "https://relays.example/",
            f"<table>{footer}{table}</table><table><tr><td>Other</td></tr></table>",
        )

    def build_row(*texts: object) -> str:
        return f"<tr>{''.join(f'<td>{text}</td>' for text in texts)}</tr>"

    edge_case_rows = [
        build_row("", 80, "yes"),
        build_row("192.0.2.1", "auto", "yes"),
        build_row("192.0.2.1", "0080", "Yes"),
        build_row(),
        build_row("N/A"),
    ]
    rowspan_rows = (
        '<tr><td>192.0.2.9</td><td> 0080 </td><td rowspan="2"><b>yes</b></td></tr>'
        + build_row("192.0.2.10")
    )
    return pages(
        build_listing_page(
            ["IP Address", "Port", "Https", "Port"], *edge_case_rows, rowspan_rows
        ),
        build_listing_page(
            ["Https", "Port", "IP Address"],
            *(build_row("yes", 8000 + n, f"192.0.2.{n % 9}") for n in range(60)),
        ),
        build_listing_page(["IP Address", "", "Port"], *edge_case_rows),
        ("https://relays.example/", None),
    )


def calendar_rows(rng: random.Random) -> list[dict]:
    rows = [
        build_staged_row(1, "c1", score=None),
        build_staged_row(
            2, "c1", staged_at=START_TIME + datetime.timedelta(days=7, hours=7)
        ),
        build_staged_row(
            3,
            "c1",
            staged_at=START_TIME + datetime.timedelta(days=7, hours=7, microseconds=1),
        ),
        build_staged_row(4, "c2", "b1", "a1"),
        build_staged_row(5, "c9", "a3", "b3", home_team=None),
        build_staged_row(6, "c9", "a3", "b3"),
        build_staged_row(7, "2", "T_1"),
        build_staged_row(8, "c4"),
        *(
            build_staged_row(row_id, game_id)
            for row_id, game_id in enumerate(["c3", "ca", "d1", "d2", "1", "C7"], 9)
        ),
        build_staged_row(20, None, None, ""),
        build_staged_row(21, "", "", "", gameweek=None, date=None),
        build_staged_row(22, "ee", "a9", "a9", away_team=None),
    ]
    for row_id in range(100, 40_000, 200):
        overrides = {
            "run_id": rng.choice([2, rng.randrange(2, 40), rng.randrange(2, 40)]),
            "competition_id": rng.randrange(9, 24),
            "season": rng.choice(["2023", "2023-2024"]),
            "home_team": rng.choice(NAMES),
            "score": rng.choice(SCORES),
            "gameweek": rng.randrange(1, 5),
        }
        game_id = rng.choice(
            ["ff", f"{rng.randrange(3, 200):x}", f"{rng.randrange(3, 30):x}"]
        )
        rows.append(
            build_staged_row(
                row_id,
                game_id,
                rng.choice(["0", "1", "77"]),
                str(rng.randrange(12)),
                **overrides,
            )
        )
    return rows + rows[::7]


def store(rng: random.Random) -> dict[str, list[dict]]:
    def generate_stat_value(name: str) -> int | float | None:
        edge_values = (
            [None, math.nan, math.inf, -math.inf, 0.0, 20.0, 25.0]
            if STATS[name].type == DECIMAL
            else [None, 0]
        )
        typical_value = (
            rng.randrange(40) / 10 if STATS[name].type == DECIMAL else rng.randrange(30)
        )
        return rng.choice(edge_values) if rng.random() < 0.04 else typical_value

    games, reports = [], []
    for game_index in range(150):
        team_id_offset = rng.choice([0, 0, 20])
        home, away = (str(team_id_offset + team) for team in rng.sample(range(1, 7), 2))
        home = "0" if team_id_offset == 0 and rng.random() < 0.8 else home
        schedule_fields = {
            "day": rng.choice([0, rng.randrange(8) * 50]),
            "gameweek": rng.randrange(1, 6),
        }
        games.append(
            game(
                f"{game_index:x}",
                competition_id=rng.choice([9, 9, 10]),
                **schedule_fields,
            )
        )
        for row in build_report_pair(
            f"{game_index:x}", home, away, rng.randrange(4), rng.randrange(3)
        ):
            random_stats = {
                name: generate_stat_value(name)
                for name in STATS
                if name not in ("errors", "gca")
            }
            possession = rng.choice(
                [0.5] * 12 + [None, math.nan, math.inf, -math.inf, 55.0, 0.500002]
            )
            reports.append(row | random_stats | {"possession": possession, "gca": None})
    del reports[2]
    games += [
        game("ff", competition_id=competition, season="2023")
        for competition in range(10, 22)
    ] * 6
    games += [
        *games[:20],
        game("3", gameweek=9),
        *map(game, ["f1", "f2", "f3", "f4", "f5", "f6"]),
    ]
    games.append(game("f7", competition_id=30, season="all"))
    reports += [
        build_report(
            "ff", str(40 + n % 9), ("home", "away", "neutral")[n % 3], n % 2, n % 2
        )
        for n in range(120)
    ]
    reports += [
        *reports[10:40],
        *build_report_pair("f1", "5", "5"),
        *build_report_pair("f2", "5", "6", home_goals=-1),
        *build_report_pair("f3", "", "𝒜"),
        *build_report_pair("f4", "5", "6"),
        build_report("f4", "7", "neutral"),
        build_report("f5", "5", assists=None),
        build_report("f5", "5", pens_scored=None),
        build_report("f5", "6", "away"),
        *build_report_pair("f7", "Ｚ", "𝒜", 0, 0),
        build_report("c3", "a1", shots=None),
        build_report("c3", "99", shots=None),
        build_report("unstored", "lonely"),
    ]
    teams = [
        {"id": team_id, "name": name}
        for team_id in ("0", "1", "")
        for name in NAMES[2:6]
    ]
    return {
        "games": games,
        "game_reports": reports,
        "teams": [*teams, teams[0], {"id": "b1", "name": "Stored"}],
    }


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "load_requests": load_requests(),
        "schedule_pages": schedule_pages(),
        "match_pages": match_pages(),
        "listing_pages": listing_pages(),
        "calendar_rows": calendar_rows(rng),
        **store(rng),
    }
