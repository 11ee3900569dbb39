"""Pure-Python reference implementations that compute the expected output of the page-parsing jobs row by row."""

import datetime
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache, cached_property
from operator import itemgetter

import pyarrow.parquet as pq

from tests.support import dom
from tests.support.compare import run_sql
from touchline import schemas
from touchline.schemas import FOOTER_STATS, KEEPER_STATS, Stat
from touchline.statements import render_sql

SCHEDULE_URL_PATTERN = (
    r"https://stats\.example/en/comps/([+-]?[0-9]{1,18})/([^/]+)/schedule/"
)
MATCH_URL_PREFIX = "https://stats.example/en/matches/"
HEADERS = {
    "gameweek": "Wk",
    "date": "Date",
    "home_team": "Home",
    "score": "Score",
    "away_team": "Away",
}


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def group_rows(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def distinct(rows: Iterable[dict]) -> list[dict]:
    return list({tuple(row.items()): row for row in rows}.values())


def integer(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"[+-]?[0-9]{1,18}", text) else None


def parse_decimal(text: str | None) -> float | None:
    return (
        float(text)
        if text and re.fullmatch(r"[+-]?[0-9]{1,18}(\.[0-9]+)?", text)
        else None
    )


def parse_number(text: str | None, stat: Stat) -> int | float | None:
    return parse_decimal(text) if stat.type == schemas.DECIMAL else integer(text)


def parse_gameweek(text: str | None) -> int | None:
    return None if parse_decimal(text) is None else int(text.split(".")[0])


def parse_date(text: str | None) -> datetime.date | None:
    try:
        return datetime.date(
            *map(
                int,
                re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text or "").groups(),
            )
        )
    except (AttributeError, ValueError):
        return None


def value(text: str | None) -> str | None:
    return None if text in ("", "N/A") else text


def extract_link_id(link: dom.Node | None, entity_type: str) -> str:
    id_match = link and re.search(
        f"/{entity_type}/([0-9a-f]+)/", link.attributes.get("href", "")
    )
    return id_match[1] if id_match else ""


def is_loadable(row: dict) -> bool:
    ids = row["id"], row["home_id"], row["away_id"]
    return (
        all(row[name] is not None for name in schemas.CALENDAR.names)
        and all(ids)
        and ids[1] != ids[2]
    )


def deduplicate_by_id(rows: Iterable[dict], *order_by: str) -> list[dict]:
    groups = group_rows(filter(is_loadable, rows), itemgetter("id"))
    return [min(group, key=itemgetter(*order_by)) for group in groups.values()]


class ParsedTable:
    def __init__(self, node: dom.Node):
        self.headers = ([{}] + dom.expand_cell_spans(node.rows("thead")))[-1]
        self.body = node.rows()
        self.texts = dom.expand_cell_spans(self.body)
        self.footer_texts = dom.expand_cell_spans(node.rows("tfoot"))

    def under(self, texts: dict[int, str], header: str) -> str | None:
        positions = sorted(
            position for position, name in self.headers.items() if name == header
        )
        return value(texts.get(positions[0])) if positions else None


def is_spacer(row: dom.Node) -> bool:
    return row.classes >= {"spacer", "partial_table", "result_all"}


def has_td(row: dom.Node) -> bool:
    return any(cell.tag == "td" for cell in row.cells())


class ParsedSchedule:
    def __init__(self, page: dict):
        self.page_id = page["page_id"]
        self.url = page["url"]
        self.fetched_at = page["fetched_at"]
        competition, season = re.fullmatch(SCHEDULE_URL_PATTERN, self.url).groups()
        self.season = {"competition_id": int(competition), "season": season}
        node = dom.parse_html(page["html"]).ids().get(f"sched_{season}_{competition}_1")
        self.table = ParsedTable(node) if node and node.tag == "table" else None
        self.readable = self.table and {*HEADERS.values(), "Match Report", "Notes"} <= {
            *self.table.headers.values()
        }
        rows = zip(self.table.body, self.table.texts) if self.readable else []
        data_rows = [
            (row, texts) for row, texts in rows if has_td(row) and not is_spacer(row)
        ]
        self.fixtures = [
            self._fixture(row_no, *pair) for row_no, pair in enumerate(data_rows)
        ]
        self.completed = [fixture for fixture in self.fixtures if fixture["by_text"]]

    def _fixture(self, row_no: int, row: dom.Node, texts: dict) -> dict:
        def find_cell(stat: str, css_class: str) -> dom.Node | None:
            return next(
                (
                    c
                    for c in row.cells()
                    if c.tag == "td" and c.stat == stat and css_class in c.classes
                ),
                None,
            )

        selectors = (
            ("match_report", "left"),
            ("home_team", "right"),
            ("away_team", "left"),
        )
        report_link, home_link, away_link = (
            find_cell(*selector) and find_cell(*selector).find("a")
            for selector in selectors
        )
        notes_cell = find_cell("notes", "left")
        get_cell_text = self.table.under
        raw = {name: get_cell_text(texts, header) for name, header in HEADERS.items()}
        return {
            "page_id": self.page_id,
            "row_no": row_no,
            "raw": raw,
            **raw,
            **self.season,
            "gameweek": parse_gameweek(raw["gameweek"]),
            "date": parse_date(raw["date"]),
            "id": extract_link_id(report_link, "matches"),
            "home_id": extract_link_id(home_link, "squads"),
            "away_id": extract_link_id(away_link, "squads"),
            "links": [home_link, away_link],
            "note": get_cell_text(texts, "Notes"),
            "by_text": get_cell_text(texts, "Match Report") == "Match Report"
            and get_cell_text(texts, "Notes") is None,
            "by_markup": bool(
                report_link
                and report_link.text == "Match Report"
                and notes_cell
                and not notes_cell.has_sole_text
            ),
        }

    @cached_property
    def faults(self) -> set[str]:
        errors = set() if self.readable else {"missing_table"}
        if any(fixture["by_text"] != fixture["by_markup"] for fixture in self.fixtures):
            errors.add("row_mismatch")
        for game in self.completed:
            if None in game["raw"].values() or None in game["links"]:
                errors.add("null_value")
            if any(
                game["raw"][name] is not None and game[name] is None
                for name in ("gameweek", "date")
            ):
                errors.add("bad_value")
        return errors

    def calendar(self, max_gameweek: float = 100) -> list[dict]:
        games = enumerate([] if self.faults else self.completed)
        columns = ["page_id", *schemas.CALENDAR.names]
        return [
            {"pos": pos, **select_fields(game, *columns)}
            for pos, game in games
            if game["gameweek"] <= max_gameweek
        ]


class Match:
    def __init__(self, page: dict):
        self.page_id = page["page_id"]
        self.fetched_at = page["fetched_at"]
        self.game_id = page["url"].removeprefix(MATCH_URL_PREFIX)
        self.key = {"page_id": self.page_id, "game_id": self.game_id}
        document = dom.parse_html(page["html"])
        nodes_by_id = document.ids()
        self.tables = {
            name: node for name, node in nodes_by_id.items() if node.tag == "table"
        }
        scorebox = next(
            (div for div in document.find_all("div") if "scorebox" in div.classes), None
        )
        self.scores = (
            [div.text for div in scorebox.find_all("div") if "score" in div.classes]
            if scorebox
            else []
        )
        self.goals = [*map(integer, self.scores), None, None][:2]
        element = nodes_by_id.get("team_stats")
        for tag in ("td", "div", "div"):
            element = element and element.find(tag)
        self.possession_text = element and element.text
        percent = parse_decimal(element.text.strip("%")) if element else None
        self.shares = (
            [None, None] if percent is None else [percent / 100, 1 - percent / 100]
        )

    def footer(self, table_id: str) -> dict[str, str] | None:
        footer = table_id in self.tables and self.tables[table_id].find("tfoot")
        if not footer:
            return None
        return {
            cell.stat: cell.text
            for cell in reversed([*footer.find_all("td")])
            if cell.stat is not None
        }

    def keeper_sums(self, team_id: str) -> dict | None:
        table = self.tables.get(f"keeper_stats_{team_id}")
        sums = {}
        for stat in KEEPER_STATS if table else ():
            texts = [
                "0",
                *(
                    cell.text or "0"
                    for cell in table.find_all("td")
                    if cell.stat == stat.cell
                ),
            ]
            numbers = [parse_number(text, stat) for text in texts]
            sums[stat.column] = None if None in numbers else sum(numbers)
        return sums or None

    def figures(self, team_id: str) -> dict[str, dict | None]:
        stats_by_table = {}
        for section, stats in FOOTER_STATS.items():
            footer = self.footer(table_id := f"stats_{team_id}_{section}")
            stats_by_table[table_id] = (
                None
                if footer is None
                else {s.column: parse_number(footer.get(s.cell), s) for s in stats}
            )
        return {**stats_by_table, f"keeper_stats_{team_id}": self.keeper_sums(team_id)}

    def faults(self, game: dict) -> dict[str, str]:
        values_by_element = {
            "possession": (
                None if self.possession_text is None else {"share": self.shares[0]}
            ),
            "scorebox": None if len(self.scores) < 2 else dict(enumerate(self.goals)),
            **self.figures(game["home_id"]),
            **self.figures(game["away_id"]),
        }
        missing = {
            name: "missing"
            for name, values in values_by_element.items()
            if values is None
        }
        return missing | {
            name: "bad_value"
            for name, values in values_by_element.items()
            if values and None in values.values()
        }

    def bad_cells(self) -> list[dict]:
        cells = [
            ("scorebox", "goals", cell_no, text, integer(text))
            for cell_no, text in enumerate(self.scores[:2])
        ]
        cells = cells if len(cells) == 2 else []
        if self.possession_text is not None:
            cells.append(
                ("possession", "possession", 0, self.possession_text, self.shares[0])
            )
        for table_id, table in self.tables.items():
            section_match = re.fullmatch("stats_[0-9a-f]+_(.+)", table_id)
            footer = self.footer(table_id)
            for stat in (
                FOOTER_STATS.get(section_match[1], ())
                if section_match and footer is not None
                else ()
            ):
                cells.append(
                    (
                        table_id,
                        stat.column,
                        0,
                        footer.get(stat.cell),
                        parse_number(footer.get(stat.cell), stat),
                    )
                )
            for stat in (
                KEEPER_STATS if re.fullmatch("keeper_stats_[0-9a-f]+", table_id) else ()
            ):
                texts = [
                    cell.text for cell in table.find_all("td") if cell.stat == stat.cell
                ]
                cells += [
                    (
                        table_id,
                        stat.column,
                        cell_no,
                        text,
                        parse_number(text or "0", stat),
                    )
                    for cell_no, text in enumerate(texts)
                ]
        return [
            {**self.key, "element": element, "column_name": column, "cell_no": cell_no}
            | {
                "fault": {None: "absent", "": "blank"}.get(text, "malformed"),
                "cell_text": text or None,
            }
            for element, column, cell_no, text, parsed_value in cells
            if parsed_value is None
        ]

    def players(self, team_id: str) -> list[dict] | None:
        """Return the team's player reports, or None if any of its six tables or their footers is missing."""
        if any(
            self.footer(f"stats_{team_id}_{section}") is None
            for section in FOOTER_STATS
        ):
            return None
        players = defaultdict(
            lambda: dict.fromkeys(schemas.PLAYER_REPORTS_SCHEMA.names)
        )
        names = defaultdict(list)
        for section, stats in FOOTER_STATS.items():
            rows = [
                row
                for row in self.tables[f"stats_{team_id}_{section}"].rows()
                if row.cells()
            ]
            for player_id, (row, *_) in group_rows(
                rows, lambda row: extract_link_id(row.cells()[0].find("a"), "players")
            ).items():
                texts = {
                    cell.stat: cell.text or "0"
                    for cell in reversed(row.cells())
                    if cell.tag == "td"
                }
                if player_id:
                    players[player_id] |= {
                        stat.column: parse_number(texts.get(stat.cell), stat)
                        for stat in stats
                    }
                    names[player_id].append(row.cells()[0].find("a").text)
        return [
            {**row, **self.key, "team_id": team_id, "player_id": player_id}
            | {"player_name": min(filter(None, names[player_id]), default=None)}
            for player_id, row in players.items()
        ]

    def reports(self, game: dict) -> list[dict]:
        rows = []
        for side, location in enumerate(("home", "away")):
            team_id = game[f"{location}_id"]
            row = {
                "id": f"{self.game_id}_{team_id}",
                "game_id": self.game_id,
                "team_id": team_id,
            }
            row |= {"goals": self.goals[side], "goals_against": self.goals[1 - side]}
            row |= {"location": location, "possession": self.shares[side]}
            for table_stats in self.figures(team_id).values():
                row |= table_stats or {}
            rows.append(row)
        return rows

    def totals(self) -> list[dict]:
        return [
            {**self.key, "team_id": id_match[1], "section": id_match[2], "stat": stat}
            | {"cell_text": text or None, "amount": parse_decimal(text)}
            for table_id in self.tables
            if (id_match := re.fullmatch("stats_([0-9a-f]+)_(.+)", table_id))
            for stat, text in (self.footer(table_id) or {}).items()
        ]


class InMemoryDataset:
    """The Parquet tables of a data directory, cached in memory."""

    def __init__(self, path: str):
        self.path = path
        self.table = cache(
            lambda name: pq.read_table(f"{path}/{name}.parquet").to_pylist()
        )
        self.ids = cache(lambda name: {row["id"] for row in self.table(name)})
        self.stated = cache(lambda name: run_sql(path, render_sql(name)).to_pylist())

    def _pages(self, table_name: str, url_pattern: str) -> list[dict]:
        pages = (
            page
            for page in self.table(table_name)
            if re.fullmatch(url_pattern, page["url"])
        )
        return sorted(pages, key=itemgetter("page_id"))

    @cached_property
    def schedules(self) -> list[ParsedSchedule]:
        return [
            ParsedSchedule(page)
            for page in self._pages("schedule_pages", SCHEDULE_URL_PATTERN)
        ]

    @cached_property
    def matches(self) -> list[Match]:
        return [
            Match(page)
            for page in self._pages(
                "match_pages", re.escape(MATCH_URL_PREFIX) + "[0-9a-f]+"
            )
        ]

    @cached_property
    def listings(self) -> dict[int, ParsedTable]:
        tables_by_page_id = {
            page["page_id"]: dom.parse_html(page["html"]).find("table")
            for page in self.table("listing_pages")
        }
        return {
            page_id: ParsedTable(node)
            for page_id, node in tables_by_page_id.items()
            if node
        }

    @cached_property
    def captures(self) -> dict[str, list[Match]]:
        return group_rows(self.matches, lambda match: match.game_id)

    @cached_property
    def staged_games(self) -> list[dict]:
        return deduplicate_by_id(self.table("calendar_rows"), "row_id")

    @property
    def attempts(self) -> list[tuple[dict, Match]]:
        return [
            (game, match)
            for game in self.staged_games
            for match in self.captures[game["id"]]
        ]

    def calendar(self, max_gameweek: float = 100) -> list[dict]:
        return [
            row
            for schedule in self.schedules
            for row in schedule.calendar(max_gameweek)
        ]

    def requested_calendar(self) -> list[dict]:
        requests_by_season = group_rows(
            self.stated("request_grid"),
            season_key := itemgetter("competition_id", "season"),
        )
        rows = self.calendar(float("inf"))
        return [
            row
            for row in rows
            if any(
                row["gameweek"] <= request["max_gameweek"]
                for request in requests_by_season[season_key(row)]
            )
        ]

    def weekly_calendar(self) -> list[dict]:
        return [
            row
            for row in self.calendar(21)
            if (row["competition_id"], row["season"]) == (9, "2023-2024")
        ]

    def usable(self, game: dict) -> list[Match]:
        return [match for match in self.captures[game["id"]] if not match.faults(game)]

    def reports(self, games: Iterable[dict], nth: int = 0) -> list[dict]:
        return [
            row
            for game in games
            if self.usable(game)
            for row in self.usable(game)[nth].reports(game)
        ]

    def new_games(self, calendar: Iterable[dict]) -> list[dict]:
        return [
            game
            for game in deduplicate_by_id(calendar, "page_id", "pos")
            if game["id"] not in self.ids("games")
        ]

    def appends(self, new_games: list[dict]) -> dict[str, list[dict]]:
        """Return the rows that loading these games would append to each target table."""
        id_name_pairs = [
            (game[f"{side}_id"], game[f"{side}_team"])
            for game in new_games
            for side in ("home", "away")
        ]
        rows_by_table = {
            "teams": [
                {"id": team_id, "name": min(pairs)[1]}
                for team_id, pairs in group_rows(id_name_pairs, itemgetter(0)).items()
            ],
            "game_reports": self.reports(new_games),
            "games": [
                select_fields(game, *schemas.GAMES_SCHEMA.names)
                for game in new_games
                if self.usable(game)
            ],
        }
        return {
            name: [row for row in rows if row["id"] not in self.ids(name)]
            for name, rows in rows_by_table.items()
        }

    def staged_appends(self) -> dict[str, list[dict]]:
        new_games = [
            game for game in self.staged_games if game["id"] not in self.ids("games")
        ]
        return self.appends(new_games) | {"teams": self.stated("append_teams")}
