"""Builders for test pages and rows. All teams, games and hosts are fictional, and malformed markup is intentional."""

import datetime
from collections.abc import Iterable
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from touchline import schemas
from touchline.schemas import FOOTER_STATS, KEEPER_STATS, STATS

SITE_URL = "https://stats.example"
SEASON = "2023-2024"
START_TIME = datetime.datetime(2023, 8, 1, 4)
HEADERS = ("Wk", "Date", "Home", "Score", "Away", "Match Report", "Notes")
SPACER_ROW = '<tr class="spacer partial_table result_all"><td colspan="7"></td></tr>'


def fixture(
    game="c1",
    home="a1",
    away="b1",
    week="1",
    date="2023-08-12",
    score="2–1",
    label="Match Report",
    notes="",
    name=None,
) -> str:
    return (
        f"<tr><th>{week}</th><td>{date}</td>"
        f'<td class="right" data-stat="home_team"><a href="/en/squads/{home}/x">{name or f"Team {home}"}</a></td>'
        f"<td>{score}</td>"
        f'<td class="left" data-stat="away_team"><a href="/en/squads/{away}/x">Team {away}</a></td>'
        f'<td class="left" data-stat="match_report"><a href="/en/matches/{game}/x">{label}</a></td>'
        f'<td class="left" data-stat="notes">{notes}</td></tr>'
    )


def build_header_row(headers: Iterable[str] = HEADERS) -> str:
    return f"<tr>{''.join(f'<th>{header}</th>' for header in headers)}</tr>"


def build_schedule_page(
    *rows: str, competition=9, season=SEASON, headers=HEADERS
) -> tuple[str, str]:
    table = f"<thead>{build_header_row(headers)}</thead><tbody>{''.join(rows)}</tbody>"
    html = f'<html><body><table id="sched_{season}_{competition}_1">{table}</table></body></html>'
    return f"{SITE_URL}/en/comps/{competition}/{season}/schedule/", html


def build_stat_cells(stat_values: dict) -> str:
    return "".join(
        f'<td data-stat="{name}">{text}</td>'
        for name, text in stat_values.items()
        if text is not None
    )


def build_player_row(player_id: str, name: str, **stat_values) -> str:
    return f'<tr><th><a href="/en/players/{player_id}/">{name}</a></th>{build_stat_cells(stat_values)}</tr>'


def build_team_tables(
    team_id: str, first_value: int, keepers=(("3", "2", "0.75"),), players="", **cells
) -> str:
    """Build a team's HTML stats tables, with footer values incrementing from ``first_value`` in column order.

    ``cells`` overrides individual footer values; None omits the cell.
    """
    values, tables = count(first_value), []
    for section, stats in FOOTER_STATS.items():
        footer = build_stat_cells(
            {stat.cell: cells.get(stat.cell, next(values)) for stat in stats}
        )
        body = players if section == "summary" else ""
        rows = f"<tbody>{body}</tbody><tfoot><tr>{footer}</tr></tfoot>"
        tables.append(f'<table id="stats_{team_id}_{section}">{rows}</table>')
    keeper_stat_names = [stat.cell for stat in KEEPER_STATS]
    rows = "".join(
        f"<tr>{build_stat_cells(dict(zip(keeper_stat_names, keeper)))}</tr>"
        for keeper in keepers
    )
    return "".join(tables) + f'<table id="keeper_stats_{team_id}">{rows}</table>'


def match(
    game="c1", home="a1", away="b1", scores=("2", "1"), possession="55%", **home_changes
) -> tuple[str, str]:
    scorebox = "".join(
        f'<div><div class="score">{score}</div><div class="score_xg">9.9</div></div>'
        for score in scores
    )
    possession_cells = f"<td><div><div><strong>{possession}</strong></div></div></td><td><div><div>46%</div></div></td>"
    html = (
        f'<html><body><div class="scorebox">{scorebox}</div><div id="team_stats"><table><tr>{possession_cells}</tr></table></div>'
        f"{build_team_tables(home, 100, **home_changes)}{build_team_tables(away, 200)}</body></html>"
    )
    return f"{SITE_URL}/en/matches/{game}", html


def replace_in_page(page: tuple[str, str], old: str, new: str) -> tuple[str, str]:
    url, html = page
    assert old in html
    return url, html.replace(old, new, 1)


def pages(*captures: tuple[str, str | None], first_id: int = 1) -> list[dict]:
    """Build page rows from (url, html) pairs in the given order, with fetch times seven hours apart."""
    return [
        {
            "page_id": page_id,
            "url": url,
            "fetched_at": START_TIME + datetime.timedelta(hours=7 * page_id),
            "html": html,
        }
        for page_id, (url, html) in enumerate(captures, first_id)
    ]


def build_request(
    request_id: int, competition_ids="9", seasons=SEASON, max_gameweek=None
) -> dict:
    arguments = {
        "competition_ids": competition_ids,
        "seasons": seasons,
        "max_gameweek": max_gameweek,
    }
    return {"request_id": request_id, "submitted_at": START_TIME, **arguments}


def game(game_id: str | None, day: int = 0, **changes) -> dict:
    date = START_TIME.date() + datetime.timedelta(days=day)
    return {
        "id": game_id,
        "competition_id": 9,
        "date": date,
        "season": SEASON,
        "gameweek": 1,
    } | changes


def build_staged_row(
    row_id: int, game_id: str | None, home="a1", away="b1", run_id=1, **changes
) -> dict:
    run_fields = {
        "row_id": row_id,
        "run_id": run_id,
        "staged_at": START_TIME + datetime.timedelta(days=3 * run_id),
    }
    team_fields = {
        "home_id": home,
        "home_team": f"Team {home}",
        "away_id": away,
        "away_team": f"Team {away}",
    }
    return run_fields | game(game_id) | team_fields | {"score": "2–1"} | changes


def build_report(
    game_id: str, team_id: str, location="home", goals=2, goals_against=1, **changes
) -> dict:
    row = {
        "id": f"{game_id}_{team_id}",
        "game_id": game_id,
        "team_id": team_id,
        "goals": goals,
    }
    row |= {"goals_against": goals_against, "location": location, "possession": 0.5}
    return (
        row
        | {
            name: 1.0 if stat.type == schemas.DECIMAL else 1
            for name, stat in STATS.items()
        }
        | changes
    )


def build_report_pair(
    game_id: str, home: str, away: str, home_goals=2, away_goals=1
) -> list[dict]:
    return [
        build_report(game_id, home, "home", home_goals, away_goals),
        build_report(game_id, away, "away", away_goals, home_goals),
    ]


def create_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schemas.TABLE_SCHEMAS[name])
    )


def create_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(name, rows), schemas.TABLE_SCHEMAS[name]
    )


def create_pages_df(
    spark: SparkSession, *captures: tuple[str, str | None]
) -> DataFrame:
    return create_df(spark, "match_pages", pages(*captures))


def write_dataset(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write one Parquet file per table to ``output_dir``. Omitted tables are written with no rows."""
    output_dir.mkdir(exist_ok=True)
    for name in schemas.TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
