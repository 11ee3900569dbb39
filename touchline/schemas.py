"""Schemas for all tables, and the mapping from report columns to match page cells."""

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
DECIMAL = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()


class Stat(NamedTuple):
    """A report column definition. ``page_name`` is set when the source page uses a different name."""

    column: str
    type: DataType = INTEGER
    page_name: str | None = None

    @property
    def cell(self) -> str:
        """The ``data-stat`` attribute of the cells that contain this stat."""
        return self.page_name or self.column


# Team totals stored in reports, in column order, grouped by the page section whose table footer contains them.
FOOTER_STATS = {
    "summary": (
        Stat("assists"),
        Stat("pens_scored", page_name="pens_made"),
        Stat("pens_att"),
        Stat("shots"),
        Stat("shots_on_target"),
        Stat("touches"),
        Stat("xg", DECIMAL),
        Stat("npxg", DECIMAL),
        Stat("xg_assist", DECIMAL),
        Stat("sca", DECIMAL),
        Stat("gca", DECIMAL),
        Stat("passes"),
        Stat("passes_completed"),
        Stat("progressive_passes"),
        Stat("carries"),
        Stat("progressive_carries"),
        Stat("take_ons"),
        Stat("take_ons_won"),
    ),
    "passing": (
        Stat("pass_xa", DECIMAL),
        Stat("pass_final_third", page_name="passes_into_final_third"),
    ),
    "passing_types": (
        Stat("corner_kicks"),
        Stat("crosses"),
    ),
    "defense": (
        Stat("tackles"),
        Stat("tackles_won"),
        Stat("challenges"),
        Stat("challenges_success", page_name="challenge_tackles"),
        Stat("blocks"),
        Stat("interceptions"),
        Stat("errors"),
        Stat("clearances"),
    ),
    "possession": (
        Stat("touches_def_pen_area"),
        Stat("touches_def_3rd"),
        Stat("touches_mid_3rd"),
        Stat("touches_att_3rd"),
        Stat("touches_att_pen_area"),
    ),
    "misc": (
        Stat("aerials_won"),
        Stat("aerials_lost"),
        Stat("cards_yellow"),
        Stat("cards_red"),
        Stat("cards_yellow_red"),
        Stat("fouls"),
        Stat("fouled"),
        Stat("pens_conceded"),
    ),
}

# Stats that are summed across a team's goalkeepers in each report.
KEEPER_STATS = (
    Stat("shots_on_target_against", page_name="gk_shots_on_target_against"),
    Stat("gk_saves"),
    Stat("gk_psxg", DECIMAL),
)

STATS = {
    stat.column: stat
    for section in (*FOOTER_STATS.values(), KEEPER_STATS)
    for stat in section
}


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


LOAD_REQUESTS = struct(
    request_id=INTEGER,
    submitted_at=TIME,
    competition_ids=TEXT,
    seasons=TEXT,
    max_gameweek=TEXT,
)
PAGES = struct(page_id=INTEGER, url=TEXT, fetched_at=TIME, html=TEXT)
CALENDAR = struct(
    gameweek=INTEGER,
    date=DATE,
    home_team=TEXT,
    score=TEXT,
    away_team=TEXT,
    id=TEXT,
    home_id=TEXT,
    away_id=TEXT,
    season=TEXT,
    competition_id=INTEGER,
)
CALENDAR_ROWS_SCHEMA = StructType(
    [*struct(row_id=INTEGER, run_id=INTEGER, staged_at=TIME), *CALENDAR]
)
GAMES_SCHEMA = struct(
    id=TEXT, competition_id=INTEGER, date=DATE, season=TEXT, gameweek=INTEGER
)
TEAMS_SCHEMA = struct(id=TEXT, name=TEXT)
GAME_REPORTS_SCHEMA = struct(
    id=TEXT,
    game_id=TEXT,
    team_id=TEXT,
    goals=INTEGER,
    goals_against=INTEGER,
    location=TEXT,
    possession=DECIMAL,
    **{column: stat.type for column, stat in STATS.items()},
)
PLAYER_KEY = ["game_id", "team_id", "player_id"]
PLAYER_REPORTS_SCHEMA = struct(
    **dict.fromkeys([*PLAYER_KEY, "player_name"], TEXT),
    page_id=INTEGER,
    **{stat.column: stat.type for section in FOOTER_STATS.values() for stat in section},
)

TABLE_SCHEMAS = {
    "load_requests": LOAD_REQUESTS,
    "schedule_pages": PAGES,
    "match_pages": PAGES,
    "listing_pages": PAGES,
    "calendar_rows": CALENDAR_ROWS_SCHEMA,
    "games": GAMES_SCHEMA,
    "teams": TEAMS_SCHEMA,
    "game_reports": GAME_REPORTS_SCHEMA,
}

NUMERIC_COLUMNS = tuple(
    field.name for field in GAME_REPORTS_SCHEMA if field.dataType != TEXT
)
COUNT_COLUMNS = tuple(
    field.name for field in GAME_REPORTS_SCHEMA if field.dataType == INTEGER
)

SEASON_KEY = ["competition_id", "season"]
TEAM_SEASON_KEY = [*SEASON_KEY, "team_id"]
