"""Column expressions that build and parse the site's URLs, table ids and links."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    replace,
    transform,
)

from touchline.functions.values import INTEGER_PATTERN
from touchline.schemas import FOOTER_STATS

# The site's URL path prefixes and the format of its game, team and player ids.
SCHEDULE_PATH_PREFIX = "/en/comps/"
MATCH_PATH_PREFIX = "/en/matches/"
HEX_ID_PATTERN = "[0-9a-f]+"


def _concat(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. The result is null if any part is null."""
    return concat(
        *(lit(part) if isinstance(part, str) else part.cast("string") for part in parts)
    )


def schedule_url(base_url: str, competition: Column, season: Column) -> Column:
    """Build the URL of a season's schedule page."""
    return _concat(
        base_url + SCHEDULE_PATH_PREFIX, competition, "/", season, "/schedule/"
    )


def parse_schedule_url(base_url: str, url: Column) -> tuple[Column, Column]:
    """Extract the raw competition and season strings from a schedule URL. Both are empty for any other URL."""
    pattern = rf"\A{re.escape(base_url + SCHEDULE_PATH_PREFIX)}({INTEGER_PATTERN})/([^/]+)/schedule/\z"
    return regexp_extract(url, pattern, 1), regexp_extract(url, pattern, 2)


def match_url(base_url: str, game_id: Column) -> Column:
    """Build the URL of a game's match page."""
    return _concat(base_url + MATCH_PATH_PREFIX, game_id)


def parse_match_url(base_url: str, url: Column) -> Column:
    """Extract the game id from a match URL, or an empty string for any other URL."""
    return regexp_extract(
        url, rf"\A{re.escape(base_url + MATCH_PATH_PREFIX)}({HEX_ID_PATTERN})\z", 1
    )


def schedule_table_id(competition: Column, season: Column) -> Column:
    """Build the id of the HTML table that lists a season's fixtures."""
    return _concat("sched_", season, "_", competition, "_1")


def team_table_ids(team_id: Column) -> Column:
    """Build a team's HTML table ids for a match page: one per stats section, then the goalkeeper table."""
    templates = [*(f"stats_*_{section}" for section in FOOTER_STATS), "keeper_stats_*"]
    return transform(
        lit(templates), lambda template: replace(template, lit("*"), team_id)
    )


def extract_link_id(href: Column, link_type: str) -> Column:
    """Extract the id from a ``matches``, ``squads`` or ``players`` link, or an empty string if there is none."""
    return regexp_extract(
        coalesce(href, lit("")), f"/{link_type}/({HEX_ID_PATTERN})/", 1
    )


def report_id(game_id: Column, team_id: Column) -> Column:
    """Build the key of a team's game report."""
    return _concat(game_id, "_", team_id)


def endpoint(host: Column, port: Column) -> Column:
    """Build the HTTP URL of a relay host."""
    return _concat("http://", host, ":", port)
