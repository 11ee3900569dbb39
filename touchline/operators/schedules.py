"""Build the calendar of completed games from captured schedule pages.

Each capture remains a single row until it passes validation, so parsing, validation and numbering
need no shuffle, no matter how often a URL was captured.
"""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    exists,
    explode,
    expr,
    get,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from touchline import schemas, settings
from touchline.functions import addresses, tables
from touchline.functions.faults import collect_failed_checks, evaluate_once
from touchline.functions.values import ISO_DATE_FORMAT, to_date, to_gameweek
from touchline.operators.grids import explode_with_position
from touchline.operators.keys import prune_files_by_key, last_per_key
from touchline.operators.requests import DEFAULT_MAX_GAMEWEEK, Scope, get_covering_scope
from touchline.schemas import SEASON_KEY
from touchline.sources import html

# Required schedule table headers, the label that marks a played game and the CSS classes of a spacer row.
FIXTURE_HEADERS = {
    "gameweek": "Wk",
    "date": "Date",
    "home_team": "Home",
    "score": "Score",
    "away_team": "Away",
}
REPORT_HEADER = "Match Report"
NOTES_HEADER = "Notes"
REQUIRED_HEADERS = [*FIXTURE_HEADERS.values(), REPORT_HEADER, NOTES_HEADER]
PLAYED_MARKER = "Match Report"
SPACER_CLASSES = ("spacer", "partial_table", "result_all")
# Required CSS class of each cell whose markup is parsed, keyed by its data-stat attribute.
CELL_CLASSES = {
    "home_team": "right",
    "away_team": "left",
    "match_report": "left",
    "notes": "left",
}

MAX_PUSHED_PREFIXES = 64


def captures(pages: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Return the schedule pages within ``scope``, with the competition and season parsed from the URL."""
    site_url = settings.get_site_url(pages.sparkSession)
    competition, season = addresses.parse_schedule_url(site_url, col("url"))
    return (
        pages.where(_may_be_in_scope(site_url, scope) & (competition != ""))
        .withColumns(
            {"competition_id": competition.try_cast("bigint"), "season": season}
        )
        .where(scope.covers())
    )


def filter_requested_captures(pages: DataFrame, request_grid: DataFrame) -> DataFrame:
    """Return ``captures`` for the requested competitions and seasons. A few other pages may be read and included."""
    return prune_files_by_key(
        captures(pages, get_covering_scope(request_grid)), request_grid, SEASON_KEY
    )


def _may_be_in_scope(site_url: str, scope: Scope) -> Column:
    """Build a URL prefix predicate that lets Parquet skip row groups before any page is decoded."""
    prefixes = [""]
    if (
        scope.competition_ids is not None
        and len(scope.competition_ids) <= MAX_PUSHED_PREFIXES
    ):
        prefixes = [
            *(f"{competition}/" for competition in scope.competition_ids),
            "0",
            "+",
            "-",
        ]
    return reduce(
        or_,
        (
            col("url").startswith(site_url + addresses.SCHEDULE_PATH_PREFIX + prefix)
            for prefix in prefixes
        ),
    )


def _table_id(captures_df: DataFrame) -> Column:
    return addresses.schedule_table_id(
        *addresses.parse_schedule_url(
            settings.get_site_url(captures_df.sparkSession), col("url")
        )
    )


def schedule_rows(captures_df: DataFrame) -> DataFrame:
    """Apply ``html.extract_table_rows`` to the fixtures table of each capture."""
    return html.extract_table_rows(captures_df, _table_id(captures_df))


def extract_schedule_cells(captures_df: DataFrame) -> DataFrame:
    """Apply ``html.extract_table_cells`` to the fixtures table of each capture."""
    return html.extract_table_cells(captures_df, _table_id(captures_df))


def is_spacer(row: Column) -> Column:
    """Return whether a row is only a separator between gameweeks."""
    return tables.has_classes(row, *SPACER_CLASSES)


def _fixture(row: Column) -> Column:
    """Extract a row's text and links, with flags for whether its text and its markup mark the game as completed."""
    note = tables.value_by_header(row, NOTES_HEADER)
    completed_by_text = (
        tables.value_by_header(row, REPORT_HEADER).eqNullSafe(PLAYED_MARKER)
        & note.isNull()
    )
    completed_by_markup = (row["match_report"]["link_text"] == PLAYED_MARKER) & ~row[
        "notes"
    ]["sole_text"]
    return struct(
        *(
            tables.value_by_header(row, header).alias(name)
            for name, header in FIXTURE_HEADERS.items()
        ),
        addresses.extract_link_id(row["match_report"]["href"], "matches").alias("id"),
        row["home_team"].alias("home_cell"),
        row["away_team"].alias("away_cell"),
        note.alias("note"),
        completed_by_text.alias("by_text"),
        completed_by_markup.eqNullSafe(True).alias("by_markup"),
    )


# Cached because building large expressions takes many JVM calls.
@cache
def _extract_fixtures() -> Column:
    has_required_headers = (
        array_size(array_except(lit(REQUIRED_HEADERS), "headers")) == 0
    )
    data_rows = F.filter("body", lambda row: row["has_td"] & ~is_spacer(row))
    return when(has_required_headers, transform(data_rows, _fixture))


def read_fixtures(captures_df: DataFrame) -> DataFrame:
    """Replace ``html`` with an array of raw ``fixtures``, or null if the table or a required header is missing.

    A game with a note (e.g. cancelled or awarded) does not count as completed, even if it was played.
    """
    return (
        html.extract_table_rows(captures_df, _table_id(captures_df), CELL_CLASSES)
        .withColumn("positions", tables.header_positions(REQUIRED_HEADERS))
        .withColumn("fixtures", _extract_fixtures())
        .drop("headers", "positions", "body", "foot")
    )


def parse_game(fixture: Column, date_format: str = ISO_DATE_FORMAT) -> Column:
    """Parse a fixture into calendar fields. Unparseable values become null and unparseable ids empty strings."""
    return struct(
        to_gameweek(fixture["gameweek"]).alias("gameweek"),
        to_date(fixture["date"], date_format).alias("date"),
        *(
            fixture[name].alias(name)
            for name in ("home_team", "score", "away_team", "id")
        ),
        addresses.extract_link_id(fixture["home_cell"]["href"], "squads").alias(
            "home_id"
        ),
        addresses.extract_link_id(fixture["away_cell"]["href"], "squads").alias(
            "away_id"
        ),
    )


def lacks_value(fixture: Column) -> Column:
    """Return whether a fixture is missing a required field or a team link."""
    links = [fixture[cell]["link_text"] for cell in ("home_cell", "away_cell")]
    return reduce(
        or_,
        (
            value.isNull()
            for value in [*(fixture[name] for name in FIXTURE_HEADERS), *links]
        ),
    )


def has_invalid_value(fixture: Column, date_format: str = ISO_DATE_FORMAT) -> Column:
    """Return whether a fixture has an unparseable gameweek or date."""
    week, date = fixture["gameweek"], fixture["date"]
    return (week.isNotNull() & to_gameweek(week).isNull()) | (
        date.isNotNull() & to_date(date, date_format).isNull()
    )


@cache
def _error_and_game_columns(date_format: str) -> tuple[Column, Column]:
    errors = collect_failed_checks(
        missing_table=col("fixtures").isNull(),
        row_mismatch=exists(
            "fixtures", lambda fixture: fixture["by_text"] != fixture["by_markup"]
        ),
        null_value=exists("completed", lacks_value),
        bad_value=exists(
            "completed", lambda fixture: has_invalid_value(fixture, date_format)
        ),
    )
    return errors, when(
        is_clean(),
        transform("completed", lambda fixture: parse_game(fixture, date_format)),
    )


def check(captures_df: DataFrame) -> DataFrame:
    """Validate each page, replacing ``html`` with its ``faults`` and, if there are none, its completed ``games``.

    The whole page is validated, so an invalid row beyond a load's gameweek cap still rejects it.
    """
    return check_with_fixtures(captures_df).drop("fixtures")


def check_with_fixtures(captures_df: DataFrame) -> DataFrame:
    """Validate pages like ``check``, keeping all ``fixtures`` alongside the completed games."""
    errors, games = _error_and_game_columns(
        settings.get_date_format(captures_df.sparkSession)
    )
    return (
        read_fixtures(captures_df)
        .withColumn("completed", expr("filter(fixtures, fixture -> fixture.by_text)"))
        .withColumn("faults", evaluate_once(errors))
        .withColumn("games", games)
        .drop("completed")
    )


def is_clean() -> Column:
    """Return whether a capture has no validation errors."""
    return size("faults") == 0


def rejects(checked_df: DataFrame) -> DataFrame:
    """Return one row per capture and validation error."""
    return checked_df.select("page_id", "url", explode("faults").alias("fault"))


def get_latest_clean_captures(checked_df: DataFrame) -> DataFrame:
    """Return the latest valid capture for each URL."""
    return last_per_key(checked_df.where(is_clean()), ["url"], ["page_id"])


def calendar(
    checked_df: DataFrame, max_gameweek: int | Column | None = DEFAULT_MAX_GAMEWEEK
) -> DataFrame:
    """Return the completed games from valid captures. ``pos`` is assigned per page before the gameweek filter."""
    games = explode_with_position(checked_df, coalesce("games", array()), "pos", "game")
    if max_gameweek is not None:
        games = games.where(col("game.gameweek") <= max_gameweek)
    return games.select("page_id", "pos", "game.*", *SEASON_KEY).select(
        "page_id", "pos", *schemas.CALENDAR.names
    )


def get_upcoming_fixtures(checked_df: DataFrame) -> DataFrame:
    """Return the distinct fixtures from ``check_with_fixtures`` with a date and two teams, but no score or note."""
    fixtures_df = checked_df.select(*SEASON_KEY, explode("fixtures").alias("fixture"))
    game = parse_game(col("fixture"), settings.get_date_format(checked_df.sparkSession))
    return (
        fixtures_df.where("fixture.score IS NULL AND fixture.note IS NULL")
        .select(
            *SEASON_KEY,
            *(game[name].alias(name) for name in ("date", "home_id", "away_id")),
        )
        .where(
            "date IS NOT NULL AND home_id != away_id AND home_id != '' AND away_id != ''"
        )
        .distinct()
    )


def struck_games(checked_df: DataFrame) -> DataFrame:
    """Return the ``id`` and ``note`` of games whose latest valid listing from ``check_with_fixtures`` has a note."""
    fixtures_df = explode_with_position(
        checked_df.where(is_clean()), col("fixtures"), "row_no", "fixture"
    )
    fixtures_df = fixtures_df.selectExpr(
        "fixture.id", "fixture.note", "page_id", "-row_no AS height"
    ).where("id != ''")
    return (
        last_per_key(fixtures_df, ["id"], ["page_id", "height"])
        .where("note IS NOT NULL")
        .select("id", "note")
    )


def extract_fixture_rows(captures_df: DataFrame) -> DataFrame:
    """Return one row per ``fixture``, played or not, from each parseable table, numbered per page as ``row_no``."""
    fixtures = coalesce("fixtures", array())
    return explode_with_position(
        read_fixtures(captures_df), fixtures, "row_no", "fixture"
    ).drop("fixtures")


def pair_by_position(captures_df: DataFrame) -> DataFrame:
    """Zip a page's games marked as completed in the text with those marked as completed in the markup.

    Where a pair is not ``aligned``, a loader that reads text and links in separate passes would assign
    the wrong id to a game. That is why ``check`` rejects such pages.
    """
    row_numbers = transform("fixtures", lambda _, row_no: row_no)

    def get_completed_row_numbers(flag: str) -> Column:
        return F.filter(row_numbers, lambda row_no: get("fixtures", row_no)[flag])

    pairs = zip_with(
        get_completed_row_numbers("by_text"),
        get_completed_row_numbers("by_markup"),
        lambda text_row_no, markup_row_no: struct(
            get("fixtures", text_row_no)["home_team"].alias("home_team"),
            get("fixtures", text_row_no)["away_team"].alias("away_team"),
            get("fixtures", markup_row_no)["id"].alias("id"),
            text_row_no.eqNullSafe(markup_row_no).alias("aligned"),
        ),
    )
    return explode_with_position(
        read_fixtures(captures_df), pairs, "pos", "pair"
    ).select("page_id", "pos", "pair.*")
