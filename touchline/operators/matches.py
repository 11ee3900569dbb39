"""Extract data from match pages without knowing which teams played. No shuffle is needed
until stats from multiple pages are combined."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_distinct,
    exists,
    explode,
    flatten,
    get,
    inline,
    lit,
    regexp_extract,
    size,
    struct,
    transform,
    try_add,
)

from touchline import settings
from touchline.functions import addresses
from touchline.functions.addresses import HEX_ID_PATTERN
from touchline.functions.values import (
    blank_as_zero,
    percent_to_fraction,
    to_decimal,
    to_integer,
    to_number,
    null_if_empty,
)
from touchline.operators.keys import last_per_key
from touchline.schemas import FOOTER_STATS, KEEPER_STATS, STATS, Stat
from touchline.sources import html

# Selector paths for the scores (home first) and the home side's possession on a match page.
HEADER_PATHS = {
    "scores": ("div.scorebox", "div.score"),
    "possession": ("#team_stats", "td", "div", "div"),
}
STATS_TABLE_PATTERN = f"(?s)stats_({HEX_ID_PATTERN})_(.+)"
SUMMARY_TABLE_PATTERN = f"stats_({HEX_ID_PATTERN})_summary"
SECTION_TABLE_PATTERN = f"stats_({HEX_ID_PATTERN})_({'|'.join(FOOTER_STATS)})"
KEEPER_TABLE_PATTERN = f"keeper_stats_({HEX_ID_PATTERN})"

PLAYER_STATS = ("shots", "assists", "passes", "xg")


def captures(pages: DataFrame) -> DataFrame:
    """Filter to pages with a match URL and add the ``game_id`` parsed from it."""
    site_url = settings.get_site_url(pages.sparkSession)
    match_pages = pages.where(
        col("url").startswith(site_url + addresses.MATCH_PATH_PREFIX)
    )
    return match_pages.withColumn(
        "game_id", addresses.parse_match_url(site_url, col("url"))
    ).where(col("game_id") != "")


def header_columns() -> dict[str, Column]:
    """Return expressions that parse goals and possession from the text at ``HEADER_PATHS``."""
    possession = get("possession", 0)
    return {
        "score_count": size("scores").cast("bigint"),
        "home_goals": to_integer(get("scores", 0)),
        "away_goals": to_integer(get("scores", 1)),
        "possession_text": possession,
        "home_possession": percent_to_fraction(possession),
    }


def extract_header_texts(match_pages: DataFrame) -> DataFrame:
    """Extract the text at ``HEADER_PATHS`` from each page."""
    return html.extract_page_fields(
        match_pages.select("page_id", "game_id", "html"), texts=HEADER_PATHS
    )


def headers(match_pages: DataFrame) -> DataFrame:
    """Return each page's score and possession. Away possession is always derived as 1 minus home possession."""
    return (
        extract_header_texts(match_pages)
        .withColumns(header_columns())
        .withColumn("possession_text", null_if_empty(col("possession_text")))
        .withColumn("away_possession", 1 - col("home_possession"))
        .drop(*HEADER_PATHS)
    )


def extract_team_tables(
    match_pages: DataFrame, id_pattern: str, field: str, *extra_fields: str
) -> DataFrame:
    """Return one row per page and table matching ``id_pattern``, with the given ``html.extract_page_fields`` fields.

    The pattern's first capture group is the team id.
    """
    pages = match_pages.select("page_id", "game_id", "html")
    page_fields = html.extract_page_fields(
        pages, **dict.fromkeys([field, *extra_fields], id_pattern)
    )
    tables = page_fields.select(
        "page_id", "game_id", *extra_fields, explode(field).alias("table_id", field)
    )
    extra_cols = {name: col(name)[col("table_id")] for name in extra_fields}
    return tables.withColumns(
        {"team_id": regexp_extract("table_id", id_pattern, 1), **extra_cols}
    )


def extract_stats_tables(match_pages: DataFrame, *extra_fields: str) -> DataFrame:
    """Extract each team's stats table for every ``section``, with its ``footers``."""
    tables = extract_team_tables(
        match_pages, STATS_TABLE_PATTERN, "footers", *extra_fields
    )
    return tables.withColumn(
        "section", regexp_extract("table_id", STATS_TABLE_PATTERN, 2)
    )


def extract_footer_totals(tables: DataFrame) -> DataFrame:
    """Return all footer totals from ``extract_stats_tables`` in long format, including those that reports omit."""
    text = col("cell_text")
    totals = tables.select(
        "page_id",
        "game_id",
        "team_id",
        "section",
        explode("footers").alias("stat", "cell_text"),
    )
    return totals.withColumns(
        {"cell_text": null_if_empty(text), "amount": to_decimal(text)}
    )


def sum_keeper_stat(cells: Column, stat: Stat) -> Column:
    """Sum a stat over a keeper table. Blank and missing cells count as 0; an unparseable cell makes the sum null."""
    return aggregate(
        F.filter(flatten(cells), lambda cell: cell["stat"] == stat.cell),
        lit(0).cast(stat.type),
        lambda total, cell: try_add(total, blank_as_zero(cell["text"], stat.type)),
    )


def is_keeper_cell(cell: Column) -> Column:
    """Return whether a cell holds one of the ``KEEPER_STATS``."""
    return cell["stat"].isin([stat.cell for stat in KEEPER_STATS])


def extract_keeper_totals(match_pages: DataFrame) -> DataFrame:
    """Return the goalkeeper count and summed stats per page and keeper table."""
    keeper_rows = F.filter("cells", lambda row: exists(row, is_keeper_cell))
    return extract_team_tables(match_pages, KEEPER_TABLE_PATTERN, "cells").select(
        "page_id",
        "game_id",
        "team_id",
        size(keeper_rows).cast("bigint").alias("keepers"),
        *(
            sum_keeper_stat(col("cells"), stat).alias(stat.column)
            for stat in KEEPER_STATS
        ),
    )


def extract_player_rows(match_pages: DataFrame) -> DataFrame:
    """Extract the player rows for each game and team from the latest page that has the team's summary table."""

    def parse_player(row: Column) -> Column:
        return struct(
            addresses.extract_link_id(row["href"], "players").alias("player_id"),
            row["link_text"].alias("player_name"),
            *(
                to_number(row["texts"][STATS[name].cell], STATS[name].type).alias(name)
                for name in PLAYER_STATS
            ),
        )

    summary_tables = extract_team_tables(
        match_pages, SUMMARY_TABLE_PATTERN, "lines"
    ).withColumn("lines", transform("lines", parse_player))
    latest = last_per_key(summary_tables, ["game_id", "team_id"], ["page_id"])
    return (
        latest.select("game_id", "team_id", inline("lines"))
        .where("player_id != ''")
        .fillna(0, PLAYER_STATS)
    )


def aggregate_player_totals(player_rows: DataFrame) -> DataFrame:
    """Sum the output of ``extract_player_rows`` per team and player."""
    return player_rows.groupBy("team_id", "player_id").agg(
        F.min("player_name").alias("player_name"),
        count_distinct("game_id").alias("games"),
        *(F.sum(column).alias(column) for column in PLAYER_STATS),
    )
