"""Extract per-game player stats from the six tables whose footers make up the team report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    explode,
    expr,
    flatten,
    forall,
    format_string,
    isnotnull,
    lit,
    map_keys,
    regexp_extract,
    struct,
    transform,
)

from touchline.functions import addresses
from touchline.functions.values import blank_as_zero, null_if_empty
from touchline.operators import matches
from touchline.operators.keys import first_per_key
from touchline.schemas import FOOTER_STATS, PLAYER_KEY
from touchline.sources import html


def player_reports(captures_df: DataFrame) -> DataFrame:
    """Return one row per game, team and player, from the first capture with all six team tables and their footers.

    Uses a player's first row in each table. Blank stats become 0; missing or unparseable ones become null. The tables
    are joined within the team's row, so only deduplicating the captures requires a shuffle.
    """
    squads = first_per_key(
        _extract_squad_tables(captures_df), ["game_id", "team_id"], ["page_id"]
    )
    players = squads.withColumn(
        "player_id", explode(array_distinct(flatten("tables")["player_id"]))
    )
    first_rows = expr(
        "transform(tables, lines -> get(filter(lines, line -> line.player_id = player_id), 0))"
    )
    stat_cols = (
        blank_as_zero(col("own")[table_index]["texts"][stat_index], stat.type).alias(
            stat.column
        )
        for table_index, stats in enumerate(FOOTER_STATS.values())
        for stat_index, stat in enumerate(stats)
    )
    player_name = array_min("own.name").alias("player_name")
    return players.withColumn("own", first_rows).select(
        *PLAYER_KEY, player_name, "page_id", *stat_cols
    )


def _extract_squad_tables(captures_df: DataFrame) -> DataFrame:
    """Extract player rows as ``tables`` for each capture and team with all sections, keeping only required cells."""
    pages = captures_df.select("page_id", "game_id", "html")
    fields_df = html.extract_page_fields(
        pages,
        footers=matches.SECTION_TABLE_PATTERN,
        lines=matches.SECTION_TABLE_PATTERN,
    )
    team_ids = transform(
        map_keys("footers"),
        lambda table_id: regexp_extract(table_id, matches.SECTION_TABLE_PATTERN, 1),
    )

    def build_table_id(section: str) -> Column:
        return format_string(f"stats_%s_{section}", "team_id")

    def parse_table(section: str) -> Column:
        def parse_player(row: Column) -> Column:
            cell_names = lit([stat.cell for stat in FOOTER_STATS[section]])
            return struct(
                addresses.extract_link_id(row["href"], "players").alias("player_id"),
                null_if_empty(row["link_text"]).alias("name"),
                transform(cell_names, lambda cell_name: row["texts"][cell_name]).alias(
                    "texts"
                ),
            )

        return F.filter(
            transform(col("lines")[build_table_id(section)], parse_player),
            lambda row: row["player_id"] != "",
        )

    footers = array(
        *(col("footers")[build_table_id(section)] for section in FOOTER_STATS)
    )
    complete_df = fields_df.withColumn(
        "team_id", explode(array_distinct(team_ids))
    ).where(forall(footers, isnotnull))
    return complete_df.select(
        "game_id",
        "team_id",
        "page_id",
        array(*map(parse_table, FOOTER_STATS)).alias("tables"),
    )
