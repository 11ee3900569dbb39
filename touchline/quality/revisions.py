"""Change detection between captures of a page. These changes never reach the insert-only store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from touchline.operators import matches, schedules
from touchline.operators.keys import (
    last_per_key,
    look_up,
    bloom_prefilter,
    with_presence,
)
from touchline.operators.ordering import with_bounded_window_columns
from touchline.operators.requests import DEFAULT_MAX_GAMEWEEK
from touchline.runtime import materialize
from touchline.schemas import SEASON_KEY

COMPARED_COLUMNS = (
    "gameweek",
    "date",
    "home_team",
    "score",
    "away_team",
    "home_id",
    "away_id",
)
FOOTER_TOTAL_KEY = ["game_id", "team_id", "section", "stat"]


def find_changed_games(validated_captures: DataFrame) -> DataFrame:
    """Return games added, removed or updated between consecutive clean schedule captures of the same URL."""
    clean_captures = materialize(validated_captures.where(schedules.is_clean()))
    adjacent_pages = with_bounded_window_columns(
        clean_captures.select("url", "page_id"),
        ["url"],
        ["page_id"],
        lambda window: {
            "before": lag("page_id").over(window),
            "after": lead("page_id").over(window),
        },
    )
    # Emit each capture twice: as the new side of one comparison and the old side of the next.
    diff_sides = expr(
        "stack(2, page_id, before, true, after, page_id, false) AS (page_id, previous_page_id, is_new)"
    )
    changed_games = (
        clean_captures.join(adjacent_pages, "page_id")
        .select("games", diff_sides)
        .dropna(subset=["page_id", "previous_page_id"])
        .select(
            "page_id",
            "previous_page_id",
            "is_new",
            posexplode("games").alias("pos", "game"),
        )
        .where((col("game.id") != "") & (col("game.gameweek") <= DEFAULT_MAX_GAMEWEEK))
        .groupBy("page_id", "previous_page_id", "game.id")
        .agg(
            expr("min_by(game, pos) FILTER (WHERE NOT is_new) AS old"),
            expr("min_by(game, pos) FILTER (WHERE is_new) AS new"),
        )
        .where("NOT old <=> new")
    )
    return changed_games.select(
        "page_id", "previous_page_id", "id", inline(_diff_games(col("old"), col("new")))
    )


def _diff_games(old: Column, new: Column) -> Column:
    def build_change(name: str, old_value: Column, new_value: Column) -> Column:
        return struct(
            lit(name).alias("change"),
            old_value.cast("string").alias("old_value"),
            new_value.cast("string").alias("new_value"),
        )

    null_value = lit(None)
    comparisons = array(
        *(build_change(name, old[name], new[name]) for name in COMPARED_COLUMNS)
    )
    return (
        when(old.isNull(), array(build_change("added", null_value, null_value)))
        .when(new.isNull(), array(build_change("removed", null_value, null_value)))
        .otherwise(
            F.filter(
                comparisons, lambda change: change["old_value"] != change["new_value"]
            )
        )
    )


def find_games_with_notes(captures: DataFrame, games: DataFrame) -> DataFrame:
    """Return games whose latest listing has a note, with a ``stored`` flag for those already in the store.

    Loads skip these games without recording a reject. A game whose note was added after loading stays in the store.
    """
    listings = (
        schedules.extract_fixture_rows(captures)
        .select("fixture.*", *SEASON_KEY, "page_id", "row_no")
        .where("id != ''")
    )
    latest_with_note = last_per_key(listings, ["id"], ["page_id", "row_no"]).where(
        "note IS NOT NULL"
    )
    noted_games = latest_with_note.select(
        "id", *SEASON_KEY, "page_id", "home_team", "score", "away_team", "note"
    )
    return with_presence(noted_games, games.select("id"), "stored")


def find_changed_totals(captures: DataFrame) -> DataFrame:
    """Return each footer total that differs from its value in the previous capture that contained it.

    Games captured only once are filtered out before parsing, and footers that never change are not exploded.
    """
    recaptured_games = captures.groupBy("game_id").count().where(col("count") > 1)
    tables = materialize(
        matches.extract_stats_tables(
            bloom_prefilter(captures, recaptured_games, ["game_id"])
        )
    )
    footer_versions = tables.select(
        "game_id", "table_id", to_json("footers")
    ).distinct()
    changed_tables = (
        footer_versions.groupBy("game_id", "table_id").count().where(col("count") > 1)
    )
    totals = matches.extract_footer_totals(
        look_up(tables, changed_tables, ["game_id", "table_id"], "left_semi")
    )
    with_previous = with_bounded_window_columns(
        totals.where(isnotnull("amount")).select(
            "page_id", *FOOTER_TOTAL_KEY, col("amount").alias("new_amount")
        ),
        FOOTER_TOTAL_KEY,
        ["page_id"],
        lambda window: {
            "previous_page_id": lag("page_id").over(window),
            "old_amount": lag("new_amount").over(window),
        },
    )
    changed_totals = with_previous.where("old_amount != new_amount")
    return changed_totals.select(
        "page_id", "previous_page_id", *FOOTER_TOTAL_KEY, "old_amount", "new_amount"
    )
