"""Build two team reports per game from a games table and the captured match pages.

Each page is first parsed into its score, possession and the required stats from each table. Only
parsed pages are joined to the games, so raw HTML is never shuffled by game. A parsed page joined to
its game is an *attempt*, which is usable if all data required for both teams is present and valid.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    map_concat,
    map_keys,
    regexp_extract,
    size,
    struct,
    transform,
    transform_values,
    when,
)

from touchline import schemas
from touchline.functions import addresses, values
from touchline.functions.faults import evaluate_once
from touchline.operators import calendars, matches
from touchline.operators.keys import (
    first_per_key,
    prune_files_by_key,
    last_per_key,
    look_up,
    bloom_prefilter,
)
from touchline.runtime import materialize
from touchline.schemas import FOOTER_STATS, KEEPER_STATS, Stat
from touchline.sources import html

# Id patterns of the HTML tables used in reports. The team id may be any string here.
REPORTED_TABLE_PATTERN = f"stats_.+_({'|'.join(FOOTER_STATS)})"
KEEPER_TABLE_PATTERN = "keeper_stats_(.+)"


def _extract_footer_stats(table_id: Column, totals: Column) -> Column:
    """Return footer stats as strings in column order, null where missing or invalid, or null if there is no footer."""

    def stat_spec_sql(stat: Stat) -> str:
        return f"named_struct('name', '{stat.cell}', 'decimal', {stat.type == schemas.DECIMAL})"

    def get_valid_text(stat_spec: Column) -> Column:
        text = totals[stat_spec["name"]]
        type_check = when(
            stat_spec["decimal"], values.matches(text, values.DECIMAL_PATTERN)
        )
        return when(
            type_check.otherwise(values.matches(text, values.INTEGER_PATTERN)), text
        )

    sections_sql = ", ".join(
        f"'{name}', array({', '.join(map(stat_spec_sql, stats))})"
        for name, stats in FOOTER_STATS.items()
    )
    section = regexp_extract(table_id, rf"(?s){REPORTED_TABLE_PATTERN}\z", 1)
    return when(
        totals.isNotNull(),
        transform(expr(f"map({sections_sql})")[section], get_valid_text),
    )


def _extract_keeper_stats(_: Column, cells: Column) -> Column:
    return array(
        *(matches.sum_keeper_stat(cells, stat).cast("string") for stat in KEEPER_STATS)
    )


# Cached because building large expressions takes many JVM calls.
@cache
def _parsed_page_columns() -> tuple[Column, ...]:
    stats = map_concat(
        transform_values("footers", _extract_footer_stats),
        transform_values("cells", _extract_keeper_stats),
    )
    return *(
        column.alias(name) for name, column in matches.header_columns().items()
    ), stats.alias("figures")


def read_sheets(captured: DataFrame) -> DataFrame:
    """Parse each page from ``matches.captures``. ``figures`` maps each table id to its stats, as strings."""
    metadata_cols = ["page_id", "game_id", "fetched_at"]
    fields_df = html.extract_page_fields(
        captured.select(*metadata_cols, "html"),
        matches.HEADER_PATHS,
        footers=REPORTED_TABLE_PATTERN,
        cells=KEEPER_TABLE_PATTERN,
    )
    return fields_df.select(*metadata_cols, *_parsed_page_columns())


def _page_errors(teams: Column) -> Column:
    """Return the missing or invalid elements of a parsed page, for a game between ``teams``."""

    def check_element(
        element: Column, is_missing: Column, is_invalid: Column
    ) -> Column:
        error = when(is_missing, "missing").when(is_invalid, "bad_value")
        return struct(element.alias("element"), error.alias("fault"))

    def check_table(table_id: Column) -> Column:
        stats = col("figures")[table_id]
        return check_element(
            table_id, stats.isNull(), exists(stats, lambda value: value.isNull())
        )

    header_checks = array(
        check_element(
            lit("possession"), isnull("possession_text"), isnull("home_possession")
        ),
        check_element(
            lit("scorebox"),
            col("score_count") < 2,
            isnull("home_goals") | isnull("away_goals"),
        ),
    )
    table_checks = transform(
        flatten(transform(teams, addresses.team_table_ids)), check_table
    )
    return F.filter(
        concat(header_checks, table_checks), lambda result: result["fault"].isNotNull()
    )


@cache
def _game_errors() -> Column:
    return _page_errors(array("home_id", "away_id"))


def parse_pages_for_games(games: DataFrame, pages: DataFrame) -> DataFrame:
    """Parse the pages of ``games``. Unrelated files are pruned, but a few other pages may be included."""
    game_ids = games.select(col("id").alias("game_id"))
    return read_sheets(
        prune_files_by_key(matches.captures(pages), game_ids, ["game_id"])
    )


def join_attempts(games: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Join parsed pages to ``games`` (unique by id), adding the ``game`` struct and validation errors as ``faults``."""
    game_lookup = games.selectExpr(
        "id AS game_id", "home_id", "away_id", "struct(*) AS game"
    )
    return look_up(parsed_pages, game_lookup, ["game_id"], "inner").withColumn(
        "faults", evaluate_once(_game_errors())
    )


def read_attempts(games: DataFrame, pages: DataFrame) -> DataFrame:
    """Parse and validate every match page capture for ``games``, which is evaluated more than once."""
    return join_attempts(games, parse_pages_for_games(games, pages))


def prefilter_captured_games(calendar: DataFrame, pages: DataFrame) -> DataFrame:
    """Drop nearly all calendar rows with no captured page using a Bloom filter. Reads only the pages' ``url``."""
    return bloom_prefilter(
        calendar, matches.captures(pages).selectExpr("game_id AS id"), ["id"]
    )


def read_attempts_for_staged(staged: DataFrame, pages: DataFrame) -> DataFrame:
    """Run ``read_attempts`` for every game in the staged calendar, using the teams from its first listing."""
    games = calendars.get_first_listings(
        prefilter_captured_games(staged, pages)
    ).select(*calendars.ID_COLUMNS)
    return read_attempts(materialize(games), pages)


def is_usable() -> Column:
    """Return whether an attempt has no validation errors."""
    return size("faults") == 0


def rejects(attempts: DataFrame) -> DataFrame:
    """Return one row per attempt and missing or invalid element."""
    return attempts.select("page_id", "game_id", inline("faults"))


def get_first_usable_attempts(attempts: DataFrame) -> DataFrame:
    """Return each game's earliest usable attempt, which later captures never replace."""
    return first_per_key(attempts.where(is_usable()), ["game_id"], ["page_id"])


def get_latest_usable_attempts(attempts: DataFrame) -> DataFrame:
    """Return each game's latest usable attempt, which includes the site's revisions."""
    return last_per_key(attempts.where(is_usable()), ["game_id"], ["page_id"])


def explode_team_sides(attempts: DataFrame) -> DataFrame:
    """Explode each attempt into a home row and an away row, with that side's goals and possession."""

    def build_side(location: str, opponent_location: str, possession: Column) -> Column:
        return struct(
            col(f"{location}_id").alias("team_id"),
            col(f"{location}_goals").alias("goals"),
            col(f"{opponent_location}_goals").alias("goals_against"),
            lit(location).alias("location"),
            possession.alias("possession"),
        )

    home_share = col("home_possession")
    return attempts.select(
        "*",
        inline(
            array(
                build_side("home", "away", home_share),
                build_side("away", "home", 1 - home_share),
            )
        ),
    )


def team_side_stats() -> Column:
    """Return the team's stats per table for a row of ``explode_team_sides``, with null for a missing table."""
    return transform(
        addresses.team_table_ids(col("team_id")),
        lambda table_id: col("figures")[table_id],
    )


def build_team_reports(usable_attempts: DataFrame, *kept: str) -> DataFrame:
    """Build two reports per usable attempt, with the ``kept`` columns followed by the ``game_reports`` columns."""
    report_id = addresses.report_id(col("game_id"), col("team_id"))
    sides = explode_team_sides(usable_attempts).withColumns(
        {"id": report_id, "texts": flatten(team_side_stats())}
    )
    base_cols = [
        name for name in schemas.GAME_REPORTS_SCHEMA.names if name not in schemas.STATS
    ]
    stat_exprs = (
        f"CAST(texts[{position}] AS {stat.type.simpleString()}) AS {stat.column}"
        for position, stat in enumerate(schemas.STATS.values())
    )
    return sides.selectExpr(*kept, *base_cols, *stat_exprs)


def count_attempts(attempts: DataFrame) -> DataFrame:
    """Return each game's total and usable capture counts, first usable capture and number of prior failures."""
    outcomes = materialize(
        attempts.select("game_id", "page_id", "fetched_at", is_usable().alias("usable"))
    )
    first_usable = (
        outcomes.where("usable")
        .groupBy("game_id")
        .agg(F.min("page_id").alias("first_page_id"))
    )
    is_first = col("page_id") == col("first_page_id")
    failed_before = isnull("first_page_id") | (col("page_id") < col("first_page_id"))
    return (
        look_up(outcomes, first_usable, ["game_id"])
        .groupBy("game_id")
        .agg(
            count("*").alias("captures"),
            count_if("usable").alias("usable_captures"),
            F.min("first_page_id").alias("page_id"),
            F.min(when(is_first, col("fetched_at"))).alias("fetched_at"),
            count_if(failed_before).alias("failed_before"),
        )
    )


def waiting(games: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return games without a usable attempt, marked ``pending`` if never captured and ``rejected`` otherwise."""
    attempted_games = attempts.groupBy(col("game_id").alias("id")).agg(
        F.max(is_usable()).alias("usable")
    )
    return (
        games.join(attempted_games, "id", "left")
        .where("usable IS NOT TRUE")
        .select(
            "id",
            when(isnull("usable"), "pending").otherwise("rejected").alias("reason"),
        )
    )


def find_games_without_usable_page(
    games: DataFrame, parsed_pages: DataFrame
) -> DataFrame:
    """Return the ``games`` with no page that is valid for both teams. Ids may repeat, even with different teams."""
    team_ids = transform(
        map_keys("figures"),
        lambda table_id: regexp_extract(table_id, rf"(?s)\A{KEEPER_TABLE_PATTERN}", 1),
    )
    valid_team_ids = F.filter(
        team_ids,
        lambda team_id: (team_id != "") & (size(_page_errors(array(team_id))) == 0),
    )
    valid_teams_df = (
        parsed_pages.select("game_id", evaluate_once(valid_team_ids).alias("teams"))
        .select("game_id", "teams", explode("teams").alias("team"))
        .distinct()
    )
    join_condition = expr(
        "id = game_id AND home_id = team AND array_contains(teams, away_id)"
    )
    return games.join(valid_teams_df, join_condition, "left_anti")
