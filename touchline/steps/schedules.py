"""Pipeline steps that parse schedule pages into the calendar and listing pages into relay hosts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    flatten,
    lit,
    transform,
)

from touchline import schemas, settings
from touchline.functions import tables
from touchline.functions.values import to_date, to_gameweek
from touchline.operators import grids, listings, requests, schedules
from touchline.operators.queries import read_schedule_captures, request_grid
from touchline.operators.schedules import FIXTURE_HEADERS
from touchline.schemas import SEASON_KEY
from touchline.sources.tables import read_table

ROW_KEY = ["page_id", "row_no"]


def _summarize_rows(rows: DataFrame) -> DataFrame:
    def expand_span(span: Column) -> Column:
        return array_repeat(
            span["text"], (span["last"] - span["first"] + 1).cast("int")
        )

    cell_texts = concat_ws(
        "|", flatten(transform(tables.cell_spans(col("row")), expand_span))
    )
    return rows.select(
        *ROW_KEY, col("row.classes").alias("row_class"), cell_texts.alias("texts")
    )


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-blank schedule rows with their cell texts concatenated."""
    extracted_df = schedules.schedule_rows(read_schedule_captures(spark, data_dir))
    return _summarize_rows(
        grids.explode_body_rows(extracted_df, skip=lambda row: ~tables.is_filled(row))
    )


def drop_spacer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return schedule rows not marked as spacers, with their cell texts concatenated."""
    extracted_df = schedules.schedule_rows(read_schedule_captures(spark, data_dir))
    return _summarize_rows(
        grids.explode_body_rows(extracted_df, skip=schedules.is_spacer)
    )


def _read_completed_games(
    spark: SparkSession, data_dir: str, judged: str = "by_text"
) -> DataFrame:
    fixtures_df = schedules.extract_fixture_rows(
        read_schedule_captures(spark, data_dir)
    ).where(f"fixture.{judged}")
    return fixtures_df.withColumn("game", schedules.parse_game(col("fixture")))


def completed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values of rows whose text indicates a played game with no note."""
    return _read_completed_games(spark, data_dir).select(
        *ROW_KEY, *(f"fixture.{name}" for name in FIXTURE_HEADERS)
    )


def completed_game_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game and team IDs of rows whose markup has a report link and an empty notes cell."""
    return _read_completed_games(spark, data_dir, "by_markup").select(
        *ROW_KEY, "game.id", "game.home_id", "game.away_id"
    )


def fixture_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``completed_games`` with typed values, before page validation."""
    return _read_completed_games(spark, data_dir).select(
        *ROW_KEY, *(f"game.{name}" for name in FIXTURE_HEADERS)
    )


def _count_parsed_values(rows: DataFrame, text: Column, value: Column) -> DataFrame:
    return (
        rows.groupBy(text.alias("text"))
        .agg(count("*").alias("row_count"))
        .select("text", value, "row_count")
    )


def gameweek_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct gameweek string in completed games with its parsed value and row count."""
    parsed_gameweek = to_gameweek(col("text")).alias("gameweek")
    return _count_parsed_values(
        _read_completed_games(spark, data_dir), col("fixture.gameweek"), parsed_gameweek
    )


def parse_date(
    spark: SparkSession, data_dir: str, date_format: str | None = None
) -> DataFrame:
    """Return each distinct date string in completed games with its parsed value and row count."""
    parsed_date = to_date(
        col("text"), date_format or settings.get_date_format(spark)
    ).alias("date")
    return _count_parsed_values(
        _read_completed_games(spark, data_dir), col("fixture.date"), parsed_date
    )


def link_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct team link in completed games with its extracted ID (empty if the link is malformed)."""
    links = expr(
        "stack(2, fixture.home_cell.href, game.home_id, fixture.away_cell.href, game.away_id) AS (href, id)"
    )
    return _read_completed_games(spark, data_dir).select(links).dropna().distinct()


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed games per capture by text and by markup, and the rows where the two checks disagree."""
    conditions = {"by_text": "fixture.by_text", "by_markup": "fixture.by_markup"}
    conditions["disagreeing"] = " != ".join(conditions.values())
    fixtures_df = schedules.extract_fixture_rows(
        read_schedule_captures(spark, data_dir)
    )
    return fixtures_df.groupBy("page_id").agg(
        *(
            count_if(expr(condition)).alias(name)
            for name, condition in conditions.items()
        )
    )


def check_fixture_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed games with a missing text value or team link, which causes their page to be rejected."""
    invalid_df = _read_completed_games(spark, data_dir).where(
        schedules.lacks_value(col("fixture"))
    )
    return invalid_df.select(*ROW_KEY, *(f"fixture.{name}" for name in FIXTURE_HEADERS))


def _validate_schedule_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedules.check(read_schedule_captures(spark, data_dir))


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed game's position in its valid capture, used as the deduplication tiebreaker."""
    return schedules.calendar(
        _validate_schedule_captures(spark, data_dir), max_gameweek=None
    ).select("page_id", "pos", "id")


def tag_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game with the competition and season of every schedule URL that lists it."""
    return (
        schedules.calendar(
            _validate_schedule_captures(spark, data_dir), max_gameweek=None
        )
        .select("id", *SEASON_KEY)
        .distinct()
    )


def gameweek_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar rows within the gameweek cap of at least one valid request."""
    caps_df = requests.get_max_gameweek_caps(request_grid(spark, data_dir))
    return schedules.calendar(
        _validate_schedule_captures(spark, data_dir).join(caps_df, SEASON_KEY),
        col("max_gameweek"),
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the parsed and staged calendars of all competitions, keeping duplicates."""
    columns = schemas.CALENDAR.names
    parsed_df = schedules.calendar(_validate_schedule_captures(spark, data_dir)).select(
        lit("pages").alias("source"), *columns
    )
    staged_df = read_table(spark, data_dir, "calendar_rows").select(
        lit("staged").alias("source"), *columns
    )
    return parsed_df.unionByName(staged_df)


def flag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flagged hosts from every listing page."""
    return listings.extract_flagged_hosts(read_table(spark, data_dir, "listing_pages"))


def first_n_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged hosts of each listing page, limited to ``listings.MAX_HOSTS_PER_PAGE``."""
    return listings.extract_flagged_hosts(
        read_table(spark, data_dir, "listing_pages"), listings.MAX_HOSTS_PER_PAGE
    )


def endpoint_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each flagged endpoint is listed."""
    hosts_df = listings.with_endpoints(flag_filter(spark, data_dir)).dropna(
        subset="endpoint"
    )
    return hosts_df.groupBy("endpoint").agg(count("*").alias("mentions"))
