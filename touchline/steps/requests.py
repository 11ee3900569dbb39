"""Pipeline steps that validate load requests and resolve the pages they require."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from touchline import settings
from touchline.functions import addresses
from touchline.operators import calendars, requests
from touchline.operators.keys import look_up, unseen
from touchline.operators.queries import (
    read_match_captures,
    read_schedule_captures,
    request_grid,
)
from touchline.runtime import materialize
from touchline.sources.tables import read_table


def split_request_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request's competition and season lists into raw items with a validity flag."""
    return requests.explode_request_items(
        read_table(spark, data_dir, "load_requests"), ["competition_ids", "seasons"]
    )


def check_competition_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested competition IDs that are not integers."""
    return requests.find_invalid_items(
        read_table(spark, data_dir, "load_requests"), ["competition_ids"]
    )


def check_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested seasons that are not two years joined by a hyphen."""
    return requests.find_invalid_items(
        read_table(spark, data_dir, "load_requests"), ["seasons"]
    )


def check_max_gameweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``max_gameweek`` values that are set but are not integers."""
    return requests.find_invalid_items(
        read_table(spark, data_dir, "load_requests"), ["max_gameweek"]
    )


def _read_staged_games_with_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    games_df = calendars.get_first_listings(
        read_table(spark, data_dir, "calendar_rows")
    )
    return games_df.withColumn(
        "url", addresses.match_url(settings.get_site_url(spark), col("id"))
    )


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL of every requested schedule page and every staged game's match page."""
    schedule_urls_df = (
        request_grid(spark, data_dir)
        .select(lit("schedule").alias("kind"), "url")
        .distinct()
    )
    return schedule_urls_df.unionByName(
        _read_staged_games_with_urls(spark, data_dir).select(
            lit("match").alias("kind"), "url"
        )
    )


def table_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTML table IDs expected at each URL in ``page_urls``."""
    team_table_ids = addresses.team_table_ids(col("team_id"))
    teams_df = _read_staged_games_with_urls(spark, data_dir).select(
        "url", explode(array("home_id", "away_id")).alias("team_id")
    )
    schedule_tables_df = (
        request_grid(spark, data_dir).select("url", "table_id").distinct()
    )
    return schedule_tables_df.unionByName(
        teams_df.select("url", explode(team_table_ids).alias("table_id"))
    )


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every capture of a schedule or match URL with its HTML size in bytes."""
    columns = ["page_id", "url", "fetched_at", "bigint(octet_length(html)) AS n_bytes"]
    schedule_pages_df = read_schedule_captures(spark, data_dir).selectExpr(
        "'schedule' AS kind", *columns
    )
    return schedule_pages_df.unionByName(
        read_match_captures(spark, data_dir).selectExpr("'match' AS kind", *columns)
    )


def page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join ``page_urls`` to their captures. URLs without a capture have a null ``page_id``."""
    urls_df = materialize(page_urls(spark, data_dir))
    captures_df = page_scan(spark, data_dir)
    unmatched_df = unseen(urls_df, captures_df, urls_df.columns)
    matched_df = look_up(captures_df, urls_df, urls_df.columns, "left_semi")
    return unmatched_df.unionByName(matched_df, allowMissingColumns=True)
