"""Intermediate steps in transforming match pages into game reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    flatten,
    inline,
    posexplode,
    when,
)

from touchline.functions import addresses
from touchline.functions.values import blank_as_zero, to_integer
from touchline.operators import calendars, cells, matches, reports, schedules
from touchline.operators.keys import prune_files_by_key
from touchline.operators.queries import (
    footer_totals,
    read_match_captures,
    read_schedule_captures,
    read_staged_attempts,
)
from touchline.plans.loading import PAGE_ORDER
from touchline.runtime import materialize
from touchline.schemas import FOOTER_STATS, KEEPER_STATS

CAPTURE_KEY = ["page_id", "game_id"]


def possession_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home team's raw possession text for each match capture."""
    return matches.headers(read_match_captures(spark, data_dir)).select(
        *CAPTURE_KEY, "possession_text"
    )


def percent_to_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct possession text with its parsed fraction and capture count."""
    headers = matches.headers(read_match_captures(spark, data_dir))
    return headers.groupBy("possession_text", "home_possession").agg(
        count("*").alias("captures")
    )


def scorebox_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per score in each match capture's scorebox, numbered in page order."""
    header_texts = matches.extract_header_texts(read_match_captures(spark, data_dir))
    scores = header_texts.select(
        *CAPTURE_KEY, posexplode("scores").alias("score_no", "score")
    )
    return scores.withColumn("score_no", col("score_no").cast("bigint"))


def stat_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct footer text with its parsed integer and decimal values and its cell count."""
    totals = footer_totals(spark, data_dir)
    cell_counts = totals.groupBy("cell_text", col("amount").alias("as_decimal")).agg(
        count("*").alias("cells")
    )
    return cell_counts.select(
        "cell_text",
        to_integer(col("cell_text")).alias("as_integer"),
        "as_decimal",
        "cells",
    )


def keeper_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each goalkeeper table cell that is summed, with its parsed value: 0 if blank, null if malformed."""
    keeper_tables = matches.extract_team_tables(
        read_match_captures(spark, data_dir), matches.KEEPER_TABLE_PATTERN, "cells"
    )
    stat_cells = keeper_tables.select(
        *CAPTURE_KEY,
        "team_id",
        inline(F.filter(flatten("cells"), matches.is_keeper_cell)),
    )
    amounts = (
        when(col("stat") == stat.cell, blank_as_zero(col("text"), stat.type))
        for stat in KEEPER_STATS
    )
    return stat_cells.withColumn("amount", coalesce(*amounts))


def check_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page sections that are missing from captures of staged games."""
    return (
        reports.rejects(read_staged_attempts(spark, data_dir))
        .where("fault = 'missing'")
        .drop("fault")
    )


def check_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each missing, blank or malformed required value in staged games' captures, with its column and text."""
    rejects = materialize(
        reports.rejects(read_staged_attempts(spark, data_dir)).where(
            "fault = 'bad_value'"
        )
    )
    invalid_cells = cells.bad_cells(
        prune_files_by_key(read_match_captures(spark, data_dir), rejects, ["page_id"])
    )
    return rejects.drop("fault").join(invalid_cells, [*CAPTURE_KEY, "element"], "left")


def _read_team_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.explode_team_sides(read_staged_attempts(spark, data_dir))


def team_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a home row and an away row for each capture of a staged game."""
    return _read_team_sides(spark, data_dir).select(*CAPTURE_KEY, "team_id", "location")


def goals_for_against(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goals for and against for each ``team_sides`` row, or null if the score cannot be parsed."""
    return _read_team_sides(spark, data_dir).select(
        *CAPTURE_KEY, "team_id", "goals", "goals_against"
    )


def possession_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the possession share for each ``team_sides`` row."""
    return _read_team_sides(spark, data_dir).select(
        *CAPTURE_KEY, "team_id", "possession"
    )


def team_table_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the six footers and the goalkeeper table are present for each ``team_sides`` row."""
    presence_flags = (
        col("own")[index].isNotNull().alias(f"has_{name}")
        for index, name in enumerate([*FOOTER_STATS, "keepers"])
    )
    return (
        _read_team_sides(spark, data_dir)
        .withColumn("own", reports.team_side_stats())
        .select(*CAPTURE_KEY, "team_id", *presence_flags)
    )


def report_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report id for each team in each staged game that has a capture."""
    report_id = addresses.report_id(col("game_id"), col("team_id"))
    return (
        _read_team_sides(spark, data_dir)
        .select(report_id.alias("id"), "game_id", "team_id")
        .distinct()
    )


def reports_by_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two team reports that each usable capture of a staged game would produce."""
    return reports.build_team_reports(
        read_staged_attempts(spark, data_dir).where(reports.is_usable()), "page_id"
    )


def scheduled_game_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two team reports for each game on the captured schedules that has a usable match page."""
    calendar = schedules.calendar(
        schedules.check(read_schedule_captures(spark, data_dir))
    )
    games = materialize(calendars.get_first_listings(calendar, PAGE_ORDER))
    attempts = reports.read_attempts(games, read_match_captures(spark, data_dir))
    return reports.build_team_reports(reports.get_first_usable_attempts(attempts))


def _section(spark: SparkSession, data_dir: str, section: str) -> DataFrame:
    first_usable_attempts = reports.get_first_usable_attempts(
        read_staged_attempts(spark, data_dir)
    )
    return reports.build_team_reports(first_usable_attempts).select(
        "id", *(stat.column for stat in FOOTER_STATS[section])
    )


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shooting, passing and carrying totals for the staged games."""
    return _section(spark, data_dir, "summary")


def passing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected assists and passes into the final third for the staged games."""
    return _section(spark, data_dir, "passing")


def pass_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corners and crosses for the staged games."""
    return _section(spark, data_dir, "passing_types")


def defense_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tackles, challenges, blocks, interceptions, errors and clearances for the staged games."""
    return _section(spark, data_dir, "defense")


def touch_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return touches by pitch zone for the staged games."""
    return _section(spark, data_dir, "possession")


def misc_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aerial duels, cards, fouls and penalties conceded for the staged games."""
    return _section(spark, data_dir, "misc")
