"""Query entry points that run the data quality reports against a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import schedules
from touchline.operators.queries import read_match_captures, read_schedule_captures
from touchline.quality import audits, layouts, profiles, reconciliation, revisions
from touchline.sources.tables import read_table, read_tables


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys and orphaned foreign keys in the three stored tables. A valid store returns no rows."""
    return audits.find_integrity_violations(
        *read_tables(spark, data_dir, "games", "teams", "game_reports")
    )


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each season's listed games are stored, and how many are stored with both reports."""
    return audits.compute_coverage(
        *read_tables(spark, data_dir, "calendar_rows", "games", "game_reports")
    )


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days each competition's games take to appear in a run."""
    return audits.compute_listing_delays(read_table(spark, data_dir, "calendar_rows"))


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored reports whose goals do not match the latest calendar score."""
    return reconciliation.find_score_mismatches(
        *read_tables(spark, data_dir, "calendar_rows", "game_reports")
    )


def report_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored reports whose stats are invalid or inconsistent with the opponent's report."""
    return reconciliation.find_rule_violations(
        read_table(spark, data_dir, "game_reports")
    )


def footer_player_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team totals on match pages that do not equal the sum of the player stats."""
    return reconciliation.find_footer_mismatches(read_match_captures(spark, data_dir))


def schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games that were added, removed or updated between consecutive clean captures of a schedule."""
    return revisions.find_changed_games(
        schedules.check(read_schedule_captures(spark, data_dir))
    )


def noted_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games whose latest listing has a note, such as awarded or annulled, and flag whether they are stored."""
    return revisions.find_games_with_notes(
        read_schedule_captures(spark, data_dir), read_table(spark, data_dir, "games")
    )


def page_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column observed in the site's tables, when it was first and last seen, and whether loads need it."""
    return layouts.summarize_observed_columns(
        read_schedule_captures(spark, data_dir), read_match_captures(spark, data_dir)
    )


def footer_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team totals that the site revised between captures of a match page."""
    return revisions.find_changed_totals(read_match_captures(spark, data_dir))


def report_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric report column per season to reveal missing values and drift in the loaded data."""
    return profiles.profile_columns(
        *read_tables(spark, data_dir, "games", "game_reports")
    )


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate home and away percentiles of each report stat, for use as performance benchmarks."""
    return profiles.estimate_stat_quantiles(read_table(spark, data_dir, "game_reports"))


def approx_distinct_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct games and teams in the staged calendar."""
    return profiles.estimate_distinct_counts(
        read_table(spark, data_dir, "calendar_rows")
    )


def approx_hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that each account for roughly 1% or more of all fetches."""
    page_tables = read_tables(
        spark, data_dir, "schedule_pages", "match_pages", "listing_pages"
    )
    return profiles.find_frequent_urls(reduce(DataFrame.unionByName, page_tables))
