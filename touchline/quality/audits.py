"""Integrity, completeness and freshness audits for the store."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from touchline.functions.faults import collect_failed_checks
from touchline.operators import calendars
from touchline.operators.keys import look_up, with_presence
from touchline.operators.merging import versions
from touchline.schemas import SEASON_KEY

# Days between consecutive runs of the weekly job.
UPDATE_INTERVAL_DAYS = 7


def find_integrity_violations(
    games: DataFrame, teams: DataFrame, game_reports: DataFrame
) -> DataFrame:
    """Return one row per table, id and violation, such as duplicate rows, conflicting rows or orphaned foreign keys."""
    home_id, away_id = (
        when(col("location") == side, col("team_id")) for side in ("home", "away")
    )
    has_valid_sides = (
        (F.min(home_id) == F.max(home_id))
        & (F.min(away_id) == F.max(away_id))
        & (F.min(home_id) != F.min(away_id))
        & bool_and(col("location").isin("home", "away"))
    )
    side_checks = game_reports.groupBy(col("game_id").alias("id")).agg(
        has_valid_sides.eqNullSafe(True).alias("sides_fit")
    )
    game_violations = _find_violations_by_id(
        "games",
        look_up(versions(games), side_checks, ["id"]),
        no_reports=isnull("sides_fit"),
        bad_sides=~col("sides_fit"),
    )
    flagged_reports = (
        versions(game_reports, "game_id", "team_id")
        .transform(
            with_presence, games.select(col("id").alias("game_id")), "game_known"
        )
        .transform(
            with_presence, teams.select(col("id").alias("team_id")), "team_known"
        )
    )
    report_violations = _find_violations_by_id(
        "game_reports",
        flagged_reports,
        unknown_game=~col("game_known"),
        unknown_team=~col("team_known"),
    )
    team_violations = _find_violations_by_id(
        "teams", versions(teams), empty_id=col("id") == ""
    )
    return game_violations.unionByName(report_violations).unionByName(team_violations)


def _find_violations_by_id(
    table_name: str, distinct_rows: DataFrame, **row_checks: Column
) -> DataFrame:
    violations = collect_failed_checks(
        repeated_row=F.max("copies") > 1,
        conflicting_rows=count("*") > 1,
        **{name: bool_or(condition) for name, condition in row_checks.items()},
    )
    violations_by_id = distinct_rows.groupBy("id").agg(
        violations.alias("faults"), F.sum("copies").alias("row_count")
    )
    return violations_by_id.select(
        lit(table_name).alias("table_name"),
        "id",
        explode("faults").alias("fault"),
        "row_count",
    )


def compute_coverage(
    staged_rows: DataFrame, games: DataFrame, game_reports: DataFrame
) -> DataFrame:
    """Count the games that are listed, stored and complete (stored with both reports) per competition and season."""
    report_keys = game_reports.select("game_id", "team_id")
    game_coverage = (
        calendars.get_first_listings(staged_rows)
        .transform(with_presence, games.select("id"), "is_stored")
        .transform(with_presence, report_keys.toDF("id", "home_id"), "has_home")
        .transform(with_presence, report_keys.toDF("id", "away_id"), "has_away")
        .withColumn("is_complete", expr("is_stored AND has_home AND has_away"))
    )
    return game_coverage.groupBy(*SEASON_KEY).agg(
        count("*").alias("listed"),
        count_if("is_stored").alias("stored"),
        count_if("is_complete").alias("complete"),
        (count_if("is_complete") / count("*")).alias("complete_share"),
        F.min(when(~col("is_complete"), col("gameweek"))).alias("first_open_gameweek"),
    )


def compute_listing_delays(staged_rows: DataFrame) -> DataFrame:
    """Summarize, per competition, the lag in days between a game and the first run that lists it.

    Percentiles are exact. They are computed from a histogram of lags, so they scale to competitions of any size.
    """
    lag, game_count = col("lag"), col("games")
    histogram = (
        calendars.get_first_listings(staged_rows, ["staged_at", "row_id"])
        .groupBy(
            "competition_id",
            datediff(col("staged_at").cast("date"), "date").cast("bigint").alias("lag"),
        )
        .agg(count("*").alias("games"))
    )
    competition_window = Window.partitionBy("competition_id")
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum(game_count).over(competition_window.orderBy(lag)),
            "total": F.sum(game_count).over(competition_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("total") * percent, lag))

    return cumulative_counts.groupBy("competition_id").agg(
        F.sum(game_count).alias("games"),
        F.sum(when(lag > UPDATE_INTERVAL_DAYS, game_count).otherwise(0)).alias(
            "late_games"
        ),
        (F.sum(lag * game_count) / F.sum(game_count)).alias("mean_lag"),
        percentile(50).alias("median_lag"),
        percentile(95).alias("p95_lag"),
        F.max(lag).alias("max_lag"),
    )
