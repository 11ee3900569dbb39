"""Extract teams, their name variants and their name history from calendar rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from touchline.operators.keys import look_up, with_presence
from touchline.operators.ordering import with_row_number, with_bounded_window_columns
from touchline.runtime import materialize


def stack_teams(calendar: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot the home and away teams into ``id`` and ``name`` in a single scan."""
    sides = (
        struct(col(f"{side}_id").alias("id"), col(f"{side}_team").alias("name"))
        for side in ("home", "away")
    )
    return calendar.select(*keep_cols, inline(array(*sides)))


def _reject_reason() -> Column:
    return (
        when(isnull("id"), "null_id")
        .when(col("id") == "", "empty_id")
        .when(isnull("name"), "null_name")
    )


def find_invalid_teams(teams: DataFrame) -> DataFrame:
    """Return the rows with an invalid id or name, with the reject reason as ``fault``."""
    return teams.withColumn("fault", _reject_reason()).where(isnotnull("fault"))


def deduplicate_teams(teams: DataFrame) -> DataFrame:
    """Deduplicate valid teams by id, keeping the minimum name so the result is deterministic."""
    return (
        teams.where(_reject_reason().isNull())
        .groupBy("id")
        .agg(F.min("name").alias("name"))
    )


def _get_valid_team_rows(staged: DataFrame) -> DataFrame:
    return (
        stack_teams(staged, "staged_at")
        .where(_reject_reason().isNull())
        .withColumnRenamed("id", "team_id")
    )


def get_name_variants(staged: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team's name variants in ``staged``, and whether the id and name exist in ``teams``."""
    deduplicated_df = staged.select(
        "row_id", "staged_at", "home_id", "home_team", "away_id", "away_team"
    ).distinct()
    variants = materialize(
        _get_valid_team_rows(deduplicated_df)
        .groupBy("team_id", "name")
        .agg(
            count("*").alias("mentions"),
            F.min("staged_at").alias("first_seen"),
            F.max("staged_at").alias("last_seen"),
        )
    )
    variants_with_counts = look_up(
        variants,
        variants.groupBy("team_id").agg(count("*").alias("names_for_id")),
        ["team_id"],
    )
    stored_teams = teams.withColumnRenamed("id", "team_id")
    status = (
        when(col("pair_known"), "stored")
        .when(col("id_known"), "other_name")
        .otherwise("unknown_team")
    )
    return (
        variants_with_counts.transform(with_presence, stored_teams, "pair_known")
        .transform(with_presence, stored_teams.select("team_id"), "id_known")
        .select(*variants_with_counts.columns, status.alias("status"))
    )


def build_name_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of team names. Reverting to an earlier name starts a new version."""
    observed_names = (
        _get_valid_team_rows(staged)
        .groupBy("team_id", "staged_at")
        .agg(F.min("name").alias("name"))
    )
    group_cols = ["team_id"]
    order_cols = ["staged_at"]
    lagged_df = with_bounded_window_columns(
        observed_names,
        group_cols,
        order_cols,
        lambda window: {"before": lag("name").over(window)},
    )
    name_changes = lagged_df.where(~col("name").eqNullSafe(col("before"))).drop(
        "before"
    )
    versions = with_bounded_window_columns(
        with_row_number(name_changes, group_cols, order_cols),
        group_cols,
        order_cols,
        lambda window: {"valid_to": lead("staged_at").over(window)},
    )
    return versions.selectExpr(
        "team_id",
        "pos + 1 AS version_no",
        "name",
        "staged_at AS valid_from",
        "valid_to",
    )
