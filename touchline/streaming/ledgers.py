"""Stateful processors that join each micro-batch to all earlier data.

Pass a processor's ``load`` method to ``sinks.start_foreach_batch_query``.

State never expires, so history is stored once in append-only tables rather than in the state store. Each micro-batch
is reduced first and large tables are filtered to its keys, so shuffle volume scales with the batch size. The joins are
regular batch joins, so Spark can split skewed keys. Loading a micro-batch is idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    make_dt_interval,
    sequence,
    substr,
    unix_date,
)
from pyspark.sql.types import StructType

from touchline import schemas, settings
from touchline.analytics import results
from touchline.functions import addresses
from touchline.operators import calendars
from touchline.operators.keys import first_per_key, look_up, semi_join
from touchline.quality.audits import UPDATE_INTERVAL_DAYS
from touchline.runtime import run_concurrently, materialize
from touchline.schemas import INTEGER, SEASON_KEY, TEAM_SEASON_KEY, TEXT, TIME, struct
from touchline.sources.tables import AppendOnlyTable, VersionedTable
from touchline.streaming import feeds

FIRST_SEEN_GAMES_SCHEMA = StructType([*struct(row_id=INTEGER), *schemas.CALENDAR])
STAGED_GAMES_SCHEMA = struct(row_id=INTEGER, game_id=TEXT, staged_at=TIME)
CAPTURES_SCHEMA = struct(page_id=INTEGER, game_id=TEXT, fetched_at=TIME)
GAME_PAGE_PAIRS_SCHEMA = struct(
    row_id=INTEGER, page_id=INTEGER, game_id=TEXT, wait_seconds=INTEGER
)
TEAM_SEASON_FIELDS = {"competition_id": INTEGER, "season": TEXT, "team_id": TEXT}
TEAM_RESULTS_SCHEMA = struct(
    **TEAM_SEASON_FIELDS, game_id=TEXT, goals_for=INTEGER, goals_against=INTEGER
)
STANDINGS_COLUMNS = (
    "played",
    "won",
    "drawn",
    "lost",
    "goals_for",
    "goals_against",
    "points",
)
LEAGUE_TOTALS_SCHEMA = struct(
    **TEAM_SEASON_FIELDS, **dict.fromkeys(STANDINGS_COLUMNS, INTEGER)
)


@dataclass(frozen=True)
class NewGameDeduplicator:
    """Keeps one loadable row per game not already in ``games``, taken from the first micro-batch that has one."""

    games: AppendOnlyTable
    folder: str

    @property
    def table(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.games.spark, f"{self.folder}/sightings", FIRST_SEEN_GAMES_SCHEMA
        )

    def load(self, staged_df: DataFrame) -> None:
        self.table.append_new(
            self.games.unseen(calendars.get_first_listings(staged_df))
        )


@dataclass(frozen=True)
class LeagueTotalsAggregator:
    """Maintains each team's season totals.

    Each report is counted once using its own score, whether or not the opponent's report exists.
    """

    games: AppendOnlyTable
    folder: str

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(
            self.games.spark,
            f"{self.folder}/totals",
            LEAGUE_TOTALS_SCHEMA,
            TEAM_SEASON_KEY,
        )

    def load(self, game_reports_df: DataFrame) -> None:
        results_table = AppendOnlyTable(
            self.games.spark,
            f"{self.folder}/sides",
            TEAM_RESULTS_SCHEMA,
            TEAM_RESULTS_SCHEMA.names,
        )
        scores_df = game_reports_df.selectExpr(
            "game_id", "team_id", "goals AS goals_for", "goals_against"
        ).distinct()
        games_df = self.games.around(
            game_reports_df.selectExpr("game_id AS id")
        ).selectExpr("id AS game_id", *SEASON_KEY)
        batch_results_df = materialize(
            look_up(
                scores_df,
                first_per_key(games_df, ["game_id"], SEASON_KEY),
                ["game_id"],
                "inner",
            )
        )
        results_table.append_new(batch_results_df)
        affected_df = semi_join(
            results_table.around(batch_results_df.select(TEAM_SEASON_KEY)),
            batch_results_df,
            TEAM_SEASON_KEY,
        )
        self.table.upsert(
            affected_df.groupBy(TEAM_SEASON_KEY).agg(*results.league_table_aggregates())
        )


@dataclass(frozen=True)
class GamePageJoiner:
    """Joins each staged row to the captures of its match page fetched within ``days`` days of staging."""

    spark: SparkSession
    folder: str
    days: int = UPDATE_INTERVAL_DAYS

    @property
    def table(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark,
            f"{self.folder}/pairs",
            GAME_PAGE_PAIRS_SCHEMA,
            ("row_id", "page_id"),
        )

    def arrivals(self, staged_df: DataFrame, match_pages_df: DataFrame) -> DataFrame:
        """Merge the two input streams into the single stream that ``load`` expects."""
        url_prefix = settings.get_site_url(self.spark) + addresses.MATCH_PATH_PREFIX
        captures_df = match_pages_df.where(
            col("url").startswith(url_prefix) & (col("url") != url_prefix)
        )
        return feeds.merged(
            listing=staged_df.where("id != ''").selectExpr(
                "row_id", "id AS game_id", "staged_at"
            ),
            capture=captures_df.select(
                "page_id",
                substr("url", lit(len(url_prefix) + 1)).alias("game_id"),
                "fetched_at",
            ),
        )

    def load(self, batch_df: DataFrame) -> None:
        listings_table = AppendOnlyTable(
            self.spark, f"{self.folder}/listings", STAGED_GAMES_SCHEMA, ("row_id",)
        )
        captures_table = AppendOnlyTable(
            self.spark, f"{self.folder}/captures", CAPTURES_SCHEMA, ("page_id",)
        )
        listings_df, captures_df = feeds.split_merged_batch(
            materialize(batch_df.distinct())
        )
        run_concurrently(
            self.spark,
            lambda: listings_table.append_new(listings_df),
            lambda: captures_table.append_new(captures_df),
        )
        listing_pairs_df = self._pairs(
            listings_df, captures_table.around(listings_df.select("game_id"))
        )
        capture_pairs_df = self._pairs(
            listings_table.around(captures_df.select("game_id")), captures_df
        )
        self.table.append_new(listing_pairs_df.unionByName(capture_pairs_df).distinct())

    def _pairs(self, listings_df: DataFrame, captures_df: DataFrame) -> DataFrame:
        """Range join listings to captures. A time bucket in the join key limits fan-out for often-repeated games."""

        def time_bucket(timestamp_col: str, offset_days: int = 0) -> Column:
            return floor(
                (unix_date(col(timestamp_col).cast("date")) + offset_days)
                / (2 * self.days)
            )

        capture_buckets = sequence(
            time_bucket("fetched_at", -self.days), time_bucket("fetched_at", self.days)
        )
        fetch_delay = col("fetched_at") - col("staged_at")
        return (
            listings_df.withColumn("period", time_bucket("staged_at"))
            .join(
                captures_df.withColumn("period", explode(capture_buckets)),
                ["game_id", "period"],
            )
            .where(F.abs(fetch_delay) <= make_dt_interval(lit(self.days)))
            .select(
                "row_id",
                "page_id",
                "game_id",
                fetch_delay.cast("bigint").alias("wait_seconds"),
            )
        )
